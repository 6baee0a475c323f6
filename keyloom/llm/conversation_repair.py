"""Finds the cheapest edits that give conversations a legal order of roles.

A row of a conversation is blank, a repeat of an earlier row, cut off before its
end, or sound. A legal conversation is empty, or an optional system row followed by
pairs of a user and an assistant row. Keeping a row is free, changing its role to
user or assistant costs 2, deleting it 3 (which blank and repeated rows need) and
inserting an empty row 2; a row that was cut off costs 1 more unless deleted.

A conversation's signature has one letter per row, for role and fault. Signatures
are read from the end into an automaton in which equal endings share their nodes,
so what the rest of a conversation costs, and which edit comes next, is worked out
once per node and grammar state for all conversations that end alike.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyloom.llm.corpus import whole_text

# Grammar states: nothing yet, after the system row, after a user row, after an
# assistant row. A conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)

# The state that follows each state by the next row's role, and by the row that is due.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

# Letters of a signature: role s, u, a or another (x) by fault.
SOUND, CUT, BLANK, REPEAT = range(4)
LETTERS = {role + str(fault): "ABCDEFGHIJKLMNOP"[4 * k + fault] for k, role in enumerate("suax") for fault in range(4)}
MEANING = {letter: (code[0], int(code[1])) for code, letter in LETTERS.items()}

# A signature is worked through in parts of this many rows, which bounds the automaton.
PART = 50_000

PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class EndingAutomaton:
    """Nodes for all endings of the signatures seen so far.

    Each node has, per grammar state, the cost to go and the edits up to and with
    its first row's, after which those of the node after it follow. A root stands
    for the end, or for what follows a part of a very long signature; costs are
    relative to the root's least. At ``limit`` nodes the automaton starts anew.
    """

    def __init__(self, limit: int = 200_000):
        self.limit = limit
        self._reset()

    def _reset(self) -> None:
        self.roots: dict[tuple[int, ...], int] = {}
        self.before: dict[tuple[int, str], int] = {}
        self.after: list[int | None] = []
        self.costs: list[tuple[int, ...]] = []
        self.edits: list[list[tuple[str, int]]] = []

    def _new(self, after: int | None, costs: tuple[int, ...], edits: list[tuple[str, int]]) -> int:
        self.after.append(after)
        self.costs.append(costs)
        self.edits.append(edits)
        return len(self.after) - 1

    def node(self, signature: str, rest: tuple[int, ...]) -> int:
        """The node of a signature, given the costs of what follows it; makes nodes for endings not seen before."""
        if len(self.after) > self.limit:
            self._reset()
        at = self.roots.get(rest)
        if at is None:
            at = self.roots[rest] = self._new(None, rest, [])
        for letter in reversed(signature):
            known = self.before.get((at, letter))
            at = self._add(at, letter) if known is None else known
        return at

    def _add(self, after: int, letter: str) -> int:
        (role, fault), rest = MEANING[letter], self.costs[after]
        choices = []
        for state in range(4):
            ways = [(3 + rest[state], "D", state)]
            if fault < BLANK:
                ways.append((2 + fault + rest[DUE[state]], "R", DUE[state]))
                if role in NEXT[state]:
                    ways.append((fault + rest[NEXT[state][role]], "K", NEXT[state][role]))
            choices.append(min(ways))  # of equal costs the first letter
        costs = with_insertions([c[0] for c in choices])
        edits = []
        for state in range(4):
            done, at = "", state
            # Each letter leads to one place and state only, so the first letter in order decides between equal costs.
            while costs[at] < choices[at][0] or (choices[at][1] > "I" and costs[at] == 2 + costs[DUE[at]]):
                done, at = done + "I", DUE[at]
            edits.append((done + choices[at][1], choices[at][2]))
        at = self.before[after, letter] = self._new(after, costs, edits)
        return at

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost and the edits' initials in order, the first in ASCII order among equals."""
        parts = [signature[k : k + PART] for k in range(0, len(signature), PART)]
        costs, total, following = END, 0, []
        for part in reversed(parts):
            least = min(costs)
            total, rest = total + least, tuple(c - least for c in costs)
            following.append(rest)
            node = self.node(part, rest)
            costs = self.costs[node]
        total, state, done = total + costs[START], START, []
        for part, rest in zip(parts, reversed(following)):
            node = self.node(part, rest)
            while (after := self.after[node]) is not None:
                letters, state = self.edits[node][state]
                done.append(letters)
                node = after
        while state not in ENDS:
            done.append("I")
            state = DUE[state]
        return total, "".join(done)


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """The costs per state when rows may be inserted first. Two of them reach all that more would."""
    for _ in range(2):
        costs = [min(own, 2 + costs[DUE[s]]) for s, own in enumerate(costs)]
    return tuple(costs)


END = with_insertions([0 if s in ENDS else 99 for s in range(4)])


@lru_cache(maxsize=1)
def _automaton() -> EndingAutomaton:
    """A Python worker keeps its automaton between tasks."""
    return EndingAutomaton()


def counts_of(signature: str) -> tuple[int, int, int, int]:
    """Blank, repeated and cut-off rows, and neighbours whose roles may not follow each other."""
    faults = Counter(MEANING[letter][1] for letter in signature)
    roles = "".join(MEANING[letter][0] for letter in signature)
    legal = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return faults[BLANK], faults[REPEAT], faults[CUT], max(len(roles) - 1, 0) - legal


def _rows(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, then_by: Sequence[str]) -> DataFrame:
    """``(id, place, role, text, same)``: ``place`` orders a conversation's rows, ``same`` digests role and text."""
    role, text = whole_text(role_col), whole_text(text_col)
    same = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    place = F.struct(F.col(turn_col).cast("long").alias("turn"), *[F.col(c).alias(f"then{k}") for k, c in enumerate(then_by)])
    return df.select(F.col(id_col).alias("id"), place.alias("place"), role.alias("role"), text.alias("text"), same.alias("same"))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows next to each other and in order."""
    return rows.repartition("id").sortWithinPartitions("id", *order)


def find_faults(rows: DataFrame) -> DataFrame:
    """``(id, place, same, letter)``: every row's letter in its conversation's signature.

    Texts stay where they are; digests tell which rows are equal. A row's first
    place in its conversation comes from a partially aggregated minimum, so that a
    text said very often is no burden. Equal rows in one place are not told apart here.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(~last.isin(*".!?"), CUT).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    slim = rows.select("id", "place", "same", F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"), fault.alias("fault"))
    first = slim.groupBy(F.col("id").alias("of"), F.col("same").alias("said")).agg(F.min("place").alias("first"))
    joined = slim.join(first, F.col("id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("said")))
    repeat = (F.col("fault") != BLANK) & (F.col("place") != F.col("first"))
    letters = F.create_map(*[F.lit(x) for pair in LETTERS.items() for x in pair])
    return joined.select("id", "place", "same", letters[F.concat("initial", F.when(repeat, REPEAT).otherwise(F.col("fault")).cast("string"))].alias("letter"))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """``(id, plan)`` for every conversation: its faults, the least cost and the edits' initials.

    A task reads its conversations in order and holds one letter per row of the
    current one, as the result does.
    """
    names = [f.split()[0] for f in PLAN.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, current, before, signature, turns, done = _automaton(), None, None, [], [], []

        def close() -> None:
            whole = "".join(signature)
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            done.append((current[0], dict(zip(names, (gaps, *counts_of(whole), *automaton.repair(whole))))))

        for batch in batches:
            kind = batch.schema.field("id").type
            for own, turn, same, letter in zip(*(column.to_pylist() for column in batch.columns)):
                if current != (own,):
                    if current:
                        close()
                    current, before, signature, turns = (own,), None, [], []
                if same == before and MEANING[letter][1] < BLANK:  # in the same place as the row before
                    letter = LETTERS[MEANING[letter][0] + str(REPEAT)]
                before = same
                signature.append(letter)
                if turn is not None:
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if done:
                yield _batch(done, ("id", kind), ("plan", plan_type))
                done = []
        if current:
            close()
            yield _batch(done, ("id", kind), ("plan", plan_type))

    plan_type = pa.struct([(n, pa.string() if n == "audit" else pa.int64()) for n in names])
    fields = ", ".join(f.replace(" ", ": ") for f in PLAN.split(", "))
    found = _in_order(find_faults(rows), "place", "same").select("id", "place.turn", "same", "letter")
    return found.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, plan struct<{fields}>")


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], names=[n for n, _ in fields])


def _with_plans(rows: DataFrame) -> DataFrame:
    """``(id, plan, role, text)``: each conversation's plan in front of its rows, which stand in order."""
    plans = plan_repairs(rows)
    lead = plans.select("id", "plan", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("place", "same", "role", "text")])
    both = lead.unionByName(rows.withColumn("plan", F.lit(None).cast(plans.schema["plan"].dataType)))
    return _in_order(both, "place", "same").select("id", "plan", "role", "text")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """``(id, plan)`` of a conversation with the repaired rows that each of its rows, and then its end, gives."""
    current, audit, state = None, iter(()), START

    def rows_of(role: str = "", text: str = "") -> list[tuple[str, str]]:
        nonlocal state
        out = []
        for edit in audit:
            if edit == "D":
                break
            state = NEXT[state][role[:1]] if edit == "K" else DUE[state]
            out.append((role if edit == "K" else NAMES[state], "" if edit == "I" else text))
            if edit != "I":
                break
        return out

    for batch in batches:
        for start in range(0, batch.num_rows, 1000):  # keeps few texts at a time
            for own, plan, role, text in zip(*(column.to_pylist() for column in batch.slice(start, 1000).columns)):
                if plan is None:
                    yield current, rows_of(role, text)
                    continue
                if current:
                    yield current, rows_of()
                current, audit, state = (own, plan), iter(plan["audit"]), START
    if current:
        yield current, rows_of()


def repair_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", then_by: Sequence[str] = ()) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of what they make of it.

    Returns ``id, gaps`` (turns missing between the first and the last), ``blank,
    duplicate, truncated`` (rows by their first fault), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost, audit`` (the edits' initials: Delete,
    Insert, Keep, Rerole) and ``repaired_sha256`` (of ``role:text`` lines). Rows stand
    in order of turn, nulls first, then of ``then_by``, then by a digest of role and
    text. Null roles and texts count as empty, and rows with a null id form one
    conversation; repeated rows are faults. An empty table has no conversations.
    Other columns are ignored.
    """
    rows = _rows(df, id_col, turn_col, role_col, text_col, then_by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kinds = [("id", first.schema.field("id").type), ("plan", first.schema.field("plan").type), ("repaired_sha256", pa.string())]
        current, digest, lines, done = None, None, 0, []
        for own, made in _edited(chain([first], batches)):
            if own is not current:
                if current:
                    done.append((*current, digest.hexdigest()))
                    if len(done) == 1000:
                        yield _batch(done, *kinds)
                        done = []
                current, digest, lines = own, hashlib.sha256(), 0
            for role, text in made:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        if current:
            yield _batch([*done, (*current, digest.hexdigest())], *kinds)

    both = _with_plans(rows)
    schema = StructType([both.schema["id"], both.schema["plan"], StructField("repaired_sha256", StringType())])
    return both.mapInArrow(run, schema).select("id", "plan.*", "repaired_sha256")


def repaired_rows(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", then_by: Sequence[str] = ()) -> DataFrame:
    """``(id, line, role, text)``: the rows of every repaired conversation, numbered from 0.

    Odd rows are treated as in `repair_conversations`. A conversation of which
    nothing is left has no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kinds = [("id", first.schema.field("id").type), ("line", pa.int64()), ("role", pa.string()), ("text", pa.string())]
        current, line, done = None, 0, []
        for own, made in _edited(chain([first], batches)):
            if own is not current:
                current, line = own, 0
            for row in made:
                done.append((own[0], line, *row))
                line += 1
            if len(done) >= 1000:
                yield _batch(done, *kinds)
                done = []
        if done:
            yield _batch(done, *kinds)

    rows = _rows(df, id_col, turn_col, role_col, text_col, then_by)
    return _with_plans(rows).mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, line bigint, role string, text string")
