"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from keyloom.llm import conversation_repair as repair

BLANK = " \t\n\x0b\x0c\r"
TEXTS = ["Fine.", "Good?", "Yes!  \n", "no end", "", " \t\r", "Über… ja", "a" * 5000 + "."]


def faults_of(rows: list[tuple[str, str]]) -> list[int]:
    """0 sound, 1 cut off, 2 blank, 3 repeated."""
    seen, out = set(), []
    for role, text in rows:
        bare = text.rstrip(BLANK)
        out.append(2 if not bare else 3 if (role, text) in seen else int(bare[-1] not in ".!?"))
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The first result of a search in order of cost and then of the edits' letters."""
    faults = faults_of(rows)
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, made = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(made)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]
        heapq.heappush(queue, (cost + 2, audit + "I", at, due, (*made, (name, ""))))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, made))
            if fault < 2:
                heapq.heappush(queue, (cost + 2 + fault, audit + "R", at + 1, due, (*made, (name, text))))
                if role[:1] and role[:1] in follows:
                    heapq.heappush(queue, (cost + fault, audit + "K", at + 1, role[0], (*made, (role, text))))
    raise AssertionError


def made_up(seed: int, n: int) -> list[tuple[str, str]]:
    pick = random.Random(seed)
    return [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(TEXTS) + pick.choice(["", "", str(pick.randrange(9)) + "."])) for _ in range(n)]


@pytest.fixture(scope="module")
def talks() -> dict:
    """Conversations made up for the test, from none to many rows."""
    return {k: made_up(k, k % 9 if k < 400 else 40) for k in range(420) if k % 9} | {None: made_up(1, 5)}


@pytest.fixture(scope="module")
def table(spark, talks):
    rows = [(i, turn * 2 if turn else None, turn, role, text or None, "clash") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, at int, role string, text string, plan string").repartition(5)


def test_repairs_match_a_search_over_all_edits(table, talks):
    found = {r.id: r for r in repair.repair_conversations(table, then_by=["at"]).collect()}
    assert set(found) == set(talks)
    for i, talk in talks.items():
        cost, audit, made = cheapest(talk)
        faults, initials = faults_of(talk), [role[:1] for role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(len(talk) - 2, 0)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
        assert tuple(found[i])[1:] == (gaps, faults.count(2), faults.count(3), faults.count(1), illegal, cost, audit, digest), (i, talk)


def test_repaired_rows_are_those_of_the_search(table, talks):
    found = defaultdict(list)
    for r in repair.repaired_rows(table, then_by=["at"]).orderBy("line").collect():
        assert r.line == len(found[r.id])
        found[r.id].append((r.role, r.text))
    for i, talk in talks.items():
        assert found[i] == cheapest(talk)[2]


def test_long_signatures_are_repaired_in_parts(monkeypatch):
    monkeypatch.setattr(repair, "PART", 7)
    whole, small = repair.EndingAutomaton(), repair.EndingAutomaton(limit=30)
    for seed in range(200):
        talk = made_up(seed, 45)
        letters = "".join(repair.LETTERS[(role[:1] if role[:1] in ("s", "u", "a") and role else "x") + str(f)] for (role, _), f in zip(talk, faults_of(talk)))
        assert whole.repair(letters) == small.repair(letters) == cheapest(talk)[:2]


def test_equal_endings_share_their_nodes():
    automaton = repair.EndingAutomaton()
    automaton.repair("E" + "IE" * 20)
    before = len(automaton.after)
    automaton.repair("IE" * 20)
    assert len(automaton.after) == before


def test_repeats_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")], "conv_id int, turn bigint, role string, text string")
    row = repair.repair_conversations(rows).first()
    assert (row.duplicate, row.cost, row.audit, row.gaps) == (2, 6, "KDDK", 0)
    assert repair.repair_conversations(rows.limit(0)).count() == 0 == repair.repaired_rows(rows.limit(0)).count()
