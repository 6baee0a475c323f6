"""Token counts by finite-state transducers, without building the tokens.

Two deterministic transducers count the tokens of byte-level BPE:

* `piece_starts` cuts text into pieces. Its table is compiled from rules over
  twelve kinds of characters. A long text is cut into equal chunks, every chunk is
  run from every state at once, and the chunks' state maps are composed by a
  parallel prefix scan, which gives the state at each chunk's start.
* `PieceCounter` reads a piece byte by byte; each transition is annotated with the
  change in the number of tokens. States and transitions are compiled from the
  vocabulary when a text first needs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.bpe import BytePairs, read_definition, Remembered
from keyloom.llm.corpus import read_corpus, whole_text

# Kinds of characters: blank, other white space, letters (those that contractions
# use by themselves), digits, apostrophe, all others, and the end of a text.
SPACE, WHITE, LETTER, STMD, R, V, L, E, DIGIT, QUOTE, OTHER, END = range(12)
LETTERS = {LETTER, STMD, R, V, L, E}

# States: nothing open; inside letters, digits, other marks; after one blank, one
# other white character, or several ending in either; after an apostrophe that may
# begin a contraction, alone or with r, v or l.
OPEN, IN_LETTERS, IN_DIGITS, IN_OTHER, ONE_SPACE, ONE_WHITE, MORE_SPACE, MORE_WHITE, MARK, MARK_R, MARK_V, MARK_L = range(12)
STATES = 12

# Output of a transition: a piece starts at this character, at the one before, or both.
HERE, BEFORE = 1, 2


def _step(state: int, kind: int) -> tuple[int, int]:
    """The state after a character of ``kind``, and the piece starts that it settles."""
    if state == MARK and kind in (STMD, R, V, L):
        return {STMD: OPEN, R: MARK_R, V: MARK_V, L: MARK_L}[kind], 0
    if (state, kind) in ((MARK_R, E), (MARK_V, E), (MARK_L, L)):
        return OPEN, 0
    late = 0
    if state in (MARK_R, MARK_V, MARK_L):  # no contraction: the letter began a piece
        state, late = IN_LETTERS, BEFORE
    if kind == END:
        return OPEN, late
    white = state in (ONE_SPACE, ONE_WHITE, MORE_SPACE, MORE_WHITE)
    if kind in (SPACE, WHITE):
        if white:
            return (MORE_SPACE if kind == SPACE else MORE_WHITE), late
        return (ONE_SPACE if kind == SPACE else ONE_WHITE), late | HERE
    run = IN_LETTERS if kind in LETTERS else IN_DIGITS if kind == DIGIT else IN_OTHER
    if state in (ONE_SPACE, MORE_SPACE):  # the last blank belongs to this piece
        return run, BEFORE if state == MORE_SPACE else 0
    if state == run or state == MARK and run == IN_OTHER:
        return run, late
    return (MARK if kind == QUOTE else run), late | HERE | (BEFORE if state == MORE_WHITE else 0)


STEP = np.array([[_step(s, k)[0] for k in range(12)] for s in range(STATES)], dtype=np.uint8).ravel()
STARTS = np.array([[_step(s, k)[1] for k in range(12)] for s in range(STATES)], dtype=np.uint8).ravel()


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", WHITE)):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1])
            kinds[a : b + 1] = kind
    for letters, kind in ((" ", SPACE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), ("'", QUOTE)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def scan_states(kinds: np.ndarray, chunk: int = 64) -> np.ndarray:
    """The state before each character, for kinds that start at a text's start.

    ``len(kinds)`` must be a multiple of ``chunk``.
    """
    columns = np.ascontiguousarray(kinds.reshape(-1, chunk).T)
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], columns.shape[1], axis=1)
    for column in columns:
        maps = STEP[maps * np.uint8(12) + column]
    reach = 1
    while reach < maps.shape[1]:  # after k steps a map covers 2**k chunks up to its own
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate([[np.uint8(OPEN)], maps[OPEN, :-1]])
    states = np.empty_like(columns)
    for k, column in enumerate(columns):
        states[k] = state
        state = STEP[state * np.uint8(12) + column]
    return states.T.ravel()


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """``(joined, starts, ends)``: the texts joined, where pieces start in it, and where texts end.

    One character follows each text in ``joined``; it starts a piece of its own,
    whose place is in ``ends``.
    """
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = np.full(-(-len(points) // 64) * 64, END, dtype=np.uint8)
    kinds[: len(points)] = character_kinds()[points]
    kinds[ends] = END
    settled = STARTS[scan_states(kinds) * np.uint8(12) + kinds]
    starts = (settled & HERE).astype(bool)
    starts[:-1] |= (settled[1:] & BEFORE).astype(bool)
    starts[ends] = True
    return joined, np.flatnonzero(starts[: len(points)]), ends


class PieceCounter:
    """Counts a piece's tokens by a transducer over its bytes.

    Of a text's prefix only two things matter to what follows: the token that ends
    it, and, for each shorter prefix from which a longer token may still reach
    past the end, that prefix's last token, the bytes since, and how many tokens
    it has less. Two tokens may stand side by side when their joined bytes encode
    to just these two, and exactly one token fits at each prefix's end.

    Bytes since a prefix are a node in the tree of all tokens' bytes. Nodes and
    states are multiples of 256, so that adding a byte gives a key for the next one.
    """

    def __init__(self, pairs: BytePairs, max_states: int = 100_000):
        self.pairs, self.merges, self.max_states = pairs, pairs.merges, max_states
        self.made, self.in_order = {token: (-1, -1, -1) for token in pairs.first}, True
        for (left, right), (rank, token) in self.merges.items():
            if token not in self.made:  # Where several merges give a token, its own bytes lead to the first.
                self.in_order = self.in_order and left in self.made and right in self.made and self._apart(left, right, rank)
                self.made[token] = rank, left, right
        self.nodes, self.ends, self.inner = {}, {}, set()
        for token in self.made:
            node = 0
            for byte in pairs.strings[token]:
                self.inner.add(node)
                node = self.nodes.setdefault(node + byte, (len(self.nodes) + 1) * 256)
            self.ends[node] = token
        self._reset()

    def _reset(self) -> None:
        self.numbers, self.contents, self.moves = {}, [], {}
        self._number(((0, -1, 0),))

    def _number(self, content: tuple) -> int:
        number = self.numbers.setdefault(content, len(self.contents) * 256)
        if number == len(self.contents) * 256:
            self.contents.append(content)
        return number

    def _fits(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last``, or begin a piece where that is -1."""
        if self.in_order:
            return last < 0 or self._apart(last, token)
        both = [t for t in (last, token) if t >= 0]
        return self.pairs.merge(b"".join(map(self.pairs.strings.__getitem__, both))) == both

    def _apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge of rank below ``before`` crosses the border between two tokens.

        Takes back the merges that made the two, the latest first, and looks at each
        step whether the parts at the border would have been merged earlier. Holds
        where every token is made before the merges that use it.
        """
        merges, made = self.merges, self.made
        while True:
            if (left, right) in merges and merges[left, right][0] < before:
                return False
            (rank, _, end), (other, start, _) = made[left], made[right]
            if rank > other:
                left, before = end, rank
            elif other >= 0:
                right, before = start, other + 1  # among equal ranks the border comes before what is right of it
            else:
                return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        nodes, ends, inner, token, grown = self.nodes, self.ends, self.inner, None, []
        for since, last, less in self.contents[state >> 8]:
            node = nodes.get(since + byte)
            if node is None:
                continue
            if token is None and node in ends and self._fits(last, ends[node]):
                token, change = ends[node], less + 1
            if node in inner:
                grown.append((node, last, less))
        content = (*[(node, last, less - change) for node, last, less in grown], (0, token, 0))
        self.moves[state + byte] = move = self._number(content), change
        return move

    def count(self, piece: bytes) -> int:
        if len(self.contents) > self.max_states:
            self._reset()
        state, total, moves = 0, 0, self.moves
        for byte in piece:
            state, change = moves.get(state + byte) or self._compile(state, byte)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of whole texts; special tokens in a text count one each."""

    def __init__(self, definition: str, remember: int = 500_000):
        self.pairs = BytePairs(definition)
        self.pieces = PieceCounter(self.pairs)
        self.known = Remembered(lambda piece: self.pieces.count(piece.encode("utf-8", "surrogatepass")), remember)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), dtype=np.int64)
        parts, owners = [], []
        for k, text in enumerate(texts):
            for part, special in self.pairs.parts(text):
                if special:
                    totals[k] += 1
                else:
                    parts.append(part)
                    owners.append(k)
        for a, b in groups_of(parts):
            joined, starts, ends = piece_starts(parts[a:b])
            cuts = starts.tolist()
            counts = np.fromiter(map(self.known.__getitem__, [joined[i:j] for i, j in zip(cuts, [*cuts[1:], len(joined)])]), np.int64, len(cuts))
            last = np.searchsorted(starts, ends)
            counts[last] = 0
            np.add.at(totals, owners[a:b], np.diff(np.cumsum(counts)[last], prepend=0))
        return totals.tolist()


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """The counter for a vocabulary; a Python worker keeps it, and what it has compiled, between tasks."""
    return TokenCounter(definition)


def groups_of(texts: list[str], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``characters`` in all; a longer text is alone."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def count_tokens(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row; a null or empty text has none.

    ``vocabulary`` is the path of a byte-level BPE file (see `keyloom.llm.bpe`).
    """
    definition = read_definition(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(definition)
        for batch in batches:
            counts = pa.array(counter.count(batch.column(2).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["id", "n_bytes", "n_tokens"])

    text = whole_text(text_col)
    rows = df.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, f"id {df.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Every document's tokens, and whether they are more than ``limit``."""
    counts = count_tokens(read_corpus(spark, folder))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
