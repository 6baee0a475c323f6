"""SimHash near-duplicates through an inverted index over byte positions.

Fingerprints that differ in at most ``max_bits`` of 64 bits differ in at most as
many of their 8 bytes, so two linked fingerprints share the value of at least
``8 - max_bits`` byte positions. The inverted index lists fingerprints under the
values they have at small groups of positions, chosen so that any such shared
positions contain a whole group. A long list is split by the value at one position
more, which linked fingerprints share too. Within a list, pairs are tallied by the
number of positional bytes they share; those that reach the guaranteed minimum are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import LOWER, connected_components, read_corpus, whole_text
from keyloom.sources.workspace import materialize


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; a shingle is ``shingle`` words joined by spaces, hashed
    by XXH64 with seed 42 and counted as often as it occurs. A shorter text is
    one shingle; a text without words has fingerprint zero. A bit is set when
    over half the hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, bits)``: each row's id and SimHash; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["id", "bits"])

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {df.schema[id_col].dataType.simpleString()}, bits bigint")


def position_groups(shared: int, size: int = 3) -> list[tuple[int, ...]]:
    """Groups of ``size`` byte positions such that any ``shared`` of the 8 positions contain one.

    Greedy: the next group is the one that most sets of positions still need.
    Larger groups make shorter lists and need more of them.
    """
    size, groups = min(size, shared), []
    open_sets = [set(c) for c in combinations(range(8), shared)]
    while open_sets:
        groups.append(max(combinations(range(8), size), key=lambda g: sum(set(g) <= c for c in open_sets)))
        open_sets = [c for c in open_sets if not set(groups[-1]) <= c]
    return groups


def _forest(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one list that are linked, without a cycle.

    Searches breadth first: each fingerprint is held against those not reached
    yet, so a dense list of near copies takes few comparisons.
    """
    bits = bits.view(np.uint64)
    links, left = [], np.arange(1, len(bits))
    queue = [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        at = queue.pop()
        differ = bits[left] ^ bits[at]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        close = shared >= 8 - max_bits
        close[close] = np.bitwise_count(differ[close]) <= max_bits
        found = left[close]
        links += [(at, k) for k in found.tolist()]
        queue += found.tolist()
        left = left[~close]
    return links


def _split_long(index: DataFrame, groups: list[tuple[int, ...]], max_list: int) -> DataFrame:
    """``index`` with each list of over ``max_list`` fingerprints split by one more byte position.

    A fingerprint of such a list goes to one list for each position that the group lacks.
    """
    long = materialize(index.groupBy("key").count().where(F.col("count") > max_list).select(F.col("key").alias("long")), "long-lists")
    others = F.array(*[F.array(*[F.lit(p) for p in range(8) if p not in g]) for g in groups])
    byte = lambda p: F.expr("shiftright(bits, 8 * p)").bitwiseAND(F.lit(255))
    marked = index.join(long, F.col("key") == F.col("long"), "left").withColumn("more", F.when(F.col("long").isNotNull(), F.get(others, F.shiftright("key", 40).cast("int"))))
    whole = marked.where("long is null").select("bits", "key")
    parts = marked.where("long is not null").select("bits", "key", F.explode("more").alias("p"))
    return whole.unionByName(parts.select("bits", F.xxhash64("key", "p", byte("p")).alias("key")))


def near_links(prints: DataFrame, max_bits: int = 4, max_list: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``bits`` of ``prints``.

    The links connect exactly the fingerprints that a chain of pairs at
    ``max_bits`` or fewer differing bits connects; of a dense group only a
    spanning tree is returned. ``max_bits`` is at most 7. Lists of over ``max_list``
    fingerprints are split where linked ones share another position.
    """
    groups = position_groups(8 - max_bits)
    byte = lambda p: F.shiftright("bits", 8 * p).bitwiseAND(F.lit(255))
    keys = [sum((byte(p) * F.lit(1 << 8 * k) for k, p in enumerate(g)), F.lit(n << 40)) for n, g in enumerate(groups)]
    index = prints.select("bits", F.explode(F.array(*keys)).alias("key"))
    if len(groups[0]) < 8 - max_bits:
        index = _split_long(index, groups, max_list)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in _with_end(batches):
            if batch is not None:
                rest = tuple(np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns))
            bits, key = rest
            cuts = np.flatnonzero(np.diff(key)) + 1
            starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(key)]])
            if batch is not None:  # the last list may go on in the next batch
                starts, stops = starts[:-1], stops[:-1]
            pairs = [(bits[a + i], bits[a + j]) for a, b in zip(starts, stops) if b - a > 1 for i, j in _forest(bits[a:b], max_bits)]
            done = int(stops[-1]) if len(stops) else 0
            rest = (bits[done:], key[done:])
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return index.repartition("key").sortWithinPartitions("key").select("bits", "key").mapInArrow(run, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(id, bits, component)``: every row's fingerprint and the smallest id that links reach.

    Equal fingerprints share one entry of the index, so groups of exact copies
    cost one entry. Texts without words link with each other. A null id never
    names a component that has another id.
    """
    rows = materialize(with_fingerprints(df, id_col, text_col, shingle), "fingerprints")
    prints = materialize(rows.groupBy("bits").agg(F.min("id").alias("first_id")), "prints")
    joined = connected_components(near_links(prints, max_bits))
    placed = prints.join(joined, F.col("bits") == F.col("id"), "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select(F.col("bits").alias("print"), "component_id")
    return rows.join(named, F.col("bits") == F.col("print")).select("id", "bits", "component_id")


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``df`` with the row of the smallest id of each group of near copies, columns unchanged.

    Rows that repeat an id stay or go together: they stay when one of them has the
    smallest id of its group.
    """
    groups = near_copies(df, id_col, text_col, shingle, max_bits)
    dropped = groups.groupBy("id").agg(F.bool_or(F.expr("id <=> component_id")).alias("stays")).where("not stays").select(F.col("id").alias("dropped"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(id_col).alias("row_id"))
    return rows.join(dropped, F.expr("row_id <=> dropped"), "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_copies(read_corpus(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
