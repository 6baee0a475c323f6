"""Blocks of documents that look up corpus-wide counts of hashed keys.

Documents are dealt into blocks of bounded size. Each block sends its distinct
keys, with how often it has them, to the part of the key space they fall in; a
part adds up what all blocks sent and answers every block in the order in which it
asked. A key that is frequent everywhere costs one entry a block, so no key is
too hot, and no table of all keys is ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A part sums about this many keys.
PART_KEYS = 1_000_000


def in_blocks(df: DataFrame, id_col: str, text: Column, text_bytes: int, block_bytes: int, *more: Column) -> DataFrame:
    """``(block, id, text, *more)`` with blocks of about ``block_bytes``, given the bytes of all texts."""
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(text_bytes // block_bytes + 1))
    return df.select(block.alias("block"), F.col(id_col).alias("id"), text.alias("text"), *more)


def part_bits(keys: int) -> int:
    """The leading bits of a key that name its part, for about ``keys`` keys in all."""
    return max((keys // PART_KEYS).bit_length(), 1)


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists, one after another."""
    return np.concatenate([np.asarray(c.flatten()) for c in column.chunks]) if column.num_chunks else np.empty(0, np.int64)


def in_lists(counts: np.ndarray, offsets: np.ndarray) -> list[pa.ListArray]:
    """Rows of counts as two columns of lists that start at ``offsets``.

    Most counts are small. They take one byte in the first column; -1 there stands
    for the next value of the second.
    """
    counts, offsets = counts.ravel(), offsets * counts.shape[1]
    large = counts > 127
    before = np.concatenate([[0], np.cumsum(large)])[offsets]
    columns = (offsets, np.where(large, -1, counts).astype(np.int8)), (before, counts[large].astype(np.int64))
    return [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v)) for o, v in columns]


def from_lists(small: pa.ChunkedArray, large: pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows of ``width`` counts that `in_lists` laid out."""
    counts = flat(small).astype(np.int64)
    counts[counts < 0] = flat(large)
    return counts.reshape(-1, width)


def ask(blocks: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], bits: int) -> DataFrame:
    """``(part, block, low, high, small, large)``: what each block asks each part.

    ``keys_of`` returns a block's distinct keys (unsigned, ascending) and their
    counts, a row for each key. Of a key travel the last 48 bits, in two arrays; the
    part has the first ``bits``.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        cuts = np.flatnonzero(np.diff(keys >> np.uint64(64 - bits))) + 1
        offsets = np.unique([0, *cuts, len(keys)]).astype(np.int32)  # only 0 where a block has no keys
        parts = (keys[offsets[:-1]] >> np.uint64(64 - bits)).astype(np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v)) for v in (keys.astype(np.uint32).view(np.int32), (keys >> np.uint64(32)).astype(np.uint16).view(np.int16))]
        return pa.table([pa.array(parts), pa.array(np.full(len(parts), table.column("block")[0].as_py(), dtype=np.int64)), *lists, *in_lists(counts, offsets)], names=["part", "block", "low", "high", "small", "large"])

    return blocks.groupBy("block").applyInArrow(run, "part bigint, block bigint, low array<int>, high array<smallint>, small array<tinyint>, large array<bigint>")


def answer(asked: DataFrame, width: int = 1) -> DataFrame:
    """``(block, part, small, large, words)``: for each question the corpus-wide counts of its keys.

    Each key has ``width`` counts, which are added up apart.
    ``words`` is null there. One more row per part, with block -1, has in
    ``words`` how many of the part's even keys count more than zero.
    """

    def run(table: pa.Table) -> pa.Table:
        low, high = flat(table.column("low")), flat(table.column("high"))
        keys, place = np.unique(high.astype(np.int64) << 32 | low.view(np.uint32), return_inverse=True)
        counts = from_lists(table.column("small"), table.column("large"), width)
        totals = np.stack([np.bincount(place, each, len(keys)).astype(np.int64) for each in counts.T], axis=1)
        sizes = np.array([len(x) for x in table.column("low")])
        offsets = np.concatenate([[0], np.cumsum(sizes), [sizes.sum()]]).astype(np.int32)
        n, part = table.num_rows, table.column("part")[0].as_py()
        return pa.table(
            [
                pa.array([*table.column("block").to_pylist(), -1], pa.int64()),
                pa.array([part] * (n + 1), pa.int64()),
                *in_lists(totals[place], offsets),
                pa.array([None] * n + [int(((keys & 1) == 0)[totals.any(axis=1)].sum())], pa.int64()),
            ],
            names=["block", "part", "small", "large", "words"],
        )

    return asked.groupBy("part").applyInArrow(run, "block bigint, part bigint, small array<tinyint>, large array<bigint>, words bigint")


def answers_in_order(table: pa.Table, width: int = 1) -> np.ndarray:
    """One block's totals, a row for each of its keys in order."""
    table = table.sort_by("part")
    return from_lists(table.column("small"), table.column("large"), width)
