"""Removal of long passages that occurred before, by a logarithmic family of suffix arrays.

A suffix matters here only through its first ``depth`` bytes, so a suffix array
lists suffix starts in the order of a fingerprint of those bytes: two suffixes
that agree so far are neighbours. `IndexFamily` keeps a few such arrays with their
text. A new batch of text gets its own array, which is merged in a scan with each
existing one; where fingerprints meet, the bytes are compared. Arrays of about equal
size merge into one, so that their number stays logarithmic in what the index holds.

Spark runs one family per partition of the suffixes. A suffix belongs to the
partition of its anchor, the 32-byte string in its first ``depth`` bytes with the
smallest hash, so equal suffixes meet whatever surrounds them. Passages whose
anchor occurs only once in the corpus cannot repeat and stay out of the index. Of
equal passages in one block of documents only the first goes to the index, so a
passage that very many documents share does not pile up in one partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.blocks import answer, answers_in_order, ask, in_blocks, part_bits
from keyloom.llm.corpus import read_corpus, whole_text

ANCHOR = 32
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Fingerprints:
    """64-bit fingerprints of all byte strings of one length, from running sums of powers."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, data: np.ndarray, length: int) -> np.ndarray:
        """The fingerprint of ``data[i:i + length]`` for every ``i``."""
        if len(self.up) <= len(data):
            factors = np.full((2, len(data) + len(data) // 4 + 1), [[BASE], [BASE_INVERSE]], dtype=np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=sums[1:])
        prints = (sums[length:] - sums[:-length]) * self.down[: max(len(sums) - length, 0)]
        prints ^= prints >> np.uint64(32)
        prints *= np.uint64(0xD6E8FEB86659FD93)
        prints ^= prints >> np.uint64(29)
        return prints


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[: len(values) - width + 1], least[width - reach :]) if width > reach else least


def anchors(texts: list[bytes], depth: int, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, first, last)`` of every anchor in the joined texts.

    The suffixes that start from ``first`` to ``last`` have this anchor; ``key`` is
    its fingerprint. Only suffixes with ``depth`` bytes left in their text count.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = np.empty(0, np.int64)
    if len(data) < depth:
        return none.view(np.uint64), none, none
    keys = prints.of(data, ANCHOR)
    place = np.uint64((1 << len(data).bit_length()) - 1)
    least = least_in_windows((keys & ~place) | np.arange(len(keys), dtype=np.uint64), depth - ANCHOR + 1) & place
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    open_ = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(open_, (ends - sizes)[sizes >= depth], 1)
    np.add.at(open_, (ends - depth + 1)[sizes >= depth], -1)
    starts = np.flatnonzero(np.cumsum(open_[:-1]))
    if not len(starts):
        return none.view(np.uint64), none, none
    at = least[starts].astype(np.int64)
    cuts = np.flatnonzero(np.diff(at)) + 1
    # Anchors have small fingerprints by choice; the product spreads their keys again.
    return keys[at[np.concatenate([[0], cuts])]] * np.uint64(BASE), starts[np.concatenate([[0], cuts])], starts[np.concatenate([cuts - 1, [len(at) - 1]])]


@dataclass
class SuffixArray:
    """Text with the starts of distinct suffixes in it, in the order of their ``prints``."""

    data: np.ndarray
    starts: np.ndarray
    prints: np.ndarray

    def same(self, own: np.ndarray, other: SuffixArray, theirs: np.ndarray, depth: int) -> np.ndarray:
        """Whether the suffixes at places ``own`` agree with those of ``other`` in all ``depth`` bytes."""
        found = np.empty(len(own), bool)
        here, there = (sliding_window_view(x.data, depth) for x in (self, other))
        for k in range(0, len(own), 1 << 14):  # a few megabytes at a time
            part = slice(k, k + (1 << 14))
            found[part] = (here[self.starts[own[part]]] == there[other.starts[theirs[part]]]).all(axis=1)
        return found

    def merged(self, other: SuffixArray) -> SuffixArray:
        prints = np.concatenate([self.prints, other.prints])
        order = np.argsort(prints, kind="stable")
        return SuffixArray(np.concatenate([self.data, other.data]), np.concatenate([self.starts, other.starts + len(self.data)])[order], prints[order])


class IndexFamily:
    """Suffix arrays of geometrically growing sizes over all text added so far.

    Fingerprints only order the suffixes and lead to candidates; bytes decide. So
    ``bits``, the length of the fingerprints, does not change what is found.
    """

    def __init__(self, depth: int, bits: int = 64):
        self.depth, self.prints, self.shift = depth, Fingerprints(), np.uint64(64 - bits)
        self.levels: list[SuffixArray] = []

    def add(self, passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Adds a batch. Returns, for each suffix of each passage with ``depth``
        bytes, its start in the joined passages and whether an equal one came earlier."""
        data = np.frombuffer(b"".join(passages), dtype=np.uint8)
        sizes = np.array([len(p) for p in passages])
        counts = np.maximum(sizes - self.depth + 1, 0)
        first = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
        starts = first + np.arange(len(first))
        if not len(starts):
            return starts, np.empty(0, bool)
        prints = self.prints.of(data, self.depth)[starts] >> self.shift
        order = np.argsort(prints, kind="stable")
        batch = SuffixArray(data, starts[order], prints[order])
        new = self._first_places(batch)
        for level in self.levels:
            new = new[~self._known(level, batch, new)]
        earlier = np.ones(len(starts), dtype=bool)
        earlier[order[new]] = False
        if len(new):
            self._keep(self._only(batch, new, np.repeat(np.arange(len(sizes)), counts)[order[new]], sizes))
        return starts, earlier

    def _first_places(self, batch: SuffixArray) -> np.ndarray:
        """Places in the array of each different suffix where it comes first in the text."""
        firsts, left = [], np.arange(len(batch.prints))
        while len(left):  # once, unless fingerprints of different suffixes are equal
            opens = np.concatenate([[True], np.diff(batch.prints[left]) != 0])
            leader = left[opens][np.cumsum(opens) - 1]
            firsts.append(left[opens])
            others = np.flatnonzero(~opens)
            left = left[others[~batch.same(left[others], batch, leader[others], self.depth)]]
        return np.sort(np.concatenate(firsts))

    def _known(self, level: SuffixArray, batch: SuffixArray, places: np.ndarray) -> np.ndarray:
        """Which of the batch's suffixes at ``places`` the level has, by merging both arrays.

        In the merged order a suffix follows the level's suffixes with its fingerprint.
        """
        both = np.concatenate([level.prints, batch.prints[places]])
        order = np.argsort(both, kind="stable")  # a merge, as both parts are in order
        from_level = order < len(level.prints)
        at = np.cumsum(from_level)[~from_level] - 1
        found, open_ = np.zeros(len(places), bool), np.arange(len(places))
        while len(open_ := open_[(at[open_] >= 0) & (level.prints[at[open_]] == batch.prints[places[open_]])]):
            same = batch.same(places[open_], level, at[open_], self.depth)
            found[open_[same]] = True
            open_ = open_[~same]
            at[open_] -= 1
        return found

    def _only(self, batch: SuffixArray, places: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> SuffixArray:
        """The suffixes at ``places``, with the text of their passages only."""
        used = np.zeros(len(sizes), bool)
        used[owners] = True
        gone = np.cumsum(np.where(used, 0, sizes))[owners]
        return SuffixArray(batch.data[np.repeat(used, sizes)], batch.starts[places] - gone, batch.prints[places])

    def _keep(self, level: SuffixArray) -> None:
        while self.levels and len(self.levels[-1].starts) <= 2 * len(level.starts):
            level = self.levels.pop().merged(level)
        self.levels.append(level)


def groups_of(texts: list[bytes], size: int = 1 << 20) -> Iterator[slice]:
    """Slices of consecutive texts with about ``size`` bytes in all; a longer text is alone."""
    start = held = 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, k)
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _texts(table: pa.Table) -> tuple[list, list[int], list[bytes]]:
    """Ids, copy numbers and texts; rows that repeat an id are numbered in order of their text."""
    ids, texts = table.column("id").to_pylist(), [t.encode("utf-8", "surrogatepass") for t in table.column("text").to_pylist()]
    copies, rows = [0] * len(ids), defaultdict(list)
    for k, i in enumerate(ids):
        rows[i].append(k)
    for same in rows.values():
        for n, k in enumerate(sorted(same, key=texts.__getitem__) if len(same) > 1 else same):
            copies[k] = n
    return ids, copies, texts


def repeated_spans(blocks: DataFrame, text_bytes: int, depth: int) -> DataFrame:
    """``(id, copy, start, stop)``: byte ranges made of ``depth``-byte strings that started earlier."""

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        prints, texts = Fingerprints(), _texts(table)[2]
        keys, counts = np.unique(np.concatenate([anchors(texts[g], depth, prints)[0] for g in groups_of(texts)]), return_counts=True)
        return keys, counts[:, None]

    answers = answer(ask(blocks, keys_of, part_bits(text_bytes // 32)))
    kind = blocks.schema["id"].dataType.simpleString()

    def passages(table: pa.Table, answered: pa.Table) -> pa.Table:
        columns = [[], [], [], [], [], []]
        if table.num_rows:
            prints, (ids, copies, texts) = Fingerprints(), _texts(table)
            found = [(g, *anchors(texts[g], depth, prints)) for g in groups_of(texts)]
            known, totals = np.unique(np.concatenate([keys for _, keys, _, _ in found])), answers_in_order(answered)[:, 0]
            held = defaultdict(list)
            for group, keys, first, last in found:
                often = totals[np.searchsorted(known, keys)] > 1 if len(keys) else np.empty(0, bool)
                ends = np.cumsum([len(t) for t in texts[group]])
                owner = np.searchsorted(ends, first[often], side="right")
                begin = np.concatenate([[0], ends])[owner]
                for row, key, start, stop in zip((owner + group.start).tolist(), keys[often].view(np.int64).tolist(), (first[often] - begin).tolist(), (last[often] - begin + depth).tolist()):
                    held[row].append((key, start, stop))
            seen: set[bytes] = set()
            for row in sorted(held, key=lambda r: (ids[r] is not None, ids[r], copies[r])):
                end = None
                for key, start, stop in held[row]:
                    passage = texts[row][start:stop]
                    if passage not in seen:
                        seen.add(passage)
                        end = None
                    elif end is not None and start <= end:
                        columns[4][-1] = end = stop
                        continue
                    else:  # an earlier text of the block has it: repeated for certain
                        key, passage, end = key ^ (start + row << 20), None, stop
                    for column, value in zip(columns, (key, ids[row], copies[row], start, stop, passage)):
                        column.append(value)
        types = [pa.int64(), table.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "id", "copy", "start", "stop", "passage"])

    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(passages, f"key bigint, id {kind}, copy int, start bigint, stop bigint, passage binary")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = IndexFamily(depth)
        for batch in batches:
            certain = batch.column("passage").is_null()
            yield batch.filter(certain).select(["id", "copy", "start", "stop"])
            batch = batch.filter(pc.invert(certain))
            texts = batch.column("passage").to_pylist()
            starts, earlier = family.add(texts)
            begin = np.cumsum([0] + [len(t) for t in texts])
            owner = np.searchsorted(begin, starts, side="right") - 1
            hits = np.flatnonzero(earlier)
            cut = np.flatnonzero((np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)) + 1
            a, b = (hits[np.concatenate([[0], cut])], hits[np.concatenate([cut - 1, [len(hits) - 1]])]) if len(hits) else (hits, hits)
            row = owner[a]
            moved = batch.column("start").to_numpy()[row] - begin[row]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("copy").take(pa.array(row)), pa.array(starts[a] + moved), pa.array(starts[b] + moved + depth)], names=["id", "copy", "start", "stop"])

    ordered = found.repartition("key").sortWithinPartitions("id", "copy", "start").select("id", "copy", "start", "stop", "passage")
    return ordered.mapInArrow(match, f"id {kind}, copy int, start bigint, stop bigint")


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 100, block_bytes: int = 4 << 20) -> DataFrame:
    """Every text without the bytes of ``depth``-byte strings that started earlier.

    Earlier means at a smaller id, or before in the same text; matches never cross
    texts, and strings are judged on the input. Returns ``id, n_bytes, n_removed,
    n_spans`` (runs of removed bytes) and ``kept`` (binary: the cut may fall inside
    a character). A null text counts as empty and a null id as the smallest. Rows
    that repeat an id are texts of their own, in order of their bytes. ``depth`` is
    32 or more.
    """
    text = whole_text(text_col)
    text_bytes = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = in_blocks(df, id_col, text, text_bytes, block_bytes)
    spans = repeated_spans(blocks, text_bytes, depth)
    spans = spans.select(F.pmod(F.xxhash64("id"), F.lit(text_bytes // block_bytes + 1)).alias("block"), "id", "copy", "start", "stop")
    kind = blocks.schema["id"].dataType.simpleString()

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        ids, copies, texts = _texts(table)
        ranges = defaultdict(list)
        for i, copy, start, stop in zip(*[spans.column(c).to_pylist() for c in ("id", "copy", "start", "stop")]):
            ranges[i, copy].append((start, stop))
        removed, runs, kept = [], [], []
        for i, copy, text in zip(ids, copies, texts):
            parts, end, n = [], 0, 0
            for start, stop in sorted(ranges.get((i, copy), ())):
                if start > end or not n:
                    parts.append(text[end:start])
                    n += 1
                end = max(end, stop)
            parts.append(text[end:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        return pa.table([table.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = remove_repeats(read_corpus(spark, folder))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
