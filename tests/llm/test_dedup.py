"""Exact copies, SimHash groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpus_rows import frame, odd_texts, words
from keyloom.llm import exact_dedup, repeat_removal, simhash_dedup

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_copies_match_brute_force(odd_docs):
    groups = defaultdict(list)
    for i, t in odd_texts():
        groups[BLANK.sub("", t or "")].append((-len(t or ""), i is None, i or 0, i))
    expected = Counter()
    for text, rows in groups.items():
        keep = min(rows)[3]
        for *_, i in rows:
            expected[i, keep, len(rows), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_copies(odd_docs).collect())) == expected


def test_exact_copies_take_ids_of_any_type(spark):
    docs = spark.createDataFrame([("b", "x y"), ("a", "x y"), (None, "xy  "), ("c", "z")], "doc_id string, text string")
    found = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_copies(docs.union(docs.where("doc_id <> 'c'"))).collect()}
    assert found == {("a", None, False), ("b", None, False), (None, None, True), ("c", "c", True)}


def test_drop_exact_copies_keeps_one_whole_row(odd_docs, no_docs):
    kept = exact_dedup.drop_exact_copies(odd_docs)
    texts = [BLANK.sub("", r.text or "") for r in kept.collect()]
    assert kept.columns == odd_docs.columns
    assert sorted(texts) == sorted({BLANK.sub("", t or "") for _, t in odd_texts()})
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0 == exact_dedup.exact_copies(no_docs).count()


def test_a_full_filter_changes_nothing(spark):
    docs = frame(spark, [(k, str(k // 2 if k < 40 else k)) for k in range(9000)])
    small, large = (exact_dedup.exact_copies(docs, max_filter_bytes=b) for b in (4096, 1 << 20))
    assert sorted(small.collect()) == sorted(large.collect())
    assert small.where("group_size = 2").count() == 40


def brute_print(text: str | None) -> int:
    split = [w for w in BLANK.split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(split[k : k + 4]) for k in range(max(len(split) - 3, 1))] if split else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int], ids: list, max_bits: int) -> list:
    root = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[a] != root[b]:
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    least = {r: min((i for i, q in zip(ids, root) if q == r and i is not None), default=None) for r in root}
    return [least[r] for r in root]


def test_near_copies_match_brute_force(odd_docs, no_docs):
    rows = odd_texts()
    prints = [brute_print(t) for _, t in rows]
    expected = Counter(zip([i for i, _ in rows], prints, brute_groups(prints, [i for i, _ in rows], 4)))
    found = simhash_dedup.near_copies(odd_docs).collect()
    assert Counter((r.id, r.bits % (1 << 64), r.component_id) for r in found) == expected
    kept = simhash_dedup.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for (i, _, c) in expected if i == c}
    assert simhash_dedup.near_copies(no_docs).count() == 0


@pytest.mark.parametrize("max_list", [1, 20, 20_000])
def test_links_find_chains_and_dense_groups(spark, max_list):
    pick, prints = random.Random(5), []
    for _ in range(60):  # chains whose ends are far apart
        at = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            prints.append(at)
            for bit in pick.sample(range(64), pick.randrange(1, 7)):
                at ^= 1 << bit
    dense = pick.getrandbits(64)
    prints = list(dict.fromkeys(prints + [dense ^ (1 << a) ^ (1 << b) for a, b in combinations(range(24), 2)]))
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "bits bigint")
    links = simhash_dedup.near_links(rows.repartition(4), max_list=max_list).distinct().collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)
    root = {p: p for p in prints}
    for r in links:
        a, b = root[r.a % (1 << 64)], root[r.b % (1 << 64)]
        root = {p: b if q == a else q for p, q in root.items()}
    number = {p: k for k, p in enumerate(prints)}
    expected = brute_groups(prints, list(range(len(prints))), 4)
    assert len({*root.values()}) == len({*expected})
    assert all(expected[number[p]] == expected[number[q]] for p, q in root.items())


def test_position_groups_cover_every_shared_set():
    for shared in range(1, 9):
        groups = simhash_dedup.position_groups(shared)
        assert all(any({*g} <= {*c} for g in groups) for c in combinations(range(8), shared))


def brute_repeats(rows: list[tuple], depth: int) -> Counter:
    seen, out = set(), Counter()
    for i, text in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        covered = np.zeros(len(text), bool)
        for p in range(len(text) - depth + 1):
            if text[p : p + depth] in seen:
                covered[p : p + depth] = True
            seen.add(text[p : p + depth])
        runs = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
        out[i, len(text), int(covered.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~covered])] += 1
    return out


def test_repeats_match_brute_force(odd_docs, no_docs):
    for depth, block in ((100, 4 << 20), (40, 3000)):
        found = repeat_removal.remove_repeats(odd_docs, depth=depth, block_bytes=block).collect()
        assert Counter((*r[:4], bytes(r.kept)) for r in found) == brute_repeats(odd_texts(), depth)
    assert repeat_removal.remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("bits", [64, 16, 3])
def test_index_finds_what_came_earlier_whatever_the_fingerprints(bits):
    family, seen = repeat_removal.IndexFamily(50, bits), set()
    for k in range(64):
        texts = [words(k % 50, 30).encode(), words(k // 2, 25).encode() * 2, b"short"]
        starts, earlier = family.add(texts)
        joined = b"".join(texts)
        for start, known in zip(starts.tolist(), earlier.tolist()):
            suffix = joined[start : start + 50]
            assert known == (suffix in seen)
            seen.add(suffix)
    assert len(family.levels) <= 9
    assert sum(len(level.starts) for level in family.levels) == len(seen)
    held = {level.data[s : s + 50].tobytes() for level in family.levels for s in level.starts.tolist()}
    assert held == seen
