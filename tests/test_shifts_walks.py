"""Level shifts and random-walk scores against brute force."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import numpy as np
import pytest

from helpers import duckdb_rows
from keyloom.operators import shifts, walks
from keyloom.plans import temperatures, words


def brute_shifts(rows: list[tuple[int, int, int]]) -> list[tuple]:
    """Periods from (year, month, value) by trying every cut with exact numbers."""
    season = {m: Fraction(sum(v for _, k, v in rows if k == m), sum(k == m for _, k, _ in rows)) for _, m, _ in rows}
    months = {}
    for y, m, v in sorted(rows):
        months.setdefault((y, m), []).append(v - season[m])
    keys, squares = list(months), lambda part: sum(x * x for x in part) - sum(part) ** 2 / Fraction(len(part))
    least = 8 * sum(x * x for own in months.values() for x in own) / Fraction(len(rows))
    flat = lambda a, b: [x for k in keys[a:b] for x in months[k]]

    def cut(a: int, b: int) -> list[tuple]:
        whole = squares(flat(a, b))
        best = max(((whole - squares(flat(a, k)) - squares(flat(k, b)), -k) for k in range(a + 1, b)), default=(0, 0))
        if best[0] > least:
            return cut(a, -best[1]) + cut(-best[1], b)
        own = flat(a, b)
        level = Fraction(sum(v for *_, v in rows), len(rows)) + sum(own) / Fraction(len(own))
        return [("%04d-%02d" % keys[a], "%04d-%02d" % keys[b - 1], len(own), pytest.approx(float(level), rel=1e-12))]

    return cut(0, len(keys))


def test_level_shifts_match_brute_force(spark):
    pick, rows = random.Random(6), []
    for station in range(12):
        level = 0
        for month in range(60):
            level += pick.choice([0] * 14 + [-6, 5])
            for _ in range(pick.randrange(3)):
                rows.append((station or None, 1999 + month // 12, month % 12 + 1, level + month % 12 + pick.randrange(-2, 3)))
    rows += [(77, 2000, 1, 5), (78, 2000, 1, 1), (78, 2000, 2, 9), *[(79, 2000 + k // 12, k % 12 + 1, 4) for k in range(30)]]
    found = shifts.level_shifts(spark.createDataFrame(rows, "station int, year int, month int, value int").repartition(3), "station", "value").collect()
    for station in {r[0] for r in rows}:
        own = sorted(tuple(r)[1:] for r in found if r.station == station)
        assert own == brute_shifts([r[1:] for r in rows if r[0] == station])
    assert len(found) > 25


def test_shifts_of_the_odd_readings(spark, odd):
    found = temperatures.station_temperature_shifts(spark, odd).collect()
    _, rows = duckdb_rows(odd, """SELECT station, CAST(year AS INT), CAST(month AS INT), temperature FROM readings
        WHERE temperature NOT IN (9999, -9999) AND regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '0?[1-9]|1[0-2]')""")
    stations = sorted({r[0] for r in rows})
    assert {r.station for r in found} == set(stations)
    for station in stations[::25]:
        assert sorted(tuple(r)[1:] for r in found if r.station == station) == brute_shifts([r[1:] for r in rows if r[0] == station])


def brute_scores(names: list[str], pairs: dict[tuple[str, str], int]) -> np.ndarray:
    place, size = {w: k for k, w in enumerate(names)}, len(names)
    step = np.zeros((size, size))
    for (a, b), n in pairs.items():
        step[place[a], place[b]] += n
    total = step.sum(axis=1, keepdims=True)
    step = np.where(total > 0, step / np.maximum(total, 1) * 0.85 + 0.15 / size, 1 / size)
    score = np.full(size, 1 / size)
    for _ in range(400):
        score = score @ step
    return score


@pytest.mark.parametrize("seed", range(3))
def test_walk_scores_match_power_iteration(spark, seed):
    pick, pairs = random.Random(seed), {}
    names = [f"w{k}" for k in range(40)]
    for _ in range(20 + 60 * seed):  # one word that most others meet, some that meet nobody
        a, b, n = pick.choice(["w0", *names[:30]]), pick.choice(names[:30]), pick.choice([1, 1, 50])
        pairs[a, b] = pairs[b, a] = pairs.get((a, b), 0) + n
    words_df = spark.createDataFrame([(n,) for n in names], "word string")
    counts = spark.createDataFrame([(*k, n) for k, n in pairs.items()], "word string, neighbor string, n bigint")
    found = {r.word: r.score for r in walks.walk_scores(words_df, counts).collect()}
    assert [found[n] for n in names] == pytest.approx(brute_scores(names, pairs).tolist(), rel=1e-4)


def test_walks_without_pairs_or_words(spark):
    none = spark.createDataFrame([], "word string, neighbor string, n bigint")
    alone = spark.createDataFrame([("a",), ("b",)], "word string")
    assert [r.score for r in walks.walk_scores(alone, none).collect()] == [0.5, 0.5]
    assert walks.walk_scores(alone.limit(0), none).count() == 0


def test_word_importance_of_the_odd_passages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.word: r.score for r in words.word_importance(spark, folder).collect()}
    _, rows = duckdb_rows(folder, f"SELECT word, neighbor, count(*) FROM ({words.NEIGHBOR_PAIRS_SQL.replace(words.RAW_TOKENS_SQL_EXPR, words.CLEAN_TOKENS_SQL_EXPR)}) WHERE word <> '' AND neighbor <> '' GROUP BY 1, 2")
    _, names = duckdb_rows(folder, f"SELECT DISTINCT w FROM (SELECT unnest({words.CLEAN_TOKENS_SQL_EXPR}) AS w FROM passages) WHERE w <> '' ORDER BY 1")
    names = [n[0] for n in names]
    assert sum(found.values()) == pytest.approx(1, rel=1e-6)
    assert [found[n] for n in names] == pytest.approx(brute_scores(names, {r[:2]: r[2] for r in rows}).tolist(), rel=1e-3)
