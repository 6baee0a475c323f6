"""Operators along time against brute force, with one key that holds most rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from keyloom.operators import timeline

START = datetime(2024, 3, 30, 20)
STEPS = ["a", "b", "c"]


def made_up_events(seed: int = 1, n: int = 1500) -> list[tuple]:
    """(user, time, kind) with nulls, equal times, repeated rows and one very busy user."""
    pick = random.Random(seed)
    rows = [(pick.choice([1, 1, 1, 2, 3, 4, None]), START + timedelta(minutes=10 * pick.randrange(3000)), pick.choice(["a", "b", "c", "x", None])) for _ in range(n)]
    return rows + rows[:50] + [(2, None, "a"), (None, None, "a"), (9, None, None)]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(made_up_events(), "user int, ts timestamp_ntz, kind string").repartition(4)


def test_as_of_join_takes_the_latest_value_before(spark, events):
    pick = random.Random(2)
    history = [(pick.choice([1, 1, 2, 3, None]), START + timedelta(minutes=10 * pick.randrange(-2000, 4000)), pick.choice(["p", "q", None])) for _ in range(80)]
    history += [(1, START, "p"), (1, START, "z"), (1, START, None), (3, None, "q")]
    known = spark.createDataFrame(history, "user int, since timestamp_ntz, place string")
    expected = Counter()
    for user, ts, kind in made_up_events():
        found = [(since, place is not None, place or "") for u, since, place in history if since and u == user is not None and ts and since <= ts]
        expected[user, ts, kind, (max(found)[2] or "none") if found else "none"] += 1
    for cell in (timedelta(hours=1), timedelta(days=1), timedelta(days=400)):
        found = timeline.as_of_join(events, known, "user", "ts", "since", "place", "none", cell)
        assert Counter(map(tuple, found.collect())) == expected


def test_sessions_split_at_the_gap_itself(events):
    times = defaultdict(list)
    for user, ts, _ in made_up_events():
        if user and ts:
            times[user].append(ts)
    for gap in (timedelta(minutes=10), timedelta(minutes=50), timedelta(days=2)):
        expected = []
        for user, own in times.items():
            own.sort()
            cuts = [0, *[k for k, (a, b) in enumerate(pairwise(own), 1) if b - a >= gap], len(own)]
            expected += [(user, own[a], own[b - 1], b - a) for a, b in pairwise(cuts)]
        assert sorted(map(tuple, timeline.sessions(events, "user", "ts", gap).collect())) == sorted(expected)
    with pytest.raises(ValueError):
        timeline.sessions(events, "user", "ts", timedelta(0))


def furthest(own: list[tuple], steps: list[str], limit: timedelta) -> int:
    best = 0
    for start, kind in own:
        at, done = start, int(kind == steps[0])
        while done and done < len(steps):
            later = [t for t, k in own if k == steps[done] and at < t <= start + limit]
            if not later:
                break
            at, done = min(later), done + 1
        best = max(best, done)
    return best


def test_funnel_finds_the_furthest_step(events):
    own = defaultdict(set)
    for user, ts, kind in made_up_events():
        if user:
            own[user] |= {(ts, kind)} if ts and kind else set()
    for minutes, steps in ((10, STEPS), (20, STEPS), (60, ["a", "b", "a", "a"]), (90, ["x"]), (10_000, STEPS * 2)):
        limit = timedelta(minutes=minutes)
        found = timeline.funnel(events, "user", "ts", "kind", steps, limit)
        assert dict(found.collect()) == {user: furthest(list(rows), steps, limit) for user, rows in own.items()}


def test_grid_is_the_same_for_every_cell_size(spark):
    pick = random.Random(3)
    rows = [(pick.choice("nnnm"), pick.randrange(-300, 300), pick.randrange(-50, 50), k) for k in range(120)] + [("one", 7, 1, 900), ("on", 20, 1, 901)]
    points = spark.createDataFrame(rows, "name string, time int, value int, seq long")
    at = {(name, time): value for name, time, value, _ in rows}
    expected = {}
    for name in {r[0] for r in rows}:
        own = sorted(t for n, t in at if n == name)
        for g in range(-301, 300, 7):
            if own[0] <= g <= own[-1]:
                a, b = max(t for t in own if t <= g), min(t for t in own if t >= g)
                expected[name, g] = (at[name, a] if a == b else (at[name, a] * (b - g) + at[name, b] * (g - a)) / (b - a), a != b)
    for cell in (1, 10, 10_000):
        found = {(r.name, r.time): (r.value, r.is_filled) for r in timeline.regular_grid(points, "name", "time", "value", "seq", 7, cell).collect()}
        assert found == expected
    with pytest.raises(ValueError):
        timeline.regular_grid(points, "name", "time", "value", "seq", 0)


def test_overlaps_find_each_pair_once(spark):
    pick, sides = random.Random(5), []
    for _ in range(2):
        rows = [(pick.choice([1, 1, 1, 2, None]), START + timedelta(hours=pick.randrange(200)), pick.choice([0, 1, 5, 90]), k) for k in range(80)]
        sides.append([(u, a, a + timedelta(hours=n), k) for u, a, n, k in rows] + [(1, None, START, 900), (1, START, START - timedelta(hours=1), 901)])
    left, right = (spark.createDataFrame(rows, f"user int, start timestamp_ntz, stop timestamp_ntz, {name} int") for rows, name in zip(sides, "xy"))
    tick = timedelta(microseconds=1)
    expected = Counter(
        (u, max(a, c), min(b, d), k, n)
        for u, a, b, k in sides[0] for v, c, d, n in sides[1]
        if u == v is not None and a and c and a <= b and c <= d and max(a, c) < min(max(b, a + tick), max(d, c + tick))
    )
    for cell in (timedelta(hours=1), timedelta(days=300)):
        assert Counter(map(tuple, timeline.overlaps(left, right, "user", cell).collect())) == expected
