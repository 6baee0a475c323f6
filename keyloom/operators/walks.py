"""Importance of words by a random walk over the pairs they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.sources.workspace import materialize


def walk_scores(words: DataFrame, counts: DataFrame, follow: float = 0.85, error: float = 1e-5) -> DataFrame:
    """``(word, score)``: the share of steps that an endless walk ends on each word.

    ``words`` has each word once; ``counts`` are pair counts in which every pair occurs in
    both orders equally often. A step follows one of the word's pairs with
    probability ``follow`` and otherwise, or if there are none, goes to any word.

    Words without pairs all score the same, which a formula gives. For the others
    the score per pair is the average of the neighbours' plus a constant share. As
    pairs are symmetric, each round can add a known part of the last change
    (Chebyshev's method), which takes about a quarter of the rounds that plain
    repetition does. Rounds end when no score changes by more than ``error`` of itself.
    """
    if not 0 < follow < 1:
        raise ValueError(f"the probability of following a pair must lie between 0 and 1, got {follow}")
    counts = materialize(counts, "pairs")
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    linked, pairs = totals.agg(F.count("*"), F.sum("total")).first()
    every = words.count()
    alone = (1 - follow) / (every - follow * (every - linked)) if every else 0.0
    start = (1 - alone * (every - linked)) / pairs if pairs else 0.0
    now = materialize(totals.select("word", "total", F.lit(start).alias("now"), F.lit(start).alias("before")), "scores")
    weight, change = 1.0, 1.0
    while pairs and change > error:
        passed = counts.join(now.select(F.col("word").alias("neighbor"), "now"), "neighbor").groupBy("word").agg(F.sum(F.col("n") * F.col("now")).alias("passed"))
        stepped = (F.lit(alone) + follow * F.col("passed")) / F.col("total")
        ahead = F.lit(weight) * (stepped - F.col("before")) + F.col("before")
        now = materialize(now.join(passed, "word").select("word", "total", ahead.alias("now"), F.col("now").alias("before")), "scores")
        change = now.agg(F.max(F.abs(F.col("now") / F.col("before") - 1))).first()[0]
        weight = 1 / (1 - follow**2 * weight / (2 if weight == 1 else 4))
    scores = now.select("word", (F.col("now") * F.col("total")).alias("score"))
    return words.join(scores, "word", "left").select("word", F.coalesce("score", F.lit(alone)).alias("score"))
