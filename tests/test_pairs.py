"""Word pairs, their counts and relative frequencies; inclusive and half-open frames."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keyloom.functions.text import whitespace_tokens
from keyloom.operators import pairs
from keyloom.plans import words

LINES = ["a b c a", "b a", "solo"]


def lines(spark, texts=LINES):
    return spark.createDataFrame([(t,) for t in texts], "text string")


def counts(spark, half_open=False, texts=LINES):
    return words.raw_pair_counts(lines(spark, texts), 2, half_open)


@pytest.mark.parametrize(
    "half_open, expected",
    [
        (False, {("a", "b"): (3, Fraction(3, 5)), ("a", "c"): (2, Fraction(2, 5)), ("b", "a"): (3, Fraction(3, 4)),
                 ("b", "c"): (1, Fraction(1, 4)), ("c", "a"): (2, Fraction(2, 3)), ("c", "b"): (1, Fraction(1, 3))}),
        (True, {("a", "b"): (3, Fraction(3, 4)), ("a", "c"): (1, Fraction(1, 4)), ("b", "a"): (1, Fraction(1, 2)),
                ("b", "c"): (1, Fraction(1, 2)), ("c", "a"): (1, Fraction(1, 2)), ("c", "b"): (1, Fraction(1, 2))}),
    ],
)
def test_golden_frequencies(spark, half_open, expected):
    got = {(r.word, r.neighbor): (r.n, r.frequency) for r in pairs.relative_frequency(counts(spark, half_open)).collect()}
    assert got.keys() == expected.keys()
    for k, (n, f) in expected.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(float(f))


def test_pairs_match_brute_force(spark):
    # Made-up lines with empty pieces, tabs, repeats and a one-token line.
    texts = ["x  y\tz x", " lead y", "", "   ", "one", "p q r s t u", "p q r s t u", "a\t\tb "]
    df = lines(spark, texts).withColumn("tokens", whitespace_tokens("text"))
    for half_open in (False, True):
        got = sorted(tuple(r) for r in pairs.word_pairs(df, "tokens", 2, half_open).collect())
        expected = []
        for t in texts:
            toks = [r.tokens for r in df.where(F.col("text") == t).limit(1).collect()][0]
            n = len(toks)
            for i in range(n):
                lo, hi = max(i - 2, 0), min(i + 2, n - 1)
                for j in range(lo, hi if half_open else hi + 1):
                    if j != i:
                        expected.append((toks[i], toks[j]))
        assert got == sorted(expected)


def test_laws_symmetry_and_sum_to_one(spark, small):
    from keyloom.sources.tables import read_table

    freq = pairs.relative_frequency(words.raw_pair_counts(read_table(spark, small, "passages")))
    sums = freq.groupBy("word").agg(F.sum("frequency").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert sums.count() == 0
    c = freq.select("word", "neighbor", "n")
    swapped = c.select(F.col("neighbor").alias("word"), F.col("word").alias("neighbor"), "n")
    assert c.exceptAll(swapped).count() == 0


def test_symmetric_pairs_are_counted_in_one_order(spark):
    # Made-up lines: a repeated line, a word beside itself, empty pieces, no text.
    df = lines(spark, ["a b a", "a b a", "b b", "", " x  x", "é e", None]).withColumn("tokens", whitespace_tokens("text"))
    found = pairs.word_pairs(df, "tokens", 2)
    expected = sorted(tuple(r) for r in pairs.pair_counts(found).collect())
    assert sorted(tuple(r) for r in pairs.pair_counts(found, symmetric=True).collect()) == expected
    one_order = found.where("word <= neighbor")
    assert sorted(tuple(r) for r in pairs.pair_counts(one_order, symmetric=True).collect()) == expected


def shuffled_rows(df) -> int:
    """Rows written to shuffles while ``df`` runs; adaptive execution must be off."""

    def written(node) -> int:
        rows = node.metrics().get("shuffleRecordsWritten")
        below = node.children()
        return (rows.get().value() if rows.isDefined() else 0) + sum(written(below.apply(i)) for i in range(below.size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())


def test_each_pair_of_the_inclusive_frame_is_shuffled_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = lines(spark, ["a b c a", "b b"])
        # ab, ac, bb and bc; the half-open frame differs by order: ab, ac, ba, bb, bc, ca and cb.
        assert shuffled_rows(words.raw_pair_counts(df)) == 4
        assert shuffled_rows(words.raw_pair_counts(df, half_open=True)) == 7
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_window_must_be_positive(spark):
    for bad in (0, -2):
        with pytest.raises(ValueError):
            words.raw_pair_counts(lines(spark), bad)


def test_clean_pairs_drop_emptied_tokens(spark):
    got = {(r.word, r.neighbor): r.n for r in words.clean_pair_counts(lines(spark, ["ab !! cd", "solo", "x"])).collect()}
    assert got == {("ab", "cd"): 1, ("cd", "ab"): 1}


def test_top_neighbors(spark):
    found = counts(spark)
    got = [(r.word, r.rank, r.neighbor) for r in words.top_neighbors(found, 1).orderBy("word").collect()]
    assert got == [("a", 1, "b"), ("b", 1, "a"), ("c", 1, "a")]


def test_tokenize_multi_line_documents(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc  d"), (2, "")], "doc_id long, text string")
    got = sorted((r.doc_id, r.line_no, tuple(r.tokens)) for r in pairs.tokenize_lines(docs, "text", keep=("doc_id",)).collect())
    assert got == [(1, 0, ("a", "b")), (1, 1, ("",)), (1, 2, ("c", "", "d")), (2, 0, ("",))]
    spaced = sorted((r.line_no, tuple(r.tokens)) for r in pairs.tokenize_lines(docs, "text", "space").where("doc_id = 1").collect())
    assert spaced == [(0, ("a", "b")), (1, ()), (2, ("c", "d"))]


def test_half_open_pairs_never_reach_last_token(spark):
    df = lines(spark, ["a b c d e"]).withColumn("tokens", whitespace_tokens("text"))
    rows = pairs.neighbor_pairs_half_open(df, "tokens").collect()
    assert all(r.neighbor_pos != 4 for r in rows)
    assert sorted((r.pos, r.neighbor_pos) for r in rows) == [
        (0, 1), (1, 0), (1, 2), (2, 0), (2, 1), (2, 3), (3, 1), (3, 2), (4, 2), (4, 3)
    ]
