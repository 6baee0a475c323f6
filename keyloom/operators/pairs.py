"""Word pairs within a window on one line, their counts and relative frequencies.

A line's tokens are expanded into ``(word, neighbor)`` pairs by generators
evaluated inside each task -- nothing is shuffled until the pairs are counted,
and counting combines on the map side, so a very frequent word or
pair is collapsed inside each task before the shuffle. Totals per word are
summed from the pair counts, so ``total(word) = sum of n(word, *)`` holds
exactly.

Two frames are offered. The inclusive frame pairs position ``i`` with every
``j != i`` from ``max(i-w, 0)`` to ``min(i+w, n-1)``. The half-open frame
excludes that upper bound, reaching ``w`` positions left but only ``w-1``
right, so a line's last token is never a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import tokenize


def _check_window(window: int) -> None:
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be a positive integer, got {window!r}")


def _pairs(
    df: DataFrame, tokens: str, window: int, half_open: bool, keep: tuple[str, ...], positions: bool
) -> DataFrame:
    """Expand each token list into one row per (position, neighbour position) pair.

    Every token is exploded with its position, then crossed with the literal
    offsets ``-w..-1, 1..w``; offsets that leave the frame are filtered out.
    Generators, arithmetic and element access all compile into whole-stage
    code. ``posexplode_outer`` (rather than ``posexplode``) keeps Catalyst from
    inferring a non-empty-list filter and re-evaluating the tokenizer below it.
    """
    _check_window(window)
    tok = F.col(tokens)
    exploded = df.select(*keep, tok, F.posexplode_outer(tok).alias("pos", "word")).where(F.col("pos").isNotNull())
    offsets = F.array(*[F.lit(d) for d in range(-window, window + 1) if d != 0])
    crossed = exploded.select(*keep, tok, "pos", "word", F.explode(offsets).alias("__offset"))
    j = F.col("pos") + F.col("__offset")
    upper = F.least(F.col("pos") + window, F.size(tok) - 1)
    in_frame = (j >= 0) & ((j < upper) if half_open else (j <= upper))
    kept = crossed.where(in_frame)
    neighbor = F.get(tok, j).alias("neighbor")
    if positions:
        return kept.select(*keep, "pos", j.cast("int").alias("neighbor_pos"), "word", neighbor)
    return kept.select("word", neighbor)


def neighbor_pairs(
    df: DataFrame, tokens: str, window: int = 2, half_open: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per ordered position pair on each line: ``keep`` columns, pos, neighbor_pos, word, neighbor."""
    return _pairs(df, tokens, window, half_open, keep, positions=True)


def neighbor_pairs_half_open(df: DataFrame, tokens: str, window: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`neighbor_pairs` over the half-open frame (right edge excluded)."""
    return neighbor_pairs(df, tokens, window, half_open=True, keep=keep)


def lines_of(df: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of a multi-line ``text``: ``keep`` columns, ``line_no`` (from 0), ``line``.

    Lines end at a line feed; pairs never cross a line, so documents are split
    into lines before tokenizing.
    """
    return df.select(*keep, F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "line"))


def tokenize_lines(df: DataFrame, text: str, mode: str = "whitespace", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split multi-line ``text`` into lines and each line into tokens: ``keep``, ``line_no``, ``tokens``.

    ``mode`` is ``whitespace`` (raw tokens) or ``space`` (space-only, empties dropped).
    """
    lines = lines_of(df, text, keep)
    return lines.select(*keep, "line_no", tokenize("line", mode).alias("tokens"))


def word_pairs(df: DataFrame, tokens: str, window: int = 2, half_open: bool = False) -> DataFrame:
    """One ``(word, neighbor)`` row per pair occurrence, positions dropped."""
    return _pairs(df, tokens, window, half_open, (), positions=False)


def both_orders(counts: DataFrame) -> DataFrame:
    """Counts of pairs with ``word <= neighbor``, and the same counts with the two words swapped."""
    swapped = F.col("__swapped")
    crossed = counts.select("word", "neighbor", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("__swapped"))
    return crossed.where(~swapped | (F.col("word") != F.col("neighbor"))).select(
        F.when(swapped, F.col("neighbor")).otherwise(F.col("word")).alias("word"),
        F.when(swapped, F.col("word")).otherwise(F.col("neighbor")).alias("neighbor"),
        "n",
    )


def pair_counts(pairs: DataFrame, symmetric: bool = False) -> DataFrame:
    """Occurrences of each distinct ``(word, neighbor)`` as ``n`` (64-bit).

    ``symmetric`` says that every pair occurs as often in one order of its words as in
    the other, as all pairs of the inclusive frame do. Then only pairs with
    ``word <= neighbor`` are shuffled and counted, and the other order takes their counts.
    """
    counted = pairs.where(F.col("word") <= F.col("neighbor")) if symmetric else pairs
    counts = counted.groupBy("word", "neighbor").agg(F.count(F.lit(1)).alias("n"))
    return both_orders(counts) if symmetric else counts


def word_totals(counts: DataFrame) -> DataFrame:
    """Number of neighbours seen for each word: the sum of its pair counts."""
    return counts.groupBy("word").agg(F.sum("n").alias("total"))


def relative_frequency(counts: DataFrame) -> DataFrame:
    """``n(word, neighbor) / total(word)`` for every counted pair.

    The per-word totals are joined back rather than computed with a window over
    the word, so a very frequent word is never sorted in one task; when the
    totals are small, adaptive execution broadcasts them and the counts are not
    shuffled again.
    """
    totals = word_totals(counts)
    joined = counts.join(totals, "word")
    return joined.select("word", "neighbor", "n", (F.col("n") / F.col("total")).alias("frequency"))
