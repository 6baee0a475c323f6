"""Word co-occurrence over lines of text: tokens, neighbour pairs, counts and relative frequencies.

``passages`` holds one row per line (``doc_id``, ``line_no``, ``text``). Pairs
never cross lines; a repeated line counts again. Raw tokens are the pieces
between single whitespace characters (see
:func:`keyloom.functions.text.whitespace_tokens`); clean tokens are split on
spaces only and keep just ASCII letters, digits and underscores.

Jobs that write text materialize their result once in the shared folder, write
``word<TAB>neighbor<TAB>frequency`` lines from it, and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import clean_tokens as clean, space_tokens, whitespace_tokens
from keyloom.operators import pairs
from keyloom.operators.partitioning import spread
from keyloom.operators.walks import walk_scores
from keyloom.sources.tables import read_table
from keyloom.sources.text import sink_delimited_text
from keyloom.sources.workspace import materialize, new_folder


def _passages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passages")


def _check_window(window: int) -> None:
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be a positive integer, got {window!r}")


# --------------------------------------------------------------------------- jobs


def raw_tokens(lines: DataFrame, text: str = "text") -> DataFrame:
    """Lines with a ``tokens`` column of raw whitespace tokens."""
    return lines.withColumn("tokens", whitespace_tokens(text))


def clean_line_tokens(lines: DataFrame, text: str = "text", min_tokens: int = 0) -> DataFrame:
    """Lines with ``tokens``: space-split pieces stripped to ``[A-Za-z0-9_]``.

    Lines with fewer than ``min_tokens`` pieces (counted before cleaning) are dropped.
    """
    pieces = lines.withColumn("tokens", space_tokens(text))
    if min_tokens > 0:
        pieces = pieces.where(F.size("tokens") >= min_tokens)
    return pieces.withColumn("tokens", clean("tokens"))


def short_lines_removed(lines: DataFrame, text: str = "text", min_tokens: int = 2) -> DataFrame:
    """Lines holding at least ``min_tokens`` space-separated pieces, columns unchanged."""
    return lines.where(F.size(space_tokens(text)) >= min_tokens)


def raw_pair_counts(lines: DataFrame, window: int = 2, half_open: bool = False, text: str = "text", partitions: int | None = None) -> DataFrame:
    """``(word, neighbor, n)`` over raw tokens of every line, first dealt over ``partitions`` if given."""
    _check_window(window)
    tokens = raw_tokens(spread(lines.select(text), partitions), text).select("tokens")
    return pairs.pair_counts(pairs.word_pairs(tokens, "tokens", window, half_open), symmetric=not half_open)


def clean_pair_counts(lines: DataFrame, window: int = 2, half_open: bool = False, text: str = "text", partitions: int | None = None) -> DataFrame:
    """``(word, neighbor, n)`` over clean tokens of lines with at least two pieces,
    pairs with an emptied word or neighbour dropped; lines are first dealt over ``partitions`` if given."""
    _check_window(window)
    tokens = clean_line_tokens(spread(lines.select(text), partitions), text, min_tokens=2).select("tokens")
    found = pairs.word_pairs(tokens, "tokens", window, half_open).where((F.col("word") != "") & (F.col("neighbor") != ""))
    return pairs.pair_counts(found)


def top_neighbors(counts: DataFrame, k: int = 3) -> DataFrame:
    """Each word's ``k`` most frequent neighbours, ties by neighbour, ranked 1..k.

    A rank filter over ``row_number`` lets Spark keep only the best ``k`` rows
    per word inside each task before the shuffle, and only those rows meet the
    words' totals.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    w = Window.partitionBy("word").orderBy(F.col("n").desc(), F.col("neighbor").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    joined = ranked.join(pairs.word_totals(counts), "word")
    return joined.select("word", "rank", "neighbor", "n", (F.col("n") / F.col("total")).alias("frequency"))


def write_frequencies(frequencies: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``word<TAB>neighbor<TAB>frequency`` lines."""
    sink_delimited_text(frequencies, path, "\t", mode, cols=["word", "neighbor", "frequency"])


# ------------------------------------------------------------ bound to tables


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its raw whitespace tokens."""
    return raw_tokens(_passages(spark, folder)).select("doc_id", "line_no", "tokens")


RAW_TOKENS_SQL_EXPR = """CASE WHEN text = '' THEN ['']
     WHEN regexp_replace(text, '[ \\t\\n\\v\\f\\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
     ELSE string_split_regex(regexp_replace(text, '[ \\t\\n\\v\\f\\r]+$', ''), '[ \\t\\n\\v\\f\\r]') END"""

TOKENIZE_LINES_SQL = f"SELECT doc_id, line_no, {RAW_TOKENS_SQL_EXPR} AS tokens FROM passages"


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its clean tokens (space-split, stripped to ASCII word characters)."""
    return clean_line_tokens(_passages(spark, folder)).select("doc_id", "line_no", "tokens")


CLEAN_TOKENS_SQL_EXPR = (
    "list_transform(list_filter(string_split(text, ' '), lambda x: x <> ''), "
    "lambda x: regexp_replace(x, '[^A-Za-z0-9_]', '', 'g'))"
)

CLEAN_TOKENS_SQL = f"SELECT doc_id, line_no, {CLEAN_TOKENS_SQL_EXPR} AS tokens FROM passages"


def filter_short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines long enough to hold a word pair (two space-separated pieces)."""
    return short_lines_removed(_passages(spark, folder))


FILTER_SHORT_LINES_SQL = """
SELECT doc_id, line_no, text FROM passages
WHERE len(list_filter(string_split(text, ' '), lambda x: x <> '')) >= 2
"""


def neighbor_pairs(spark: SparkSession, folder: str, window: int = 2) -> DataFrame:
    """Every (word, neighbour) occurrence within ``window`` positions, inclusive frame."""
    _check_window(window)
    lines = raw_tokens(_passages(spark, folder))
    return pairs.neighbor_pairs(lines, "tokens", window, keep=("doc_id", "line_no"))


def neighbor_pairs_half_open(spark: SparkSession, folder: str, window: int = 2) -> DataFrame:
    """Every (word, neighbour) occurrence in the half-open frame."""
    _check_window(window)
    lines = raw_tokens(_passages(spark, folder))
    return pairs.neighbor_pairs(lines, "tokens", window, half_open=True, keep=("doc_id", "line_no"))


def _pairs_sql(tokens_expr: str, upper: str) -> str:
    return f"""
WITH t AS (SELECT doc_id, line_no, {tokens_expr} AS tok FROM passages),
i AS (SELECT doc_id, line_no, tok, unnest(range(0, len(tok))) AS pos FROM t),
j AS (SELECT doc_id, line_no, tok, pos,
             unnest(range(greatest(pos - 2, 0), {upper})) AS neighbor_pos FROM i)
SELECT doc_id, line_no, CAST(pos AS INTEGER) AS pos, CAST(neighbor_pos AS INTEGER) AS neighbor_pos,
       tok[pos + 1] AS word, tok[neighbor_pos + 1] AS neighbor
FROM j WHERE neighbor_pos <> pos
"""


NEIGHBOR_PAIRS_SQL = _pairs_sql(RAW_TOKENS_SQL_EXPR, "least(pos + 2, len(tok) - 1) + 1")
NEIGHBOR_PAIRS_HALF_OPEN_SQL = _pairs_sql(RAW_TOKENS_SQL_EXPR, "least(pos + 2, len(tok) - 1)")


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each ordered word pair within two positions on a line."""
    return raw_pair_counts(_passages(spark, folder))


PAIR_COUNTS_SQL = f"""
SELECT word, neighbor, count(*) AS n FROM ({NEIGHBOR_PAIRS_SQL}) GROUP BY word, neighbor
"""


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of neighbours seen for each word."""
    return pairs.word_totals(raw_pair_counts(_passages(spark, folder)))


WORD_TOTALS_SQL = f"SELECT word, count(*) AS total FROM ({NEIGHBOR_PAIRS_SQL}) GROUP BY word"


def _frequency_sql(pairs_sql: str) -> str:
    return f"""
WITH c AS (SELECT word, neighbor, count(*) AS n FROM ({pairs_sql}) GROUP BY word, neighbor)
SELECT word, neighbor, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY word) AS frequency FROM c
"""


def relative_frequency(
    spark: SparkSession, folder: str, window: int = 2, out: str | None = None, mode: str = "errorifexists", partitions: int = 0
) -> DataFrame:
    """Share of each word's neighbours (inclusive frame) that is each other word; also written as text.

    The lines go to ``out``, by default a new folder, under Spark's save mode ``mode``.
    With ``partitions`` the lines of text are first dealt over that many, which pays where
    the table is one file.
    """
    _check_window(window)
    result = materialize(pairs.relative_frequency(raw_pair_counts(_passages(spark, folder), window, partitions=partitions or None)), "relative_frequency")
    write_frequencies(result, out or new_folder(spark, "relative_frequency_text"), mode)
    return result


RELATIVE_FREQUENCY_SQL = _frequency_sql(NEIGHBOR_PAIRS_SQL)


def relative_frequency_half_open(spark: SparkSession, folder: str, window: int = 2) -> DataFrame:
    """Relative frequencies over the half-open frame."""
    _check_window(window)
    return pairs.relative_frequency(raw_pair_counts(_passages(spark, folder), window, half_open=True))


RELATIVE_FREQUENCY_HALF_OPEN_SQL = _frequency_sql(NEIGHBOR_PAIRS_HALF_OPEN_SQL)


def relative_frequency_clean(
    spark: SparkSession, folder: str, window: int = 2, half_open: bool = False, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Relative frequencies over clean tokens, also written as text lines.

    The lines go to the folder ``out``, by default a new one. Whether they replace
    what it held is up to ``mode``, Spark's save mode.
    """
    _check_window(window)
    counts = clean_pair_counts(_passages(spark, folder), window, half_open)
    result = materialize(pairs.relative_frequency(counts), "relative_frequency_clean")
    write_frequencies(result, out or new_folder(spark, "relative_frequency_clean_text"), mode)
    return result


def _clean_sql(upper: str) -> str:
    tokens = f"(CASE WHEN len(list_filter(string_split(text, ' '), lambda x: x <> '')) >= 2 THEN {CLEAN_TOKENS_SQL_EXPR} ELSE CAST([] AS VARCHAR[]) END)"
    return _frequency_sql(f"SELECT word, neighbor FROM ({_pairs_sql(tokens, upper)}) WHERE word <> '' AND neighbor <> ''")


RELATIVE_FREQUENCY_CLEAN_SQL = _clean_sql("least(pos + 2, len(tok) - 1) + 1")


def relative_frequency_clean_half_open(
    spark: SparkSession, folder: str, window: int = 2, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Relative frequencies over clean tokens and the half-open frame, also written as text lines."""
    return relative_frequency_clean(spark, folder, window, True, out, mode)


RELATIVE_FREQUENCY_CLEAN_HALF_OPEN_SQL = _clean_sql("least(pos + 2, len(tok) - 1)")


def word_top_neighbors(spark: SparkSession, folder: str, k: int = 3, partitions: int = 0) -> DataFrame:
    """Each word's ``k`` most frequent neighbours with their relative frequencies; ``partitions`` deals out the text first."""
    return top_neighbors(raw_pair_counts(_passages(spark, folder), partitions=partitions or None), k)


WORD_TOP_NEIGHBORS_SQL = f"""
SELECT word, CAST(rank AS INTEGER) AS rank, neighbor, n, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, neighbor) AS rank
  FROM ({RELATIVE_FREQUENCY_SQL})) WHERE rank <= 3
"""


def word_scores(lines: DataFrame, text: str = "text", window: int = 2, follow: float = 0.85) -> DataFrame:
    """``(word, score)`` of every clean word: how central it is among the words it occurs with."""
    tokens = clean_line_tokens(lines.select(text), text)
    words = tokens.select(F.explode("tokens").alias("word")).where("word <> ''").distinct()
    return walk_scores(materialize(words, "words"), clean_pair_counts(lines, window, text=text), follow)


def word_importance(spark: SparkSession, folder: str, window: int = 2) -> DataFrame:
    """Every word's share of an endless random walk over neighbouring words."""
    return word_scores(_passages(spark, folder), window=window)
