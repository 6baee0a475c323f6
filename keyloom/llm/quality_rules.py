"""Quality rules: a decision list learned from labelled documents.

Sequential covering: a rule for low quality grows one threshold condition at a
time by information gain on two thirds of the labelled rows, is pruned to the
prefix that does best on the last third, and what it covers is set aside before
the next rule grows. Every step reads one small table of counts -- rows by
signal, threshold interval and label -- that Spark aggregates over all labelled
rows, so the cost of learning on the driver does not depend on their number. The
result is an ordered list of conditions that turns into one ``CASE WHEN``.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import WORD, read_corpus, whole_text
from keyloom.sources.workspace import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Shares that the rules look at, as SQL over the counts.
SIGNALS = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``signal > threshold`` or, with ``above`` false, ``signal <= threshold``."""

    signal: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, limit = F.col(self.signal), F.lit(self.threshold)
        return value > limit if self.above else value <= limit

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def measure(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the input columns in ``keep``, or all, as one struct) with the counts and shares of its text.

    A null or empty text counts zero everywhere. ``n_dup_lines`` are lines with a
    word that equal an earlier line. ``n_repeat_words`` are words inside a
    five-word window that occurs twice or more in the text: window hashes are
    sorted with their positions, equal neighbours mark repeated windows, and the
    marked intervals are added up in position order. The result is stored, so that
    filters on it never bring these expressions into each other.
    """
    text = whole_text(text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row")
    one = df.select(
        row,
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\x0c\r", ""))) > 0).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[.,;:!?]")).cast("long").alias("n_marks"),
    )
    word = lambda i: F.get("words", i)
    two = one.withColumn(
        "windows",
        F.when(F.size("words") < 5, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size("words") - 5), lambda i: F.xxhash64(*[word(i + k) for k in range(5)]))
        ),
    )
    three = two.withColumn(
        "ordered",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    same = lambda x, k: F.coalesce(F.get("ordered", k)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 5 - F.greatest(i, a["end"])).alias("n"), (i + 5).alias("end")),
    )["n"]
    counted = three.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        "n_capitals",
        "n_marks",
    )
    return materialize(counted.select("*", *[F.expr(f"cast({e} as double)").alias(name) for name, e in SIGNALS.items()]), "measured")


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    return p * (log2(p / (p + n)) - log2(p0 / (p0 + n0))) if p else 0.0


def learn_rules(
    labelled: DataFrame,
    bad: str = "bad",
    id_col: str = "doc_id",
    max_rules: int = 12,
    max_conditions: int = 4,
    min_covered: int = 5,
    min_precision: float = 0.9,
) -> list[Rule]:
    """An ordered decision list for rows whose boolean ``bad`` is true.

    ``labelled`` has the signals of `measure`. Thresholds are the signals'
    quantiles among bad and among other rows. A rule enters the list when
    ``min_precision`` of what it covers is bad, and it covers ``min_covered`` bad
    rows or more. Rows with a null label or id are left out; without bad rows
    the list is empty.
    """
    labelled = labelled.where(F.col(bad).isNotNull() & F.col(id_col).isNotNull())
    steps = [0.005, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.995]
    found = labelled.groupBy(bad).agg(*[F.percentile_approx(s, steps, 10000).alias(s) for s in SIGNALS]).collect()
    cuts = {s: sorted({t for r in found for t in r[s]}) for s in SIGNALS}
    interval = [sum((F.when(F.col(s) > t, 1).otherwise(0) for t in cuts[s]), F.lit(0)).alias(s) for s in SIGNALS]
    fold = (F.pmod(F.xxhash64(id_col), F.lit(3)) == 0).alias("held_out")
    binned = materialize(labelled.select(F.col(bad).alias("bad"), fold, *interval), "labelled")
    inside = lambda c: F.col(c.signal) > cuts[c.signal].index(c.threshold) if c.above else F.col(c.signal) <= cuts[c.signal].index(c.threshold)
    covers = lambda rule: reduce(lambda a, b: a & b, map(inside, rule), F.lit(True))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = binned.where(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        rule: Rule = ()
        while len(rule) < max_conditions:
            cells = left.where(~F.col("held_out") & covers(rule)).select(
                "bad", F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("step")) for s in SIGNALS])).alias("x")
            )
            table = {(r["signal"], r["step"], r["bad"]): r["count"] for r in cells.groupBy("x.signal", "x.step", "bad").count().collect()}
            total = [sum(v for (s, _, b), v in table.items() if s == "repeat_share" and b is side) for side in (True, False)]
            if not total[0] or not total[1]:
                break
            best, gain = None, 0.0
            for s in SIGNALS:
                for k, t in enumerate(cuts[s]):
                    high = [sum(v for (x, step, b), v in table.items() if x == s and step > k and b is side) for side in (True, False)]
                    for above, (p, n) in ((True, high), (False, [a - b for a, b in zip(total, high)])):
                        if (g := _gain(p, n, *total)) > gain and p >= min_covered:
                            best, gain = Condition(s, above, t), g
            if best is None:
                break
            rule += (best,)
        if not rule:
            break
        tries = [rule[: k + 1] for k in range(len(rule))]
        sums = [F.sum((covers(r) & (F.col("bad") == side) & (F.col("held_out") | F.lit(whole))).cast("long")) for r in tries for whole in (False, True) for side in (True, False)]
        flat = [x or 0 for x in left.agg(*sums).first()]
        scored = [(flat[4 * k : 4 * k + 2], flat[4 * k + 2 : 4 * k + 4]) for k in range(len(tries))]
        k = max(range(len(tries)), key=lambda k: ((scored[k][0][0] - scored[k][0][1]) / max(sum(scored[k][0]), 1), -k))
        p, n = scored[k][1]
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(tries[k])
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The first rule (from 1) that a row meets, as one ordered conditional; null when none does."""
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        out = F.when(reduce(lambda a, b: a & b, [c.column() for c in rules[k - 1]]), F.lit(k)).otherwise(out)
    return out


def judge(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``measured`` with ``base_failed``, the number of the ``rule`` met and ``kept``.

    ``labels`` has the id and ``quality`` (0 is bad); ids repeated there give
    repeated training rows. Without usable labels only the base rules decide.
    """
    ids = labels.select(F.col(id_col).alias("label_id"), (F.col("quality") == 0).alias("bad"))
    signals = measured.select(F.col(f"row.{id_col}").alias(id_col), *SIGNALS)
    rules = learn_rules(signals.join(ids, F.col(id_col) == F.col("label_id")), id_col=id_col)
    judged = measured.select("*", base_failed().alias("base_failed"), rule_number(rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that the rules keep, columns unchanged."""
    return judge(measure(df, text_col), labels, id_col).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from the labelled ones."""
    judged = judge(measure(read_corpus(spark, folder), keep=["doc_id"]), read_corpus(spark, folder, "labels"))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "rule", *SIGNALS)
