"""A quality classifier for graded ratings: ordinal regression with cumulative links.

All grades share one weight vector over hashed text features, and ordered
thresholds part the grades: the probability of grade ``k`` or better is the
logistic function of the text's score less threshold ``k``. The model gives each
text an expected grade and a tail probability to select by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.corpus import LOWER, read_corpus, whole_text

# Features are hashed to this many weights.
WEIGHTS = 1 << 18


def features(text: str) -> np.ndarray:
    """The text's distinct features: its words (lower case, outer punctuation
    stripped), the marks that end its words, and its shares of repeated words and
    of capital letters in tenths."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.translate(LOWER).split()
    distinct = set(words)
    capitals = len(raw) - len(raw.translate(None, bytes(range(65, 91))))
    shape = [b"\0end" + w[-1:] for w in {w[-1:]: w for w in distinct}.values() if not w[-1:].isalnum() and w[-1] < 128]
    shape += [b"\0distinct%d" % (10 * len(distinct) // max(len(words), 1)), b"\0capitals%d" % (10 * capitals // max(len(raw), 1)), b"\0length%d" % len(words).bit_length()]
    hashes = {crc32(w.strip(b".,;:!?\"'()")) % WEIGHTS for w in distinct}
    return np.array(sorted(hashes.union(crc32(s) % WEIGHTS for s in shape)), dtype=np.int32)


@dataclass
class OrdinalModel:
    """Shared ``weights`` and ascending ``thresholds``, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """The probabilities of grade 1 or better, 2 or better, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[found].sum(), -30, 30)))


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, min_texts: int = 5, epochs: int = 40, batch: int = 256, rate: float = 0.1, decay: float = 1e-3) -> OrdinalModel:
    """Maximum likelihood by minibatch gradient steps, scaled per weight by past gradients.

    Features in fewer than ``min_texts`` texts keep weight zero: they tell nothing
    about other texts. Thresholds are kept in order by learning the gaps between
    them as exponentials.
    """
    common = np.bincount(np.concatenate(texts), minlength=WEIGHTS) >= min_texts
    texts = [t[common[t]] for t in texts]
    shares = np.array([np.mean(grades >= k) for k in range(1, n_grades)]).clip(0.01, 0.99)
    level = np.maximum.accumulate(np.log(1 / shares - 1) + 1e-2 * np.arange(n_grades - 1))
    place = np.concatenate([level[:1], np.log(np.maximum(np.diff(level), 1e-2))])
    weights, past, past_place = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-2), np.full(len(place), 1e-2)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(texts)), max(len(texts) // batch, 1)):
            found, owner = np.concatenate([texts[r] for r in rows]), np.repeat(np.arange(len(rows)), [len(texts[r]) for r in rows])
            score = np.bincount(owner, weights[found], len(rows))
            limits = np.concatenate([[-np.inf], np.cumsum(np.concatenate([place[:1], np.exp(place[1:])])), [np.inf]])
            tail = 1 / (1 + np.exp(np.clip(limits[None, :] - score[:, None], -30, 30)))
            tail[:, 0], tail[:, -1] = 1, 0
            slope, y, at = tail * (1 - tail), grades[rows], np.arange(len(rows))
            share = np.maximum(tail[at, y] - tail[at, y + 1], 1e-9)
            pull = (slope[at, y] - slope[at, y + 1]) / share / len(rows)
            step = np.bincount(found, pull[owner], WEIGHTS) - decay * weights
            past += step**2
            weights += rate * step / np.sqrt(past)
            by_limit = np.zeros(n_grades + 1)
            np.add.at(by_limit, y, -slope[at, y] / share / len(rows))
            np.add.at(by_limit, y + 1, slope[at, y + 1] / share / len(rows))
            inner = by_limit[1:-1]
            step = np.cumsum(inner[::-1])[::-1] * np.concatenate([[1.0], np.exp(place[1:])])
            past_place += step**2
            place += rate * step / np.sqrt(past_place)
    return OrdinalModel(weights, np.cumsum(np.concatenate([place[:1], np.exp(place[1:])])))


def learn_grades(df: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000) -> OrdinalModel:
    """A model for ``ratings (id, grade)`` with grades from 0 to ``n_grades - 1``.

    Fits on a bounded sample: the ``sample_rows`` rated ids with the smallest
    hashes. Null ids and grades are left out. Without ratings every grade above
    the first is a coin toss.
    """
    rated = ratings.select(F.col(id_col).alias("rated"), "grade").where("rated is not null and grade is not null")
    sample = rated.orderBy(F.xxhash64("rated"), "rated").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary()), batch.column(1)], names=["found", "grade"])

    joined = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(sample), F.col("id") == F.col("rated"))
    rows = joined.select("text", F.col("grade").cast("int")).mapInArrow(run, "found binary, grade int").toArrow()
    if not rows.num_rows:
        return OrdinalModel(np.zeros(WEIGHTS), np.zeros(n_grades - 1))
    return fit_ordinal([np.frombuffer(b.as_buffer(), np.int32) for b in rows.column(0)], rows.column(1).to_numpy(), n_grades)


def grade_texts(df: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, expected_grade, tails)`` of every row; a null text counts as empty.

    ``tails`` holds the probabilities of grade 1 or better, 2 or better, and so on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(features(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()), pa.array([t.tolist() for t in tails], pa.list_(pa.float64()))], names=["id", "expected_grade", "tails"])

    rows = df.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {df.schema[id_col].dataType.simpleString()}, expected_grade double, tails array<double>")


def safety_grade() -> Column:
    """0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is more likely good than not."""
    docs = read_corpus(spark, folder)
    model = learn_grades(docs, read_corpus(spark, folder, "labels").withColumn("grade", safety_grade()), 3)
    graded = grade_texts(docs, model)
    return graded.select(F.col("id").alias("doc_id"), "expected_grade", F.col("tails")[1].alias("tail_probability"), (F.col("tails")[1] >= 0.5).alias("kept"))
