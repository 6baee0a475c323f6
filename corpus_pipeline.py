"""The corpus pipeline: from raw documents to token ids for training.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, with
``docs`` the result of the stage before it, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.llm import bpe, exact_dedup, quality_rules, simhash_dedup, source_mixing
from keyloom.llm.corpus import read_corpus
from keyloom.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops what the quality rules reject; they are learned from the labelled documents."""
    return quality_rules.keep_good(docs, read_corpus(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose SimHashes over four-word shingles differ in four bits or fewer."""
    return simhash_dedup.drop_near_copies(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or cuts the sources to their target weights."""
    return source_mixing.mixed_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every text; ``decoded`` is the text that the tokens give back."""
    return bpe.encode_texts(docs, decoded=True).select("doc_id", "lang", "source", "token_ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``, storing what each returns."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
