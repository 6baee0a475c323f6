"""The corpus pipeline from documents to tokens, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= (3 * before if name == "source mixing" else before)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("size(token_ids) = 0").count() == 0
    assert sorted(r.decoded for r in tokens.collect()) == sorted(r.text for r in docs.collect())
