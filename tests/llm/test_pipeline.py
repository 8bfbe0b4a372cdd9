"""The corpus pipeline on documents with odd rows and on an empty table."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_rows_once(spark, odd_base, scratch):
    docs = spark.read.parquet(f"{odd_base}/documents.parquet")
    more = spark.createDataFrame([(None, None, None, None, None), (0, "one more", "en", None, 8), (0, "one more", "en", None, 8)], docs.schema)
    docs, columns = docs.unionByName(more), docs.columns
    counts = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, odd_base).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert spark.read.parquet(f"{scratch}/1").groupBy("doc_id", "text").count().filter("count > 1").isEmpty()
    assert corpus_pipeline.pack(spark, docs, odd_base).select("sequence_id").distinct().count() > 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_takes_an_empty_table(spark, odd_base, name, stage):
    docs = spark.read.parquet(f"{odd_base}/documents.parquet").limit(0)
    assert stage(spark, docs, odd_base).count() == 0
