"""Columns whose names the operators use themselves, and empty tables; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabflow.llm.near_vectors import near_vectors
from cabflow.llm.passages import remove_repeated_passages
from cabflow.llm.quality import assess_quality

TEXT = " ".join(f"w{i}" for i in range(200))
NAMES = ["row", "_row", "spans", "quality", "core", "whole", "rates", "order"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame([(1, TEXT), (2, TEXT + " end"), (3, None), (4, "")], "doc_id long, text string")
    return rows.select("*", *[F.lit("kept").alias(n) for n in NAMES])


def test_passages_keep_columns_of_any_name(documents):
    for words in (None, 51):
        out = remove_repeated_passages(documents, words=words).collect()
        assert all(r[n] == "kept" for r in out for n in NAMES)
        assert {r.doc_id: bytes(r.remaining).strip() for r in out} == {1: b"", 2: b"end", 3: b"", 4: b""}


def test_quality_keeps_columns_of_any_name(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    out = assess_quality(documents, labels).collect()
    assert {r.doc_id: r.base_failed for r in out} == {1: False, 2: False, 3: True, 4: True}
    assert all(r["quality"] == "kept" for r in out)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for out in (remove_repeated_passages(none), remove_repeated_passages(none, words=51), assess_quality(none, labels), near_vectors(vectors)):
        assert out.collect() == []
