"""Tests for the output of each pipeline stage. The documents, insults and token are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from attrhouse.session import materialize
from attrhouse.sources.inputs import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

FOOTER = "All rights reserved by nobody"
CLEAN_DOCS = {
    doc_id: generate_text(random.Random(doc_id), 60) for doc_id in range(100, 160)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(random.Random(doc_id), 60)} dolt" for doc_id in range(20)
}
LONG_TEXT = generate_text(random.Random(999), 5000)
INJECTED_DOCS = {
    20: f"dolt\n{FOOTER}",
    21: f"first page\n{FOOTER}",
    22: f"second page\n{FOOTER.upper()}",
    23: LONG_TEXT,
    24: f"{LONG_TEXT} postscript",
    25: 'log in with token = "0a1b2c3d4e5f6a7b8c9d" today',
    26: None,
    27: "",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), (100, CLEAN_DOCS[100])],
    )
    with_length_df = docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
    with_conflicting_columns(with_length_df).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels_df = docs_df.select(
        "doc_id", F.col("text").contains("dolt").cast("int").alias("toxic")
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs_df = original_df = read_table(spark, data_dir, "documents")
    expected = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    expected_changes = [
        ({*TOXIC_DOCS, 20}, {}),
        (set(), {22: "second page"}),
        ({24, 27}, {}),
        (set(), {25: 'log in with [REDACTED]" today'}),
    ]
    for (_, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in (expected | updates).items()
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == original_df.dtypes
        assert set(
            collect_sorted_rows(docs_df, "doc_id", "text", "n_chars", "n_lines")
        ) == {
            (doc_id, text, None if text is None else len(text), "theirs")
            for doc_id, text in expected.items()
        }
    first_pieces_df = corpus_pipeline.run(spark, data_dir).where("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(expected)
    ]


def test_empty_input_produces_no_sequences(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert docs_df.isEmpty() and "sequence_id" in docs_df.columns
