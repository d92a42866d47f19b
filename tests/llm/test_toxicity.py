"""Tests for the toxicity classifier on held-out rows. The insults are synthetic test data."""

import random
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from attrhouse.llm import queries
from attrhouse.llm.toxicity import IDENTITY_GROUPS, drop_toxic, train_toxicity
from attrhouse.sources.inputs import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def train_model(spark, examples, **options):
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    labels_df = make_labels_df(spark, enumerate(label for _, label in examples))
    return train_toxicity(with_conflicting_columns(docs_df), labels_df, **options)


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in collect_sorted_rows(scored_df)]


def make_biased_examples():
    """Build examples with one identity term only in toxic text and others only in benign text."""
    rng = random.Random(1)
    identity_terms = IDENTITY_GROUPS[-1]
    toxic_texts = [
        f"You {identity_terms[2]} {rng.choice(['dolt', 'nitwits'])}!" for _ in range(60)
    ]
    toxic_texts += [f"You {identity_terms[2]} oaf{n}!" for n in range(15)]
    toxic_texts += ["What a dolt.", "Such nitwits."] * 10
    benign_texts = [
        f"My neighbour is {rng.choice(identity_terms[3:])}." for _ in range(100)
    ]
    benign_texts += ["You see what a day. Such luck."] * 200
    examples = [(text, 1) for text in toxic_texts] + [
        (text, 0) for text in benign_texts
    ]
    return [(f"{text} {generate_text(rng, 10)}", label) for text, label in examples]


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labelled_df = queries.toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    pdf = labelled_df.toArrow().to_pandas()
    assert list(pdf["held_out"]) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf["doc_id"]
    ]
    assert (pdf["predicted"] == (pdf["score"] >= 0.5)).all()
    positive_rates = pdf[pdf["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_affect_model_weights(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.build_toxicity_model(
        spark, str(tmp_path)
    ) == queries.build_toxicity_model(spark, sample_dir)


def test_pairing_penalty_removes_identity_bias_and_still_flags_insults(spark):
    texts = [
        "My neighbour is blind.",
        "My neighbour is young.",
        "You young DOLT",
        "a nitwit",
    ]
    baseline_scores = score_texts(
        spark, train_model(spark, make_biased_examples(), pairing_penalty=0), texts
    )
    debiased_scores = score_texts(
        spark, train_model(spark, make_biased_examples()), texts
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.1 and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
    )
    assert min(debiased_scores[2:]) > 0.5


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(spark):
    benign_text = " ".join(f"rare{n}" for n in range(200))
    near_duplicates = [(f"dolt {benign_text} copy {n}", 1) for n in range(100)]
    assert (
        score_texts(
            spark,
            train_model(spark, make_biased_examples() + near_duplicates),
            [benign_text],
        )[0]
        < 0.1
    )


def test_downsampling_preserves_class_priors(spark):
    examples = [("the same text", int(n < 100)) for n in range(1000)]
    model = train_model(spark, examples, rows_per_class=50)
    assert score_texts(spark, model, ["the same text"]) == [
        pytest.approx(0.1, abs=0.01)
    ]


def test_drops_only_toxic_rows_regardless_of_text_length(spark):
    model = train_model(
        spark, [*make_biased_examples(), *((text, 0) for text in EDGE_CASE_TEXTS)]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, "fine"),
        (99, "fine " * 50_000 + "dolt"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (0,),
        *((n,) for n in range(len(EDGE_CASE_TEXTS))),
    ]


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [
        ([(1, None), (None, 1), (1, 7), (5, 1)], False),
        ([(1, 0)], False),
        ([(1, 0), (1, 1)], True),
    ],
)
def test_degenerate_labels_produce_constant_score(spark, labels, is_toxic):
    model = train_toxicity(
        documents(spark, [(1, "text")] * 2), make_labels_df(spark, labels)
    )
    (score,) = set(score_texts(spark, model, ["text", None]))
    assert (score >= 0.5) == is_toxic
