"""Tests for I-Match lexicons, fingerprints and fingerprint similarity."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_hexdigest, xxh3_64_intdigest

from attrhouse.llm.imatch import (
    EMPTY_SIGNATURE,
    SUBSET_FRACTIONS,
    Lexicon,
    fingerprint_similarity,
    split_signatures,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [generate_text(random.Random(seed), 300) for seed in range(200)]
DOC_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
MID_FREQUENCY_TERMS = {
    term for term, count in DOC_FREQUENCIES.items() if 200**0.2 <= count <= 200**0.8
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(with_conflicting_columns(documents(spark, enumerate(TEXTS))))


def compute_similarities(spark, lexicon, left_texts, right_texts):
    left_df, right_df = (
        documents(spark, enumerate(texts)) for texts in (left_texts, right_texts)
    )
    pairs = lexicon.fingerprint(left_df, output="left").join(
        lexicon.fingerprint(right_df), "doc_id"
    )
    return [
        row[1]
        for row in collect_sorted_rows(
            pairs.select("doc_id", fingerprint_similarity("left", "fingerprint"))
        )
    ]


def test_lexicon_contains_exactly_the_terms_in_idf_band(lexicon):
    expected = {xxh3_64_intdigest(term.encode()) for term in MID_FREQUENCY_TERMS}
    assert {term % 2**64 for (term,) in collect_sorted_rows(lexicon.terms)} == expected


def test_first_signature_hashes_sorted_distinct_terms_in_idf_band(spark, lexicon):
    def reference_signature(text):
        digests = (
            xxh3_64_digest(term.encode())
            for term in MID_FREQUENCY_TERMS.intersection(text.split())
        )
        hashes = sorted(
            int.from_bytes(digest, "big", signed=True) for digest in digests
        )
        return (
            xxh3_64_hexdigest(struct.pack(f"<{len(hashes)}q", *hashes))
            if hashes
            else EMPTY_SIGNATURE
        )

    texts = [
        variant for text in TEXTS for variant in (text, "", f" {text}\n\n{text} ", "  ")
    ]
    fingerprints = lexicon.fingerprint(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        fingerprints.select("doc_id", split_signatures("fingerprint")[0].alias("first"))
    )
    assert actual == list(enumerate(map(reference_signature, texts)))


def test_fingerprint_ignores_order_case_punctuation_and_terms_outside_idf_band(
    spark, lexicon
):
    words = TEXTS[0].split()
    variants = [
        " ".join(reversed(words * 2)),
        "—".join(words).upper(),
        TEXTS[0] + ", w1 unheard!",
    ]
    assert compute_similarities(spark, lexicon, [TEXTS[0]] * 3, variants) == [1, 1, 1]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def compute_mean_similarity(num_replaced):
        pairs = zip(map(str.split, TEXTS[:100]), map(str.split, TEXTS[100:]))
        edited = [
            " ".join(other[:num_replaced] + original[num_replaced:])
            for original, other in pairs
        ]
        return sum(compute_similarities(spark, lexicon, TEXTS[:100], edited)) / 100

    small_edit_score, half_edit_score, full_edit_score = map(
        compute_mean_similarity, (3, 150, 300)
    )
    assert small_edit_score > 0.6 > half_edit_score > 5 * full_edit_score


@pytest.mark.parametrize("words", [40, 20_000])
def test_similarity_after_proportional_edit_is_stable_across_lengths(spark, words):
    def build_text(*spans):
        return " ".join(
            f"w{n}" for start, size in spans for n in range(start, start + size)
        )

    starts = range(0, 40 * words, 2 * words)
    half = words // 2
    originals = [build_text((start, words)) for start in starts]
    edited = [build_text((start, half), (start + words, half)) for start in starts]
    lexicon = Lexicon.of(
        documents(spark, enumerate(originals + edited)), idf_band=(0, 1)
    )
    scores = compute_similarities(
        spark, lexicon, originals * 2, edited + originals[::-1]
    )
    assert (
        min(scores[:20]) > 0 == max(scores[20:]) and 0.15 < sum(scores[:20]) / 20 < 0.3
    )


def test_blank_texts_match_and_short_texts_match_only_on_same_terms(spark, lexicon):
    left_texts = [None, "", "red fox", "red fox"]
    right_texts = ["?!", "word", "Fox, red", "blue owl"]
    assert compute_similarities(spark, lexicon, left_texts, right_texts) == [1, 0, 1, 0]
    assert spark.range(1).select(
        fingerprint_similarity(F.lit(None), F.lit(EMPTY_SIGNATURE))
    ).first() == (None,)


def test_join_fallback_matches_broadcast_lexicon(spark, lexicon, as_if_large):
    rows = [*enumerate(EDGE_CASE_TEXTS + TEXTS), *[(None, TEXTS[0])] * 100]
    docs = with_conflicting_columns(documents(spark, rows))
    joined_df = Lexicon(lexicon.terms, max_broadcast_terms=0).fingerprint(docs)
    columns = ["doc_id", "fingerprint", "known"]
    assert joined_df.columns == docs.columns
    actual = collect_sorted_rows(joined_df, *columns)
    assert actual == collect_sorted_rows(lexicon.fingerprint(docs), *columns)
    assert (
        len(actual) == len(rows)
        and (0, EMPTY_SIGNATURE * len(SUBSET_FRACTIONS), "theirs") in actual
    )


def test_lexicon_from_empty_corpus_still_fingerprints_texts(spark):
    empty_df = documents(spark, [])
    lexicon = Lexicon.of(empty_df)
    assert lexicon.fingerprint(empty_df).isEmpty()
    assert compute_similarities(spark, lexicon, TEXTS[:1], TEXTS[:1]) == [1]
