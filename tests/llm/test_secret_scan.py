"""Tests for the secret scanner against a pure-Python reference. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from attrhouse.llm import queries
from attrhouse.llm.secret_scan import SecretScanner, peak_entropy
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts,
    with_conflicting_columns,
)

RANDOM_KEY = "q7Zp2LxV9mKc4TbW8nRy3HsD6fGj1AeU"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_TYPES = ["assign", "access", "hex"]


def plain_spans(text):
    rules = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), type_index, match.end())
        for type_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (SECRET_TYPES[type_index], start, end)
        for start, type_index, end in sorted(matches)
    ]


def evaluate_column(spark, texts, column):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [value for _, value in sorted(docs_df.select("doc_id", column).collect())]


def generate_fuzz_texts(count):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "AKIA",
        "B7" * 7,
    ]
    parts += ["c0ffee00", "é😀", " ", "\n", "zz", "secret="]
    rng = random.Random(count)
    return ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]


def test_pattern_spans_match_reference_regex_search(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1500),
        "token=secret = abcdefghijklmnop",
    ]
    texts.append("é 0123456789abcdef " * 20_000)
    actual = evaluate_column(spark, texts, SecretScanner().spans())
    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "entropy"] for spans in actual
    ]
    assert pattern_spans == list(map(plain_spans, texts))


@pytest.mark.parametrize("window", [1, 5, 24])
def test_sliding_window_entropy_matches_brute_force(spark, window):
    def reference_peak_entropy(text):
        window_counts = (
            Counter(text[i : i + window]) for i in range(len(text) - window + 1)
        )
        entropies = (
            sum(n / window * math.log2(window / n) for n in counts.values())
            for counts in window_counts
        )
        return max(entropies, default=None)

    rng = random.Random(window)
    alphabet = string.ascii_letters
    texts = [
        "".join(rng.choices(alphabet[: rng.randint(1, 52)], k=n)) for n in range(1, 120)
    ]
    actual = evaluate_column(
        spark, texts, peak_entropy(F.col("text"), alphabet, window)
    )
    assert actual == pytest.approx(list(map(reference_peak_entropy, texts)), abs=1e-8)


def test_detects_high_entropy_keys_even_inside_padding(spark):
    padded = "A" * 5000 + RANDOM_KEY + "A" * 5000
    texts = [f"é {RANDOM_KEY}.", padded, "9F3A7C1E5B0D8426E1C7A3F95D0B6284"]
    actual = evaluate_column(spark, texts, SecretScanner().spans())
    assert actual == [
        [("entropy", 2, 34)],
        [("entropy", 0, len(padded))],
        [("entropy", 0, 32)],
    ]


def test_allow_list_suppresses_entropy_candidates_but_not_pattern_matches(spark):
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "THE_QUICK_BROWN_FOX_JUMPS_OVER",
        "blog/2024/09/why-vexing-quartz-jumps",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert not any(evaluate_column(spark, benign_texts, SecretScanner().spans()))
    assert all(
        evaluate_column(spark, benign_texts, SecretScanner(allow_list=()).spans())
    )
    assert evaluate_column(spark, ["1" * 16], SecretScanner().spans()) == [
        [("hex", 0, 16)]
    ]


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(500),
        f"😀 {RANDOM_KEY} and token={'ab12' * 5} é",
    ]
    redacted = evaluate_column(spark, texts, SecretScanner().redact(marker="§"))
    assert (
        redacted[: len(EDGE_CASE_TEXTS)] == EDGE_CASE_TEXTS
        and redacted[-1] == "😀 § and § é"
    )
    for text, spans, actual in zip(
        texts, evaluate_column(spark, texts, SecretScanner().spans()), redacted
    ):
        secret_offsets = {
            offset for span in spans for offset in range(span.start, span.end)
        }
        expected = "".join(
            "§" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert re.sub("§+", "§", actual or "") == re.sub("§+", "§", expected)


def test_query_counts_and_hashes_pattern_spans_without_python_udfs_or_shuffles(
    spark, large_dir
):
    result_df = queries.secret_spans(spark, large_dir)
    texts = read_texts(large_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = collect_sorted_rows(result_df)
    assert len(rows) == len(texts) and any(row[-1] for row in rows)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = plain_spans(texts[doc_id])
        expected_entries = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in SECRET_TYPES
        ]
        assert digest == sha256(",".join(expected_entries).encode()).hexdigest()
        assert set(expected_entries) <= set(serialized_spans.split(","))
