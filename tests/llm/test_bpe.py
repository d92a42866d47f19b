"""Tests that BPE encoding and decoding match the ``tokenizers`` reference implementation."""

import json
import os
import random
from hashlib import sha256
from unittest import mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attrhouse.llm import queries, tokens
from attrhouse.llm.bpe import BpeTokenizer, Vocabulary, merge_symbols
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    read_texts,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_edge_case_texts():
    rng = random.Random(1)
    parts = [
        *map(chr, range(0x530)),
        *" \n'" * 60,
        *"ΣİẞﬁÅ\u3000\u200b한\u1100\u1161😀𐐀",
    ]
    parts += [
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "12",
    ] * 20
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(f"A{chr(code)}b" for code in range(0x530)),
    ]


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {(1, 1): (0, 5), (2, 3): (1, 6), (1, 2): (2, 7), (1, 6): (3, 8)}
    assert merge_symbols([1, 1, 1, 2, 3], merges) == [5, 8]
    assert merge_symbols([], merges) == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference(spark, name):
    texts = generate_edge_case_texts()
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer = BpeTokenizer(spark, get_tokenizer_path(name))
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    encoded_df = docs.select("doc_id", tokenizer.encode().alias("ids"))
    rows = collect_sorted_rows(
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
    )
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert (
            ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark, name):
    id_lists = [None, [], [None, -1, 10**6], [500, None, 10**6, 127]]
    df = table(spark, enumerate(id_lists), place=pa.int32(), ids=pa.list_(pa.int32()))
    decoded_df = df.select(
        "place", BpeTokenizer(spark, get_tokenizer_path(name)).decode("ids")
    )
    expected = Tokenizer.from_file(get_tokenizer_path(name)).decode([500, 127])
    assert collect_sorted_rows(decoded_df) == list(enumerate(["", "", "", expected]))


def test_full_cache_does_not_change_token_ids():
    definition = tokens.read_tokenizer(get_tokenizer_path(TOKENIZER_FILES[0]))
    text = " ".join(generate_edge_case_texts()[9:300])
    expected = tokens.TextEncoder(definition).encode(text.encode())
    with mock.patch.object(tokens, "MAX_CACHED_WORDS", 8):
        assert Vocabulary(definition).encode(text.encode()) == expected


def test_rejects_unsupported_tokenizer_options():
    spec = json.loads(tokens.read_tokenizer(get_tokenizer_path(TOKENIZER_FILES[0])))
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary(json.dumps(spec))


def test_round_trip_query_hashes_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(queries.resolve_tokenizer_path())
    expected = []
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in outputs))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected
