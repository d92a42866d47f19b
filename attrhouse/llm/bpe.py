"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` JSON file."""

import json
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from attrhouse.functions.columns import ColumnOrName, as_column
from attrhouse.llm.texts import sanitize_text, utf8_values
from attrhouse.llm.tokens import (
    BYTE_CHARACTERS,
    TOKEN_ID_DTYPE,
    TextEncoder,
    read_tokenizer,
)
from attrhouse.llm.workers import arrow_column

_NO_SYMBOL = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BpeTokenizer:
    """Column functions for BPE encoding and decoding that match the output of ``tokenizers``.

    No special tokens are added, and nothing is truncated or padded. Rows are processed
    independently, so there is no shuffle. Files that use unsupported options are rejected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_tokenizer(path))
        )

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text of any length as ``array<int>`` token ids, empty for null or empty text.

        Added tokens that appear literally in the text are mapped to their ids.
        """
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode_all(texts)

        return arrow_column(encode, "ARRAY<INT>", sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        vocabulary = self._vocabulary

        def decode(ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(ids)

        return arrow_column(decode, "STRING", F.coalesce(as_column(ids), F.array()))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Encode and then decode text, returning a struct of ``ids`` and ``decoded``.

        Calling ``encode`` and ``decode`` separately would need twice as many workers and caches.
        """
        vocabulary = self._vocabulary

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode_all(texts)
            decoded = vocabulary.value.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return arrow_column(
            round_trip, "ids ARRAY<INT>, decoded STRING", sanitize_text(text)
        )


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties, until no merge applies.

    ``merges`` maps a pair to its rank and merged symbol. Symbols are stored in a doubly linked
    list and candidate pairs in a heap, whose stale entries are skipped when popped. A word of n
    symbols therefore takes O(n log n) time.
    """
    get_merge = merges.get
    pairs = enumerate(map(get_merge, zip(symbols, symbols[1:])))
    heap = [(merge, left) for left, merge in pairs if merge]
    heapify(heap)
    # One sentinel marks both ends: it follows the last symbol and, at index -1, precedes the first.
    symbols = [*symbols, _NO_SYMBOL]
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))
    while heap:
        merge, left = heappop(heap)
        right = next_links[left]
        if get_merge((symbols[left], symbols[right])) is not merge:
            continue
        symbol = symbols[left] = merge[1]
        symbols[right] = _NO_SYMBOL
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if merge := get_merge((symbols[prev_idx], symbol)):
            heappush(heap, (merge, prev_idx))
        if merge := get_merge((symbol, symbols[next_idx])):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Vocabulary(TextEncoder):
    """The tokens and merge rules of a BPE tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        spec = json.loads(tokenizer_json)
        model, decoder = spec["model"], spec["decoder"]
        _check_supported(model, decoder)
        self._ids = ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = decoder is not None
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

    def piece_ids(self, piece: str) -> list[int]:
        """Encode a pre-tokenized piece as token ids, dropping out-of-vocabulary characters."""
        characters = [*piece[:-1], piece[-1] + self._word_end] if piece else []
        symbols = [
            symbol for symbol in map(self._ids.get, characters) if symbol is not None
        ]
        return merge_symbols(symbols, self._merges)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = list(map(self.encode, utf8_values(texts)))
        offsets = np.cumsum([0, *map(len, packed)]) // TOKEN_ID_DTYPE.itemsize
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row, joining tokens with spaces, or as bytes with a ByteLevel decoder."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        null_idx = len(self._strings) - 1
        tokens = self._strings.take(
            np.where((flat >= 0) & (flat < null_idx), flat, null_idx)
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.append(0, np.cumsum(tokens.is_valid()))[offsets]
        rows = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(rows, " ")
        joined = pc.binary_join(rows, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    @cached_property
    def _strings(self) -> pa.Array:
        """Lookup table from id to decoded token, with nulls for unused ids and a trailing null."""
        tokens = {
            token_id: token
            for token, token_id in (self._ids | self.added_tokens).items()
        }
        if self._decodes_bytes:
            tokens = {
                token_id: _token_to_bytes(token) for token_id, token in tokens.items()
            }
        return pa.array([tokens.get(token_id) for token_id in range(max(tokens) + 2)])


def _token_to_bytes(token: str) -> bytes:
    values = [BYTE_CHARACTERS.find(character) for character in token]
    return token.encode() if -1 in values else bytes(values)


def _check_supported(model: dict, decoder: dict | None) -> None:
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model.get("type") != "BPE":
        unsupported.append(f"the model {model.get('type')}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
