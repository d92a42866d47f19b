"""Encode text as token IDs using a ``tokenizers`` JSON file, with per-word caching."""

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import chain
from weakref import WeakMethod

import numpy as np
import regex
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 2**20
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64

# Byte-level tokens map visible Latin-1 bytes to themselves and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Visible Latin and Cyrillic characters: already in NFC form and stable across Unicode versions.
_STABLE_WORD_PATTERN = re.compile("[!-~¡-ɏЀ-џ]+")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def read_tokenizer(path: str) -> str:
    """Read a local tokenizer file, rejecting files too large to broadcast to executors."""
    with open(path, "rb") as file:
        content = file.read(MAX_TOKENIZER_BYTES + 1)
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return content.decode()


class TextEncoder:
    """Produces the same IDs as ``tokenizers`` without special tokens, truncation or padding.

    Broadcast the encoder so that each worker reuses its word cache across tasks.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"Added tokens with any of {_ADDED_TOKEN_OPTIONS} are not supported"
            )
        self.added_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.added_tokens, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._definition = tokenizer_json
        self._word_pattern = _word_pattern(spec)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token IDs packed as ``TOKEN_ID_DTYPE``."""
        if self._words is None:
            return self._encode_whole(text)
        return b"".join(map(self._words.__getitem__, text.split()))

    def piece_ids(self, piece: str) -> Iterable[int]:
        """Return the token IDs for a single pre-tokenized piece."""
        return [token.id for token in self._model.tokenize(piece)]

    def _encode_whole(self, text: bytes) -> bytes:
        ids = array("I")
        for part in self._added_pattern.split(text.decode()):
            if part in self.added_tokens:
                ids.append(self.added_tokens[part])
            else:
                for piece in self._pieces(part):
                    ids.extend(self.piece_ids(piece))
        return ids.tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize with ``tokenizers``, or a regex fast path when equivalent."""
        if self._word_pattern and _STABLE_WORD_PATTERN.fullmatch(text):
            pieces = self._word_pattern.findall(text.lower())
            if text.isascii():
                return pieces
            return [
                piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                for piece in pieces
            ]
        normalizer = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _model(self):
        return self._rules.model

    @cached_property
    def _words(self) -> "_WordCache | None":
        """The word cache, or None if whitespace affects tokens and prevents per-word encoding."""
        sample = " It's  1 2,\t. e ́\r\n\v\f x "
        per_word_pieces = list(chain.from_iterable(map(self._pieces, sample.split())))
        has_whitespace_token = any(
            token.split() != [token] for token in self.added_tokens
        )
        return (
            None
            if has_whitespace_token or per_word_pieces != self._pieces(sample)
            else _WordCache(self._encode_whole)
        )


class _WordCache(dict):
    def __init__(self, encode: Callable[[bytes], bytes]) -> None:
        # A strong reference would form a cycle that keeps the cache alive long after its job ends.
        self._encode = WeakMethod(encode)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for _ in range(MAX_CACHED_WORDS // 2):
                self.popitem()
        ids = self._encode()(word)
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _word_pattern(spec: dict) -> regex.Pattern | None:
    """Return the pre-tokenizer regex if the spec only lowercases words and extracts matches."""
    match spec["normalizer"], spec["pre_tokenizer"]:
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        ):
            return regex.compile(pattern)
    return None
