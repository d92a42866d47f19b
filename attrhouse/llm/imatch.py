"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., Kołcz et al.).

Very common and very rare terms are poor features for identifying a document, so the lexicon is
limited to a band of inverse document frequency (IDF). A signature is the hash of a text's sorted,
distinct lexicon terms. Changing one term changes the signature, so a fingerprint also includes
signatures over random subsets of the lexicon: the more similar two texts are, the more subsets
exclude all the terms in which they differ.

A fixed-size subset tolerates a fixed number of edits, which is negligible for a long text. Most
subsets are therefore halved as many times as the length of the text allows.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from attrhouse.functions.columns import ColumnOrName, quoted
from attrhouse.llm.texts import (
    wrap_and_join_lookup,
    normalize_texts,
    sanitize_text,
    unwrap_rows,
)
from attrhouse.llm.workers import Batches, arrow_column, map_batches
from attrhouse.operators.skew import salted_join
from attrhouse.session import materialize

# Normalized IDF: 0 for a term in every document, 1 for a term in a single document.
IDF_BAND = (0.2, 0.8)
# Sentinel fraction: randomly halve the lexicon for as long as it still contains a term of the text.
SPARSEST = None
# The full lexicon, subsets from 2/3 down to about 1/30, and 20 sparsest subsets.
SUBSET_FRACTIONS = (1.0, *(2 / 3 * 0.6**step for step in range(7)), *[SPARSEST] * 20)
MIN_TERMS = 5
# Each term takes eight bytes. Larger lexicons are joined to the terms instead of broadcast.
MAX_BROADCAST_TERMS = 8_000_000

SIGNATURE_DIGITS = 16
EMPTY_SIGNATURE = "0" * SIGNATURE_DIGITS

SubsetFractions = Sequence[float | None]


class Lexicon:
    """The terms used for fingerprinting, stored as 64-bit hashes in a ``term`` column."""

    def __init__(
        self, terms: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS
    ) -> None:
        self.terms, self._shared = terms, None
        if terms.count() <= max_broadcast_terms:
            sorted_hashes = np.sort(terms.toArrow()["term"].to_numpy())
            self._shared = terms.sparkSession.sparkContext.broadcast(sorted_hashes)

    @classmethod
    def of(cls, docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> "Lexicon":
        """Build a lexicon of the terms in ``idf_band``. IDF includes duplicate and empty rows."""
        num_docs = docs.count()
        upper, lower = (math.pow(num_docs, 1 - idf) for idf in idf_band)
        partial = map_batches(
            docs.select(sanitize_text()), _count_terms, "term BIGINT, n_docs INT"
        )
        counts = partial.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
        return cls(
            materialize(
                counts.where(F.col("n_docs").between(lower, upper)).select("term")
            )
        )

    def fingerprint(
        self,
        df: DataFrame,
        text: str = "text",
        output: str = "fingerprint",
        fractions: SubsetFractions = SUBSET_FRACTIONS,
        *,
        clean: bool = False,
    ) -> DataFrame:
        """Add an ``output`` column with one 16-digit hex signature per entry of ``fractions``.

        The fingerprint depends only on the set of terms in the full text, so identical texts have
        identical fingerprints. The signature is 0 for a subset containing none of those terms, and
        for every subset if the text is null or empty. Texts with fewer than ``MIN_TERMS`` lexicon
        terms fall back to all their terms, to avoid false matches between unrelated short texts.

        Set ``clean`` if the texts are valid UTF-8 and never null. Texts produced by another Arrow
        function are then fingerprinted in the same Python worker instead of a second one.
        """
        broadcast_terms = self._shared

        def hash_with_broadcast(texts: pa.Array) -> pa.Array:
            return _compute_fingerprints(texts, broadcast_terms.value, fractions)

        def hash_with_join(texts: pa.Array, terms: pa.Array) -> pa.Array:
            return _compute_fingerprints(
                texts, np.unique(terms.flatten().to_numpy()), fractions
            )

        if broadcast_terms is not None:
            texts = F.col(quoted(text)) if clean else sanitize_text(quoted(text))
            return df.withColumn(
                output, arrow_column(hash_with_broadcast, "STRING", texts)
            )
        joined = wrap_and_join_lookup(
            df, _digest(quoted(text)), self._known_terms(df, quoted(text))
        )
        fingerprints = arrow_column(
            hash_with_join,
            "STRING",
            sanitize_text(f"row.{quoted(text)}"),
            F.col("known"),
        )
        return unwrap_rows(joined, **{output: fingerprints})

    def _known_terms(self, df: DataFrame, text: str) -> DataFrame:
        """Return the lexicon terms (``known``) of each distinct text, keyed by ``digest``."""
        term = F.explode(
            arrow_column(_hash_terms, "ARRAY<BIGINT>", sanitize_text(text))
        )
        doc_terms = materialize(
            df.select(_digest(text).alias("digest"), term.alias("term"))
        )
        matched = salted_join(doc_terms, self.terms, ["term"], "left_semi")
        return materialize(
            matched.groupBy("digest").agg(F.collect_set("term").alias("known"))
        )


def split_signatures(fingerprint: ColumnOrName) -> Column:
    """Split a fingerprint into an array of signatures, in the order of the subset fractions.

    Signatures of large subsets work as grouping keys. A single sparsest one is only weak evidence.
    """
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{SIGNATURE_DIGITS}}}"), 0)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty for both texts.

    The similarity is 1 if neither text has any terms, and null if either fingerprint is null.
    """
    matches = F.zip_with(
        split_signatures(left),
        split_signatures(right),
        lambda a, b: F.when((a != EMPTY_SIGNATURE) | (b != EMPTY_SIGNATURE), a == b),
    )
    return F.aggregate(
        F.array_compact(matches),
        F.struct(F.lit(0).alias("equal"), F.lit(0).alias("all")),
        lambda acc, is_match: F.struct(
            acc["equal"] + is_match.cast("int"), acc["all"] + 1
        ),
        lambda acc: F.coalesce(F.try_divide(acc["equal"], acc["all"]), F.lit(1.0)),
    )


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct term hashes of each text in ascending order.

    Arrow splits and dictionary-encodes the terms, so Python hashes each term only once per batch.
    """
    words = pc.ascii_split_whitespace(
        pa.array(normalize_texts(texts), pa.large_string())
    )
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    distinct_terms = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct_terms), np.uint64).view(
        np.int64
    )
    sorted_hashes, ranks = np.unique(hashes, return_inverse=True)

    # Pack each (text, term) pair into one integer so a single sort orders the terms of all texts.
    pairs = (
        words.value_parent_indices().to_numpy() << 32
        | ranks[encoded.indices.to_numpy()]
    )
    # Drop the empty words produced by leading or trailing whitespace.
    pairs = np.sort(pairs[pc.binary_length(words.values).to_numpy() > 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = pairs.searchsorted(np.arange(len(texts) + 1) << 32)
    return pa.ListArray.from_arrays(offsets, sorted_hashes[pairs & 0xFFFFFFFF])


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        terms, counts = np.unique(
            _hash_terms(batch[0]).values.to_numpy(), return_counts=True
        )
        yield pa.record_batch({"term": terms, "n_docs": counts.astype(np.int32)})


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, fractions: SubsetFractions
) -> pa.Array:
    hashes = _hash_terms(texts)
    terms = hashes.values.to_numpy()
    doc_idx = hashes.value_parent_indices().to_numpy()
    is_known = np.zeros(len(terms), bool)
    if len(lexicon):
        is_known = lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms
    keep = (
        is_known
        | (np.bincount(doc_idx[is_known], minlength=len(texts)) < MIN_TERMS)[doc_idx]
    )
    terms = terms[keep].view(np.uint64)
    doc_idx = doc_idx[keep]

    signatures = []
    for subset_idx, fraction in enumerate(fractions):
        # Multiply by a random odd number to sample each subset independently of the others.
        draws = terms * np.uint64(xxh3_64_intdigest(b"subset", subset_idx) | 1) >> 32
        mask = (
            _sparsest_subset_mask(draws, doc_idx)
            if fraction is SPARSEST
            else draws < round(fraction * 2**32)
        )
        packed = terms[mask].tobytes()
        offsets = (
            doc_idx[mask].searchsorted(np.arange(len(texts) + 1)) * terms.itemsize
        ).tolist()
        chunks = (packed[start:end] for start, end in zip(offsets, offsets[1:]))
        signatures.append(
            [xxh3_64_hexdigest(chunk) if chunk else EMPTY_SIGNATURE for chunk in chunks]
        )
    return pa.array(
        ["".join(doc_signatures) for doc_signatures in zip(*signatures)], pa.string()
    )


def _sparsest_subset_mask(draws: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the draws below the next power of two above their text's minimum draw."""
    min_draws = np.full(doc_idx.max(initial=0) + 1, 2**32, np.uint64)
    np.minimum.at(min_draws, doc_idx, draws)
    _, exponents = np.frexp(min_draws)
    return draws < (1 << exponents.astype(np.uint64))[doc_idx]
