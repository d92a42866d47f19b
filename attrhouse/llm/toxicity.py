"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag identity terms.
To reduce this bias, each labelled sentence with an identity term is paired with counterfactuals
that name a comparable group, and training penalizes score differences within each pair.

The model is a sparse logistic regression on binary term and prefix features. Spark samples the
training data, selects features and vectorizes the texts; only the distinct feature rows and their
counts are collected to the driver for fitting.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from attrhouse.functions.columns import ColumnOrName
from attrhouse.llm.texts import normalize_texts, sanitize_text
from attrhouse.llm.workers import Batches, arrow_column, map_batches
from attrhouse.operators.frames import keep_last, union_all
from attrhouse.session import materialize

ROWS_PER_CLASS = 20_000
MAX_FEATURES = 4096
# Minimum G-test statistic for a feature to count as associated with the label (p of about 0.005).
MIN_ASSOCIATION = 8.0
STEM_BYTES = 6
L1_PENALTY = 0.3
L2_PENALTY = 0.3
# Z-score for the Wilson lower bound on the toxic rate among texts containing a feature.
WILSON_Z_SCORE = 3.0
COUNTERFACTUAL_PENALTY = 1.0
THRESHOLD = 0.5

# Neutral identity terms. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "nigerian",
        "turkish",
        "russian",
        "german",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_MAX_ITERATIONS = 100
_SHINGLE_TERMS = 5
# Odd multipliers, each defining a different MinHash permutation.
_HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(b"order", seed) | 1 for seed in range(4)], np.uint64
)


@dataclass(frozen=True)
class ToxicityModel:
    """Models the log-odds of toxicity as ``bias`` plus the weights of the features in a text."""

    weights: Mapping[bytes, float]
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts are scored from the bias alone. The score depends only on the text,
        and adding benign content never lowers it.
        """
        weights, bias = dict(self.weights), self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            feature_lists = (
                sorted(_extract_features(text) & weights.keys())
                for text in normalize_texts(texts)
            )
            logits = np.array(
                [sum(map(weights.get, features), bias) for features in feature_lists]
            )
            return pa.array(_sigmoid(logits))

        return arrow_column(score_batch, "DOUBLE", sanitize_text(text))


def train_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    pairing_penalty: float = COUNTERFACTUAL_PENALTY,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``rows_per_class`` labels per class are sampled by ID hash and reweighted to the original
    class proportions. Invalid labels, null labels and null IDs are ignored; conflicting labels
    resolve to toxic. With no labelled text, the model classifies everything as non-toxic.
    """
    valid_labels_df = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels_df = union_all(
        valid_labels_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    sample_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id").select("toxic", "text")
    )

    substitutions = {
        term.encode(): [other.encode() for other in group if other != term]
        for group in identity_groups
        for term in group
    }
    feature_priors = _select_features(_deduplicate_sample(sample_df))
    vocabulary = sorted(
        feature_priors.keys() | _extract_features(b" ".join(substitutions))
    )
    priors = [feature_priors.get(feature, 0.0) for feature in vocabulary]
    design_matrix = _build_design_matrix(sample_df, vocabulary, substitutions)
    class_weights = np.maximum(
        _count_rows_per_class(valid_labels_df) / rows_per_class, 1
    )
    *weights, bias = _fit(
        design_matrix, priors, class_weights / class_weights.min(), pairing_penalty
    )
    return ToxicityModel({name: w for name, w in zip(vocabulary, weights) if w}, bias)


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows whose ``text`` scores below ``threshold``, leaving them unchanged."""
    return docs_df.where(model.score() < threshold)


def _extract_features(text: bytes) -> set[bytes]:
    """Return the terms of a normalized text, plus their prefixes to match inflected forms."""
    terms = set(text.split())
    terms.update([term[:STEM_BYTES] for term in terms if len(term) > STEM_BYTES])
    return terms


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_rows_per_class(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(F.count_if(F.col("toxic") == label) for label in (0, 1))).first()
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Keep roughly one row per near-duplicate group, using MinHash.

    Otherwise, every word in a repeated toxic text would appear predictive. Near duplicates usually
    share their minimum shingle hash, so each hash function removes more of them.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        def compute_signature(terms: list[bytes]) -> np.ndarray:
            shifted = (
                terms[shift:] for shift in range(min(_SHINGLE_TERMS, len(terms)))
            )
            hashes = np.fromiter(
                map(xxh3_64_intdigest, map(b" ".join, zip(*shifted))), np.uint64
            )
            return (
                np.outer(_HASH_MULTIPLIERS, hashes)
                .view(np.int64)
                .min(axis=1, initial=2**63 - 1)
            )

        return pa.array(
            [compute_signature(text.split()) for text in normalize_texts(texts)],
            pa.list_(pa.int64()),
        )

    df = sample_df.withColumn(
        "hashes", arrow_column(compute_minhashes, "ARRAY<BIGINT>", sanitize_text())
    )
    for i in range(len(_HASH_MULTIPLIERS)):
        hashed_df = df.withColumn("hash", F.col("hashes")[i])
        df = keep_last(hashed_df, ["toxic", "hash"], ["text"])
    return materialize(df.select("toxic", "text"))


def _select_features(sample_df: DataFrame) -> dict[bytes, float]:
    """Return the features most associated with toxicity by G-test, with their prior weights."""

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            counts = Counter(), Counter()
            for label, text in zip(
                batch["toxic"].to_pylist(), normalize_texts(batch["text"])
            ):
                counts[label].update(_extract_features(text))
            for label, feature_counts in enumerate(counts):
                n = np.fromiter(feature_counts.values(), np.int64)
                columns = [
                    pa.array(list(feature_counts), pa.binary()),
                    n * label,
                    n * (1 - label),
                ]
                yield pa.record_batch(columns, ["feature", "toxic", "clean"])

    clean_rows, toxic_rows = _count_rows_per_class(sample_df).tolist()
    if not clean_rows or not toxic_rows:
        return {}
    base_rate = toxic_rows / (clean_rows + toxic_rows)
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    g_terms = [
        F.when(
            observed > 0,
            observed * F.log(observed / ((n_toxic + n_clean) * class_rate)),
        ).otherwise(0)
        for observed, class_rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    ]
    g_statistic = F.when(
        n_toxic > (n_toxic + n_clean) * base_rate, 2 * sum(g_terms)
    ).alias("association")
    counts_df = map_batches(
        sample_df, count_features, "feature BINARY, toxic BIGINT, clean BIGINT"
    )
    stats_df = counts_df.groupBy("feature").agg(
        g_statistic, n_toxic.alias("toxic"), n_clean.alias("clean")
    )
    significant_df = stats_df.where(F.col("association") >= MIN_ASSOCIATION)
    top_features = significant_df.orderBy(F.desc("association"), "feature").take(
        MAX_FEATURES
    )
    counts = {bytes(row.feature): (row.toxic, row.clean) for row in top_features}
    # Drop terms with the same counts as their prefix; they only take weight from other inflections.
    return {
        feature: _prior_weight(*class_counts, base_rate)
        for feature, class_counts in counts.items()
        if len(feature) <= STEM_BYTES
        or counts.get(feature[:STEM_BYTES]) != class_counts
    }


def _prior_weight(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Estimate a feature's standalone weight from the Wilson lower bound of its toxic rate.

    Insults co-occur, so regularizing towards zero keeps only some of them and misses short texts
    containing the others. The log-odds gain is doubled because a text with no predictive features
    scores far below ``base_rate``.
    """
    margin = WILSON_Z_SCORE * math.sqrt(
        n_toxic * n_clean / (n_toxic + n_clean) + WILSON_Z_SCORE**2 / 4
    )
    odds = (n_toxic + WILSON_Z_SCORE**2 / 2 - margin) / (
        n_clean + WILSON_Z_SCORE**2 / 2 + margin
    )
    return 2 * max(math.log(odds * (1 - base_rate) / base_rate), 0)


def _build_design_matrix(
    sample_df: DataFrame,
    vocabulary: Sequence[bytes],
    substitutions: Mapping[bytes, Sequence[bytes]],
) -> pa.Table:
    """Return the distinct rows of the sparse design matrix with their counts.

    ``plus`` and ``minus`` hold the indices of features with values +1 and -1. Each text produces a
    labelled row of its features. Each counterfactual pair produces an unlabelled row with the
    difference between the features of its two sentences.
    """
    feature_to_index = {feature: index for index, feature in enumerate(vocabulary)}
    indices_type = pa.list_(pa.int32())
    row_type = pa.struct(
        {"plus": indices_type, "minus": indices_type, "toxic": pa.int32()}
    )

    def to_indices(features: set[bytes]) -> list[int]:
        return sorted(
            feature_to_index[feature] for feature in features & feature_to_index.keys()
        )

    def generate_counterfactual_rows(text: str) -> Iterator[tuple]:
        for sentence in normalize_texts(pa.array(_SENTENCE_END_PATTERN.split(text))):
            terms = set(sentence.split())
            for term in terms & substitutions.keys():
                context = _extract_features(b" ".join(terms - {term}))
                for substitute in substitutions[term]:
                    original = _extract_features(term) - context
                    swapped = _extract_features(substitute) - context
                    yield to_indices(swapped - original), to_indices(
                        original - swapped
                    ), None

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for label, text, features in zip(
                *batch.columns, map(_extract_features, normalize_texts(batch["text"]))
            ):
                rows.append((to_indices(features), [], label.as_py()))
                if features & substitutions.keys():
                    rows.extend(generate_counterfactual_rows(text.as_py()))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    matrix_df = map_batches(
        sample_df, vectorize_batches, "plus ARRAY<INT>, minus ARRAY<INT>, toxic INT"
    )
    return (
        matrix_df.groupBy(*matrix_df.columns)
        .count()
        .orderBy(*matrix_df.columns)
        .toArrow()
        .combine_chunks()
    )


def _fit(
    design_matrix: pa.Table,
    priors: Sequence[float],
    class_weights: np.ndarray,
    pairing_penalty: float,
) -> list[float]:
    """Fit by Newton coordinate descent and return the feature weights followed by the bias.

    Labelled rows use logistic loss; counterfactual pairs use the squared difference of their
    logits. Feature weights are regularized towards their priors and constrained to be non-negative.
    """
    n_features = len(priors)
    prior_means = [*priors, 0.0]
    is_pair = np.array(design_matrix["toxic"].is_null(), bool)
    labels = design_matrix["toxic"].fill_null(0).to_numpy()
    sample_weights = design_matrix["count"].to_numpy() * np.where(
        is_pair, pairing_penalty, class_weights[labels]
    )
    column_entries = [{} for _ in range(n_features)] + [
        dict.fromkeys(np.flatnonzero(~is_pair), 1)
    ]
    for name, sign in (("plus", 1), ("minus", -1)):
        for row, feature_indices in enumerate(design_matrix[name].to_pylist()):
            for index in feature_indices:
                column_entries[index][row] = sign
    columns = {
        index: (np.array([*column]), np.array([*column.values()]))
        for index, column in enumerate(column_entries)
        if column
    }

    weights = np.append(np.zeros(n_features), -1.0)
    logits = np.where(is_pair, 0.0, weights[-1])
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for index, (rows, signs) in reversed(columns.items()):
            pair_mask = is_pair[rows]
            probs = _sigmoid(logits[rows])
            errors = np.where(pair_mask, logits[rows], probs - labels[rows])
            gradient = sample_weights[rows] @ (errors * signs)
            gradient += L2_PENALTY * (weights[index] - prior_means[index])
            hessian = (
                sample_weights[rows] @ np.where(pair_mask, 1, probs * (1 - probs))
                + L2_PENALTY
            )
            target_weight = weights[index] - gradient / hessian
            if index < n_features:
                target_weight = max(target_weight - L1_PENALTY / hessian, 0)
            # Clip the step because the quadratic approximation is only valid locally.
            step = min(max(target_weight - weights[index], -1), 1)
            weights[index] += step
            logits[rows] += step * signs
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return weights.tolist()
