"""Anomaly detection on monthly client attributes and their month-over-month changes.

Matrix operations run in NumPy on Arrow batches. The UDFs are nested functions that do not
reference this package, so it does not need to be installed on executors.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.functions.values import signed_log
from attrhouse.models.features import get_numeric_columns
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.session import materialize, run_concurrently

# Added to the correlation matrix diagonal so that collinear signals do not amplify tiny errors.
VARIANCE_FLOOR = 0.05
# On the log scale, so a difference of 1% is never anomalous.
MIN_STDDEV = 0.01
# Number of states per attribute. Categorical values are hashed to bound free-text cardinality.
NUM_STATES = 256

_NO_MONTH, _NULL, _ZERO, _FILLED = range(4)


class GaussianBaseline(NamedTuple):
    """A Gaussian model of the signals, with the ``precision`` matrix of their z-scores."""

    rows: int
    means: np.ndarray
    deviations: np.ndarray
    precision: np.ndarray


def rank_anomalies(
    mart_df: DataFrame, attributes: Sequence[str], flagged_share: float
) -> DataFrame:
    """Score and rank each row of a monthly mart by its distance from the baseline.

    Each numeric or date attribute yields two signals: its ``level`` (signed log for numbers) and
    its ``change`` since the client's previous month. Their Mahalanobis distance accounts for
    correlations, so a plausible income that is inconsistent with the client's other attributes is
    detected, as is a very large or negative one.

    Every attribute also has a ``state`` (null, zero, populated, or its category) and a transition
    (``move``) from the previous state. The surprisal of the rarer of the two is added as an extra
    dimension, so a zero scores low where zeros are common and high where they are rare.

    Returns:
        ``id``, ``report_dt``, ``anomaly_score``, ``main_signal`` (the top contributor), ``place``
        (1 is the most anomalous), and ``needs_review`` for the top ``flagged_share`` of all rows.
    """
    signals_df = materialize(_build_signals(mart_df, attributes))
    model, transition_counts = run_concurrently(
        mart_df.sparkSession,
        lambda: _fit(signals_df.drop("id", "report_dt", "moves")),
        lambda: _count_transitions(signals_df, len(attributes)),
    )
    scored_df = materialize(_score(signals_df, model, attributes, transition_counts))
    ranked_df = add_row_numbers(
        scored_df, [F.desc("anomaly_score"), "id", "report_dt"], "place"
    )
    num_flagged = math.ceil(flagged_share * model.rows)
    return ranked_df.withColumn("needs_review", F.col("place") <= num_flagged)


def _build_signals(mart_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return ``id``, ``report_dt`` and state transitions (``moves``), then levels and changes."""
    numeric_cols = get_numeric_columns(mart_df, attributes)
    dtypes = dict(mart_df.dtypes)
    levels = {
        name: signed_log(F.nullif(quoted(name), F.lit(0))) for name in numeric_cols
    }
    levels |= {
        n: F.unix_date(quoted(n)) / 365.25 for n in attributes if dtypes[n] == "date"
    }

    def encode_state(name: str) -> Column:
        value = F.col(quoted(name))
        state = F.when(value.isNull(), _NULL)
        if name in levels:
            return (
                state.when(value == 0, _ZERO) if name in numeric_cols else state
            ).otherwise(_FILLED)
        value_hash = F.hash(F.upper(F.trim(value.cast("string"))))
        return state.otherwise(
            _FILLED + F.pmod(value_hash, F.lit(NUM_STATES - _FILLED))
        )

    window = Window.partitionBy("id").orderBy("report_dt")
    encoded_df = mart_df.select(
        "id",
        "report_dt",
        F.array(*map(encode_state, attributes)).alias("states"),
        *(level.alias(f"{name} level") for name, level in levels.items()),
    ).withColumn("before", F.lag("states").over(window))
    prev_states = F.col("before")
    states = F.col("states")
    indices = range(len(attributes))
    transitions = [
        F.coalesce(prev_states[i], F.lit(_NO_MONTH)) * NUM_STATES + states[i]
        for i in indices
    ]
    level_cols = {name: F.col(quoted(f"{name} level")) for name in levels}
    changes = [
        (x - F.lag(x).over(window)).alias(f"{name} change")
        for name, x in level_cols.items()
    ]
    base_cols = ["id", "report_dt", F.array(*transitions).alias("moves")]
    return encoded_df.select(*base_cols, *level_cols.values(), *changes)


def _count_transitions(signals_df: DataFrame, num_attributes: int) -> np.ndarray:
    """Return transition counts indexed by attribute, previous state and current state."""
    counts = np.zeros((num_attributes, NUM_STATES * NUM_STATES), np.float32)
    transitions_df = signals_df.select(F.posexplode("moves").alias("attribute", "move"))
    for attr_idx, transition, count in (
        transitions_df.groupBy("attribute", "move").count().collect()
    ):
        counts[attr_idx, transition] = count
    return counts.reshape(num_attributes, NUM_STATES, NUM_STATES)


def _fit(signals_df: DataFrame) -> GaussianBaseline:
    """Fit the baseline in a single pass, imputing missing signals with their mean."""
    num_signals = len(signals_df.columns)

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the cross products of signals, non-null indicators and a constant that counts rows."""
        gram = np.zeros((2 * num_signals + 1, 2 * num_signals + 1))
        for batch in batches:
            values = batch.to_tensor(null_to_nan=True).to_numpy()
            terms = np.hstack(
                [np.nan_to_num(values), ~np.isnan(values), np.ones((len(values), 1))]
            )
            gram += terms.T @ terms
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_sums_df = signals_df.mapInArrow(
        compute_gram_matrix, "cell BIGINT, part DOUBLE"
    )
    moments = np.zeros((2 * num_signals + 1, 2 * num_signals + 1))
    for cell, value in partial_sums_df.groupBy("cell").sum("part").collect():
        moments.flat[cell] = value

    products = moments[:num_signals, :num_signals]
    sums = moments[:num_signals, num_signals:-1]
    counts = moments[num_signals:-1, num_signals:-1]
    num_rows = int(moments[-1, -1])
    non_null_counts = np.maximum(counts.diagonal(), 1)
    means = sums.diagonal() / non_null_counts
    scatter = (
        products - sums * means - (sums * means).T + counts * np.outer(means, means)
    )
    covariance = scatter / np.sqrt(np.outer(non_null_counts, non_null_counts))
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), MIN_STDDEV**2))
    correlation = covariance / np.outer(stddevs, stddevs)
    precision = np.linalg.inv(correlation + VARIANCE_FLOOR * np.eye(num_signals))
    return GaussianBaseline(num_rows, means, stddevs, precision)


def _score(
    signals_df: DataFrame,
    model: GaussianBaseline,
    attributes: Sequence[str],
    counts: np.ndarray,
) -> DataFrame:
    signal_cols = signals_df.columns[3:]
    names = [
        *signal_cols,
        *(f"{name} {kind}" for kind in ("state", "move") for name in attributes),
    ]
    _, means, stddevs, precision = model
    # Only observed transitions are serialized to the executors.
    observed, (attr_idx, prev_state, state) = np.flatnonzero(counts), np.nonzero(counts)
    state_nll = np.log(model.rows / counts.sum(axis=1)[attr_idx, state])
    transition_nll = np.log(
        counts.sum(axis=2)[attr_idx, prev_state] / counts.flat[observed]
    )
    surprisals = np.array(
        [
            state_nll * (state_nll >= transition_nll),
            transition_nll * (transition_nll > state_nll),
        ]
    )
    offsets = np.arange(len(attributes)) * NUM_STATES * NUM_STATES

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.select(signal_cols).to_tensor(null_to_nan=True).to_numpy()
            z_scores = np.nan_to_num((values - means) / stddevs)
            transitions = batch["moves"].flatten().to_numpy().reshape(-1, len(offsets))
            indices = observed.searchsorted(offsets + transitions)
            contributions = np.hstack(
                [z_scores * (z_scores @ precision), *surprisals[:, indices] ** 2]
            )
            distance = np.sqrt(np.maximum(contributions.sum(axis=1), 0)).round(6)
            main_signal_idx = pa.array(contributions.argmax(axis=1), mask=distance == 0)
            yield (
                batch.select(["id", "report_dt"])
                .append_column("anomaly_score", pa.array(distance))
                .append_column("main_signal", pa.array(names).take(main_signal_idx))
            )

    schema = "id STRING, report_dt STRING, anomaly_score DOUBLE, main_signal STRING"
    return signals_df.mapInArrow(score_batches, schema)
