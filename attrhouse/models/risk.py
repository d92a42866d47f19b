"""Credit risk scoring from point-in-time client features as of the decision date."""

from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.analytics.profiles import join_states_as_of
from attrhouse.functions.columns import quoted
from attrhouse.functions.dates import DateLike, date_literal, parse_date
from attrhouse.models.features import (
    to_feature_vector,
    magnitude_features,
    get_numeric_columns,
)
from attrhouse.operators.asof import CHANGE_DATE_COLUMN
from attrhouse.operators.frames import keep_last, union_all
from attrhouse.operators.skew import HotKeys
from attrhouse.session import materialize
from attrhouse.sources.registry import Feed

# Categorical values are hashed into this many one-hot features, so free text needs no vocabulary.
CODE_BUCKETS = 32
# Ridge penalty strength, expressed in training rows; its effect shrinks as the training set grows.
PENALTY_ROWS = 500


def score_default_risk(
    requests_df: DataFrame, feeds: Sequence[Feed], cutoff_date: DateLike
) -> DataFrame:
    """Train on labelled requests before ``cutoff_date`` and score all requests on or after it.

    The model is a logistic regression on each feed's latest business values. To prevent leakage,
    features exclude anything dated after the request, including version end dates, which are only
    known later.

    Returns:
        ``request_id`` and ``risk_score``, the probability of default.
    """
    needs_score = F.col("as_of_dt") >= date_literal(cutoff_date)
    # Requests for the same client and date share features, so they form one weighted example.
    labelled_df = (
        requests_df.where(~needs_score & F.col("defaulted").isin(0, 1))
        .distinct()
        .groupBy("id", "as_of_dt")
        .agg(F.avg("defaulted").alias("label"), F.count("*").alias("weight"))
    )
    unlabelled_df = (
        requests_df.where(needs_score).select("request_id", "id", "as_of_dt").distinct()
    )
    joined_df = join_states_as_of(
        union_all([labelled_df, unlabelled_df], fill_missing=True),
        F.col("as_of_dt"),
        [_build_value_changes(feed) for feed in feeds],
        HotKeys(requests_df.where(needs_score), ["id"]),
    )
    features_df = _add_features(
        joined_df, [name for feed in feeds for name in feed.source.columns]
    )
    examples_df = materialize(
        features_df.select("request_id", "label", "weight", "features")
    )
    train_df = examples_df.where("label IS NOT NULL")
    scoring_df = examples_df.where("label IS NULL")

    num_requests, num_defaults = (
        train_df.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
    )
    if not 0 < num_defaults < num_requests:
        return scoring_df.select(
            "request_id",
            F.lit((num_defaults + 1) / (num_requests + 2)).alias("risk_score"),
        )
    # Newton's method converges in a few passes over the data, whereas gradient methods need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=PENALTY_ROWS / num_requests,
        tol=0.01,
    )
    predictions_df = estimator.fit(train_df).transform(scoring_df)
    return predictions_df.select("request_id", F.col("prediction").alias("risk_score"))


def _build_value_changes(feed: Feed) -> DataFrame:
    """Build a change table of the feed's business values by period, ignoring version end dates."""
    source = feed.source
    dated_df = feed.rows.withColumn(CHANGE_DATE_COLUMN, parse_date(source.period))
    latest_df = keep_last(
        dated_df.dropna(subset=["id", CHANGE_DATE_COLUMN]),
        ["id", CHANGE_DATE_COLUMN],
        ["arrival_seq"],
    )
    state_col = F.struct(*map(quoted, source.columns)).alias(
        f"state_{source.source_id}"
    )
    return latest_df.select("id", CHANGE_DATE_COLUMN, state_col)


def _add_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector of numeric magnitudes and hashed, one-hot encoded categoricals."""
    feature_exprs = magnitude_features(get_numeric_columns(df, columns))
    categorical_cols = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    buckets = {
        f"_code_{i}": F.pmod(F.hash(F.upper(F.trim(quoted(name)))), F.lit(CODE_BUCKETS))
        for i, name in enumerate(categorical_cols)
    }
    feature_exprs += [
        f"DOUBLE({name} = {bucket})"
        for name in buckets
        for bucket in range(CODE_BUCKETS)
    ]
    return df.withColumns(buckets).select("*", to_feature_vector(feature_exprs))
