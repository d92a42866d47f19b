"""Regression imputation of an amount in a monthly feed from its other attributes."""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.columns import quoted
from attrhouse.functions.dates import DateLike, to_iso_date
from attrhouse.functions.values import signed_log
from attrhouse.models.features import (
    to_feature_vector,
    magnitude_features,
    get_numeric_columns,
)
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.session import materialize
from attrhouse.sources.registry import Feed

# Both on the log scale: the residual at which a row gets half weight in the second fit, and the
# largest amount that a feed can store.
HALF_WEIGHT_ERROR = 0.5
MAX_LOG_AMOUNT = math.log1p(1e16)


def estimate_amount(feed: Feed, target_col: str, cutoff_date: DateLike) -> DataFrame:
    """Predict ``target_col`` where it is null and for snapshots on or after ``cutoff_date``.

    A log-log linear regression is trained on the earlier snapshots. It is fitted twice: the second
    fit downweights rows with large residuals, which are unit errors and placeholder values.

    Returns:
        ``id``, ``report_dt``, ``was_missing`` and a finite ``estimated_amt``, which is 0 if there
        is no training data.
    """
    feature_cols = get_numeric_columns(
        feed.rows, [name for name in feed.source.columns if name != target_col]
    )
    snapshots_df = materialize(
        deduplicate_feed(feed).select(
            "id",
            "report_dt",
            signed_log(quoted(target_col)).alias("label"),
            *map(quoted, feature_cols)
        )
    ).select(
        "id", "report_dt", "label", to_feature_vector(magnitude_features(feature_cols))
    )
    needs_estimate = F.isnull("label") | (
        F.col("report_dt") >= to_iso_date(cutoff_date)
    )
    train_df = snapshots_df.where(~needs_estimate)
    scoring_df = snapshots_df.where(needs_estimate)

    if train_df.isEmpty():
        predictions_df = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions_df = _fit_robust_regression(train_df).transform(scoring_df)
    magnitude = F.expm1(F.least(F.abs("prediction"), F.lit(MAX_LOG_AMOUNT)))
    return predictions_df.select(
        "id",
        "report_dt",
        F.isnull("label").alias("was_missing"),
        (F.signum("prediction") * magnitude).alias("estimated_amt"),
    )


def _fit_robust_regression(train_df: DataFrame) -> LinearRegressionModel:
    estimator = LinearRegression(solver="normal", regParam=1e-6)
    predictions_df = estimator.fit(train_df).transform(train_df)
    scaled_residual = (F.col("label") - F.col("prediction")) / HALF_WEIGHT_ERROR
    weighted_df = predictions_df.withColumn(
        "weight", 1 / (1 + scaled_residual**4)
    ).drop("prediction")
    return estimator.setWeightCol("weight").fit(weighted_df)
