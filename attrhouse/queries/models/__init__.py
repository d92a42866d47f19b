"""Train and apply machine learning models on the feeds."""

from pyspark.sql import DataFrame, SparkSession

from attrhouse.analytics.profiles import build_monthly_mart
from attrhouse.functions.dates import DateLike
from attrhouse.models.anomalies import rank_anomalies
from attrhouse.models.imputation import estimate_amount
from attrhouse.models.risk import score_default_risk
from attrhouse.models.segments import segment_clients
from attrhouse.sources.bank import BANK_SOURCES, CREDIT_CARDS, DEBIT_CARDS
from attrhouse.sources.inputs import read_feed, read_feeds, read_table

ACCOUNT_USAGE_FEATURES = (
    "cl_income_1m_amt",
    "wdr_cash_6m_amt",
    "lst_balance_amt",
    "auto_pay_active_qty",
)
# Models are trained on records before this date and applied to the rest.
HOLDOUT_START_DATE = "2023-10-01"


def client_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Segment clients by their latest account usage."""
    return segment_clients(
        read_feed(spark, data_dir, DEBIT_CARDS), ACCOUNT_USAGE_FEATURES, num_segments
    )


def default_risk_scores(
    spark: SparkSession, data_dir: str, holdout_start: DateLike = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability of default for each holdout request, training on earlier outcomes."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return score_default_risk(requests, read_feeds(spark, data_dir), holdout_start)


def impute_client_income(
    spark: SparkSession, data_dir: str, holdout_start: DateLike = HOLDOUT_START_DATE
) -> DataFrame:
    """Estimate income from the other credit attributes for missing values and holdout months."""
    feed = read_feed(spark, data_dir, CREDIT_CARDS)
    return estimate_amount(feed, "client_income_amt", holdout_start)


def anomalous_client_months(
    spark: SparkSession, data_dir: str, flagged_fraction: float = 0.01
) -> DataFrame:
    """Rank all client-months by anomaly score and flag the top fraction for manual review."""
    daily, credit, debit = read_feeds(spark, data_dir)
    mart = build_monthly_mart({"has_credit": credit, "has_debit": debit}, daily)
    attributes = [name for source in BANK_SOURCES for name in source.columns]
    return rank_anomalies(mart, attributes, flagged_fraction)
