"""Tests for model quality against simple baselines on holdout data, and for degenerate inputs."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from attrhouse import Feed, Source
from attrhouse.models.anomalies import rank_anomalies
from attrhouse.models.imputation import estimate_amount
from attrhouse.models.risk import score_default_risk
from attrhouse.models.segments import segment_clients
from attrhouse.operators.feeds import deduplicate_feed
from attrhouse.operators.frames import inline_table
from attrhouse.queries import models
from attrhouse.queries.versions import point_in_time_profile
from attrhouse.sources.bank import CREDIT_CARDS, DEBIT_CARDS
from attrhouse.sources.inputs import read_feed, read_feeds, read_table
from tests.helpers import make_income_feed, collect_sorted_rows

HOLDOUT_START = models.HOLDOUT_START_DATE


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    snapshots = to_pandas(deduplicate_feed(read_feed(spark, data_dir, DEBIT_CARDS)))
    latest = (
        snapshots.sort_values("report_dt")
        .drop_duplicates("id", keep="last")
        .set_index("id")
    )
    log_features = np.log1p(
        latest[list(models.ACCOUNT_USAGE_FEATURES)]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
    )
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).sort_index()

    assignments = (
        to_pandas(models.client_segments(spark, data_dir)).set_index("id").sort_index()
    )
    centroids = points.groupby(assignments["segment"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["segment"]],
    )
    assert np.mean(distances.argmin(axis=1) == assignments["segment"]) >= 0.97
    quintiles = pd.qcut(points["lst_balance_amt"].rank(method="first"), 5, labels=False)
    baseline_inertia = (
        ((points - points.groupby(quintiles).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (assignments["distance"] ** 2).sum() <= baseline_inertia


@pytest.mark.parametrize(
    ("incomes", "segments"),
    [([5], 1), ([5, 6, 5], 2), ([1, 1.01, 1.02, 9e9] + [None] * 200, 5)],
)
def test_up_to_k_distinct_points_each_get_their_own_segment(spark, incomes, segments):
    feed = make_income_feed(
        spark, [(n, str(n), "2023-01-31", v, None) for n, v in enumerate(incomes)]
    )
    assignments = to_pandas(segment_clients(feed, ["income_amt"] * 4, 5))
    assert sorted(set(assignments["segment"])) == list(range(segments))
    assert np.allclose(assignments["distance"], 0)


def test_risk_scores_are_calibrated_and_outperform_loan_balance_baseline(
    spark, large_dir
):
    labels = read_table(spark, large_dir, "lookup_requests").select(
        "request_id", "defaulted"
    )
    balances = point_in_time_profile(spark, large_dir).select(
        "request_id", "act_pl_os_rub_amt"
    )
    scores = models.default_risk_scores(spark, large_dir)
    labelled = scores.join(labels.dropna().distinct(), "request_id")
    eval_df = to_pandas(labelled.join(balances, "request_id"))
    outcome = eval_df["defaulted"]
    balance = eval_df["act_pl_os_rub_amt"].astype(float).fillna(0)
    assert abs(eval_df["risk_score"].mean() - outcome.mean()) <= 0.05
    baseline_auc = compute_roc_auc(balance, outcome)
    assert compute_roc_auc(eval_df["risk_score"], outcome) >= baseline_auc + 0.05


def test_risk_scores_stay_calibrated_with_skewed_client_ids(spark, large_dir):
    requests = read_table(spark, large_dir, "lookup_requests").selectExpr(
        "request_id",
        "if(hash(request_id) % 3 = 0, 'pooled', id) AS id",
        "if(hash(request_id) % 3 = 0, trunc(as_of_dt, 'month'), as_of_dt) AS as_of_dt",
        "if(hash(request_id) % 3 = 0, pmod(hash(request_id), 2), defaulted) AS defaulted",
    )
    scores = score_default_risk(requests, read_feeds(spark, large_dir), HOLDOUT_START)
    eval_df = to_pandas(
        scores.join(requests.dropna(subset="defaulted").distinct(), "request_id")
    )
    assert abs(eval_df["risk_score"].mean() - eval_df["defaulted"].mean()) <= 0.05


def test_all_holdout_requests_are_scored_without_label_or_end_date_leakage(
    spark, odd_dir
):
    requests = read_table(spark, odd_dir, "lookup_requests")
    daily_feed, *monthly_feeds = read_feeds(spark, odd_dir)
    is_holdout = F.col("as_of_dt") >= dt.date.fromisoformat(HOLDOUT_START)
    relabelled = requests.withColumn(
        "defaulted", F.when(is_holdout, 1).otherwise(F.col("defaulted"))
    )
    open_ended_feed = Feed(
        daily_feed.source,
        daily_feed.rows.withColumn("row_actual_to", F.lit("9999-12-31")),
    )
    scores = dict(
        collect_sorted_rows(
            score_default_risk(requests, [daily_feed, *monthly_feeds], HOLDOUT_START)
        )
    )
    assert {(request_id,) for request_id in scores} == set(
        collect_sorted_rows(requests.where(is_holdout), "request_id")
    )
    assert all(0 <= score <= 1 for score in scores.values())
    rescored = score_default_risk(
        relabelled, [open_ended_feed, *monthly_feeds], HOLDOUT_START
    )
    assert dict(collect_sorted_rows(rescored)) == pytest.approx(scores)


def test_risk_score_is_a_small_constant_without_positive_labels(spark, odd_dir):
    non_defaulted = read_table(spark, odd_dir, "lookup_requests").withColumn(
        "defaulted", F.lit(0)
    )
    ((score,),) = set(
        collect_sorted_rows(
            score_default_risk(
                non_defaulted, read_feeds(spark, odd_dir), HOLDOUT_START
            ),
            "risk_score",
        )
    )
    assert 0 < score < 0.05


def test_income_estimates_halve_the_median_baseline_error(spark, large_dir):
    actuals = to_pandas(deduplicate_feed(read_feed(spark, large_dir, CREDIT_CARDS)))
    actuals["income"] = actuals["client_income_amt"].astype(float)
    train_median = actuals.loc[actuals["report_dt"] < HOLDOUT_START, "income"].median()
    eval_df = to_pandas(models.impute_client_income(spark, large_dir)).merge(actuals)
    assert (
        len(eval_df)
        == (actuals["income"].isna() | (actuals["report_dt"] >= HOLDOUT_START)).sum()
    )
    assert (eval_df["was_missing"] == eval_df["income"].isna()).all()
    median_abs_error = (eval_df["estimated_amt"] - eval_df["income"]).abs().median()
    assert median_abs_error <= (train_median - eval_df["income"]).abs().median() / 2


def test_income_estimates_are_finite_and_ignore_holdout_targets(spark, odd_dir):
    feed = read_feed(spark, odd_dir, CREDIT_CARDS)
    target = "client_income_amt"
    masked_df = feed.rows.withColumn(
        target, F.when(F.col("report_dt") < HOLDOUT_START, F.col(target))
    )
    columns = ["id", "report_dt", "estimated_amt"]
    estimates = [
        row[2]
        for row in collect_sorted_rows(
            estimate_amount(feed, target, HOLDOUT_START), *columns
        )
    ]
    masked_estimates = collect_sorted_rows(
        estimate_amount(Feed(feed.source, masked_df), target, HOLDOUT_START), *columns
    )
    assert np.isfinite(estimates).all()
    assert [row[2] for row in masked_estimates] == pytest.approx(estimates)


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], 0), ([700], 700), ([700, 700], 700)]
)
def test_income_is_estimated_with_minimal_or_no_training_data(spark, earlier, expected):
    train_rows = [
        (n, str(n), "2023-01-31", income, None) for n, income in enumerate(earlier)
    ]
    wide_df = make_income_feed(
        spark, [*train_rows, (9, "new", HOLDOUT_START, None, None)]
    ).rows
    source = Source(2, "income", "monthly", {"income_amt": 1, "age_qty": 2})
    feed = Feed(source, wide_df.withColumn("age_qty", F.lit(None).cast("int")))
    estimates = estimate_amount(feed, "income_amt", HOLDOUT_START)
    assert collect_sorted_rows(estimates) == [
        ("new", HOLDOUT_START, True, pytest.approx(expected))
    ]


def test_injected_anomalies_rank_highest(spark):
    rng = random.Random(4)
    rows = {}
    for client in range(200):
        base_income = rng.lognormvariate(10, 1)
        for month in range(1, 6):
            income = base_income * rng.uniform(0.9, 1.1)
            spending = base_income * rng.uniform(0.5, 0.7)
            reported_spending = rng.choice([spending] * 30 + [0, None])
            rows[str(client), f"2023-0{month}-28"] = [
                income,
                reported_spending,
                "AAAB"[client % 4],
            ]
    normal_values = [22_000, 13_000, "A"]
    anomalous_changes = {
        "unit error": [2_200_000, 13_000, "A"],
        "fall to zero": [0, 0, "A"],
        "fall to null": [None, 13_000, "A"],
        "rare move": [22_000, 13_000, "B"],
    }
    for client, values in anomalous_changes.items():
        rows |= {(client, "2023-01-28"): normal_values, (client, "2023-02-28"): values}
    rows["negative", "2023-01-28"] = [22_000, -13_000, "A"]
    rows["mismatch", "2023-01-28"] = [220_000, 1_300, "A"]
    schema = "id STRING, report_dt STRING, income_amt DOUBLE, spending_amt DOUBLE, stoplist STRING"
    mart = inline_table(
        spark, [(*key, *values) for key, values in rows.items()], schema
    )

    ranked = rank_anomalies(mart, mart.columns[2:], flagged_share=5.5 / len(rows))
    assert collect_sorted_rows(ranked, "place") == [
        (index + 1,) for index in range(len(rows))
    ]
    flagged = dict(
        collect_sorted_rows(ranked.where("needs_review"), "id", "main_signal")
    )
    assert set(flagged) == {*anomalous_changes, "negative", "mismatch"}
    assert flagged["fall to zero"] == flagged["fall to null"] == "income_amt state"
    assert flagged["rare move"] == "stoplist move"
    assert flagged["unit error"] == "income_amt change"
    assert flagged["negative"] == "spending_amt level"


def test_every_client_month_gets_a_finite_score(spark, odd_dir):
    ranked = to_pandas(models.anomalous_client_months(spark, odd_dir)).sort_values(
        "place"
    )
    assert not ranked.duplicated(["id", "report_dt"]).any()
    assert np.isfinite(ranked["anomaly_score"]).all()
    assert ranked["anomaly_score"].is_monotonic_decreasing
