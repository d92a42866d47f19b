"""Approximate statistics from mergeable sketches, whose size is independent of data volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrhouse.analytics.monthly import unpivot_amounts
from attrhouse.functions.values import AMOUNT_TYPE
from attrhouse.operators.catalog import ATTRIBUTE_KEY
from attrhouse.operators.feeds import get_valid_rows
from attrhouse.operators.frames import union_all
from attrhouse.operators.numbering import add_row_numbers
from attrhouse.sources.registry import Feed

# 2**14 entries give distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size keeps the quantile rank error within 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# Tracking this many ids keeps the frequency error within 0.1% of the row count.
MAX_TRACKED_IDS = 4096


def estimate_attribute_cardinality(observations: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct client and value counts per attribute.

    Theta sketches retain the smallest hashes, so duplicates and merge order do not affect them.
    """

    def estimate_distinct(column: str) -> Column:
        sketch = F.theta_sketch_agg(_hash_for_sketch(column), DISTINCT_SKETCH_BITS)
        return F.theta_sketch_estimate(sketch)

    return (
        observations.dropna(subset=ATTRIBUTE_KEY)
        .groupBy(*ATTRIBUTE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("id").alias("approx_clients"),
            estimate_distinct("attribute_value").alias("approx_values"),
        )
    )


def estimate_amount_quantiles(
    feeds: Sequence[Feed], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles per amount and date. Each result is an observed value.

    Amounts are sketched as integer cents because a double cannot hold 18 digits of precision.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(quantiles.values()))
    )
    summary = (
        unpivot_amounts(feeds)
        .where("amount IS NOT NULL")
        .groupBy("attribute_name", "report_dt")
        .agg(F.count("*").alias("value_count"), quantile_cents.alias("cents"))
    )
    quantile_cols = {
        name: F.expr(f"cents[{i}] * 0.01").cast(AMOUNT_TYPE)
        for i, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_cols).drop("cents")


def find_hot_ids(tables: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find ids with at least ``min_share`` of a table's rows, excluding any below half of that."""
    if min_share * MAX_TRACKED_IDS < 16:
        raise ValueError(
            f"A sketch of {MAX_TRACKED_IDS} ids cannot resolve a share of {min_share}"
        )
    threshold = 0.75 * min_share

    def find_in_table(table_name: str, df: DataFrame) -> DataFrame:
        top_k = F.expr(f"approx_top_k(id, {int(2 / min_share)}, {MAX_TRACKED_IDS})")
        summary = df.where("id IS NOT NULL").agg(
            top_k.alias("top"), F.count("*").alias("total")
        )
        return (
            summary.select("total", F.inline("top").alias("id", "approx_rows"))
            .where(F.col("approx_rows") >= F.col("total") * threshold)
            .select(F.lit(table_name).alias("table_name"), "id", "approx_rows")
        )

    return union_all(find_in_table(table_name, df) for table_name, df in tables.items())


def estimate_slice_overlap(feeds: Sequence[Feed]) -> DataFrame:
    """Estimate the client count in the union and intersection of each pair of monthly slices.

    A single scan builds one sketch per slice. Only the sketches are compared, and their number
    depends on the reporting dates rather than the client count.
    """
    slice_clients = union_all(
        get_valid_rows(feed).select(feed.source.tag(), "report_dt", "id")
        for feed in feeds
    )
    sketches = slice_clients.groupBy("source_id", "report_dt").agg(
        F.theta_sketch_agg(_hash_for_sketch("id"), DISTINCT_SKETCH_BITS).alias("sketch")
    )
    slices = add_row_numbers(sketches, ["source_id", "report_dt"], "place")
    slices_a = slices.toDF("source_a", "report_dt_a", "sketch_a", "place_a")
    slices_b = slices.toDF("source_b", "report_dt_b", "sketch_b", "place_b").where(
        "place_b > 1"
    )
    pairs = slices_b.selectExpr("*", "explode(sequence(1, place_b - 1)) AS place_a")
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", DISTINCT_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.join(slices_a, "place_a").select(
        "source_a",
        "report_dt_a",
        "source_b",
        "report_dt_b",
        union_size.alias("approx_union"),
        F.least(intersection_size, union_size).alias("approx_shared"),
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null strings before sketching, because sketches ignore empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))
