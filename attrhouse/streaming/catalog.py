"""Streaming maintenance of each source's attribute catalog from listing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrhouse.model import TableSpec
from attrhouse.operators.catalog import ATTRIBUTE_KEY
from attrhouse.operators.history import clean_listings
from attrhouse.operators.skew import HotKeys, salted_join
from attrhouse.plans.rewrites import replace_rows
from attrhouse.session import materialize, run_concurrently
from attrhouse.sources.tables import FILE_COL
from attrhouse.sources.warehouse import Warehouse
from attrhouse.streaming.runner import start_job

_LISTING_FIELD_DDL = "listing STRUCT<listed_dt: DATE, listing_id: BIGINT>"

SOURCE_BUCKETS = 16
_BY_SOURCE_BUCKET = {"bucket": lambda: F.pmod("source_id", F.lit(SOURCE_BUCKETS))}

# ``listing`` is the latest listing that contains the attribute.
LIVE_CATALOG = TableSpec(
    "live_attribute_catalog",
    f"""source_id BIGINT NOT NULL, attribute_name STRING NOT NULL, first_listed_dt DATE,
    last_listed_dt DATE, is_current INT, is_deleted INT, {_LISTING_FIELD_DDL}""",
    key=tuple(ATTRIBUTE_KEY),
    partitioning=_BY_SOURCE_BUCKET,
)
_LATEST_LISTINGS = TableSpec(
    "newest_listings",
    f"source_id BIGINT, {_LISTING_FIELD_DDL}",
    key=("source_id",),
    partitioning=_BY_SOURCE_BUCKET,
)


def maintain_catalog(
    warehouse: Warehouse, listings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert listed attributes, soft-deleting those missing from their source's latest listing.

    An attribute is current if its latest listing is also its source's latest listing. Both are
    max aggregates, so updates are idempotent and independent of arrival order. Each micro-batch
    re-aggregates only the sources it contains and rewrites only the files with changed rows.
    """
    catalog = warehouse.table(LIVE_CATALOG)
    latest_listings = warehouse.table(_LATEST_LISTINGS)
    valid_df = clean_listings(listings).withColumn(
        "listing", F.struct("listed_dt", "listing_id")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        source_ids = materialize(batch_df.select("source_id").distinct())
        buckets = catalog.partitions_of(source_ids)
        existing_df, existing_listings_df = (
            salted_join(
                table.read(buckets, located=True),
                source_ids,
                ["source_id"],
                "left_semi",
            )
            for table in (catalog, latest_listings)
        )
        latest_df = (
            existing_listings_df.drop(FILE_COL)
            .union(batch_df.select("source_id", "listing"))
            .groupBy("source_id")
            .agg(F.max("listing").alias("listing"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: replace_rows(
                catalog,
                existing_df,
                _merge_catalog_updates(existing_df, batch_df, latest_df),
            ),
            lambda: replace_rows(latest_listings, existing_listings_df, latest_df),
        )

    return start_job(
        warehouse, LIVE_CATALOG.name, valid_df, process_batch, trigger_interval
    )


def _merge_catalog_updates(
    existing_df: DataFrame, listings: DataFrame, latest_df: DataFrame
) -> DataFrame:
    combined_df = existing_df.select(
        *ATTRIBUTE_KEY, "first_listed_dt", "listing"
    ).union(
        listings.select(
            "source_id", F.explode("attribute_names"), "listed_dt", "listing"
        )
    )
    attributes = combined_df.groupBy(*ATTRIBUTE_KEY).agg(
        F.min("first_listed_dt").alias("first_listed_dt"),
        F.max("listing").alias("listing"),
    )
    hot_keys = HotKeys(combined_df, ["source_id"])
    joined_df = salted_join(
        attributes, latest_df.toDF("source_id", "newest"), ["source_id"], hot=hot_keys
    )
    is_current = F.col("listing") == F.col("newest")
    return joined_df.withColumns(
        {
            "last_listed_dt": F.col("listing.listed_dt"),
            "is_current": is_current.cast("int"),
            "is_deleted": (~is_current).cast("int"),
        }
    )
