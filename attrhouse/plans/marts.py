"""Data marts that expose raw client ids and attribute names instead of surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F

from attrhouse.analytics.profiles import build_monthly_mart
from attrhouse.model import PARTITION_BY_REPORT_MONTH, TableSpec
from attrhouse.operators.frames import union_all
from attrhouse.operators.scd1 import RECENCY, latest_values, upsert
from attrhouse.sources.registry import Feed
from attrhouse.sources.tables import StoredTable
from attrhouse.sources.warehouse import Warehouse

CLIENT_MART = TableSpec(
    "client_mart", key=("id", "report_dt"), partitioning=PARTITION_BY_REPORT_MONTH
)

LATEST_VALUES = TableSpec(
    "client_latest_attrs",
    """id STRING NOT NULL, attribute_name STRING NOT NULL, attribute_value STRING,
    report_dt STRING NOT NULL, row_update_dtime TIMESTAMP, arrival_seq BIGINT""",
    key=("id", "attribute_name"),
)


def publish_mart(
    warehouse: Warehouse,
    monthly_feeds: Mapping[str, Feed],
    daily_feed: Feed,
    month: str | None = None,
) -> StoredTable:
    """Overwrite the mart with ``build_monthly_mart`` output, or only one ``yyyy-MM`` partition."""
    table = warehouse.table(CLIENT_MART)
    if month is None:
        return table.overwrite(build_monthly_mart(monthly_feeds, daily_feed))
    in_month = F.col("report_dt").startswith(f"{month}-")
    filtered_feeds = {
        flag: feed.where(in_month) for flag, feed in monthly_feeds.items()
    }
    return table.overwrite(
        build_monthly_mart(filtered_feeds, daily_feed), {"month": [month]}
    )


def update_latest_values(warehouse: Warehouse, feeds: Sequence[Feed]) -> StoredTable:
    """Upsert rows from monthly feeds into the table of each client's latest attribute values."""
    table = warehouse.table(LATEST_VALUES)
    values = union_all(map(latest_values, feeds))
    if table.exists():
        values = upsert(table.read(), values, LATEST_VALUES.key, RECENCY)
    return table.overwrite(values)
