"""Read a built warehouse: row counts, integrity checks and facts joined to attribute names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrhouse.functions.dates import DateLike, to_iso_date
from attrhouse.model import (
    ATTRIBUTE_HISTORY,
    CLIENT_KEYS,
    CORE_TABLES,
    DAILY_FACTS,
    DIM_ATTRIBUTES,
    FOREIGN_KEYS,
    MONTHLY_FACTS,
)
from attrhouse.operators.catalog import ATTRIBUTE_KEY
from attrhouse.operators.constraints import (
    find_duplicate_keys,
    count_nulls,
    find_orphan_keys,
)
from attrhouse.operators.frames import (
    count_rows,
    keep_last,
    get_required_columns,
    union_all,
)
from attrhouse.operators.intervals import START_COL, filter_valid_on
from attrhouse.operators.skew import HotKeys, prune_lookup, salted_join
from attrhouse.sources.warehouse import Warehouse


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for the five core tables."""
    warehouse = warehouse.pinned()
    return count_rows({spec.name: warehouse.table(spec).read() for spec in CORE_TABLES})


def get_published_paths(warehouse: Warehouse) -> dict[str, str]:
    """Return a path that any Parquet reader can open for each core table and the client key map.

    All paths belong to the published build. Fails if a later load has partially updated a table.
    """
    warehouse = warehouse.pinned()
    return {
        spec.name: warehouse.table(spec).path() for spec in (*CORE_TABLES, CLIENT_KEYS)
    }


def create_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each table as a temporary view with the same name.

    The fact views also expose the ``month`` and ``source`` columns for partition pruning.
    """
    warehouse = warehouse.pinned()
    for spec in (*CORE_TABLES, CLIENT_KEYS, ATTRIBUTE_HISTORY):
        warehouse.table(spec).read_labelled().createOrReplaceTempView(spec.name)


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each declared constraint, omitting constraints that hold.

    The ``problem`` is ``duplicate_key``, ``null`` or ``orphan``. Facts retain the loading ids from
    their sources, which are reported as orphans unless they match the ids in the load log.
    """
    specs, warehouse = (*CORE_TABLES, CLIENT_KEYS), warehouse.pinned()
    tables = {spec.name: warehouse.table(spec).read() for spec in specs}
    duplicates = find_duplicate_keys(tables, {spec.name: spec.key for spec in specs})
    null_counts = count_nulls(
        tables, {spec.name: get_required_columns(spec.schema) for spec in specs}
    )
    check_results = [
        duplicates.selectExpr(
            "table_name", "STRING(NULL)", "'duplicate_key'", "row_count"
        ),
        null_counts.selectExpr("table_name", "column_name", "'null'", "null_count"),
        find_orphan_keys(tables, FOREIGN_KEYS).selectExpr(
            "child_table", "child_column", "'orphan'", "row_count"
        ),
    ]
    group_cols = ["table_name", "column_name", "problem"]
    violations = union_all(df.toDF(*group_cols, "rows") for df in check_results).where(
        "rows > 0"
    )
    return violations.groupBy(*group_cols).agg(F.sum("rows").alias("row_count"))


def read_facts_on_day(warehouse: Warehouse, day: DateLike) -> DataFrame:
    """Return all facts for a given day, with raw client ids and attribute names.

    Includes monthly facts reported for that day and daily facts valid on it. If versions overlap,
    the one with the latest start date is used. ``since`` is the reporting date or the version's
    start date. Only partitions that can contain matching facts are read.
    """
    iso_date = to_iso_date(day)
    warehouse = warehouse.pinned()
    monthly = warehouse.table(MONTHLY_FACTS)
    daily = warehouse.table(DAILY_FACTS)
    candidate_months = [
        month for month in daily.labels("month") if month <= iso_date[:7]
    ]
    fact_cols = ["client_id", "attribute_id", "attribute_value"]
    monthly_facts = monthly.read({"month": [iso_date[:7]]}).where(
        F.col("report_dt") == iso_date
    )
    valid_versions = filter_valid_on(daily.read({"month": candidate_months}), day)
    daily_facts = keep_last(valid_versions, ["client_id", "attribute_id"], [START_COL])
    facts = monthly_facts.selectExpr(*fact_cols, "report_dt AS since").union(
        daily_facts.select(*fact_cols, START_COL)
    )

    join_keys = ["attribute_id"]
    attribute_ids = monthly_facts.select(*join_keys).union(
        valid_versions.select(*join_keys)
    )
    attribute_lookup = prune_lookup(
        warehouse.table(DIM_ATTRIBUTES).read().select(*join_keys, *ATTRIBUTE_KEY),
        attribute_ids,
        join_keys,
    )
    return (
        salted_join(
            facts, attribute_lookup, join_keys, hot=HotKeys(attribute_ids, join_keys)
        )
        .join(warehouse.table(CLIENT_KEYS).read(), "client_id", "left")
        .selectExpr("raw_client_id AS id", *ATTRIBUTE_KEY, "attribute_value", "since")
    )


def read_facts_with_names(warehouse: Warehouse) -> DataFrame:
    """Return the union of both fact tables with ``attribute_name`` and ``period_dt`` columns.

    ``period_dt`` is the reporting date or the version's start date. Monthly facts have no end date.
    """
    warehouse = warehouse.pinned()
    join_keys = ["attribute_id"]
    monthly = (
        warehouse.table(MONTHLY_FACTS)
        .read()
        .withColumnRenamed("report_dt", "period_dt")
    )
    daily = (
        warehouse.table(DAILY_FACTS).read().withColumnRenamed(START_COL, "period_dt")
    )
    facts = union_all([monthly, daily], fill_missing=True)
    attribute_lookup = (
        warehouse.table(DIM_ATTRIBUTES).read().select(*join_keys, "attribute_name")
    )
    return salted_join(
        facts, prune_lookup(attribute_lookup, facts, join_keys), join_keys
    )
