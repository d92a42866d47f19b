"""Warehouse table definitions: schemas, keys and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrhouse.functions.attributes import MAX_NAME_LENGTH
from attrhouse.functions.dates import OPEN_END_DATE, month_label


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: The table's directory name within the warehouse.
        schema: The schema as a DDL string. If omitted, rows are written as is.
        key: The primary key columns.
        partitioning: Expressions that compute the partition values, by partition column name.
        checked: Whether writes enforce the schema's ``NOT NULL`` and ``VARCHAR`` constraints.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    partitioning: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    checked: bool = True

    def unchecked(self) -> "TableSpec":
        """Return a copy without constraint checks, for data from a loader that skipped them."""
        return replace(self, checked=False)


class ForeignKey(NamedTuple):
    """An integer column that references a column of a parent table."""

    table: str
    column: str
    parent: str
    parent_column: str


PARTITION_BY_REPORT_MONTH = {"month": lambda: month_label("report_dt")}
PARTITION_BY_START_MONTH = {"month": lambda: month_label("row_actual_from")}
PARTITION_BY_SOURCE = {"source": lambda: F.col("source_id")}

DIM_SOURCES = TableSpec(
    "dim_sources",
    """source_id BIGINT NOT NULL, source_name STRING NOT NULL, source_description STRING,
    update_frequency STRING, row_create_dtime TIMESTAMP, row_update_dtime TIMESTAMP,
    valid_from TIMESTAMP, valid_to TIMESTAMP""",
    key=("source_id",),
)

DIM_ATTRIBUTES = TableSpec(
    "dim_attributes",
    """attribute_id INT NOT NULL, attribute_name STRING NOT NULL, attribute_description STRING,
    data_type STRING, source_id BIGINT, update_frequency STRING, row_create_dtime TIMESTAMP,
    row_update_dtime TIMESTAMP""",
    key=("attribute_id",),
)

LOAD_LOG = TableSpec(
    "load_log",
    """load_id BIGINT NOT NULL, source_id BIGINT, source_report_dt STRING,
    load_start_dtime TIMESTAMP, load_end_dtime TIMESTAMP, target_table STRING, load_status STRING,
    rows_loaded BIGINT, error_message STRING""",
    key=("load_id",),
)

MONTHLY_FACTS = TableSpec(
    "client_monthly_attrs_scd1",
    """client_id BIGINT NOT NULL, attribute_id INT NOT NULL, report_dt STRING NOT NULL,
    attribute_value STRING, source_id BIGINT, row_update_dtime TIMESTAMP, row_loading_id BIGINT,
    row_hash_val STRING""",
    key=("client_id", "attribute_id", "report_dt"),
    partitioning=PARTITION_BY_REPORT_MONTH | PARTITION_BY_SOURCE,
)

# Partitioned by the version's start date, which is part of the primary key. The end date changes
# when a version is closed, so partitioning on it would move rows between partitions.
DAILY_FACTS = TableSpec(
    "client_daily_attrs_scd2",
    """client_id BIGINT NOT NULL, attribute_id INT NOT NULL, attribute_value STRING,
    row_actual_from STRING NOT NULL, row_actual_to STRING, source_id BIGINT,
    row_update_dtime TIMESTAMP, row_loading_id BIGINT, row_hash_val STRING""",
    key=("client_id", "attribute_id", "row_actual_from"),
    partitioning=PARTITION_BY_START_MONTH | PARTITION_BY_SOURCE,
)

CORE_TABLES = (DIM_SOURCES, DIM_ATTRIBUTES, LOAD_LOG, MONTHLY_FACTS, DAILY_FACTS)

CLIENT_KEYS = TableSpec(
    "client_keys",
    "raw_client_id STRING NOT NULL, client_id BIGINT NOT NULL",
    key=("raw_client_id",),
)

# For sources that provide no ``arrival_seq``: the sequence number assigned to each file's first
# row, and the file's size in bytes at the time.
NUMBERED_FILES = TableSpec(
    "numbered_files",
    "source_id BIGINT NOT NULL, file STRING NOT NULL, first_seq BIGINT NOT NULL, length BIGINT",
    key=("source_id", "file"),
)

FOREIGN_KEYS = (
    ForeignKey(DIM_ATTRIBUTES.name, "source_id", DIM_SOURCES.name, "source_id"),
    ForeignKey(LOAD_LOG.name, "source_id", DIM_SOURCES.name, "source_id"),
    *(
        ForeignKey(fact_table.name, column, parent.name, parent_column)
        for fact_table in (MONTHLY_FACTS, DAILY_FACTS)
        for column, parent, parent_column in (
            ("source_id", DIM_SOURCES, "source_id"),
            ("attribute_id", DIM_ATTRIBUTES, "attribute_id"),
            ("client_id", CLIENT_KEYS, "client_id"),
            ("row_loading_id", LOAD_LOG, "load_id"),
        )
    ),
)

ATTRIBUTE_HISTORY = TableSpec(
    "dim_attributes_history",
    f"""source_id BIGINT, attribute_name VARCHAR({MAX_NAME_LENGTH}), start_date DATE, end_date DATE,
    is_current INT, is_deleted INT""",
    key=("source_id", "attribute_name", "start_date"),
)

# New observations only change open versions, so the closed partition is never rewritten.
VALUE_HISTORY = TableSpec(
    "client_value_history",
    """id STRING NOT NULL, attribute_name STRING NOT NULL, attribute_value STRING,
    row_actual_from STRING NOT NULL, row_actual_to STRING NOT NULL""",
    key=("id", "attribute_name", "row_actual_from"),
    partitioning={"open": lambda: F.col("row_actual_to") == OPEN_END_DATE},
)

LOAD_ATTEMPTS = TableSpec(
    "load_attempts",
    """attempt_id BIGINT NOT NULL, loading_id BIGINT NOT NULL, source_id BIGINT,
    source_report_dt STRING, load_start_dtime TIMESTAMP NOT NULL, load_end_dtime TIMESTAMP,
    load_status STRING, rows_loaded BIGINT, error_message STRING""",
    key=("attempt_id",),
)
