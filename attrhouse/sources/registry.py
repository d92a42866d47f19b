"""Source registry: the single source of truth for the feed layouts that loaders use."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrhouse.functions.attributes import SUFFIXES_BY_TYPE
from attrhouse.functions.dates import coalesce_open_end
from attrhouse.model import DAILY_FACTS, MONTHLY_FACTS, TableSpec
from attrhouse.operators.frames import inline_table

DAILY = "daily"
MONTHLY = "monthly"

PERIOD_COLUMNS = {DAILY: ("row_actual_from", "row_actual_to"), MONTHLY: ("report_dt",)}
FACT_TABLES = {DAILY: DAILY_FACTS, MONTHLY: MONTHLY_FACTS}

# Columns required in every feed, in addition to its business and period columns.
COMMON_COLUMNS = {
    "arrival_seq": "bigint",
    "id": "string",
    "row_update_dtime": "timestamp",
    "loading_id": "bigint",
    "row_hash_val": "string",
}

REGISTRY_SCHEMA = """source_id BIGINT, source_name STRING, source_description STRING,
    update_frequency STRING, target_table STRING, business_columns ARRAY<STRING>"""


class SourceError(ValueError):
    """Raised when a source definition is invalid or its data does not match the definition."""


@dataclass(frozen=True)
class Source:
    """Definition of a wide-format feed of client attributes.

    Attributes:
        source_id: The source's key in the warehouse.
        name: Name of the source table or delivery directory.
        cadence: ``monthly`` for snapshots dated by ``report_dt``, ``daily`` for versions bounded by
            ``row_actual_from`` and ``row_actual_to``.
        attributes: Ordered mapping of business column name to attribute ID.
        description: Free text for the source dimension.
        derived: SQL expressions for columns that are missing from the input, or that need
            conversion or rounding before they are stored.
    """

    source_id: int
    name: str
    cadence: str
    attributes: Mapping[str, int]
    description: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.cadence not in PERIOD_COLUMNS:
            raise SourceError(
                f"Source {self.name} has the unknown cadence {self.cadence!r}"
            )
        reserved = [*self.standard_columns, "client_id", "source_id"]
        if conflicts := [name for name in self.attributes if name in reserved]:
            raise SourceError(f"Source {self.name} lists standard columns: {conflicts}")

    @property
    def columns(self) -> list[str]:
        """The business column names."""
        return list(self.attributes)

    @property
    def amount_columns(self) -> list[str]:
        """The business columns that contain monetary amounts."""
        return [
            name
            for name in self.attributes
            if name.endswith(SUFFIXES_BY_TYPE["DECIMAL"])
        ]

    @property
    def period_columns(self) -> tuple[str, ...]:
        """The columns that define a row's snapshot date or validity interval."""
        return PERIOD_COLUMNS[self.cadence]

    @property
    def standard_columns(self) -> dict[str, str]:
        """The names and types of all required non-business columns."""
        return COMMON_COLUMNS | dict.fromkeys(self.period_columns, "string")

    @property
    def period(self) -> str:
        """The period column that forms the row key together with the client ID."""
        return self.period_columns[0]

    @property
    def slice_column(self) -> str:
        """The period column that partitions the source's deliveries into slices."""
        return self.period_columns[-1]

    @property
    def target(self) -> TableSpec:
        """The fact table that the source is loaded into."""
        return FACT_TABLES[self.cadence]

    def delivered_columns(self, available_columns: Iterable[str]) -> list[str]:
        """Return the available columns that are required directly or by a derived expression."""
        direct_columns = {*self.standard_columns, *self.columns} - self.derived.keys()
        derived_sql = " ".join(self.derived.values())
        return [
            name
            for name in dict.fromkeys(available_columns)
            if name in direct_columns
            or re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", derived_sql)
        ]

    def slice_value(self) -> Column:
        """Return an expression for the slice that each row belongs to."""
        name = self.slice_column
        return coalesce_open_end(name) if self.cadence == DAILY else F.col(name)

    def tag(self) -> Column:
        """Return the source's ID as a literal ``source_id`` column."""
        return F.lit(self.source_id).cast("bigint").alias("source_id")

    def narrowed(self, columns: Iterable[str]) -> "Source":
        """Return a copy with only the given attributes, so that scans can prune the rest."""
        return replace(
            self, attributes={name: self.attributes[name] for name in columns}
        )


@dataclass(frozen=True)
class Feed:
    """A wide DataFrame in the standard schema, paired with its source definition.

    If ``arrival_seq`` is derived from file order, ``new_files`` holds the file offsets to persist.
    """

    source: Source
    rows: DataFrame
    new_files: DataFrame | None = None

    @classmethod
    def of(cls, source: Source, raw_df: DataFrame) -> "Feed":
        """Conform raw rows to the standard schema. Fails if a required column is missing."""
        derived_cols = {name: F.expr(sql) for name, sql in source.derived.items()}
        try:
            df = raw_df.withColumns(derived_cols)
        except AnalysisException as error:
            raise SourceError(
                f"Source {source.name} cannot derive a column: {error}"
            ) from error
        dtypes = dict(df.dtypes)
        required = [*source.standard_columns, *source.columns]
        if missing := [name for name in required if name not in dtypes]:
            raise SourceError(f"Source {source.name} lacks required columns: {missing}")
        casts = {
            name: F.col(name).cast(expected_type)
            for name, expected_type in source.standard_columns.items()
            if dtypes[name] != expected_type
        }
        return cls(source, df.withColumns(casts))

    def where(self, condition: Column) -> "Feed":
        """Return the feed filtered by a condition."""
        return Feed(self.source, self.rows.where(condition))


def enumerate_attributes(first_id: int, columns: Iterable[str]) -> dict[str, int]:
    """Assign consecutive attribute IDs to columns. Duplicate names keep their first position."""
    return {name: first_id + index for index, name in enumerate(dict.fromkeys(columns))}


def sources_from_json(text: str) -> list[Source]:
    """Parse source definitions from a JSON list of registry entries.

    Each entry requires ``source_id``, ``source_name``, ``update_frequency`` and
    ``business_columns``; ``source_description`` and ``derived`` are optional. As in the catalog,
    attribute IDs start at 1 and are ordered by source ID, then column position.
    """
    sources: list[Source] = []
    next_id = 1
    try:
        for entry in sorted(json.loads(text), key=lambda entry: entry["source_id"]):
            source = Source(
                source_id=entry["source_id"],
                name=entry["source_name"],
                cadence=entry["update_frequency"],
                attributes=enumerate_attributes(
                    next_id, entry["business_columns"] or ()
                ),
                description=entry.get("source_description"),
                derived=entry.get("derived", {}),
            )
            sources.append(source)
            next_id += len(source.attributes)
    except KeyError as error:
        raise SourceError(f"A registry entry lacks the field {error}") from error
    ids = {source.source_id for source in sources}
    names = {source.name for source in sources}
    if not len(ids) == len(names) == len(sources):
        raise SourceError("Two registry entries share an id or a name")
    return sources


def registry_table(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Convert source definitions to the registry DataFrame used to build the dimensions."""
    entries = [
        (
            src.source_id,
            src.name,
            src.description,
            src.cadence,
            src.target.name,
            src.columns,
        )
        for src in sources
    ]
    return inline_table(spark, entries, REGISTRY_SCHEMA)
