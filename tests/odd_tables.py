"""Generate random input tables from small value pools so that edge cases occur in combination.

All IDs, names and deliberately malformed strings are synthetic test data.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from attrhouse.sources.bank import BANK_SOURCES, CLIENT_CARDS


def _parse_dates(*iso_dates: str) -> list[dt.date]:
    return [dt.date.fromisoformat(iso_date) for iso_date in iso_dates]


# The last two IDs sort differently by code point and by UTF-16 code unit.
IDS = ["pooled"] * 6 + [
    "1",
    "10",
    "2",
    "02",
    "",
    " 1",
    "a",
    "A",
    "ж",
    "Ａ",
    "\U0001f600",
    None,
]
INVALID_PERIODS = [
    None,
    "",
    "2023-02-30",
    " 2023-01-31",
    "0000-01-01",
    "2023-01-31\n",
    "a/*'=%" * 30,
]
MONTHS = [
    "2022-12-31",
    "2023-01-31",
    "2023-02-15",
    "2023-02-28",
    "2023-03-31",
    "2023-10-31",
]
BOUNDS = [
    *(
        "0001-01-01",
        "2022-12-31",
        "2023-01-01",
        "2023-02-28",
        "2023-12-31",
        "2024-01-01",
    ),
    *(
        "2023-03-30",
        "2023-03-31",
        "2023-04-01",
        "2023-04-02",
        "2023-04-03",
        "2023-04-04",
    ),
    "9999-12-31",
]
NAMES = ["a_amt"] * 4 + [
    "A_AMT",
    "a_amt ",
    "b_qty",
    "c_dt",
    "attr_10",
    "",
    "ё" * 255,
    None,
]
LISTED_NAMES = [*NAMES, "ё" * 256]
TEXTS = [
    *(
        None,
        "",
        " ",
        "1",
        "1",
        "0",
        " 15 ",
        "+7",
        "1.0",
        "1.",
        ".5",
        "10.005",
        "-0.004",
        "1.25E7",
    ),
    *(
        "50000",
        "50000.00",
        "49999.99",
        "60000.123",
        "2147483648",
        "9999999999999999.995",
        "12,50",
    ),
    *("NaN", "١٢٣", "1\n", "2023-02-28", " 2023-02-28", "2023-02-30", "2023-2-8"),
]
HISTORY_DAYS = [
    *_parse_dates(
        "2024-01-21",
        "2024-01-22",
        "2024-02-21",
        "2024-02-22",
        "2024-02-23",
        "2024-03-22",
    ),
] * 2 + [None]
TIMESTAMPS = [
    dt.datetime(2024, 1, 31, 23, 59, 59, 999_999),
    dt.datetime(2024, 2, 22, 23, 20),
    dt.datetime(2024, 2, 23),
    dt.datetime(2024, 2, 25, 0, 10, 0, 500_000),
]
AMOUNTS = ["0", "0.5", "-3.25", "100", "100", "123456.78", "9999999999999999.99"]
PRICES = [None, 1.005, 2.675, -0.125, 12345678.9, 1e16, float("nan"), float("inf")]

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DATE = pa.date32()
TIME = pa.timestamp("us")
SOURCE_ID_POOL = (LONG, [1, 1, 1, 1, 2, 3, 7, 99, None])
LOADING_ID_POOL = (LONG, [1] * 5 + list(range(2, 12)) + [None])
FLAG_POOL = (INT, [0, 0, 0, 1, 1, 1, 2, None])


def write_tables(output_dir: Path, rows: int, seed: int) -> str:
    """Write all input tables as Parquet, sized relative to ``rows``, and return the directory."""
    rng = random.Random(seed)
    name_lists = [
        rng.choices(LISTED_NAMES, k=size) for size in (0, 1, 2, 3, 4, 6, 9)
    ] + [None]
    name_list_pool = (pa.list_(TEXT), name_lists)

    def write_random_table(
        name: str, key_column: str | None, num_rows: int, add_duplicates: bool, **pools
    ) -> None:
        columns = (
            {key_column: pa.array(rng.sample(range(5 * num_rows), num_rows), LONG)}
            if key_column
            else {}
        )
        for column, (data_type, pool) in pools.items():
            columns[column] = pa.array(rng.choices(pool, k=num_rows), data_type)
        duplicate_indices = (
            rng.choices(range(num_rows), k=num_rows // 4) if add_duplicates else []
        )
        row_indices = pa.array([*range(num_rows), *duplicate_indices], LONG)
        pq.write_table(
            pa.table(columns).take(row_indices), output_dir / f"{name}.parquet"
        )

    for source in BANK_SOURCES:
        periods = BOUNDS * 3 if source is CLIENT_CARDS else MONTHS * 5
        write_random_table(
            source.name,
            "arrival_seq",
            rows,
            add_duplicates=False,
            id=(TEXT, IDS),
            **{column: _get_business_column_pool(column) for column in source.columns},
            row_update_dtime=(TIME, [*TIMESTAMPS, None]),
            loading_id=LOADING_ID_POOL,
            row_hash_val=(TEXT, ["x", "x", "y", None]),
            **dict.fromkeys(source.period_columns, (TEXT, periods + INVALID_PERIODS)),
        )
    write_random_table(
        "attr_observations",
        "observation_id",
        2 * rows,
        add_duplicates=True,
        id=(TEXT, [*IDS, "stranger"]),
        source_id=SOURCE_ID_POOL,
        attribute_name=(TEXT, CLIENT_CARDS.columns * 3 + NAMES),
        observed_dt=(DATE, HISTORY_DAYS + _parse_dates("2023-04-03", "2024-01-01")),
        attribute_value=(TEXT, [None, "", "1", "1.0", "100.00"]),
        received_dtime=(TIME, TIMESTAMPS),
    )
    write_random_table(
        "lookup_requests",
        "request_id",
        rows,
        add_duplicates=True,
        id=(TEXT, [*IDS, "stranger"]),
        as_of_dt=(DATE, [*_parse_dates(*BOUNDS, *MONTHS), None]),
        defaulted=FLAG_POOL,
    )
    write_random_table(
        "stored_monthly_attrs",
        None,
        2 * rows,
        add_duplicates=True,
        client_id=(LONG, [3, 3, 3, 8, 20, 21, 40, 41, 77, None]),
        attribute_id=(INT, [5, 5, 5, 8, 15, 19, 24, 2, 0, 999, None]),
        report_dt=(TEXT, MONTHS * 2 + INVALID_PERIODS),
        attribute_value=(TEXT, TEXTS + ["1"] * 5),
        source_id=(LONG, [2, 2, 3, 99, None]),
        row_update_dtime=(TIME, [*TIMESTAMPS, None]),
        row_loading_id=LOADING_ID_POOL,
        row_hash_val=(TEXT, ["x", None]),
    )
    write_random_table(
        "load_attempts",
        "attempt_id",
        rows // 12,
        add_duplicates=True,
        loading_id=(LONG, [*range(1, 10), 50]),
        source_id=SOURCE_ID_POOL,
        source_report_dt=(TEXT, [*MONTHS, None]),
        load_start_dtime=(TIME, TIMESTAMPS),
        load_end_dtime=(TIME, [*TIMESTAMPS, None]),
        load_status=(
            TEXT,
            ["success"] * 2 + ["failed"] * 3 + ["SUCCESS", "running", None],
        ),
        rows_loaded=(LONG, [0, 17, 18, 19, None]),
        error_message=(TEXT, [None, "disk full\n" * 50]),
    )
    write_random_table(
        "dim_attributes_history",
        None,
        rows // 3,
        add_duplicates=True,
        source_id=SOURCE_ID_POOL,
        attribute_name=(TEXT, LISTED_NAMES),
        start_date=(DATE, HISTORY_DAYS),
        end_date=(DATE, HISTORY_DAYS + _parse_dates("9999-12-31") * 5),
        is_current=FLAG_POOL,
        is_deleted=FLAG_POOL,
    )
    write_random_table(
        "attribute_requests",
        "change_id",
        rows,
        add_duplicates=True,
        source_id=SOURCE_ID_POOL,
        attribute_name=(TEXT, LISTED_NAMES),
        change_kind=(TEXT, ["add", "retire"] * 6 + ["ADD", None]),
        effective_dt=(DATE, HISTORY_DAYS),
    )
    write_random_table(
        "attribute_listings",
        "listing_id",
        rows // 5,
        add_duplicates=True,
        source_id=SOURCE_ID_POOL,
        listed_dt=(DATE, HISTORY_DAYS),
        attribute_names=name_list_pool,
    )
    write_random_table(
        "orders",
        "o_orderkey",
        rows // 5,
        add_duplicates=False,
        o_custkey=(LONG, [1, 2, 10, -4, *range(20, 30), None]),
        o_orderstatus=(TEXT, ["O", "", None]),
        o_totalprice=(pa.float64(), PRICES),
        o_orderdate=(TIME, [*TIMESTAMPS, None]),
        o_orderpriority=(TEXT, ["5-LOW", None]),
    )
    write_random_table(
        "customer",
        "c_custkey",
        rows // 10,
        add_duplicates=False,
        c_name=(TEXT, NAMES),
        c_nationkey=FLAG_POOL,
        c_acctbal=(pa.float64(), PRICES),
        c_mktsegment=(TEXT, TEXTS),
    )

    stored_keys = {"pooled": 3, "2": 8, "": 20, "former": 21, "ж": 40}
    keys_table = pa.table(
        {"client_id": list(stored_keys.values()), "raw_client_id": list(stored_keys)}
    )
    pq.write_table(keys_table.slice(0, rows), output_dir / "stored_client_keys.parquet")
    pq.write_table(
        _build_registry_table(name_lists).slice(0, rows),
        output_dir / "source_registry.parquet",
    )
    return str(output_dir)


def _get_business_column_pool(column: str) -> tuple[pa.DataType, list]:
    if column.endswith("_amt"):
        return pa.decimal128(18, 2), [*map(Decimal, AMOUNTS), None]
    if column.endswith("_dt"):
        return DATE, [*_parse_dates("0001-01-01", "2020-02-29", "9999-12-31"), None]
    if column == "cc_stoplist":
        return TEXT, ["N", "N", "n", " N", "", "note " * 300, None]
    return INT, [0, 1, 1, -2, 10, None]


def _build_registry_table(name_lists: list) -> pa.Table:
    entries = [
        (
            source.source_id,
            source.name,
            source.description,
            source.cadence,
            source.target.name,
            source.columns,
        )
        for source in BANK_SOURCES
    ]
    entries += [
        (7 + n, f"other_{n}", None, "weekly", None, names)
        for n, names in enumerate(name_lists)
    ]
    fields = [
        "source_id",
        "source_name",
        "source_description",
        "update_frequency",
        "target_table",
    ]
    return pa.table(list(map(list, zip(*entries))), names=[*fields, "business_columns"])
