"""Edge case tests for column expressions. The malformed strings are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest

from attrhouse.functions.attributes import attribute_type
from attrhouse.functions.dates import (
    to_iso_date,
    month_label,
    parse_date,
    timestamp_literal,
)
from attrhouse.functions.values import as_text, parse_amount, parse_int
from attrhouse.operators.frames import inline_table
from tests.helpers import RUN_TIME, collect_sorted_rows


def apply_column_function(spark, function, inputs, data_type="STRING"):
    df = inline_table(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(collect_sorted_rows(df.withColumn("result", function("value"))))


def test_parse_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-1-01",
        "2023-01-1 ",
        "2023-01-01\n",
        "31.03.2023",
    ]
    expected = {text: text for text in valid} | dict.fromkeys([*invalid, None])
    assert apply_column_function(spark, parse_date, expected) == expected


def test_month_label_handles_malformed_and_null_periods(spark):
    expected = {"2023-02-28": "2023-02", "2023-02-30": "2023-02"}
    expected |= dict.fromkeys(["20230131", "2023-13-01", "../..", "", None], "undated")
    assert apply_column_function(spark, month_label, expected) == expected


def test_attribute_type_is_inferred_from_case_sensitive_suffix(spark):
    expected = {
        **dict.fromkeys(["x_dt", "x_from", "x_to"], "DATE"),
        **dict.fromkeys(["x_nflag", "x_nfalg", "x_qty"], "INT"),
        **dict.fromkeys(["xamt", "X_AMT", "x_amt ", "x_amt\n", ""], "STRING"),
        "_amt": "DECIMAL",
    }
    assert apply_column_function(spark, attribute_type, expected) == expected


def test_parse_int_accepts_only_signed_32_bit_ascii_integers(spark):
    expected = {"+007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "1.0", "1\n", "١٢٣", "-", ""])
    assert apply_column_function(spark, parse_int, expected) == expected


def test_parse_amount_rounds_half_away_from_zero_and_handles_extreme_exponents(spark):
    valid = {
        "10.005": "10.01",
        "-10.005": "-10.01",
        "1.25E7": "12500000",
        ".5": "0.5",
        "1.": "1",
    }
    valid |= {
        "0e50": "0",
        "1e-999999999": "0",
        "0.00" + "4" + "9" * 60: "0",
        "0" * 60 + "7": "7",
    }
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(
        ["9999999999999999.995", "1e999999999", "12,50", "NaN", ".", "1d"]
    )
    assert apply_column_function(spark, parse_amount, expected) == expected


def test_double_to_string_round_trip_is_lossless(spark):
    numbers = [
        0.0049,
        55.755826,
        1e17,
        12345678.9,
        -0.001,
        5e-324,
        1.7976931348623157e308,
        1 / 3,
    ]
    serialized = apply_column_function(spark, as_text, numbers, "DOUBLE")
    assert [float(serialized[number]) for number in numbers] == numbers


def test_timestamp_literal_truncates_to_seconds_and_normalizes_to_utc(
    spark, foreign_time_zone
):
    aware_run_time = RUN_TIME.replace(tzinfo=dt.timezone(dt.timedelta(hours=3)))
    for run_time, utc_hour in ((RUN_TIME, 12), (aware_run_time, 9)):
        df = spark.range(1).select(timestamp_literal(run_time))
        assert collect_sorted_rows(df) == [(dt.datetime(2024, 5, 1, utc_hour, 30, 45),)]


def test_to_iso_date_rejects_invalid_date():
    with pytest.raises(ValueError):
        to_iso_date("2023-02-30")
