"""Tests for the cleaning rules. All reports, including their deliberately invalid values, are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions.parsing import parse_clock_time, parse_number, parse_integer
from blotter.operators.bounded import create_local_df
from blotter.sources.schemas import RAW_REPORTS
from blotter.sources.tables import read_table
from tests.helpers import column, make_df, rows

AS_OF = datetime(2025, 1, 1)


def reports(spark, **columns):
    return make_df(
        spark,
        RAW_REPORTS,
        **{"line_no": range(len(next(iter(columns.values())))), **columns}
    )


def parse_texts(spark, parser, texts):
    parsed_df = create_local_df(spark, zip(texts), "text string").select(
        "text", parser(F.col("text")).alias("value")
    )
    return dict(zip(*parsed_df.toArrow().to_pydict().values()))


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        " 12 ": 12,
        "+3.": 3,
        "-.5": -0.5,
        "3.4e1": 34,
        "0130.0": 130,
        "1E-2": 0.01,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "Infinity",
        "34F",
        "1d",
        "41,5",
        "0x10",
        "1e",
        "1e999",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    assert parse_texts(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_integer_preserves_precision_and_rejects_overflow(spark):
    valid = {
        "7.0": 7,
        " +7 ": 7,
        "7e2": 700,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["7.5", "0.5", "1e-30", str(2**63), "1e30", "seven", None]
    assert parse_texts(
        spark, lambda text: parse_integer(text, "bigint"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
    int32_cases = {"2147483647.0": 2**31 - 1, "2147483648": None, "2147483648.0": None}
    assert (
        parse_texts(spark, lambda text: parse_integer(text, "int"), int32_cases)
        == int32_cases
    )


def test_parse_clock_time_accepts_only_the_expected_format(spark):
    valid = {
        "03/01/2020 12:00:00 AM": datetime(2020, 3, 1, tzinfo=UTC),
        "2/29/2020 1:02:03 pM": datetime(2020, 2, 29, 13, 2, 3, tzinfo=UTC),
        "10/10/1582 12:30:00 PM": datetime(1582, 10, 10, 12, 30, tzinfo=UTC),
    }
    invalid = [
        "2/29/2021 1:00:00 AM",
        "13/1/2020 1:00:00 AM",
        "1/1/2020 0:00:00 AM",
        "1/1/2020 17:45:00 PM",
        "1/1/2020 1:00:60 AM",
        "1/1/20 1:00:00 AM",
        "1/1/0000 1:00:00 AM",
        " 1/1/2020 1:00:00 AM",
        "1/1/2020 1:00:00 AM\n",
        "2020-01-02T00:00:00",
    ]
    assert parse_texts(
        spark, parse_clock_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
