"""Tests for parsing numbers, dates and amounts. The invalid inputs are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from crewmart.functions.text import (
    fold,
    parse_amount,
    parse_date,
    parse_integer,
    parse_time,
)
from crewmart.model import PLACEHOLDER_DATE
from tests.support import make_df, rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def assert_reads(request, spark):
    def check_parser(parser, valid_cases: dict, invalid_inputs: list[str]) -> None:
        expected = {None: None, **valid_cases, **dict.fromkeys(invalid_inputs)}
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            input_df = make_df(
                spark, "text string", [(text,) for text in expected]
            ).repartition(2)
            assert dict(rows(input_df.select("text", parser(col("text"))))) == expected

    return check_parser


def test_parses_integers(assert_reads):
    valid_cases = {
        "007": 7,
        " +7 ": 7,
        "-3": -3,
        "": 0,
        "  ": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "7.0",
        "1e3",
        "2147483648",
        "1 2",
        "+",
        "\t7",
        "7\n",
        "\xa07",
        "٧",
        "0x1f",
        "9" * 40,
    ]
    assert_reads(parse_integer, valid_cases | {"0" * 40 + "1": 1}, invalid_inputs)


def test_smallint_parsing_enforces_16_bit_range(assert_reads):
    assert_reads(
        lambda text: parse_integer(text, "smallint"),
        {"32767": 32767, "-32768": -32768},
        ["32768", "40000"],
    )


def test_parses_dates(assert_reads):
    valid_cases = {
        "05/01/2015": date(2015, 1, 5),
        " 1/2/2003 ": date(2003, 2, 1),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "01/01/0001": date(1, 1, 1),
        "": PLACEHOLDER_DATE,
        " ": PLACEHOLDER_DATE,
    }
    invalid_inputs = [
        "31/02/2019",
        "29/02/1900",
        "05/13/2021",
        "0/1/2020",
        "01/01/0000",
        "1/2/03",
        "1/2/12345",
    ]
    assert_reads(
        parse_date,
        valid_cases,
        [
            *invalid_inputs,
            "2015-01-05",
            "1/ 2/2003",
            "05/01/2015\n",
            "05/01/2015 10:00",
        ],
    )


def test_every_date_in_leap_cycle_round_trips(assert_reads):
    days = [date(2019, 1, 1) + timedelta(days=offset) for offset in range(1461)]
    assert_reads(
        parse_date, {f"{day.day}/{day.month}/{day.year}": day for day in days}, []
    )


def test_parses_amounts(assert_reads):
    valid_cases = {
        "1 234,56": 1234.56,
        "3650.45": 3650.45,
        "+2 750,5": 2750.5,
        "-11900": -11900.0,
        ",5": 0.5,
        "5,": 5.0,
    }
    valid_cases |= {"1e3": 1000.0, "2,5E+04": 25000.0, "": 0.0, "   ": 0.0}
    invalid_inputs = [
        "1.234,56",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "1e999",
        "2\xa0000",
        ",",
        "+",
        "e3",
        "1e",
        "0x1p3",
    ]
    assert_reads(parse_amount, valid_cases, invalid_inputs)


def test_parses_times(assert_reads):
    assert_reads(
        parse_time,
        {"00:00:00": "00:00:00", "23:59:59": "23:59:59"},
        ["24:00:00", "7:00:00", "07:00", ""],
    )


def test_fold_normalizes_only_case_and_trailing_spaces(assert_reads):
    assert_reads(
        fold,
        {
            "Sales  ": "sales",
            " CAFÉ": " café",
            "Ж\xa0": "ж\xa0",
            "a\t": "a\t",
            "  ": "",
        },
        [],
    )
