"""Tests for column expressions on edge-case inputs."""

import datetime as dt
from decimal import Decimal
from itertools import product
from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from barlake.functions import dates, labels, numbers
from tests.builders import day, create_df, collect_tuples


def check(spark, function, input_types, expected):
    """Assert that a column function returns the expected result for each input.

    ``expected`` maps an argument, or a tuple of arguments, to the function's result.
    """
    arguments = [key if isinstance(key, tuple) else (key,) for key in expected]
    df = create_df(
        spark,
        ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types)),
        arguments,
    )
    results = collect_tuples(df.select(function(*map(F.col, df.columns))))
    assert {key: result for key, (result,) in zip(expected, results)} == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    def parse_with_python(text):
        try:
            return day(text) if day(text).isoformat() == text else None
        except ValueError:
            return None

    years = [
        "2024",
        "2025",
        "0000",
        "0001",
        "+202",
        "-202",
        " 202",
        "   2025",
        "+2025",
        "12025",
    ]
    suffixes = ("".join(chars) for chars in product("02- T\t", repeat=4))
    texts = [
        f"{year}-0{suffix}"[:n]
        for suffix in suffixes
        for year in years
        for n in (9, 10, 11)
    ]
    texts += [
        "2024-02-29",
        "2025-02-29",
        "2025-13-01",
        "2025-01-02\n",
        "2025-01-0２",
        "2025-1-1 5",
    ]
    check(
        spark,
        dates.parse_date,
        ["string"],
        {text: parse_with_python(text) for text in texts},
    )


def test_calendar_labels(spark):
    quarters = {0: None, 1: "Q1", 3: "Q1", 4: "Q2", 12: "Q4", 13: None, None: None}
    check(spark, dates.quarter_label, ["int"], quarters)
    check(
        spark,
        dates.period_label,
        ["int", "int"],
        {(2025, 3): "2025-03", (2025, None): None},
    )
    check(
        spark, dates.day_of_week, ["date"], {day("2025-03-30"): 1, day("2025-03-29"): 7}
    )
    check(spark, dates.format_date, ["date"], {day("2025-03-04"): "2025-03-04"})


def test_weekdays_between_matches_numpy(spark):
    days = [day("2000-12-20") + dt.timedelta(n) for n in range(25)]
    pairs = [(start, end) for start, end in product(days, days) if start < end]
    expected = {
        pair: np.busday_count(pair[0] + dt.timedelta(1), pair[1]) for pair in pairs
    }
    check(spark, dates.weekdays_between, ["date", "date"], expected)


def test_hour_start_does_not_shift_timestamps_in_dst_gap(spark):
    expected = {dt.datetime(2026, 3, 8, 2, 59, 59): dt.datetime(2026, 3, 8, 2)}
    check(spark, dates.hour_start, ["timestamp_ntz"], expected)


def test_numbers_are_parsed_strictly(spark):
    valid = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1.5E+03": 1500.0,
        "1e-999": 0.0,
    }
    invalid = dict.fromkeys(
        ["", " ", ".", "NaN", "inf", "1,0", "$1", "1f", "1\n", "1e999", "١", None]
    )
    check(spark, numbers.parse_number, ["string"], valid | invalid)
    check(spark, numbers.parse_whole_number, ["string"], invalid)


def test_parse_whole_number_preserves_precision(spark):
    mantissas = [
        "0",
        "2.7",
        ".9",
        "0012.50",
        "9007199254740993.7",
        str(2**63 - 1),
        str(2**63),
    ]
    mantissas += ["2.99999999999999999999", "0.99999999999999999999", "." + "9" * 60]
    exponents = ["", "e0", "e1", "E+03", "e-1", "e18", "e-30", "e400"]
    texts = map("".join, product(["", "-", "+"], mantissas, exponents))
    exact = {text: int(Decimal(text)) for text in texts}
    expected = {text: n if -(2**63) <= n < 2**63 else None for text, n in exact.items()}
    extreme_exponents = {"1e" + "9" * 30: None, "1e-" + "9" * 30: 0, "0e" + "9" * 30: 0}
    check(spark, numbers.parse_whole_number, ["string"], expected | extreme_exponents)


def test_truncate_to_long_returns_null_when_out_of_range(spark):
    expected = {
        2.9: 2,
        -2.9: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        nan: None,
        -inf: None,
    }
    check(spark, numbers.truncate_to_long, ["double"], expected)


def test_round_value_rounds_near_ties_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        1.0049999999: 1.01,
        -1.0049999999: -1.01,
        1.004999: 1.0,
        None: None,
    }
    check(spark, lambda value: numbers.round_value(value, 2), ["double"], expected)


def test_format_two_decimals(spark):
    expected = {
        118.8: "118.80",
        1234567.125: "1234567.13",
        -0.001: "-0.00",
        0.0: "0.00",
        None: None,
    }
    check(spark, labels.format_two_decimals, ["double"], expected)


def test_signals_are_neutral_for_float_error_and_missing_averages(spark):
    neutral = dict.fromkeys([(1 + 1e-12, 1.0), (nan, 1.0), (1.0, None)], "🟡 NEUTRAL")
    badges = {(1.000001, 1.0): "🟢 BULLISH", (1.0, 2.0): "🔴 BEARISH", **neutral}
    check(spark, labels.signal_badge, ["double", "double"], badges)
    plain_labels = {averages: badge[2:] for averages, badge in badges.items()}
    check(spark, labels.signal_label, ["double", "double"], plain_labels)
