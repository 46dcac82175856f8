"""Tests for layers, reports and views on a dataset small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import dashboard, reports
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.rollups import to_gold_monthly
from barlake.operators.selections import filter_selection
from barlake.schemas import BAR, GOLD_DAILY, GOLD_MONTHLY
from tests.builders import make_bars, day, create_df, collect_tuples

# A weekend gap, a month and quarter boundary, a zero return, a one-bar ticker and a second year.
SAMPLE_BARS = [
    ("AAA", day("2025-03-27"), 99, 101, 98, 100, 1000),
    ("AAA", day("2025-03-28"), 101, 111, 100, 110, 2000),
    ("AAA", day("2025-03-31"), 109, 110, 98, 99, 3000),
    ("AAA", day("2025-04-01"), 100, 102, 97, 99, 1000),
    ("AAA", day("2025-04-02"), 99, 120, 99, 118.8, 2000),
    ("BBB", day("2025-03-31"), 40, 52, 40, 50, 2000),
    ("BBB", day("2025-04-01"), 50, 51, 39, 40, 9000),
    ("CCC", day("2024-12-31"), 10, 10, 10, 10, 500),
]
LAST_DAY = day("2025-04-02")
ALL_TICKERS = ["AAA", "BBB", "CCC"]


@pytest.fixture(scope="module")
def daily(spark):
    return to_gold_daily(to_silver(create_df(spark, BAR, SAMPLE_BARS[::-1])))


@pytest.fixture(scope="module")
def monthly(daily):
    return to_gold_monthly(daily)


def collect_rounded(df, *columns):
    """Collect rows as tuples, preserving order and rounding doubles to six decimal places."""
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in collect_tuples(df, *columns)
    ]


def test_computed_layers_have_the_declared_schemas(daily, monthly):
    assert daily.schema.simpleString() == GOLD_DAILY.simpleString()
    assert monthly.schema.simpleString() == GOLD_MONTHLY.simpleString()


def test_daily_metrics(daily):
    metric_columns = (
        "daily_return",
        "price_range",
        "day_of_week",
        "ma_7",
        "volatility_7",
    )
    assert collect_rounded(reports.preview(daily), *metric_columns) == [
        (None, 3, 5, 100, None),
        (0.1, 11, 6, 105, None),
        (-0.1, 12, 2, 103, 0.141421),
        (0, 5, 3, 102, 0.1),
        (0.2, 21, 4, 105.36, 0.129099),
        (None, 12, 2, 50, None),
        (-0.2, 12, 3, 45, None),
        (None, 0, 3, 10, None),
    ]


def test_monthly_bars(monthly):
    assert sorted(collect_rounded(monthly)) == [
        ("AAA", 2025, 3, 99, 111, 98, 99, 6000, 0, 0.141421, 3, 0),
        ("AAA", 2025, 4, 100, 120, 97, 118.8, 3000, 0.1, 0.141421, 2, 0.188),
        ("BBB", 2025, 3, 40, 52, 40, 50, 2000, None, None, 1, 0.25),
        ("BBB", 2025, 4, 50, 51, 39, 40, 9000, -0.2, None, 1, -0.2),
        ("CCC", 2024, 12, 10, 10, 10, 10, 500, None, None, 1, 0),
    ]


def test_daily_reports(daily):
    assert collect_rounded(reports.latest_close(daily)) == [
        ("AAA", LAST_DAY, 118.8),
        ("BBB", day("2025-04-01"), 40),
        ("CCC", day("2024-12-31"), 10),
    ]
    assert collect_rounded(reports.top_volatile(daily, as_of=LAST_DAY)) == [
        ("AAA", 0.123507),
        ("BBB", None),
    ]
    summary = reports.return_summary(daily, 2025)
    assert collect_rounded(summary) == [("AAA", 5, 20, -10), ("BBB", -20, -20, -20)]


def test_monthly_reports(monthly):
    returns = reports.build_monthly_return_report(monthly, 2025)
    assert collect_rounded(returns, "monthly_return_pct") == [
        (0,),
        (18.8,),
        (25,),
        (-20,),
    ]
    quarters = [
        ("BBB", "Q1", 25),
        ("AAA", "Q2", 18.8),
        ("AAA", "Q1", 0),
        ("BBB", "Q2", -20),
    ]
    assert collect_rounded(reports.quarterly_returns(monthly, 2025)) == quarters
    shares = collect_rounded(
        reports.volume_share(monthly, 2025), "month", "ticker", "volume_share_pct"
    )
    assert shares == [(3, "AAA", 75), (3, "BBB", 25), (4, "BBB", 75), (4, "AAA", 25)]


def test_trailing_days_filter_applies_only_a_lower_bound(daily):
    recent = reports.filter_trailing_days(daily, 1, as_of=day("2025-01-01"))
    assert recent.count() == len(SAMPLE_BARS)
    assert reports.filter_trailing_days(daily, 30).isEmpty()


def test_dashboard_controls(daily):
    assert collect_tuples(dashboard.list_tickers(daily)) == [
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]
    assert collect_tuples(dashboard.get_default_tickers(daily, 2)) == [
        ("AAA",),
        ("BBB",),
    ]
    assert collect_tuples(dashboard.get_date_bounds(daily)) == [
        (day("2024-12-31"), LAST_DAY)
    ]
    with pytest.raises(ValueError, match="at least one ticker"):
        filter_selection(daily, [])


def test_kpi_delta_uses_selection_and_return_uses_full_history(daily):
    def collect_kpi_labels(selection):
        labelled = dashboard.add_kpi_labels(dashboard.build_kpi_snapshot(selection))
        return sorted(collect_tuples(labelled, "ticker", "value_label", "delta_label"))

    assert collect_kpi_labels(filter_selection(daily, ALL_TICKERS)) == [
        ("AAA", "$118.80", "19.80 (20.00%)"),
        ("BBB", "$40.00", "-10.00 (-20.00%)"),
        ("CCC", "$10.00", "N/A"),
    ]
    single_day_df = filter_selection(daily, ALL_TICKERS, LAST_DAY, LAST_DAY)
    assert collect_kpi_labels(single_day_df) == [("AAA", "$118.80", "0.00 (20.00%)")]


def test_series_are_sorted_by_date_and_preserve_nulls(daily):
    selection = filter_selection(
        daily, ALL_TICKERS, day("2025-03-31"), day("2025-04-01")
    )
    returns = collect_rounded(
        dashboard.build_return_series(selection), "ticker", "daily_return"
    )
    assert returns == [("AAA", -0.1), ("BBB", None), ("AAA", 0), ("BBB", -0.2)]
    candles = dashboard.build_candlestick_series(selection, "BBB")
    assert collect_rounded(candles, "open", "ma_30") == [(40, 50), (50, 45)]


def test_heatmap(monthly):
    heatmap = dashboard.build_return_heatmap(monthly, ["CCC", "AAA"])
    assert heatmap.columns == ["ticker", "2024-12", "2025-03", "2025-04"]
    assert collect_rounded(heatmap) == [("AAA", None, 0, 0.188), ("CCC", 0, None, None)]


def test_latest_signals_fall_back_to_last_non_null_value(daily):
    null_close_df = daily.withColumn(
        "close", F.when(F.col("date") < LAST_DAY, F.col("close"))
    )
    latest = dashboard.get_latest_signals(filter_selection(null_close_df, ["AAA"]))
    assert collect_rounded(latest) == [
        ("AAA", LAST_DAY, 99, 105.36, 105.36, "🟡 NEUTRAL")
    ]


def test_signals_on_linear_trends_use_unrounded_averages(spark):
    step = np.arange(1, 41)
    closes = {
        "UP": step,
        "DOWN": 100 - step,
        "FLAT": 0 * step + 50.1,
        "SLOW": 50 + step / 1e5,
    }
    daily = to_gold_daily(to_silver(make_bars(spark, closes, "2024-12-02")))
    report = reports.ma_signals(daily, as_of=day("2025-01-24")).collect()
    rows = {
        ticker: [row for row in report[::-1] if row.ticker == ticker]
        for ticker in closes
    }
    trends = {"UP": "BULLISH", "DOWN": "BEARISH", "FLAT": "NEUTRAL", "SLOW": "BULLISH"}
    for ticker, trend in trends.items():
        assert [row.signal for row in rows[ticker]] == ["NEUTRAL"] * 7 + [trend] * 33
    assert (rows["UP"][-1].ma_7, rows["UP"][-1].ma_30) == (37, 25.5)
    assert (rows["SLOW"][-1].ma_7, rows["SLOW"][-1].ma_30) == (50, 50)
