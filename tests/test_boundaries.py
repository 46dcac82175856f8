"""Boundary tests for the analytics operators, using small inputs with hand-computed results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from barlake.operators import (
    feed,
    market,
    reports,
    restatements,
    risk,
    rollups,
    sessions,
    strategies,
    technical,
)
from barlake.operators.cleaning import add_year_month
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.revisions import build_revision_history
from barlake.schemas import (
    BAR,
    EXCHANGE_CALENDAR,
    FEED,
    RAW_BAR,
    SELECTIONS,
    TICKER_EXCHANGES,
)
from barlake.similarity.portfolios import compute_selection_growth
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.streaming.alerts import CrossoverAlerts
from tests.builders import make_bars, day, create_df, collect_tuples


def make_flat_bar(ticker, date, close, volume=1):
    return (ticker, date, *[float(close)] * 4, volume)


def make_bars_by_date(spark, **closes):
    """Build a bars DataFrame from a ``{date: close}`` mapping per ticker."""
    rows = [
        make_flat_bar(ticker, day(date), close)
        for ticker in closes
        for date, close in closes[ticker].items()
    ]
    return create_df(spark, BAR, rows)


def make_gold_with_signals(spark, closes, signals):
    """Build daily gold rows from 1 January; ``+`` is bullish, ``-`` bearish and ``0`` neutral."""
    bars = make_bars_by_date(
        spark, A={f"2025-01-{n:02d}": close for n, close in enumerate(closes, 1)}
    )
    ma_spreads = F.lit([float("-0+".index(signal) - 1) for signal in signals])
    return to_silver(bars).withColumns(
        {"ma_7": ma_spreads[F.day("date") - 1], "ma_30": F.lit(0.0)}
    )


def test_ema_is_seeded_with_first_close(spark):
    result = technical.compute_ema_macd(make_bars(spark, {"A": [10, 361]})).orderBy(
        "date"
    )
    assert [row[2:] for row in collect_tuples(result)] == [
        (10, 10, 0, 0),
        approx((64, 36, 28, 5.6)),
    ]


def test_rsi_and_atr_start_at_bar_15(spark):
    bars = make_bars(spark, {"A": [*range(100, 115), 101], "FLAT": [5] * 15})
    result = technical.compute_rsi_and_atr(bars).orderBy("ticker", "date")
    values = collect_tuples(result, "rsi_14", "atr_14")
    assert values[13:16] == [(None, None), (100, 1), approx((50, 26 / 14))]
    assert values[-1] == (None, 0)


def test_rolling_high_lookback_includes_day_364_and_excludes_day_365(spark):
    bars = make_bars_by_date(
        spark, A={"2025-01-01": 9, "2025-12-31": 5, "2026-01-01": 6, "2026-01-02": 6}
    )
    assert [
        row[2:]
        for row in collect_tuples(
            technical.compute_rolling_high_low(bars).orderBy("date")
        )
    ] == [
        (9, 9, False, False),
        (9, 5, False, True),
        (6, 5, True, False),
        (6, 5, False, False),
    ]


def test_band_breakout_requires_30_bars(spark):
    bars = make_bars(
        spark, {"A": [10] * 29 + [40], "EARLY": [10] * 28 + [40], "FLAT": [10] * 31}
    )
    breakouts = collect_tuples(technical.detect_band_breakouts(bars).drop("date"))
    assert breakouts == [("A", 40, 11, approx(2 * math.sqrt(30)), "above")]


def test_volume_spike_requires_3x_median_of_previous_30_bars(spark):
    volumes = {
        "A": [10, 20] * 15 + [45],
        "LESS": [10, 20] * 15 + [44],
        "EARLY": [1] * 29 + [99],
    }
    rows = [
        make_flat_bar(ticker, dt.date(2025, 1, n), 1, volume)
        for ticker in volumes
        for n, volume in enumerate(volumes[ticker], 1)
    ]
    spikes = technical.detect_volume_spikes(to_silver(create_df(spark, BAR, rows)))
    assert collect_tuples(spikes) == [("A", day("2025-01-31"), 45, 15, 3, 0)]


def test_crossovers_skip_neutral_bars_and_positions_lag_one_bar(spark):
    daily = make_gold_with_signals(spark, [10, 10, 15, 15, 30, 15, 12], "0+0+0-+")
    assert collect_tuples(
        strategies.detect_crossover_events(daily), F.day("date"), "signal"
    ) == [
        (6, "BEARISH"),
        (7, "BULLISH"),
    ]
    # The position is held on days 3 and 5. Day 5's 100% return is excluded; 50% returns are valid.
    assert collect_tuples(strategies.backtest_crossover(daily)) == [
        ("A", 7, 2, 2, 1.5, approx(0.6))
    ]


def test_trailing_stop_exits_at_exact_stop_price_without_same_bar_reentry(spark):
    daily = make_gold_with_signals(spark, [80, 100, 90.01, 90, 50, 60, 70], "++-+-++")
    assert collect_tuples(strategies.simulate_trailing_stop_trades(daily)) == [
        ("A", day("2025-01-01"), 80, day("2025-01-04"), 90, 100),
        ("A", day("2025-01-06"), 60, None, None, 70),
    ]


def test_breadth_top_movers_index_and_portfolio_growth(spark):
    closes = {"A": [10, 15, 15], "B": [10, 15, 12], "C": [10, 9, 90]}
    daily = to_gold_daily(to_silver(make_bars(spark, closes)))
    breadth = collect_tuples(
        market.compute_market_breadth(daily), "n_up", "n_down", "advance_decline"
    )
    assert breadth == [(0, 0, 0), (2, 1, 1), (1, 1, 1)]
    movers = market.get_daily_top_movers(daily, k=1).filter(F.day("date") == 2)
    assert dict(collect_tuples(movers, "board", "ticker")) == {
        "gainers": "A",
        "losers": "C",
        "active": "A",
    }
    expected_levels = [(3, approx(130)), (2, approx(117))]
    assert (
        collect_tuples(market.compute_market_index(daily), "n_returns", "index_level")
        == expected_levels
    )
    selections = create_df(
        spark, SELECTIONS, [(1, ["A", "B", "B"], day("2025-01-03"), None, None)]
    )
    assert collect_tuples(
        compute_selection_growth(daily, selections), "n_tickers", "portfolio_value"
    ) == [(2, 90)]


def test_momentum_deciles_break_ties_by_ticker(spark):
    rows = [
        (f"T{n:02d}", 2025, m, float(n * (m == 4)))
        for n in range(11)
        for m in range(1, 5)
    ]
    rows += [("GAP", 2025, month, 1.0) for month in (1, 2, 3, 5)]
    monthly = create_df(
        spark, "ticker string, year int, month int, monthly_return double", rows
    )
    expected = [(2025, 4, 1, 2, 0.5)] + [(2025, 4, n, 1, n) for n in range(2, 11)]
    assert sorted(collect_tuples(market.compute_momentum_deciles(monthly))) == expected


def test_max_drawdown_uses_first_tied_trough_and_recovers_at_peak_price(spark):
    drawdowns = risk.max_drawdown(
        make_gold_with_signals(spark, [10, 10, 5, 0, 5, 10], "000000")
    )
    assert collect_tuples(drawdowns) == [
        ("A", -0.5, day("2025-01-02"), day("2025-01-03"), day("2025-01-06"))
    ]


@pytest.mark.parametrize(
    "n, tail", [(19, []), (20, [(-0.3, -0.3)]), (21, [(-0.1, -0.2)])]
)
def test_tail_risk_uses_worst_5_percent_of_returns_rounded_up(spark, n, tail):
    rows = [
        ("A", 2025, daily_return)
        for daily_return in [-0.3, -0.1, -0.6, *[0.0] * (n - 2)]
    ]
    summary = risk.summarize_risk(
        create_df(spark, "ticker string, year int, daily_return double", rows)
    )
    assert collect_tuples(summary, "value_at_risk", "expected_shortfall") == tail


def test_weeks_span_year_boundary_but_quarters_do_not(spark):
    bars = make_bars_by_date(
        spark,
        A={"2024-12-29": 4, "2024-12-30": 5, "2025-01-05": 6},
        B={"2024-10-01": 0},
    )
    weekly = rollups.resample_bars(bars).filter("grain = 'week' AND ticker = 'A'")
    assert sorted(
        collect_tuples(weekly, "period_start", "open", "close", "close_change")
    ) == [
        (day("2024-12-23"), 4, 4, None),
        (day("2024-12-30"), 5, 6, 0.5),
    ]
    top_performers = reports.get_quarterly_top_performers(
        rollups.monthly_bars(add_year_month(bars))
    )
    assert sorted(collect_tuples(top_performers)) == [
        (2024, "Q4", 1, "A", 0.25, 2),
        (2025, "Q1", 1, "A", 0, 1),
    ]


def test_month_end_volatility_ranking_uses_30_day_lookback(spark):
    rows = [
        ("A", day(date), volatility)
        for date, volatility in [("2025-01-28", 0.9), ("2025-01-29", 0.1)]
    ]
    daily = create_df(spark, "ticker string, date date, volatility_30 double", rows)
    ranking = reports.compute_top_volatile_history(
        daily, day("2025-01-01"), day("2025-12-31")
    )
    expected = [(day("2025-01-31"), 1, "A", 0.5), (day("2025-02-28"), 1, "A", 0.1)]
    assert sorted(collect_tuples(ranking)) == expected


def test_missing_sessions_exclude_holidays(spark):
    closes = dict.fromkeys(["2025-01-01", "2025-01-03", "2025-01-07"], 1)
    bars = make_bars_by_date(spark, A=closes, UNKNOWN=closes)
    calendar_rows = [
        (7, dt.date(2025, 1, n), n in (3, 4, 6, 8, 9)) for n in range(1, 10)
    ]
    calendar = create_df(
        spark, EXCHANGE_CALENDAR, calendar_rows * 2 + [(7, day("2025-01-04"), False)]
    )
    listings = create_df(
        spark, TICKER_EXCHANGES, [(1, "A", 8), (2, "A", 7), (3, "A", None)]
    )
    gaps = sessions.find_missing_sessions(
        bars, listings, calendar, day("2025-01-01"), day("2025-01-09")
    )
    assert sorted(collect_tuples(gaps)) == [
        (
            "A",
            7,
            day("2025-01-03"),
            day("2025-01-07"),
            2,
            day("2025-01-04"),
            day("2025-01-06"),
        ),
        ("A", 7, day("2025-01-07"), None, 1, day("2025-01-08"), day("2025-01-08")),
        ("UNKNOWN", None, day("2025-01-07"), None, None, None, None),
    ]


def test_crossover_sweep_lags_positions_one_bar_and_skips_invalid_returns(spark):
    bars = make_bars(
        spark, {"A": [10, 11, 22, 11, 12, 15], "B": [5, 5], "C": [8, 10, 15]}
    )
    result = strategies.sweep_crossover_lengths(
        to_silver(bars), fast_lengths=[1], slow_lengths=[2]
    )
    assert collect_tuples(result) == [
        (1, 2, 3, 3, 4, approx((0.5 * 1.25 + 1 + 1.5) / 3), 1)
    ]


def test_market_beta_is_two_when_only_other_ticker_is_flat(spark):
    silver = to_silver(make_bars(spark, {"A": [64, 80, 60, 75], "B": [5] * 4}))
    betas = market.compute_market_beta(silver, min_returns=3)
    assert sorted(collect_tuples(betas, "ticker", "beta", "alpha", "correlation")) == [
        ("A", approx(2), approx(0), approx(1)),
        ("B", approx(0), approx(0), None),
    ]
    assert collect_tuples(market.compute_market_beta(silver, min_returns=4)) == []


def test_weekday_up_share_denominator_excludes_first_bar_and_includes_zero_returns(
    spark,
):
    closes = {"2025-01-05": 10, "2025-01-12": 15, "2025-01-19": 15, "2025-01-25": 12}
    seasonality = risk.compute_weekday_seasonality(
        to_silver(make_bars_by_date(spark, A=closes))
    )
    assert sorted(
        collect_tuples(seasonality, "day_of_week", "n_bars", "mean_return", "up_share")
    ) == [
        (1, 3, 0.25, 0.5),
        (7, 1, approx(-0.2), 0),
    ]


def test_outlier_needs_27_returns_and_is_masked_for_one_pass_by_larger_outlier(spark):
    closes = {"A": [10] * 26 + [11], "B": [10] * 27 + [11], "C": [10] * 27 + [11, 1100]}
    outliers = risk.clip_return_outliers(to_silver(make_bars(spark, closes)))
    assert sorted(collect_tuples(outliers, "ticker", "removed_in", "daily_return")) == [
        ("B", 1, approx(0.1)),
        ("C", 1, approx(99)),
        ("C", 2, approx(0.1)),
    ]


def test_restatement_summary_counts_added_removed_changed_and_unchanged_bars(spark):
    old_bars, new_bars = (
        create_df(
            spark,
            RAW_BAR,
            [make_flat_bar("A", f"2025-01-0{n}", close) for n, close in closes.items()],
        )
        for closes in ({1: 8, 2: 8, 3: 8}, {2: 4, 3: 8, 4: 8})
    )
    tickers = create_df(spark, "ticker string", [("A",)])
    summary = restatements.summarize_restatements(
        restatements.align_old_and_new_bars(old_bars, new_bars, tickers), tickers
    )
    assert collect_tuples(summary) == [
        ("A", 1, 1, 1, 1, day("2025-01-02"), day("2025-01-02"), 0.5)
    ]


def test_detects_split_and_dividend_dates_and_ignores_bad_tick(spark):
    closes = [49, 49, 4900, 49, 49, 98, 98, 98]
    stored, refetched = (
        make_gold_with_signals(spark, prices, "0" * 8) for prices in ([100] * 8, closes)
    )
    assert collect_tuples(restatements.detect_adjustment_events(stored, refetched)) == [
        ("A", day("2025-01-05"), day("2025-01-06"), 0.5, "split"),
        ("A", day("2025-01-08"), None, 0.98, "dividend"),
    ]


def test_revision_history_skips_unchanged_values_and_as_of_is_inclusive(spark):
    times = [dt.datetime(2026, 1, 5, 9, minute) for minute in range(4)]
    rows = [
        (9 - n, times[n], *make_flat_bar("A", "2026-01-05", close))
        for n, close in enumerate([1, 1, 2, 1])
    ]
    messages = create_df(spark, FEED, rows)
    assert sorted(
        collect_tuples(
            build_revision_history(messages), "version", "valid_from", "valid_to"
        )
    ) == [
        (1, times[0], times[2]),
        (2, times[2], times[3]),
        (3, times[3], None),
    ]
    assert collect_tuples(feed.get_bars_as_of(messages, times[2]), "close") == [(2,)]


def test_correction_retracts_alert_and_stale_message_does_not_restore_it(spark, root):
    lake = Lake(spark, root, buckets=2)
    lake.silver.overwrite(to_silver(make_bars(spark, {"A": [10] * 7 + [9]})))
    job = CrossoverAlerts(lake)
    for batch_id, (hour, close, n_alerts) in enumerate(
        [(9, 99, 1), (11, 9, 0), (10, 99, 0)]
    ):
        message = (
            batch_id,
            dt.datetime(2025, 2, 3, hour),
            *make_flat_bar("A", "2025-02-03", close),
        )
        job.apply(create_df(spark, FEED, [message]), batch_id, Scratch(spark))
        assert (
            collect_tuples(job.read())
            == [("A", day("2025-02-03"), "BULLISH", 99)] * n_alerts
        )
