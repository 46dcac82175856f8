"""Moving-average crossover detection and strategy backtests. Transaction costs are ignored."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.labels import BULLISH, NEUTRAL, SIGNAL_TOLERANCE, signal_label
from barlake.functions.numbers import relative_change
from barlake.functions.windows import ticker_window
from barlake.operators.indicators import MAX_VALID_RETURN, has_valid_return
from barlake.operators.ordering import median_of_ranked, rank_rows
from barlake.operators.series import Columns, apply_per_ticker
from barlake.schemas import DATE, DOUBLE, INT, LONG, build_schema

_NO_DATE = np.datetime64("NaT", "D")


def detect_crossover_events(
    daily: DataFrame, horizons: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return bars whose signal reverses the last non-neutral signal, with their forward returns."""
    lookback_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    trend = F.nullif(F.col("signal"), F.lit(NEUTRAL))
    forward_returns = {
        f"forward_{n}": relative_change(
            F.lead("close", n).over(ticker_window()), F.col("close")
        )
        for n in horizons
    }
    return (
        daily.withColumn("signal", _signal())
        .withColumns(
            {
                "last_trend": F.last(trend, ignorenulls=True).over(lookback_window),
                **forward_returns,
            }
        )
        .filter(trend != F.col("last_trend"))
        .select("ticker", "date", "signal", "close", "ma_7", "ma_30", *forward_returns)
    )


def backtest_crossover(daily: DataFrame) -> DataFrame:
    """Backtest holding only after bullish bars against buy-and-hold for each ticker."""
    is_held, was_held = (
        F.lag("is_bullish", n, False).over(ticker_window()) for n in (1, 2)
    )
    positions = daily.withColumn("is_bullish", _signal() == BULLISH).withColumns(
        {"is_held": is_held, "is_entry": is_held & ~was_held}
    )

    def compound_returns(condition: Column) -> Column:
        return F.product(F.when(condition, 1 + F.col("daily_return")).otherwise(1.0))

    return positions.groupBy("ticker").agg(
        F.count("*").alias("n_bars"),
        F.count_if("is_held").alias("n_held"),
        F.count_if("is_entry").alias("n_trades"),
        compound_returns(F.col("is_held") & has_valid_return()).alias(
            "strategy_growth"
        ),
        compound_returns(has_valid_return()).alias("hold_growth"),
    )


def sweep_crossover_lengths(
    silver: DataFrame,
    fast_lengths: Sequence[int] = (5, 7, 10, 20),
    slow_lengths: Sequence[int] = (30, 50, 100, 200),
) -> DataFrame:
    """Run the :func:`backtest_crossover` strategy per pair of lengths and aggregate across tickers.

    Spark recomputes a sliding window sum for every row (about 400 additions per bar for the default
    lengths), so each ticker's backtests are vectorised with NumPy instead.
    """
    fast, slow = np.array(list(product(fast_lengths, slow_lengths)), dtype=np.int32).T

    def run_backtests(close: np.ndarray, daily_return: np.ndarray) -> Columns:
        averages = {
            n: _moving_average(close, n) for n in {*fast_lengths, *slow_lengths}
        }
        spreads = np.array(
            [
                averages[fast_len] - averages[slow_len]
                for fast_len, slow_len in zip(fast, slow)
            ]
        )
        is_held = np.zeros(spreads.shape, dtype=bool)
        is_held[:, 1:] = spreads[:, :-1] > SIGNAL_TOLERANCE
        return_mask = is_held & (abs(daily_return) <= MAX_VALID_RETURN)
        return {
            "fast": fast,
            "slow": slow,
            "n_trades": (is_held[:, 1:] & ~is_held[:, :-1]).sum(axis=1),
            "n_held": is_held.sum(axis=1),
            "growth": np.where(return_mask, 1 + daily_return, 1.0).prod(axis=1),
        }

    output_schema = build_schema(
        fast=INT, slow=INT, n_trades=LONG, n_held=LONG, growth=DOUBLE
    )
    results = apply_per_ticker(
        silver, ["close", "daily_return"], run_backtests, output_schema
    )
    ranked = rank_rows(results, ["fast", "slow"], ["growth", "ticker"])
    return ranked.groupBy("fast", "slow").agg(
        F.count("*").alias("n_tickers"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("n_held").alias("n_held"),
        F.avg("growth").alias("mean_growth"),
        median_of_ranked("growth").alias("median_growth"),
    )


def _moving_average(close: np.ndarray, length: int) -> np.ndarray:
    sums = np.convolve(close, np.ones(length))[: len(close)]
    return sums / np.arange(1, len(close) + 1).clip(max=length)


def simulate_trailing_stop_trades(
    daily: DataFrame, stop_fraction: float = 0.1
) -> DataFrame:
    """Simulate trades that enter when the signal turns bullish and exit on a trailing stop.

    The stop triggers when the close falls ``stop_fraction`` below the highest close since entry.
    """
    output_schema = build_schema(
        entry_date=DATE,
        entry_close=DOUBLE,
        exit_date=DATE,
        exit_close=DOUBLE,
        peak_close=DOUBLE,
    )

    def simulate_trades(
        date: np.ndarray, close: np.ndarray, is_entry: np.ndarray
    ) -> Columns:
        trades, min_entry_idx = [], 0
        for entry_idx in np.flatnonzero(is_entry):
            if entry_idx < min_entry_idx:
                continue
            peaks = np.maximum.accumulate(close[entry_idx:])
            stop_offsets = np.flatnonzero(
                close[entry_idx + 1 :]
                <= SIGNAL_TOLERANCE + (1 - stop_fraction) * peaks[1:]
            )
            if not len(stop_offsets):
                trades.append(
                    (date[entry_idx], close[entry_idx], _NO_DATE, np.nan, peaks[-1])
                )
                break
            exit_idx = entry_idx + 1 + stop_offsets[0]
            trades.append(
                (
                    date[entry_idx],
                    close[entry_idx],
                    date[exit_idx],
                    close[exit_idx],
                    peaks[exit_idx - entry_idx],
                )
            )
            min_entry_idx = exit_idx + 1
        return dict(zip(output_schema.names, zip(*trades)))

    turns_bullish = F.col("is_bullish") & ~F.lag("is_bullish", 1, False).over(
        ticker_window()
    )
    signals = daily.withColumn("is_bullish", _signal() == BULLISH).withColumn(
        "is_entry", turns_bullish & (F.col("close") > 0)
    )
    return apply_per_ticker(
        signals, ["date", "close", "is_entry"], simulate_trades, output_schema
    )


def _signal() -> Column:
    return signal_label(F.col("ma_7"), F.col("ma_30"))
