"""Per-ticker risk and return statistics."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.windows import expanding_window, full_history_window
from barlake.operators.indicators import filter_valid_returns
from barlake.operators.market import is_non_constant
from barlake.operators.series import Columns, apply_per_ticker
from barlake.schemas import DATE, DOUBLE, INT, build_schema

TRADING_DAYS_PER_YEAR = 252
_DRAWDOWN_TOLERANCE = 1e-12


def summarize_risk(
    silver: DataFrame, min_returns: int = 20, tail_divisor: int = 20
) -> DataFrame:
    """Compute annualised return, volatility, Sharpe ratio and historical tail risk per ticker-year.

    The tail is the worst ``1 / tail_divisor`` of returns, rounded up to whole rows. Value at risk
    is the highest return in the tail and expected shortfall is its mean; losses are negative.
    """
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("ticker", "year").orderBy(daily_return)
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = F.row_number().over(rank_window) <= F.ceil(
        F.count("*").over(year_window) / tail_divisor
    )
    annual_return = TRADING_DAYS_PER_YEAR * F.avg(daily_return)
    volatility = math.sqrt(TRADING_DAYS_PER_YEAR) * F.stddev_samp(daily_return)
    return (
        filter_valid_returns(silver)
        .withColumn("tail_return", F.when(in_tail, daily_return))
        .groupBy("ticker", "year")
        .agg(
            F.count("*").alias("n_returns"),
            annual_return.alias("annual_return"),
            volatility.alias("annual_volatility"),
            F.when(
                is_non_constant(daily_return), F.try_divide(annual_return, volatility)
            ).alias("sharpe_ratio"),
            F.max("tail_return").alias("value_at_risk"),
            F.avg("tail_return").alias("expected_shortfall"),
        )
        .filter(F.col("n_returns") >= min_returns)
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates.

    Non-positive closes are ignored.
    """
    date = F.col("date")
    close = F.col("close")
    drawdown_depth = F.col("max_drawdown")
    is_trough = (drawdown_depth < 0) & (
        F.col("drawdown") <= drawdown_depth + _DRAWDOWN_TOLERANCE
    )
    is_peak = close == F.col("peak")
    return (
        bars.filter(close > 0)
        .withColumn("peak", F.max(close).over(expanding_window()))
        .withColumn("drawdown", close / F.col("peak") - 1)
        .withColumn("max_drawdown", F.min("drawdown").over(full_history_window()))
        .withColumn(
            "trough_date", F.min(F.when(is_trough, date)).over(full_history_window())
        )
        .groupBy("ticker")
        .agg(
            F.min(drawdown_depth).alias("max_drawdown"),
            F.max(F.when(is_peak & (date < F.col("trough_date")), date)).alias(
                "peak_date"
            ),
            F.min("trough_date").alias("trough_date"),
            F.min(F.when(is_peak & (date > F.col("trough_date")), date)).alias(
                "recovery_date"
            ),
        )
    )


def compute_weekday_seasonality(silver: DataFrame) -> DataFrame:
    """Aggregate returns, price range and volume by ticker and day of the week."""
    return silver.groupBy("ticker", "day_of_week").agg(
        F.count("*").alias("n_bars"),
        F.avg("daily_return").alias("mean_return"),
        F.avg((F.col("daily_return") > 0).cast("double")).alias("up_share"),
        F.avg("price_range").alias("mean_range"),
        F.avg("volume").alias("mean_volume"),
    )


def clip_return_outliers(silver: DataFrame, n_stddevs: float = 5.0) -> DataFrame:
    """Find the returns removed by iterative sigma clipping, with the iteration that removed each.

    A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats
    until no more outliers are found.
    """

    def sigma_clip(date: np.ndarray, daily_return: np.ndarray) -> Columns:
        removed_in = np.zeros(len(date), dtype=np.int32)
        remaining_idx = np.arange(len(date))
        while (
            len(remaining_idx) > 1 and np.ptp(values := daily_return[remaining_idx]) > 0
        ):
            is_outlier = abs(values - values.mean()) > n_stddevs * values.std(ddof=1)
            if not is_outlier.any():
                break
            removed_in[remaining_idx[is_outlier]] = removed_in.max() + 1
            remaining_idx = remaining_idx[~is_outlier]
        mask = removed_in > 0
        return {
            "date": date[mask],
            "daily_return": daily_return[mask],
            "removed_in": removed_in[mask],
        }

    returns = silver.filter(F.col("daily_return").isNotNull())
    output_schema = build_schema(date=DATE, daily_return=DOUBLE, removed_in=INT)
    return apply_per_ticker(
        returns, ["date", "daily_return"], sigma_clip, output_schema
    )
