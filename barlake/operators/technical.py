"""Additional technical indicators that are not stored in the gold table."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.labels import SIGNAL_TOLERANCE
from barlake.functions.windows import ticker_window, trailing_window
from barlake.operators.indicators import SLOW, add_moving_averages
from barlake.operators.series import Columns, apply_per_ticker
from barlake.schemas import BOOLEAN, DATE, DOUBLE, build_schema


def compute_ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its signal line."""
    names = (f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal")

    def compute_indicators(date: np.ndarray, close: np.ndarray) -> Columns:
        fast_ema = _exponential_moving_average(close, 2 / (fast + 1))
        slow_ema = _exponential_moving_average(close, 2 / (slow + 1))
        macd = fast_ema - slow_ema
        return dict(
            zip(
                names,
                (
                    fast_ema,
                    slow_ema,
                    macd,
                    _exponential_moving_average(macd, 2 / (signal + 1)),
                ),
            ),
            date=date,
        )

    output_schema = build_schema(date=DATE, **dict.fromkeys(names, DOUBLE))
    return apply_per_ticker(bars, ["date", "close"], compute_indicators, output_schema)


def compute_rsi_and_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range; both are null for the first ``length`` bars."""
    rsi_col = f"rsi_{length}"
    atr_col = f"atr_{length}"

    def wilder_smooth(values: np.ndarray) -> np.ndarray:
        smoothed = np.full(len(values) + 1, np.nan)
        if len(values) >= length:
            smoothed[length:] = _exponential_moving_average(
                np.r_[values[:length].mean(), values[length:]], 1 / length
            )
        return smoothed

    def compute_indicators(
        date: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray
    ) -> Columns:
        high = high[1:]
        low = low[1:]
        prev_close = close[:-1]
        delta = np.diff(close)
        true_range = np.maximum.reduce(
            [high - low, abs(high - prev_close), abs(low - prev_close)]
        )
        avg_gain = wilder_smooth(delta.clip(min=0))
        avg_loss = wilder_smooth((-delta).clip(min=0))
        with np.errstate(invalid="ignore"):
            return {
                "date": date,
                rsi_col: 100 * avg_gain / (avg_gain + avg_loss),
                atr_col: wilder_smooth(true_range),
            }

    output_schema = build_schema(date=DATE, **{rsi_col: DOUBLE, atr_col: DOUBLE})
    return apply_per_ticker(
        bars, ["date", "high", "low", "close"], compute_indicators, output_schema
    )


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def compute_rolling_high_low(bars: DataFrame, days: int = 364) -> DataFrame:
    """Compute the rolling high and low over the trailing ``days`` days and flag new highs and lows.

    A Spark window would rescan the whole year for every bar; a pandas rolling max takes one pass.
    """

    def compute_extrema(date: np.ndarray, high: np.ndarray, low: np.ndarray) -> Columns:
        signed_prices = pd.DataFrame(
            np.column_stack([high, -low]), index=pd.DatetimeIndex(date)
        )
        prior_max = signed_prices.rolling(f"{days}D", closed="left").max().to_numpy()
        prior_high = prior_max[:, 0]
        prior_low = -prior_max[:, 1]
        return {
            "date": date,
            "high_52w": np.fmax(high, prior_high),
            "low_52w": np.fmin(low, prior_low),
            "is_new_high": high > prior_high,
            "is_new_low": low < prior_low,
        }

    output_schema = build_schema(
        date=DATE,
        high_52w=DOUBLE,
        low_52w=DOUBLE,
        is_new_high=BOOLEAN,
        is_new_low=BOOLEAN,
    )
    return apply_per_ticker(
        bars, ["date", "high", "low"], compute_extrema, output_schema
    )


def detect_band_breakouts(
    bars: DataFrame, length: int = SLOW, n_stddevs: float = 2.0
) -> DataFrame:
    """Return bars that close outside the Bollinger Bands, skipping incomplete windows.

    The bands lie ``n_stddevs`` sample standard deviations above and below the moving average.
    """
    average = F.col(f"ma_{length}")
    with_bands = add_moving_averages(bars, [length]).withColumns(
        {
            "band_width": n_stddevs
            * F.stddev_samp("close").over(trailing_window(length)),
            "bar_number": F.row_number().over(ticker_window()),
        }
    )
    is_breakout = (
        F.abs(F.col("close") - average) > F.col("band_width") + SIGNAL_TOLERANCE
    )
    side = F.when(F.col("close") > average, "above").otherwise("below")
    breakouts = with_bands.where((F.col("bar_number") >= length) & is_breakout)
    return breakouts.select(
        "ticker", "date", "close", average, "band_width", side.alias("side")
    )


def detect_volume_spikes(
    silver: DataFrame, length: int = SLOW, multiplier: float = 3.0
) -> DataFrame:
    """Return bars with at least ``multiplier`` times the median volume of the prior ``length`` bars."""
    prior_volumes = F.collect_list("volume").over(
        ticker_window().rowsBetween(-length, -1)
    )
    candidates = (
        silver.withColumn("earlier", prior_volumes)
        .where(F.size("earlier") == length)
        .where(F.col("volume") >= multiplier * F.array_min("earlier"))
        .withColumn("earlier", F.sort_array("earlier"))
    )
    median_low, median_high = (
        F.get("earlier", i).cast("double") for i in ((length - 1) // 2, length // 2)
    )
    median_volume = F.col("usual_volume")
    return (
        candidates.withColumn("usual_volume", (median_low + median_high) / 2)
        .where((median_volume > 0) & (F.col("volume") >= multiplier * median_volume))
        .withColumn("volume_ratio", F.try_divide("volume", median_volume))
        .select(
            "ticker", "date", "volume", "usual_volume", "volume_ratio", "daily_return"
        )
    )
