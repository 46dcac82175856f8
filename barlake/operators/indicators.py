"""Per-bar metrics for the silver and daily gold tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import day_of_week
from barlake.functions.numbers import relative_change
from barlake.functions.windows import ticker_window, trailing_window, previous_close
from barlake.operators.cleaning import add_year_month, add_ingestion_timestamp

# Window sizes, in bars, for the fast and slow rolling metrics.
FAST, SLOW = 7, 30

# Absolute daily returns above this are treated as bad ticks and excluded from statistics.
MAX_VALID_RETURN = 0.5


def to_silver(bars: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Build silver rows from cleaned bars."""
    return add_ingestion_timestamp(add_bar_metrics(bars), run_time)


def to_gold_daily(silver: DataFrame) -> DataFrame:
    """Build daily gold rows from silver rows."""
    return add_rolling_volatility(add_moving_averages(silver))


def add_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add year, month, daily return, price range and day-of-week columns."""
    with_metrics = price_range(daily_return(add_year_month(bars)))
    return with_metrics.withColumn("day_of_week", day_of_week(F.col("date")))


def daily_return(bars: DataFrame) -> DataFrame:
    """Add the fractional change from the previous close; null if that close is missing or 0."""
    return bars.withColumn(
        "daily_return", relative_change(F.col("close"), previous_close())
    )


def price_range(bars: DataFrame) -> DataFrame:
    """Add ``price_range``, the high minus the low."""
    return bars.withColumn("price_range", F.col("high") - F.col("low"))


def add_moving_averages(
    bars: DataFrame, window_sizes: Sequence[int] = (FAST, SLOW)
) -> DataFrame:
    """Add ``ma_n``, the mean close over the last ``n`` bars, allowing partial windows."""
    return bars.withColumns(
        {f"ma_{n}": F.avg("close").over(trailing_window(n)) for n in window_sizes}
    )


def add_rolling_volatility(
    bars: DataFrame, window_sizes: Sequence[int] = (FAST, SLOW)
) -> DataFrame:
    """Add ``volatility_n``, the sample standard deviation of the last ``n`` bars' daily returns."""
    stddev = F.stddev_samp("daily_return")
    return bars.withColumns(
        {f"volatility_{n}": stddev.over(trailing_window(n)) for n in window_sizes}
    )


def filter_with_lookback(
    bars: DataFrame, since: dt.date, lookback_bars: int = SLOW
) -> DataFrame:
    """Keep bars dated ``since`` or later, plus the preceding ``lookback_bars`` bars per ticker.

    Rolling metrics from ``since`` onward match a full-history computation at a lower cost.
    """
    lead_date = F.lead("date", lookback_bars).over(ticker_window())
    flagged = bars.withColumn("_needed", F.coalesce(lead_date >= since, F.lit(True)))
    return flagged.filter("_needed").drop("_needed")


def has_valid_return() -> Column:
    """Check whether ``daily_return`` is within the outlier threshold used for statistics."""
    return F.abs("daily_return") <= MAX_VALID_RETURN


def filter_valid_returns(silver: DataFrame, year: int | None = None) -> DataFrame:
    """Keep rows with a valid daily return, optionally restricted to ``year``."""
    valid_rows = silver.filter(has_valid_return())
    return valid_rows if year is None else valid_rows.filter(F.col("year") == year)
