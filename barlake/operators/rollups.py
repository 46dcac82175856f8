"""Roll up daily bars to longer periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numbers import relative_change

MONTH_KEY = ("ticker", "year", "month")
GRAINS = ("week", "month", "quarter", "year")


def build_bar_aggregates(prefix: str = "") -> list[Column]:
    """Build OHLCV aggregates: first open, max high, min low, last close and total volume.

    First and last are determined by date, not row order. Total volume is null on 64-bit overflow.
    """
    aggregates = {
        "open": F.min_by("open", "date"),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", "date"),
        "volume": F.try_sum("volume"),
    }
    return [expr.alias(prefix + name) for name, expr in aggregates.items()]


def build_monthly_stats() -> list[Column]:
    """Build aggregates for the mean and sample standard deviation of a month's daily returns.

    These include the first return, which is measured from the previous month's last close.
    """
    return [
        F.avg("daily_return").alias("avg_daily_return"),
        F.stddev_samp("daily_return").alias("monthly_volatility"),
    ]


def monthly_bars(daily: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate to one bar per ticker and month, with ``measures``, trading days and return."""
    aggregates = [
        *build_bar_aggregates("monthly_"),
        *measures,
        F.count("*").alias("trading_days"),
    ]
    return monthly_return(daily.groupBy(*MONTH_KEY).agg(*aggregates))


def monthly_return(monthly: DataFrame) -> DataFrame:
    """Add the change from the month's first open to its last close, as a fraction."""
    change = relative_change(F.col("monthly_close"), F.col("monthly_open"))
    return monthly.withColumn("monthly_return", change)


def to_gold_monthly(silver: DataFrame) -> DataFrame:
    """Aggregate silver rows into monthly gold rows."""
    return monthly_bars(silver, *build_monthly_stats())


def resample_bars(bars: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Resample each ticker's bars to every grain and add the period-over-period change in close."""
    period_starts = F.array([F.trunc("date", grain) for grain in grains])
    # Repartition before exploding to shuffle fewer rows. The aggregation and the window both reuse
    # this partitioning.
    by_ticker = bars.repartition("ticker")
    resampled = (
        by_ticker.select(
            "*", F.posexplode(period_starts).alias("grain", "period_start")
        )
        .groupBy("ticker", "grain", "period_start")
        .agg(*build_bar_aggregates(), F.count("*").alias("trading_days"))
    )
    prev_close = F.lag("close").over(
        Window.partitionBy("ticker", "grain").orderBy("period_start")
    )
    with_change = resampled.withColumn(
        "close_change", relative_change(F.col("close"), prev_close)
    )
    return with_change.withColumn("grain", F.get(F.lit(list(grains)), F.col("grain")))
