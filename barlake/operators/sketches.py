"""Market-wide estimates from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import parse_date, period_label

# Quantile rank error is at most 1 / accuracy; distinct counts have a standard error of about 0.8%.
_QUANTILE_ACCURACY = 4000
_HLL_PRECISION = 14


def estimate_return_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate daily return quantiles across all tickers per month, per year and overall."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("daily_return", probabilities, _QUANTILE_ACCURACY)
    period_stats = (
        silver.filter(F.col("daily_return").isNotNull())
        .rollup("year", "month")
        .agg(F.count("*").alias("n_returns"), quantiles.alias("quantiles"))
    )
    year = F.lpad(F.col("year").cast("string"), 4, "0")
    period = F.coalesce(period_label(F.col("year"), F.col("month")), year, F.lit("all"))
    columns = [
        F.get("quantiles", i).alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]
    return period_stats.select(period.alias("period"), "n_returns", *columns)


def estimate_active_tickers(bronze: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded tickers per day, month, year and overall from bronze.

    Each row is added once to a daily HyperLogLog sketch; longer periods merge the daily sketches.
    """
    traded = bronze.filter(
        (F.col("volume") > 0) & parse_date(F.col("date")).isNotNull()
    )
    # Hash the ticker first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_PRECISION)
    daily_sketches = traded.groupBy("date").agg(
        F.count("*").alias("n_rows"), sketch.alias("tickers")
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(_enclosing_periods(F.col("date")))
    )
    merged = F.hll_union_agg("tickers")
    # The estimate of an unmerged sketch depends on update order. Union it with itself so that the
    # estimate depends only on the set of tickers.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
        "approx_tickers"
    )
    return period_sketches.groupBy("period").agg(
        F.sum("n_rows").alias("n_rows"), estimate
    )


def _enclosing_periods(day: Column) -> Column:
    return F.array(day, day.substr(1, 7), day.substr(1, 4), F.lit("all"))
