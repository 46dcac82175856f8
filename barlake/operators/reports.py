"""Standard reports over the ``daily`` and ``monthly`` gold tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import quarter_label
from barlake.functions.labels import signal_label
from barlake.functions.numbers import relative_change, round_value
from barlake.operators.ordering import order_rows, get_top_k_per_group


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Filter rows to the given calendar year."""
    return df.filter(F.col("year") == year)


def filter_trailing_days(
    daily: DataFrame, days: int, as_of: dt.date | None = None
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` (default: today) minus ``days`` calendar days."""
    start_date = F.date_sub(F.current_date() if as_of is None else F.lit(as_of), days)
    # The year predicate is logically redundant, but enables partition pruning.
    return daily.filter(
        (F.col("date") >= start_date) & (F.col("year") >= F.year(start_date))
    )


def preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by ticker and date."""
    return order_rows(daily, "ticker", "date").limit(n)


def latest_close(daily: DataFrame) -> DataFrame:
    """Return the latest date and close for each ticker."""
    latest = daily.groupBy("ticker").agg(
        F.max("date").alias("latest_date"),
        F.max_by("close", "date").alias("latest_close"),
    )
    return order_rows(latest, "ticker")


def top_volatile(
    daily: DataFrame, k: int = 5, days: int = 30, as_of: dt.date | None = None
) -> DataFrame:
    """Return the top ``k`` tickers by mean 30-bar volatility over the trailing ``days`` days."""
    averages = (
        filter_trailing_days(daily, days, as_of)
        .groupBy("ticker")
        .agg(_mean_volatility())
    )
    return order_rows(averages, "-avg_volatility_30d", "ticker").limit(k)


def compute_top_volatile_history(
    daily: DataFrame, start: dt.date, end: dt.date, k: int = 5, days: int = 30
) -> DataFrame:
    """Compute :func:`top_volatile` as of each month end from ``start`` through ``end``."""
    # Explode each bar to the few month ends whose lookback may include it, avoiding a range join.
    month_ends = F.array(
        [F.last_day(F.add_months("date", n)) for n in range(days // 28 + 1)]
    )
    as_of = F.col("as_of")
    averages = (
        daily.filter(F.col("volatility_30").isNotNull())
        .withColumn("as_of", F.explode(month_ends))
        .filter(as_of.between(start, end) & (F.datediff(as_of, "date") <= days))
        .groupBy("as_of", "ticker")
        .agg(_mean_volatility())
    )
    ranking = get_top_k_per_group(
        averages, ["as_of"], ["-avg_volatility_30d", "ticker"], k
    )
    return ranking.select("as_of", "position", "ticker", "avg_volatility_30d")


def build_monthly_return_report(monthly: DataFrame, year: int) -> DataFrame:
    """Report each ticker's open-to-close return, in percent, for every month of ``year``."""
    return_pct = round_value(F.col("monthly_return"), 2, percent=True).alias(
        "monthly_return_pct"
    )
    report = filter_year(monthly, year).select(
        "ticker", "year", "month", return_pct, "trading_days"
    )
    return order_rows(report, "ticker", "month")


def quarterly_returns(monthly: DataFrame, year: int) -> DataFrame:
    """Sum monthly returns (without compounding) per ticker and quarter, sorted descending."""
    report = (
        filter_year(monthly, year)
        .groupBy("ticker", quarter_label(F.col("month")).alias("quarter"))
        .agg(
            round_value(F.sum("monthly_return"), 2, percent=True).alias(
                "quarterly_return_pct"
            )
        )
    )
    return order_rows(report, "-quarterly_return_pct", "ticker", "quarter")


def get_quarterly_top_performers(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Return each quarter's top ``k`` tickers by open-to-close return; the open must be positive."""
    first_open = F.min_by("monthly_open", "month")
    change = F.when(
        first_open > 0, relative_change(F.max_by("monthly_close", "month"), first_open)
    )
    quarterly = (
        monthly.groupBy(
            "ticker", "year", quarter_label(F.col("month")).alias("quarter")
        )
        .agg(
            change.alias("quarter_return"), F.sum("trading_days").alias("trading_days")
        )
        .filter(F.col("quarter_return").isNotNull())
    )
    top_k = get_top_k_per_group(
        quarterly, ["year", "quarter"], ["-quarter_return", "ticker"], k
    )
    return top_k.select(
        "year", "quarter", "position", "ticker", "quarter_return", "trading_days"
    )


def ma_signals(
    daily: DataFrame, days: int = 60, as_of: dt.date | None = None
) -> DataFrame:
    """Report the trend signal of each recent bar, computed from unrounded moving averages."""
    report = filter_trailing_days(daily, days, as_of).select(
        "ticker",
        "date",
        *round_display_prices(),
        signal_label(F.col("ma_7"), F.col("ma_30")).alias("signal"),
    )
    return order_rows(report, "ticker", "-date")


def return_summary(daily: DataFrame, year: int) -> DataFrame:
    """Report each ticker's mean, best and worst daily return in ``year``, in percent."""
    by_ticker = filter_year(daily, year).groupBy("ticker")
    report = by_ticker.agg(
        round_value(F.avg("daily_return"), 4, percent=True).alias(
            "avg_daily_return_pct"
        ),
        round_value(F.max("daily_return"), 2, percent=True).alias("best_day_pct"),
        round_value(F.min("daily_return"), 2, percent=True).alias("worst_day_pct"),
    )
    return order_rows(report, "-avg_daily_return_pct", "ticker")


def volume_share(monthly: DataFrame, year: int) -> DataFrame:
    """Report each ticker's percentage of total traded volume for every month of ``year``."""
    volumes = filter_year(monthly, year).select(
        "ticker", "year", "month", "monthly_volume"
    )
    total = F.sum(F.col("monthly_volume").cast("decimal(28, 0)")).cast("double")
    # Broadcast the totals (at most 12 rows). A window would shuffle each month into a single task.
    totals = F.broadcast(volumes.groupBy("month").agg(total.alias("total")))
    share = round_value(F.try_divide("monthly_volume", "total"), 2, percent=True)
    report = volumes.join(totals, "month").select(
        *volumes.columns, share.alias("volume_share_pct")
    )
    return order_rows(report, "year", "month", "-volume_share_pct", "ticker")


def round_display_prices() -> list[Column]:
    """Return the close and both moving average columns, rounded to two decimals."""
    return [
        round_value(F.col(name), 2).alias(name) for name in ("close", "ma_7", "ma_30")
    ]


def _mean_volatility() -> Column:
    return round_value(F.avg("volatility_30"), 6).alias("avg_volatility_30d")
