"""Market-wide metrics across all tickers.

Running totals are computed after aggregating to one row per date, so their unpartitioned windows
are bounded by the number of dates rather than the number of tickers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.labels import BEARISH, BULLISH, signal_label
from barlake.operators.indicators import filter_valid_returns
from barlake.operators.ordering import median_of_ranked, rank_rows, get_top_k_per_group


def get_daily_top_movers(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top ``k`` ``gainers``, ``losers`` and most ``active`` tickers."""
    daily_return = F.col("daily_return")
    direction = F.when(daily_return > 0, "gainers").when(daily_return < 0, "losers")
    is_active = F.col("board") == "active"
    candidates = (
        silver.withColumn("board", F.explode(F.array(F.lit("active"), direction)))
        .filter(F.col("board").isNotNull())
        .withColumn("move", F.when(~is_active, F.abs(daily_return)))
        .withColumn("traded", F.when(is_active, F.col("volume")))
    )
    top_movers = get_top_k_per_group(
        candidates, ["date", "board"], ["-move", "-traded", "ticker"], k
    )
    return top_movers.select(
        "date", "board", "position", "ticker", "close", "daily_return", "volume"
    )


def compute_market_breadth(daily: DataFrame) -> DataFrame:
    """Compute daily up, down, bullish and bearish ticker counts and the advance-decline line."""
    signals = daily.withColumn("signal", signal_label(F.col("ma_7"), F.col("ma_30")))
    daily_counts = signals.groupBy("date").agg(
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("daily_return") > 0).alias("n_up"),
        F.count_if(F.col("daily_return") < 0).alias("n_down"),
        F.count_if(F.col("signal") == BULLISH).alias("n_bullish"),
        F.count_if(F.col("signal") == BEARISH).alias("n_bearish"),
    )
    net_advances = F.sum(F.col("n_up") - F.col("n_down"))
    return daily_counts.withColumn(
        "advance_decline", net_advances.over(Window.orderBy("date"))
    )


def compute_market_returns(silver: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of valid returns per date."""
    by_date = filter_valid_returns(silver).groupBy("date")
    return by_date.agg(
        F.count("*").alias("n_returns"),
        F.avg("daily_return").alias("market_return"),
        F.stddev_samp("daily_return").alias("dispersion"),
    )


def compute_market_index(silver: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute a daily-rebalanced, equal-weight index of all tickers, starting from ``base``."""
    growth_factor = F.product(1 + F.col("market_return")).over(Window.orderBy("date"))
    return compute_market_returns(silver).withColumn(
        "index_level", base * growth_factor
    )


def compute_market_beta(silver: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute the OLS beta, alpha and correlation against market returns per ticker and year."""
    # One row per date, so the broadcast does not grow with the number of tickers.
    market = F.broadcast(compute_market_returns(silver).select("date", "market_return"))
    ticker_return = F.col("daily_return")
    market_return = F.col("market_return")
    covariance = F.covar_pop(ticker_return, market_return)
    beta = F.when(
        is_non_constant(market_return),
        F.try_divide(covariance, F.var_pop(market_return)),
    )
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(ticker_return) * F.var_pop(market_return))
    )
    regression_stats = (
        filter_valid_returns(silver)
        .join(market, "date")
        .groupBy("ticker", "year")
        .agg(
            F.count("*").alias("n_returns"),
            beta.alias("beta"),
            (F.avg(ticker_return) - beta * F.avg(market_return)).alias("alpha"),
            F.when(
                is_non_constant(ticker_return) & is_non_constant(market_return),
                correlation,
            ).alias("correlation"),
        )
    )
    return regression_stats.filter(F.col("n_returns") >= min_returns)


def is_non_constant(value: Column) -> Column:
    """Check whether a group has more than one distinct value.

    Compares min and max because floating-point error can give constant values a non-zero variance.
    """
    return F.min(value) < F.max(value)


def compute_momentum_deciles(monthly: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Compute each month's median return by decile of the prior ``lookback_months`` returns."""
    month_window = Window.partitionBy("ticker").orderBy("month_number")
    lagged_returns = [
        F.lag("monthly_return", n).over(month_window)
        for n in range(1, lookback_months + 1)
    ]
    months_back = F.col("month_number") - F.lag("month_number", lookback_months).over(
        month_window
    )
    momentum_scores = (
        monthly.filter(F.col("monthly_return").isNotNull())
        .withColumn("month_number", 12 * F.col("year") + F.col("month"))
        .withColumns(
            {"score": F.round(sum(lagged_returns), 9), "months_back": months_back}
        )
        .filter(F.col("months_back") == lookback_months)
        .select("year", "month", "ticker", "score", "monthly_return")
    )
    decile = F.expr("1 + 10 * (rank - 1) div group_size").cast("int").alias("decile")
    with_decile = rank_rows(
        momentum_scores, ["year", "month"], ["score", "ticker"]
    ).select("year", "month", decile, "ticker", "monthly_return")
    group_cols = ["year", "month", "decile"]
    by_decile = rank_rows(
        with_decile, group_cols, ["monthly_return", "ticker"]
    ).groupBy(*group_cols)
    return by_decile.agg(
        F.count("*").alias("n_tickers"),
        median_of_ranked("monthly_return").alias("median_return"),
    )
