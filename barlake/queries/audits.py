"""Data quality and coverage checks for bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import feed, quality, risk, sessions, sketches
from barlake.operators.shaping import HISTORY_START
from barlake.queries.inputs import FETCH_DATE, TODAY, Inputs


def bar_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible or conflicting bars that pass cleaning, per ticker."""
    return quality.sanity_audit(Inputs(spark, data_dir).read("bronze_bars"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale tickers and gaps of three or more weekdays in each ticker's history."""
    return quality.history_gaps(Inputs(spark, data_dir).bars(), HISTORY_START, TODAY)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's missing trading sessions on its exchange, excluding holidays."""
    inputs = Inputs(spark, data_dir)
    listings = inputs.read("ticker_exchanges")
    calendar = inputs.read("exchange_calendar")
    return sessions.find_missing_sessions(
        inputs.bars(), listings, calendar, HISTORY_START, TODAY
    )


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with an unchanged close, per ticker."""
    return quality.frozen_prices(Inputs(spark, data_dir).bars())


def feed_bars_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed bars as of the start of ``FETCH_DATE``, excluding later corrections."""
    as_of = dt.datetime.combine(FETCH_DATE, dt.time.min)
    return feed.get_bars_as_of(Inputs(spark, data_dir).read("bar_feed"), as_of)


def return_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price errors: the returns removed by iterative five-sigma clipping."""
    return risk.clip_return_outliers(Inputs(spark, data_dir).silver())


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active ticker counts per day, month, year and overall to detect coverage drops."""
    return sketches.estimate_active_tickers(Inputs(spark, data_dir).read("bronze_bars"))
