"""Queries for the standard reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import reports
from barlake.operators.indicators import (
    add_rolling_volatility,
    to_gold_daily,
    to_silver,
)
from barlake.operators.shaping import HISTORY_START
from barlake.queries.inputs import REPORT_YEAR, RUN_TIME, TODAY, Inputs


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of daily gold."""
    # Metrics use trailing windows only, so the limit can be applied before computing them.
    first_bars = reports.preview(Inputs(spark, data_dir).bars())
    return reports.preview(to_gold_daily(to_silver(first_bars, RUN_TIME)))


def report_latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest closing price."""
    return reports.latest_close(Inputs(spark, data_dir).bars())


def report_top_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most volatile tickers over the last 30 days."""
    return reports.top_volatile(
        Inputs(spark, data_dir).recent_daily(30), days=30, as_of=TODAY
    )


def report_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly return and trading day count for the report year."""
    monthly = Inputs(spark, data_dir).months_of(REPORT_YEAR)
    return reports.build_monthly_return_report(monthly, REPORT_YEAR)


def report_quarterly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each ticker's monthly returns per quarter of the report year, highest first."""
    monthly = Inputs(spark, data_dir).months_of(REPORT_YEAR)
    return reports.quarterly_returns(monthly, REPORT_YEAR)


def report_ma_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bullish, bearish or neutral signal for each bar in the last 60 days."""
    return reports.ma_signals(
        Inputs(spark, data_dir).recent_daily(60), days=60, as_of=TODAY
    )


def report_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean, maximum and minimum daily return for the report year."""
    return reports.return_summary(Inputs(spark, data_dir).silver(), REPORT_YEAR)


def report_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly volume and share of market volume for the report year."""
    monthly = Inputs(spark, data_dir).months_of(REPORT_YEAR)
    return reports.volume_share(monthly, REPORT_YEAR)


def top_volatile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most volatile tickers at each month end through the report year."""
    daily = add_rolling_volatility(Inputs(spark, data_dir).silver())
    return reports.compute_top_volatile_history(
        daily, HISTORY_START, dt.date(REPORT_YEAR, 12, 31)
    )


def quarter_best_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top five tickers by return from first open to last close."""
    return reports.get_quarterly_top_performers(Inputs(spark, data_dir).monthly())
