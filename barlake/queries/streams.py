"""Streaming queries. Each job runs until it has processed all available feed data."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.queries.inputs import REPORT_YEAR, Inputs
from barlake.schemas import BAR_COLUMNS
from barlake.streaming.alerts import CorrectionAlerts, CrossoverAlerts
from barlake.streaming.bars import CurrentBars, GoldDaily, MonthlyBars, SignalBoard
from barlake.streaming.landing import FeedHealth, FeedLanding
from barlake.streaming.runner import read_feed


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once, either landing it or quarantining it with a reason."""
    inputs = Inputs(spark, data_dir)
    return FeedLanding(inputs.empty_lake("bar_feed")).catch_up(_read_input_feed(inputs))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, messages, invalid and backdated messages, and distinct tickers per hour."""
    inputs = Inputs(spark, data_dir)
    return FeedHealth(inputs.empty_lake("bar_feed")).catch_up(_read_input_feed(inputs))


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each bar."""
    inputs = Inputs(spark, data_dir)
    return CurrentBars(inputs.empty_lake("bar_feed")).catch_up(_read_input_feed(inputs))


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date bars, with corrections replacing earlier values."""
    inputs = Inputs(spark, data_dir)
    return MonthlyBars(inputs.empty_lake("bar_feed")).catch_up(_read_input_feed(inputs))


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, change, moving averages and signal for each ticker."""
    inputs = Inputs(spark, data_dir)
    return SignalBoard(inputs.empty_lake("bar_feed")).catch_up(_read_input_feed(inputs))


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily gold table with the feed's new bars and corrections applied."""
    inputs = Inputs(spark, data_dir)
    gold = GoldDaily(inputs.gold_lake(monthly=False)).catch_up(_read_input_feed(inputs))
    metric_columns = ("daily_return", "ma_7", "ma_30", "volatility_7", "volatility_30")
    return gold.select(*BAR_COLUMNS, *metric_columns)


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving-average crossovers after the report year, with all corrections applied."""
    inputs = Inputs(spark, data_dir)
    job = CrossoverAlerts(inputs.silver_lake(), since=dt.date(REPORT_YEAR + 1, 1, 1))
    return job.catch_up(_read_input_feed(inputs))


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that conflict with a bar already published in silver."""
    inputs = Inputs(spark, data_dir)
    return CorrectionAlerts(inputs.silver_lake()).catch_up(_read_input_feed(inputs))


def _read_input_feed(inputs: Inputs) -> DataFrame:
    return read_feed(inputs.spark, inputs.path("bar_feed"))
