"""Streaming jobs that compare the feed with the silver layer and generate alerts."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.cleaning import add_year_month
from barlake.operators.feed import find_conflicting_messages, filter_valid_messages
from barlake.operators.indicators import add_moving_averages
from barlake.operators.merging import upsert_bars
from barlake.operators.strategies import detect_crossover_events
from barlake.schemas import BAR_COLUMNS, DATE, DOUBLE, INT, LONG, STRING, build_schema
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.sources.table import with_min_shuffle_partitions
from barlake.streaming.runner import FeedJob

CROSSOVER_ALERTS = build_schema(ticker=STRING, date=DATE, signal=STRING, close=DOUBLE)
CORRECTION_ALERTS = build_schema(
    message_id=LONG,
    ticker=STRING,
    date=DATE,
    stored_close=DOUBLE,
    new_close=DOUBLE,
    close_change=DOUBLE,
    volume_change=LONG,
    year=INT,
)


class CrossoverAlerts(FeedJob):
    """Maintains an alert for every moving-average crossover on or after ``since``.

    All alerts for each ticker in a batch are replaced, which retracts any that a correction has
    invalidated.
    """

    name = "crossover_alerts"

    def __init__(self, lake: Lake, since: dt.date = dt.date.min):
        super().__init__(lake)
        self.since = since
        self.versions = lake.versions(f"state/{self.name}")
        self.alerts = lake.table("alerts/crossovers", CROSSOVER_ALERTS)

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        silver = self.lake.silver.checked().in_small_splits()
        feed = self.versions.table.in_small_splits()
        tickers = self.versions.merge(batch, scratch).select("ticker").distinct()
        if batch_id == 0:
            # Backfill all tickers: silver may have crossovers for tickers absent from the feed.
            self.alerts.overwrite(self._crossings(silver.read(), feed.read()))
        else:
            crossovers = self._crossings(
                silver.read_matching(tickers), feed.read_matching(tickers)
            )
            self.alerts.replace(tickers, crossovers)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _crossings(self, silver_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
        silver_bars = silver_bars.select(*BAR_COLUMNS)
        feed_bars = feed_bars.select(*BAR_COLUMNS)
        bars = upsert_bars(silver_bars, feed_bars, partitions=self.lake.buckets)
        since = F.lit(self.since.isoformat()).cast("date")
        return detect_crossover_events(add_moving_averages(bars)).filter(
            F.col("date") >= since
        )


class CorrectionAlerts(FeedJob):
    """Appends one alert for each valid message that conflicts with a bar published in silver."""

    name = "correction_alerts"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.alerts = lake.table(
            "alerts/corrections", CORRECTION_ALERTS, partition_by=("year",)
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        messages = add_year_month(filter_valid_messages(batch))
        alerts = find_conflicting_messages(
            messages, self.lake.silver.checked().read_partitions(messages)
        )
        alerts = with_min_shuffle_partitions(self.lake.spark, alerts, self.lake.buckets)
        distinct_alerts = scratch.materialize(add_year_month(alerts.distinct()))
        self.alerts.append_new(distinct_alerts, ["message_id"])

    def read(self) -> DataFrame:
        return self.alerts.read().drop("year")
