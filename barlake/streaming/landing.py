"""Streaming jobs that ingest raw feed messages and monitor feed health."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators.feed import (
    LANDED,
    count_deliveries,
    compute_hourly_health,
    classify_message,
)
from barlake.schemas import (
    BOOLEAN,
    FEED,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.streaming.runner import FeedJob

MESSAGES = build_schema(FEED, outcome=STRING, sent_day=INT)
DELIVERIES = build_schema(
    message_id=LONG,
    hour_start=TIMESTAMP_NTZ,
    ticker=STRING,
    is_backdated=BOOLEAN,
    n_deliveries=LONG,
    batch_id=LONG,
    sent_day=INT,
)
HEALTH = build_schema(
    hour_start=TIMESTAMP_NTZ,
    n_deliveries=LONG,
    n_messages=LONG,
    n_invalid=LONG,
    n_backdated=LONG,
    n_tickers=LONG,
    sent_day=INT,
)


class FeedLanding(FeedJob):
    """Deduplicates messages, appends valid ones to a landing table and quarantines the rest.

    Duplicates share the same ``sent_at``, so only that day's partition is checked for them.
    """

    name = "landing"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        layout = {"partition_by": ("sent_day",), "sort_by": ("sent_at", "message_id")}
        self.landed = lake.table("feed/landed", MESSAGES, **layout)
        self.quarantine = lake.table("quarantine/feed", MESSAGES, **layout)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        classified_df = batch_df.distinct().withColumn("outcome", classify_message())
        messages_df = scratch.materialize(_with_sent_day_key(classified_df, "sent_at"))
        is_valid = F.col("outcome") == LANDED
        run_concurrently(
            self.lake.spark,
            partial(
                self.landed.append_new, messages_df.filter(is_valid), ["message_id"]
            ),
            partial(
                self.quarantine.append_new,
                messages_df.filter(~is_valid),
                ["message_id"],
            ),
        )

    def read(self) -> DataFrame:
        return self.landed.read().unionByName(self.quarantine.read()).drop("sent_day")


class FeedHealth(FeedJob):
    """Counts deliveries, messages (total, invalid and backdated) and tickers by hour sent.

    Distinct counts are not additive across batches, so each batch records its deliveries in a
    state table under its batch id, and the affected hours are recomputed from that table.
    """

    name = "health"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        layout = {"partition_by": ("sent_day",), "sort_by": ("hour_start",)}
        self.ledger = lake.table(f"state/{self.name}", DELIVERIES, **layout)
        self.hours = lake.table("feed/health", HEALTH, **layout)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        counts_df = count_deliveries(batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        deliveries_df = scratch.materialize(_with_sent_day_key(counts_df, "hour_start"))
        self.ledger.append_new(deliveries_df, ["batch_id", "message_id"])
        affected_hours_df = deliveries_df.select("sent_day", "hour_start").distinct()
        health_df = compute_hourly_health(self.ledger.read_matching(affected_hours_df))
        self.hours.replace(
            affected_hours_df, _with_sent_day_key(health_df, "hour_start")
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("sent_day")


def _with_sent_day_key(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn(
        "sent_day", 100 * (100 * F.year(ts_col) + F.month(ts_col)) + F.day(ts_col)
    )
