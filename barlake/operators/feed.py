"""Validation, deduplication, conflict detection and health metrics for single-bar feed messages."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import hour_start, parse_date, to_timestamp_ntz
from barlake.functions.numbers import relative_change
from barlake.operators.cleaning import parse_complete_rows, rejection_reason
from barlake.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

# The latest message for a ticker and date is the one that sorts highest by these columns.
VERSION_ORDER_COLUMNS = ("sent_at", "message_id")
LANDED = "landed"


def classify_message() -> Column:
    """Return ``landed`` for a valid message, otherwise its first rejection reason."""
    status = F.when(
        F.col("ticker") != "", F.coalesce(rejection_reason(), F.lit(LANDED))
    )
    return status.otherwise("no_ticker")


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that have a ticker and a complete bar, with ``date`` parsed."""
    return parse_complete_rows(feed.filter(F.col("ticker") != ""))


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest of the validated ``messages`` for each ticker and date.

    The max aggregate is unaffected by row order or duplicates and can be reapplied to its output.
    """
    latest = messages.groupBy(*BAR_KEY).agg(
        F.max(F.struct(*VERSION_ORDER_COLUMNS, *BAR_VALUES)).alias("newest")
    )
    return latest.select("*", "newest.*").select(*BAR_COLUMNS, "message_id", "sent_at")


def get_bars_as_of(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return a snapshot of the feed's bars at ``as_of``, a naive timestamp like ``sent_at``."""
    sent_messages = feed.filter(F.col("sent_at") <= to_timestamp_ntz(as_of))
    return get_latest_versions(filter_valid_messages(sent_messages))


def find_conflicting_messages(messages: DataFrame, published: DataFrame) -> DataFrame:
    """Return the valid messages that differ from the published bar for their ticker and date."""
    stored = published.select(*BAR_KEY, F.struct(*BAR_VALUES).alias("stored"))
    conflicts = messages.join(stored, list(BAR_KEY)).filter(
        F.struct(*BAR_VALUES) != F.col("stored")
    )
    return conflicts.select(
        "message_id",
        *BAR_KEY,
        F.col("stored.close").alias("stored_close"),
        F.col("close").alias("new_close"),
        relative_change(F.col("close"), F.col("stored.close")).alias("close_change"),
        F.try_subtract("volume", "stored.volume").alias("volume_change"),
    )


def count_deliveries(feed: DataFrame) -> DataFrame:
    """Count deliveries per message, with its hour, backdated flag and ticker (null if invalid)."""
    is_valid = classify_message() == LANDED
    is_backdated = is_valid & (
        parse_date(F.col("date")) < F.col("sent_at").cast("date")
    )
    return feed.groupBy(
        "message_id",
        hour_start(F.col("sent_at")).alias("hour_start"),
        F.when(is_valid, F.col("ticker")).alias("ticker"),
        is_backdated.alias("is_backdated"),
    ).agg(F.count("*").alias("n_deliveries"))


def compute_hourly_health(delivery_counts: DataFrame) -> DataFrame:
    """Compute hourly feed health metrics from any union of :func:`count_deliveries` results."""
    messages = delivery_counts.groupBy(
        "message_id", "hour_start", "ticker", "is_backdated"
    ).agg(F.sum("n_deliveries").alias("n_deliveries"))
    return messages.groupBy("hour_start").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_messages"),
        F.count_if(F.col("ticker").isNull()).alias("n_invalid"),
        F.count_if("is_backdated").alias("n_backdated"),
        F.count_distinct("ticker").alias("n_tickers"),
    )
