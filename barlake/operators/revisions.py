"""Build the revision history (SCD Type 2) of each bar from feed messages.

A bar can receive an unbounded number of updates, so its messages are never sorted in a single task.
They are numbered within one-minute buckets, and per-minute offsets yield the overall version number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import epoch_minutes
from barlake.operators.feed import VERSION_ORDER_COLUMNS, filter_valid_messages
from barlake.schemas import BAR_KEY, BAR_VALUES

_MINUTE_KEY = [*BAR_KEY, "minute"]


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Return every version of each bar with its validity interval.

    A message with the same values as the previous one does not create a new version.
    """
    messages = filter_valid_messages(feed).dropDuplicates(
        [*BAR_KEY, *VERSION_ORDER_COLUMNS]
    )
    changes = _find_changes_within_minutes(messages)
    valid_to = F.coalesce("next_in_minute", "next_after_minute")
    return (
        changes.join(_link_minute_boundaries(changes), _MINUTE_KEY)
        .filter(F.col("number") > F.col("n_repeated"))
        .select(
            *BAR_KEY,
            (F.col("offset") + F.col("number")).cast("int").alias("version"),
            "message_id",
            *BAR_VALUES,
            F.col("sent_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _find_changes_within_minutes(messages: DataFrame) -> DataFrame:
    """Drop consecutive duplicates per bar and minute, and number the remaining messages from 1."""
    # Keep the join key non-nullable. Otherwise Spark adds a null filter to only one of this
    # result's two consumers, which prevents shuffle reuse.
    minute = F.coalesce(epoch_minutes(F.col("sent_at")), F.lit(0))
    minute_window = Window.partitionBy(_MINUTE_KEY).orderBy(*VERSION_ORDER_COLUMNS)
    values = F.struct(*BAR_VALUES)
    window_exprs = {"number": F.row_number(), "next_in_minute": F.lead("sent_at")}
    return (
        messages.withColumn("minute", minute)
        .withColumn("is_repeat", values.eqNullSafe(F.lag(values).over(minute_window)))
        .filter(~F.col("is_repeat"))
        .withColumns(
            {name: expr.over(minute_window) for name, expr in window_exprs.items()}
        )
    )


def _link_minute_boundaries(changes: DataFrame) -> DataFrame:
    """Compute each minute's leading-duplicate flag, version offset and next change timestamp."""
    values = F.struct(*BAR_VALUES)
    minute_summary = changes.groupBy(_MINUTE_KEY).agg(
        F.count("*").alias("n_messages"),
        F.min_by(values, "number").alias("first_values"),
        F.max_by(values, "number").alias("last_values"),
        F.min("sent_at").alias("first_sent"),
        F.min("next_in_minute").alias("second_sent"),
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("minute")
    lookahead_window = bar_window.orderBy(F.desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_with_duplicate = F.col("first_values").eqNullSafe(
        F.lag("last_values").over(bar_window)
    )
    n_messages = F.col("n_messages")
    n_repeated = F.col("n_repeated")
    first_change_at = F.when(n_repeated == 0, F.col("first_sent")).otherwise(
        F.col("second_sent")
    )
    return minute_summary.withColumn(
        "n_repeated", starts_with_duplicate.cast("int")
    ).select(
        *_MINUTE_KEY,
        "n_repeated",
        (F.sum(n_messages - n_repeated).over(bar_window) - n_messages).alias("offset"),
        F.min(first_change_at).over(lookahead_window).alias("next_after_minute"),
    )
