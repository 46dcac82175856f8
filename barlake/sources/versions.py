"""Stores the latest message per bar, so that late-arriving stale messages cannot overwrite it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.cleaning import add_year_month
from barlake.operators.feed import get_latest_versions, filter_valid_messages
from barlake.schemas import BAR_KEY, BAR_VERSION, INT, build_schema
from barlake.sources.scratch import Scratch
from barlake.sources.table import (
    Table,
    choose_bucket_count_for_rows,
    with_min_shuffle_partitions,
)

_DAY_PARTITION_COLUMNS = ("year", "month", "day")


class VersionTable:
    """A table with one row per ticker and date, partitioned by day.

    A batch of messages spans only a few days, and each day's files are sized by its own data.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(BAR_VERSION, **dict.fromkeys(_DAY_PARTITION_COLUMNS, INT))
        self.table = Table(
            spark, path, schema, buckets=1, partition_by=_DAY_PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the table does not exist."""
        return self.table.read().select(BAR_VERSION.names)

    def merge(self, messages: DataFrame, scratch: Scratch) -> DataFrame:
        """Merge valid messages into the table and return the latest version of each affected bar.

        Idempotent: the result is the same even if an earlier attempt already stored the messages.
        """
        num_partitions = choose_bucket_count_for_rows(messages)

        def materialize_latest(versions: DataFrame) -> DataFrame:
            versions = with_min_shuffle_partitions(
                self.table.spark, versions, num_partitions
            )
            return scratch.materialize(
                _add_day_partition_columns(get_latest_versions(versions))
            )

        latest_df = materialize_latest(filter_valid_messages(messages))
        keys = latest_df.select(*BAR_KEY, *_DAY_PARTITION_COLUMNS)
        if self.table.exists():
            combined_df = latest_df.unionByName(
                self.table.open(create=True).read_matching(keys)
            )
            latest_df = materialize_latest(combined_df)
        self.table.replace(keys, latest_df)
        return latest_df


def _add_day_partition_columns(bars: DataFrame) -> DataFrame:
    return add_year_month(bars).withColumn("day", F.day("date"))
