"""Streaming feed reader and the base class for micro-batch jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.schemas import FEED
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files at ``path``, including subdirectories."""
    reader = spark.readStream.schema(FEED).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class FeedJob(ABC):
    """Base class for jobs that update lake tables from the feed, each with its own checkpoint."""

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Apply one micro-batch to the tables. The batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or stopping once caught up."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.lake.spark) as scratch:
                self.apply(batch_df, batch_id, scratch)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = feed_df.writeStream.foreachBatch(apply_batch).trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.lake.root}/checkpoints/{self.name}"
        )

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return the result of :meth:`read`."""
        self.start(feed_df).awaitTermination()
        return self.read()
