"""Readers for Parquet folders with arbitrary layouts, such as those written by external tools."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.operators.imports import extract_partition_value
from barlake.sources import files
from barlake.sources.table import (
    IncompleteTableError,
    create_empty_df,
    with_small_splits,
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at a few tasks per core. The default is one per folder, up to 10,000."""
    with _LISTING_LOCK:
        original = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original), 4 * spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original)


@dataclass(frozen=True)
class AdoptedTable:
    """A read-only external Parquet table, either unpartitioned or partitioned by ``ticker``.

    Provides the same read methods as :class:`~barlake.sources.table.Table`.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def checked(self) -> "AdoptedTable":
        """Return this table, raising if it is missing or has an unfinished write."""
        if not self.exists() or files.exists(self.spark, f"{self.path}/_temporary"):
            raise IncompleteTableError(
                f"{self.path} is missing or was not written to the end"
            )
        return self

    def read(self) -> DataFrame:
        """Read all rows. The explicit schema preserves partition values such as ticker ``0700``."""
        with _limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(self.schema.names)
            )

    def read_tickers(self, tickers: Sequence[str]) -> DataFrame:
        """Read a small set of tickers, scanning only their partitions."""
        return self.read().filter(F.col("ticker").isin(list(tickers)))

    def in_small_splits(self) -> "AdoptedTable":
        """Return this table with input splits small enough for one task to sort."""
        return AdoptedTable(with_small_splits(self.spark), self.path, self.schema)

    view = read


def read_with_paths(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all ``*.parquet`` files under ``path``, adding a ``file_path`` column.

    Other files are ignored and missing columns are null. A missing folder yields no rows.
    """
    if not files.exists(spark, path):
        return create_empty_df(spark, schema).withColumn("file_path", F.lit(""))
    reader = spark.read.schema(schema)
    df = reader.parquet(path, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return df.withColumn("file_path", _unescape(F.col("_metadata.file_path")))


def read_gold(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a gold table of any layout via :func:`read_with_paths`, filling in partition values.

    A missing ``ticker``, ``year`` or ``month`` is parsed from the path, e.g. ``ticker=0700``.
    Unlike Spark's partition discovery, this supports mixed layouts and prefers values in the file.
    """
    df = read_with_paths(spark, path, schema)
    for name in ("ticker", "year", "month"):
        if name in schema.names:
            value = _unescape(extract_partition_value(F.col("file_path"), name))
            df = df.withColumn(
                name, F.coalesce(name, value.try_cast(schema[name].dataType))
            )
    return df.select(schema.names)


def _unescape(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI or partition folder name. ``+`` is a literal in both."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)
