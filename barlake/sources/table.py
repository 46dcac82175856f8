"""A partitioned Parquet table that supports full overwrites and updates by key.

Partitioning by ticker would create millions of small files. Instead, tickers are hashed into
``bucket=N`` partitions and sorted within each file, so a ticker lookup scans one bucket and skips
unrelated pages, and an update rewrites only the affected partitions. Concurrent writers are not
supported.
"""

import dataclasses
import json
import math
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.concurrency import run_concurrently
from barlake.operators.joins import (
    MAX_TICKER_BROADCAST_BYTES,
    broadcast_if_small,
    is_broadcastable,
)
from barlake.schemas import INT, build_schema
from barlake.session import clone_session
from barlake.sources import files

BUCKET_COLUMN = "bucket"
_MIN_BUCKET_BYTES = 1 << 20
# One task sorts a whole bucket, which takes over twenty times its Parquet size in memory.
_LARGEST_BUCKET_BYTES = 16 << 20
# A byte limit alone is not enough, since highly compressed files hold more rows per byte.
_LARGEST_BUCKET_ROWS = 500_000
# Limit split size too: tasks buffer their input to sort it for a write, aggregation or shuffle.
_MAX_SPLIT_SIZE = "32m"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark's readers skip names that begin with an underscore.
_LAYOUT_FILE = "_layout.json"
_VERSION = "_version"
_UPDATES = "_updates"
_BLANK = "_blank"
# Marker files that record an update's state in its staging folder.
_READY, _PUBLISHED = "_ready", "_published"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or has an unfinished write."""


def buckets_for(spark: SparkSession, path: str) -> int:
    """Choose a bucket count for the data at ``path`` that uses all cores and limits bucket size."""
    size = files.size_in_bytes(spark, path)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / _MIN_BUCKET_BYTES)
    )
    return max(2, parallelism, math.ceil(size / _LARGEST_BUCKET_BYTES))


def choose_bucket_count_for_rows(rows: DataFrame) -> int:
    """Return the fewest buckets that meet the per-bucket row limit. Pass materialized ``rows``."""
    return math.ceil(rows.count() / _LARGEST_BUCKET_ROWS)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session whose input splits are small enough for one task to sort."""
    if _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY)) <= _parse_byte_size(
        _MAX_SPLIT_SIZE
    ):
        return spark
    return clone_session(spark, {_MAX_PARTITION_BYTES_KEY: _MAX_SPLIT_SIZE})


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``134217728b`` or ``32m`` into bytes."""
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_min_shuffle_partitions(
    spark: SparkSession, rows: DataFrame, partitions: int
) -> DataFrame:
    """Return ``rows`` with at least ``partitions`` shuffle partitions throughout its plan.

    Adaptive query execution coalesces small partitions but does not split uniformly large ones,
    so with the session's fixed partition count, each task's input would grow with the data.
    """
    if partitions <= int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        return rows
    # A union and everything derived from it use the session config of its left side.
    session = clone_session(spark, {_SHUFFLE_PARTITIONS_KEY: str(partitions)})
    return create_empty_df(session, rows.schema).union(rows)


def _compute_bucket_id(ticker: Column, buckets: int) -> Column:
    """Compute the bucket ID, matching the partition ID from ``repartition(buckets, "ticker")``."""
    return F.pmod(F.hash(ticker), F.lit(buckets))


@dataclasses.dataclass(frozen=True)
class Table:
    """A partitioned Parquet table managed by the lake.

    ``partition_by`` lists integer columns of ``schema`` or ``BUCKET_COLUMN``. ``buckets`` applies
    when the table is created or overwritten; otherwise the stored bucket count is used. Set
    ``skewed`` if a ticker's row count is unbounded, so its rows can be split across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    buckets: int
    partition_by: tuple[str, ...] = (BUCKET_COLUMN,)
    sort_by: tuple[str, ...] = ("ticker", "date")
    skewed: bool = False

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema: ``schema`` plus the bucket column if the table is bucketed."""
        return (
            build_schema(self.schema, bucket=INT)
            if BUCKET_COLUMN in self.partition_by
            else self.schema
        )

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the table does not exist."""
        return self._scan().select(self.schema.names)

    def read_tickers(self, tickers: Sequence[str]) -> DataFrame:
        """Read a small set of tickers, scanning only their buckets."""
        buckets = self._stored_buckets()
        bucket_filter = F.col(BUCKET_COLUMN).isin(
            [_compute_bucket_id(F.lit(ticker), buckets) for ticker in tickers]
        )
        rows = self._scan().filter(bucket_filter & F.col("ticker").isin(list(tickers)))
        return rows.select(self.schema.names)

    def view(self) -> DataFrame:
        """Read all rows, enabling bucket pruning for a later ``ticker = 'X'`` filter."""
        # This predicate is true for every row, and Spark folds it into a partition filter.
        bucket_filter = F.col(BUCKET_COLUMN) == _compute_bucket_id(
            F.col("ticker"), self._stored_buckets()
        )
        return self._scan().filter(bucket_filter).select(self.schema.names)

    def read_partitions(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the partitions that could contain ``keys``, pruning the others."""
        return self._scan_partitions(keys).select(self.schema.names)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys``, scanning only the relevant partitions."""
        matched_df = self.read_partitions(keys).join(keys, keys.columns, "left_semi")
        return matched_df.select(self.schema.names)

    def in_small_splits(self) -> "Table":
        """Return this table with input splits small enough for one task to sort."""
        return dataclasses.replace(self, spark=with_small_splits(self.spark))

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition as :meth:`overwrite` does, so per-ticker windows can reuse the shuffle."""
        return rows.repartition(self.buckets, "ticker")

    def exists(self) -> bool:
        """Return whether the table path exists, even if the table is incomplete."""
        return files.exists(self.spark, self.path)

    def version(self) -> str:
        """Return a token that changes on every write, or an empty string if there is no table."""
        return files.read_text(self.spark, f"{self.path}/{_VERSION}")

    def checked(self) -> "Table":
        """Return this table for reading, raising if it is missing or incomplete. Never writes.

        Jobs validate their inputs so that an incomplete layer never overwrites downstream data.
        """
        if not read_bucket_count(self.spark, self.path) or self._unfinished_updates():
            raise IncompleteTableError(
                f"{self.path} is missing or was not written to the end"
            )
        return self

    def open(self, create: bool = False) -> "Table":
        """Open the table for writing: complete any interrupted updates, then validate it."""
        if create and not read_bucket_count(self.spark, self.path) and self._is_empty():
            self._record_layout()
        for staging_path in self._unfinished_updates():
            self._publish(staging_path)
        return self.checked()

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table. Must be retried if interrupted."""
        self._writer(rows, self.buckets).mode("overwrite").parquet(self.path)
        self.set_version()
        self._record_layout()

    def set_version(self, version: str | None = None) -> None:
        """Write a new version token. For a copy, pass the source table's ``version``."""
        files.write_text(
            self.spark, f"{self.path}/{_VERSION}", version or uuid.uuid4().hex
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace existing rows matching ``keys`` with ``rows``, which must all match ``keys`` too.

        Spark commits partitions one at a time, so a failure mid-commit could lose a partition's
        unchanged rows. The new contents are therefore staged first, and the partitions are
        overwritten from the staging folder. :meth:`open` retries that step after a failure.
        """
        self._update(keys, rows, self._joined_writer)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same ``key`` and partition."""
        use_window = (
            BUCKET_COLUMN in self.partition_by and "ticker" in key and not self.skewed
        )
        keys = rows.select(self._with_partition_columns(key))
        self._update(
            keys, rows, self._overlaid_writer if use_window else self._joined_writer
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``."""
        self._update(
            keys, create_empty_df(self.spark, self.schema), self._thinned_writer
        )

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose ``key`` is not already in their partition."""
        buckets = self.open(create=True)._stored_buckets()
        self.set_version()
        keys = rows.select(self._with_partition_columns(key))
        new_df = rows.join(self.read_matching(keys), keys.columns, "left_anti")
        self._writer(new_df, buckets).mode("append").parquet(self.path)

    def _update(
        self,
        keys: DataFrame,
        rows: DataFrame,
        build_writer: Callable[..., DataFrameWriter],
    ) -> None:
        """Stage and publish the affected partitions using ``build_writer``. See :meth:`replace`."""
        buckets = self.open(create=True)._stored_buckets()
        self.set_version()
        if self._is_empty():
            self._writer(rows, buckets).mode("append").parquet(self.path)
            return
        rows_writer = build_writer(keys, rows.select(self.schema.names), buckets)
        outdated_writer = (
            self._scan_partitions(keys).select(*self.partition_by).distinct().write
        )
        staging_dir = files.TempFolder(self.spark, f"{self.path}/{_UPDATES}")
        run_concurrently(
            self.spark,
            partial(rows_writer.parquet, f"{staging_dir.path}/rows"),
            partial(outdated_writer.parquet, f"{staging_dir.path}/outdated"),
        )
        files.create_text_atomically(self.spark, f"{staging_dir.path}/{_READY}", "")
        self._publish(staging_dir.path)
        staging_dir.remove()

    def _joined_writer(
        self, keys: DataFrame, rows: DataFrame, buckets: int
    ) -> DataFrameWriter:
        existing_df = self.read_partitions(keys)
        if not self.skewed:
            keys = broadcast_if_small(keys, MAX_TICKER_BROADCAST_BYTES)
        return self._writer(
            existing_df.join(keys, keys.columns, "left_anti").unionByName(rows), buckets
        )

    def _overlaid_writer(
        self, keys: DataFrame, rows: DataFrame, buckets: int
    ) -> DataFrameWriter:
        """Build an upsert writer using a window, which unlike a join reuses the write's shuffle."""
        existing_df = self.read_partitions(keys).withColumn("_is_new", F.lit(False))
        combined_df = existing_df.union(
            rows.withColumn("_is_new", F.lit(True))
        ).repartition(buckets, "ticker")
        # As in a join, null keys never match.
        is_replacement = reduce(and_, map(F.isnotnull, keys.columns), F.col("_is_new"))
        combined_df = combined_df.withColumn(
            "_has_new", F.max(is_replacement).over(Window.partitionBy(keys.columns))
        )
        return self._writer(combined_df.filter("_is_new OR NOT _has_new"), buckets)

    def _thinned_writer(
        self, keys: DataFrame, empty_df: DataFrame, buckets: int
    ) -> DataFrameWriter:
        """Build a writer that drops rows matching ``keys``, with no shuffle if broadcastable."""
        if self.skewed or not is_broadcastable(keys, MAX_TICKER_BROADCAST_BYTES):
            return self._joined_writer(keys, empty_df, buckets)
        table = self.in_small_splits()
        remaining_df = table._scan_partitions(keys).join(
            F.broadcast(keys), keys.columns, "left_anti"
        )
        return self._sorted_writer(remaining_df.select(self.stored_schema.names))

    def _scan(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.stored_schema)
        reader = self.spark.read.schema(self.stored_schema)
        return reader.parquet(self.path, pathGlobFilter="*.parquet")

    def _scan_partitions(self, keys: DataFrame) -> DataFrame:
        keys = self._with_bucket(keys, self._stored_buckets())
        partition_cols = [name for name in self.partition_by if name in keys.columns]
        if not partition_cols:
            return self._scan()
        # Dynamic partition pruning requires the other side of the join to be filtered and
        # broadcast. That side has one row per partition, regardless of the number of keys.
        target_partitions = keys.groupBy(partition_cols).count().filter("count > 0")
        return self._scan().join(
            F.broadcast(target_partitions), partition_cols, "left_semi"
        )

    def _is_empty(self) -> bool:
        return not files.has_visible_entry(self.spark, self.path)

    def _with_partition_columns(self, key: Sequence[str]) -> list[str]:
        return [
            *key,
            *(name for name in self.partition_by if name not in (BUCKET_COLUMN, *key)),
        ]

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        if BUCKET_COLUMN not in self.partition_by:
            return rows
        return rows.withColumn(
            BUCKET_COLUMN, _compute_bucket_id(F.col("ticker"), buckets)
        )

    def _writer(self, rows: DataFrame, buckets: int) -> DataFrameWriter:
        rows = with_min_shuffle_partitions(
            self.spark, rows.select(self.schema.names), buckets
        )
        rows = self._with_bucket(rows, buckets)
        # The rebalance hint lets AQE split oversized partitions across tasks and files.
        if BUCKET_COLUMN not in self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        elif self.skewed:
            rows = rows.hint("rebalance", buckets, "ticker")
        else:
            rows = rows.repartition(buckets, "ticker")
        return self._sorted_writer(rows)

    def _sorted_writer(self, rows: DataFrame) -> DataFrameWriter:
        """Sort rows that are already clustered by partition and return a writer for them."""
        writer = rows.sortWithinPartitions(*self.partition_by, *self.sort_by).write
        writer = writer.options(partitionOverwriteMode="static", compression="zstd")
        return writer.partitionBy(*self.partition_by)

    def _record_layout(self) -> None:
        layout = json.dumps({"buckets": self.buckets})
        files.create_text_atomically(self.spark, f"{self.path}/{_LAYOUT_FILE}", layout)

    def _stored_buckets(self) -> int:
        return read_bucket_count(self.spark, self.path) or self.buckets

    def _unfinished_updates(self) -> list[str]:
        return files.list_subfolders_containing(
            self.spark, f"{self.path}/{_UPDATES}", _READY
        )

    def _publish(self, staging_path: str) -> None:
        """Idempotently overwrite the affected partitions with the staged rows."""
        partition_cols = list(self.partition_by)
        reader = with_small_splits(self.spark).read.schema(self.stored_schema)
        staged_df = reader.parquet(f"{staging_path}/rows")
        writer = self._sorted_writer(staged_df)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        schema = build_schema(**dict.fromkeys(partition_cols, INT))
        outdated_partitions = self.spark.read.schema(schema).parquet(
            f"{staging_path}/outdated"
        )
        empty_partitions = outdated_partitions.join(
            staged_df.select(partition_cols).distinct(), partition_cols, "left_anti"
        )
        # Dynamic overwrite skips partitions with no rows, so clear them with a hidden placeholder.
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": _BLANK,
        }
        placeholder_writer = empty_partitions.withColumn(
            "blank", F.lit("")
        ).write.partitionBy(partition_cols)
        placeholder_writer.mode("overwrite").options(**options).text(self.path)
        files.rename(
            self.spark, f"{staging_path}/{_READY}", f"{staging_path}/{_PUBLISHED}"
        )


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Read the bucket count from the table's layout file, or return ``None`` if it is missing."""
    layout = files.read_text(spark, f"{path}/{_LAYOUT_FILE}")
    return json.loads(layout)["buckets"] if layout else None
