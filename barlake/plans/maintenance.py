"""Maintenance jobs: quarantine, purge and compaction."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators.cleaning import clean_bars
from barlake.operators.imports import union_with_source_label
from barlake.operators.quality import rejected_rows
from barlake.schemas import BAR_KEY, QUARANTINE
from barlake.sources.lake import Lake
from barlake.sources.scratch import materialize
from barlake.sources.table import BUCKET_COLUMN, Table

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def quarantine_rejects(
    spark: SparkSession, root: str, bronze_path: str | None = None
) -> Table:
    """Overwrite the quarantine table with the bronze rows rejected by cleaning, and return it."""
    lake = Lake(spark, root, adopted={"bronze": bronze_path})
    bronze = lake.read("bronze")
    quarantine = lake.table(
        "quarantine/bronze", QUARANTINE, sort_by=("ticker",), skewed=True
    )
    _, valid_count, bronze_count = run_concurrently(
        spark,
        partial(quarantine.overwrite, rejected_rows(bronze)),
        clean_bars(bronze).count,
        bronze.count,
    )
    rejected_count = quarantine.read().count()
    if valid_count + rejected_count != bronze_count:
        raise ReconciliationError(
            f"{valid_count} kept and {rejected_count} rejected, but {bronze_count} in bronze"
        )
    log.info(
        "bronze has %d rows: %d kept and %d rejected",
        bronze_count,
        valid_count,
        rejected_count,
    )
    return quarantine


def purge_unlisted(spark: SparkSession, root: str, ticker_list: DataFrame) -> DataFrame:
    """Delete tickers that are not in ``ticker_list`` from all four layers.

    Also deletes them from compacted gold and from the retained bars, where a refresh would
    otherwise restore them from. Returns per-ticker row counts for each layer before and after.
    Each table is compared with the list independently, so a rerun completes an interrupted purge.
    """
    lake = Lake(spark, root)
    listed = ticker_list.select("ticker").distinct()
    retained_tables = lake.fetch_times, lake.imported_bars, lake.fed_bars.table
    tables = [
        *lake.layers.values(),
        *(table for table in retained_tables if table.exists()),
    ]
    counts = run_concurrently(
        spark, *(partial(_purge_table, table, listed) for table in tables)
    )
    if lake.gold_by_year.exists():
        compact_gold_by_year(spark, root)
    return union_with_source_label(dict(zip(lake.layers, counts)), "layer")


def _purge_table(table: Table, listed: DataFrame) -> DataFrame:
    key_columns = [
        "ticker",
        *(name for name in table.partition_by if name != BUCKET_COLUMN),
    ]
    row_counts = materialize(table.open().read().groupBy(key_columns).count())
    # Materialize the keys: Spark only splits a skewed ticker's join if they come from a plain scan.
    table.delete(
        materialize(row_counts.select(key_columns).join(listed, "ticker", "left_anti"))
    )
    counts_before = row_counts.groupBy("ticker").agg(
        F.sum("count").alias("rows_before")
    )
    counts_after = table.read().groupBy("ticker").agg(F.count("*").alias("rows_after"))
    return counts_before.join(counts_after, "ticker", "left").fillna({"rows_after": 0})


def compact_gold_by_year(spark: SparkSession, root: str) -> Table:
    """Write, validate and return a copy of daily gold compacted into a few large files per year.

    Until daily gold next changes, the standard reports read these files instead of opening one
    file per bucket.
    """
    lake = Lake(spark, root)
    # Use small splits: Spark can only divide a year's rows among tasks at input split boundaries.
    daily = lake.gold_daily.checked().in_small_splits().read()
    by_year = lake.gold_by_year
    version = lake.gold_daily.version()
    _, expected = run_concurrently(
        spark,
        partial(by_year.overwrite, daily),
        partial(_compute_count_and_checksum, daily),
    )
    if (actual := _compute_count_and_checksum(by_year.read())) != expected:
        raise ReconciliationError(
            f"{by_year.path} holds {actual}, but daily gold {expected}"
        )
    by_year.set_version(version)
    return by_year


def _compute_count_and_checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the key columns."""
    checksum = F.bit_xor(F.xxhash64(*BAR_KEY))
    return rows.agg(F.count("*").alias("rows"), checksum.alias("checksum")).first()
