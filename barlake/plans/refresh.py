"""Jobs that build silver and gold from their upstream layers."""

import datetime as dt
import logging
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators.cleaning import clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.merging import combine_sources
from barlake.operators.quality import layer_counts
from barlake.operators.rollups import to_gold_monthly
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch

log = logging.getLogger(__name__)


def build_silver(
    spark: SparkSession,
    root: str,
    run_time: dt.datetime | None = None,
    bronze_path: str | None = None,
) -> dict[str, int]:
    """Overwrite silver with the cleaned bronze bars and return both layers' row counts."""
    lake = Lake(spark, root, adopted={"bronze": bronze_path}).for_rebuild("bronze")
    write_silver(lake, lake.read_in_small_splits("bronze"), run_time)
    return report_row_counts(lake, "bronze", "silver")


def build_gold_daily(
    spark: SparkSession, root: str, silver_path: str | None = None
) -> dict[str, int]:
    """Overwrite daily gold with silver plus rolling metrics and return the silver row count.

    ``silver_path`` points to an external silver table to read instead of the lake's own.
    """
    lake = Lake(spark, root, adopted={"silver": silver_path}).for_rebuild("silver")
    write_gold_daily(lake, lake.read_in_small_splits("silver"))
    return report_row_counts(lake, "silver")


def build_gold_monthly(
    spark: SparkSession, root: str, silver_path: str | None = None
) -> dict[str, int]:
    """Overwrite monthly gold with silver aggregated by month and return the output row count."""
    lake = Lake(spark, root, adopted={"silver": silver_path}).for_rebuild("silver")
    write_gold_monthly(lake, lake.read_in_small_splits("silver"))
    return report_row_counts(lake, "gold_monthly")


def build_gold(
    spark: SparkSession, root: str, silver_path: str | None = None
) -> dict[str, int]:
    """Overwrite both gold tables and return the silver and monthly gold row counts.

    An external silver table may have one small file per ticker and year, which costs far more to
    list and open than to read, so it is first compacted into the shared scratch directory.
    """
    with ExitStack() as stack:
        if silver_path:
            lake = Lake(spark, root, buckets=1, adopted={"silver": silver_path})
            lake.check_rebuild("silver")
            silver = lake.read("silver").coalesce(
                4 * spark.sparkContext.defaultParallelism
            )
            silver_path = f"{stack.enter_context(Scratch(spark)).path}/silver"
            silver.write.parquet(silver_path)
        daily_counts, monthly_counts = run_concurrently(
            spark,
            partial(build_gold_daily, spark, root, silver_path),
            partial(build_gold_monthly, spark, root, silver_path),
        )
    return daily_counts | monthly_counts


def refresh(
    spark: SparkSession,
    root: str,
    run_time: dt.datetime | None = None,
    bronze_path: str | None = None,
    progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Rebuild silver and both gold tables from bronze and return counts for all four layers.

    Retained imported and feed bars are merged with bronze; see :func:`merge_retained_bars`.
    Every table is fully overwritten, so a rerun recovers from an interruption at any point.
    """
    lake = Lake(spark, root, adopted={"bronze": bronze_path}).for_rebuild("bronze")
    write_silver(lake, lake.read_in_small_splits("bronze"), run_time)
    progress("silver is written")
    write_gold(lake)
    progress("gold is written")
    return layer_counts({name: lake.read(name) for name in lake.layers})


def refresh_tickers(
    spark: SparkSession,
    root: str,
    tickers: DataFrame,
    run_time: dt.datetime | None = None,
) -> None:
    """Rebuild silver and gold for ``tickers`` only, deleting rows no longer present upstream.

    All metrics are computed per ticker, so this is equivalent to a full :func:`refresh` if the
    other tickers are unchanged.
    """
    lake = Lake(spark, root)
    tickers = tickers.select("ticker")
    # Spark pushes the semi join below the cleaning step if ``tickers`` can be broadcast. Otherwise
    # it runs after cleaning, when a skewed ticker's raw rows have already been deduplicated.
    bronze_bars = clean_bars(lake.bronze.checked().read_partitions(tickers))
    bars = (
        merge_retained_bars(lake, bronze_bars)
        .drop("origin")
        .join(tickers, "ticker", "semi")
    )
    with Scratch(spark) as scratch:
        silver = scratch.materialize(to_silver(bars, run_time))
        run_concurrently(
            spark,
            partial(lake.silver.open().replace, tickers, silver),
            partial(lake.gold_daily.open().replace, tickers, to_gold_daily(silver)),
            partial(lake.gold_monthly.open().replace, tickers, to_gold_monthly(silver)),
        )


def merge_retained_bars(lake: Lake, bronze_bars: DataFrame) -> DataFrame:
    """Merge cleaned ``bronze_bars`` with the lake's imported and feed bars, adding ``origin``.

    :func:`~barlake.operators.merging.combine_sources` resolves conflicts between sources.
    """
    retained_tables = lake.fed_bars.table, lake.imported_bars, lake.fetch_times
    if not (lake.fed_bars.table.exists() or lake.imported_bars.exists()):
        return bronze_bars.withColumn("origin", F.lit("bronze"))
    tables = (table.checked() if table.exists() else table for table in retained_tables)
    return combine_sources(
        bronze_bars, *(table.read() for table in tables), lake.buckets
    )


def write_silver(
    lake: Lake, bronze: DataFrame, run_time: dt.datetime | None = None
) -> None:
    """Overwrite the silver table with rows derived from ``bronze`` and the retained bars."""
    bars = merge_retained_bars(lake, clean_bars(bronze, lake.buckets))
    lake.silver.overwrite(to_silver(lake.silver.colocate(bars), run_time))


def write_gold_daily(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the daily gold table with rows derived from ``silver``."""
    lake.gold_daily.overwrite(to_gold_daily(lake.gold_daily.colocate(silver)))


def write_gold_monthly(lake: Lake, silver: DataFrame) -> None:
    """Overwrite the monthly gold table with rows derived from ``silver``."""
    lake.gold_monthly.overwrite(to_gold_monthly(silver))


def write_gold(lake: Lake) -> None:
    """Overwrite both gold tables with rows derived from the lake's silver table."""
    silver = lake.read_in_small_splits("silver")
    writes = (
        partial(write, lake, silver) for write in (write_gold_daily, write_gold_monthly)
    )
    run_concurrently(lake.spark, *writes)


def report_row_counts(lake: Lake, *layers: str) -> dict[str, int]:
    """Log and return the row count of each layer. Only Parquet footers are read."""
    totals = run_concurrently(lake.spark, *(lake.read(name).count for name in layers))
    counts = dict(zip(layers, totals))
    log.info("rows in %s: %s", lake.root, counts)
    return counts
