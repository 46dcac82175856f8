"""Sorting, top-k, and exact ranks, running totals and medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.sources.scratch import materialize


def build_sort_keys(*keys: str) -> list[Column]:
    """Build sort expressions: ascending for ``name``, descending for ``-name``, with nulls last."""
    return [
        F.desc_nulls_last(key[1:]) if key[0] == "-" else F.asc_nulls_last(key)
        for key in keys
    ]


def order_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, using the syntax of :func:`build_sort_keys`."""
    return df.orderBy(build_sort_keys(*keys))


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by :func:`build_sort_keys`, numbered in ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    position = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(build_sort_keys(*sort_keys))
    )
    return df.withColumn("position", position).filter(F.col("position") <= k)


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    A window would sort each group in a single task. Instead, rows are range-partitioned, numbered
    within each partition and offset by the row counts of preceding partitions. ``order_cols`` must
    be unique within a group, and ``group_cols`` (which may be empty) must not contain nulls.
    """
    ordered = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the IDs to keep them stable across both reads.
    numbered = materialize(ordered.withColumns(id_columns))
    partition_stats = numbered.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_last_id")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    return numbered.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias("rank"), "group_size"
    )


def add_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``total_before``, the running sum of ``value_col`` per group, excluding the current row.

    Like :func:`rank_rows`, this uses range partitioning to handle groups of any size.
    ``group_cols`` and ``value_col`` must not contain nulls.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_sums = with_partition_id.groupBy(*group_cols, "_slice").agg(
        F.sum(value_col).alias("_sum")
    )
    cumulative_sum = F.sum("_sum").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_sums.select(
        *group_cols, "_slice", (cumulative_sum - F.col("_sum")).alias("_offset")
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    local_running_total = F.sum(value_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_partition_id.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns,
        (F.col("_offset") + local_running_total - F.col(value_col)).alias(
            "total_before"
        ),
    )


def median_of_ranked(value_col: str) -> Column:
    """Return an exact median aggregate for rows ranked on ``value_col`` by :func:`rank_rows`."""
    is_middle = F.abs(2 * F.col("rank") - F.col("group_size") - 1) <= 1
    return F.avg(F.when(is_middle, F.col(value_col)))
