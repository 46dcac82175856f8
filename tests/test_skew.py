"""Skew handling spreads hot keys and large groups across tasks without changing results."""

import datetime as dt
import re
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.operators import cleaning, sessions
from barlake.operators.components import _large_star, connected_components
from barlake.operators.joins import broadcast_if_small
from barlake.operators.ordering import median_of_ranked, rank_rows, add_running_total
from barlake.operators.restatements import align_old_and_new_bars
from barlake.operators.selections import salted_join_on_ticker
from barlake.plans.maintenance import purge_unlisted
from barlake.plans.refresh import refresh
from barlake.queries.inputs import Inputs
from barlake.schemas import PRICES
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch, materialize
from barlake.sources.table import Table
from tests.builders import create_df, collect_tuples
from tests.comparison import assert_same_rows


@contextmanager
def override_spark_conf(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
    }
    with override_spark_conf(spark, settings):
        yield


@pytest.fixture
def as_if_skewed(spark, as_if_large):
    """Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with override_spark_conf(spark, settings):
        yield


def skewed_rows(spark):
    """Build rows with both feed message and bronze columns, almost all for one hot ticker."""
    return spark.range(0, 8000, 1, 8).selectExpr(
        "id AS message_id",
        "timestampadd(MINUTE, id, timestamp_ntz'2026-01-01') AS sent_at",
        "if(id % 200 = 0, string(id), 'HOT') AS ticker",
        "string(date_add('2025-01-01', int(id % 99))) AS date",
        *(f"sqrt(id) AS {name}" for name in PRICES),
        "id AS volume",
        "2025 AS year",
        "1 AS month",
    )


def max_partition_fraction(df, partition_id):
    counts = (
        df.filter("ticker = 'HOT'")
        .select(partition_id.alias("place"))
        .groupBy("place")
        .count()
    )
    sizes = [size for _, size in collect_tuples(counts)]
    return max(sizes) / sum(sizes)


def test_bar_alignment_first_shuffles_by_ticker_and_date(spark, as_if_skewed, capsys):
    bronze = materialize(skewed_rows(spark))
    align_old_and_new_bars(
        bronze, bronze, create_df(spark, "ticker string", [("HOT",)])
    ).explain()
    plan_above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert re.match(
        r" hashpartitioning\(ticker#\d+, date", plan_above_scan.split("Exchange")[-1]
    )


def test_purge_spreads_hot_ticker_join_across_tasks(
    spark, as_if_skewed, root, monkeypatch
):
    lake = Lake(spark, root, buckets=2)
    fractions = []
    original_writer = Table._writer
    lake.bronze.overwrite(skewed_rows(spark))
    refresh(spark, root)

    def spy_writer(table, df, buckets):
        if table.skewed:
            task_df = materialize(df.withColumn("task", F.spark_partition_id()))
            fractions.append(max_partition_fraction(task_df, F.col("task")))
        return original_writer(table, df, buckets)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    purge_unlisted(spark, root, create_df(spark, "ticker string", [("HOT",)]))
    assert max(fractions) < 0.5


def test_large_star_spreads_hub_edges_across_tasks(spark, as_if_skewed):
    edges = materialize(
        skewed_rows(spark).selectExpr("string(close) AS node", "ticker AS parent")
    )
    relinked = _large_star(edges, Scratch(spark))
    task_df = materialize(
        relinked.toDF("node", "ticker").withColumn("task", F.spark_partition_id())
    )
    assert max_partition_fraction(task_df, F.col("task")) < 0.5


def test_running_totals_across_many_partitions(spark, as_if_large):
    rows = [(group, n, n % 7) for group in ("a", "b") for n in range(100)]
    totals = add_running_total(
        create_df(spark, "g string, n int, v int", rows[::-1]), ["g"], ["n"], "v"
    )
    assert sorted(collect_tuples(totals)) == [
        (*x, sum(n % 7 for n in range(x[1]))) for x in rows
    ]


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_limit(
    spark, as_if_large, capsys, max_bytes, is_broadcast
):
    spark.range(9).join(broadcast_if_small(spark.range(100), max_bytes), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_ranks_and_medians_across_many_partitions(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.integers(0, 50, 400),
        "odd": rng.integers(0, 99, 31),
        "one": [5],
    }
    values = [
        (name, int(value)) for name, members in groups.items() for value in members
    ]
    rows = [(*value, row_id) for row_id, value in enumerate(values)]
    ranked = rank_rows(
        create_df(spark, "g string, v long, id long", rows), ["g"], ["v", "id"]
    )
    expected = [
        (*row, rank, len(members))
        for name, members in groups.items()
        for rank, row in enumerate(
            sorted(row for row in rows if row[0] == name), start=1
        )
    ]
    assert sorted(collect_tuples(ranked)) == expected
    medians = dict(collect_tuples(ranked.groupBy("g").agg(median_of_ranked("v"))))
    assert medians == {name: np.median(members) for name, members in groups.items()}


def test_salted_join_spreads_hot_ticker_across_tasks(spark, as_if_large):
    selection_rows = [(n, "HOT") for n in range(300)] + [(1, "COLD"), (2, "UNKNOWN")]
    selections = create_df(spark, "selection_id long, ticker string", selection_rows)
    bars = create_df(
        spark,
        "ticker string, n int",
        [("HOT", 1), ("HOT", 2), ("COLD", 3), ("IDLE", 4)],
    )
    joined = salted_join_on_ticker(selections, bars, picks_per_copy=10)
    assert_same_rows(joined, selections.join(bars, "ticker"))
    sizes = [
        size
        for _, size in collect_tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < sum(sizes) / 2


def test_connected_components_of_long_chain_and_hub(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((150, node) for node in range(100, 200))]
    parents = collect_tuples(
        connected_components(create_df(spark, "node int, parent int", edges))
    )
    assert sorted(parents) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in range(101, 200)
    ]


def test_only_hot_tickers_are_deduplicated_before_shuffle_by_ticker(spark, monkeypatch):
    bronze = materialize(skewed_rows(spark))
    sizes = []
    dedupe = cleaning.dedupe_bars
    expected = cleaning.clean_bars(bronze)
    monkeypatch.setattr(cleaning, "_CROWDED_TICKER_ROWS", 100)
    monkeypatch.setattr(
        cleaning, "dedupe_bars", lambda df: sizes.append(df.count()) or dedupe(df)
    )
    assert_same_rows(cleaning.clean_bars(bronze, 5), expected)
    assert sizes == [7960, 40 + 99]


def test_session_lookup_spreads_exchanges_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "_CALENDAR_ROWS_PER_TASK", 300)
    columns = "id AS exchange_id", "date'2025-01-02' AS date", "true AS is_open"
    calendar = materialize(spark.range(100).selectExpr(*columns))
    lookup = sessions._build_session_lookup(
        calendar, dt.date(2025, 1, 1), dt.date(2025, 1, 30)
    )
    partition_ids = [
        row.task for row in lookup.withColumn("task", F.spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 3000 and np.bincount(partition_ids).max() < 1000


def make_duplicate_bars(spark, num_rows, num_dates, ticker_expr="'HOT'"):
    """Build duplicate bars in one partition. Low cardinality makes every column a tie-breaker."""
    return spark.range(0, num_rows, 1, 1).selectExpr(
        f"{ticker_expr} AS ticker",
        f"string(date_add('2025-01-01', int(id % {num_dates}))) AS date",
        *(f"double(hash(id, '{name}') % 3) AS {name}" for name in PRICES),
        "bigint(hash(id) % 3) AS volume",
    )


def test_sort_input_stays_bounded_when_a_task_reads_many_duplicates(spark, monkeypatch):
    bronze = make_duplicate_bars(spark, 650_000, 999)
    sizes = []
    dedupe = cleaning.dedupe_bars
    expected = cleaning.clean_bars(bronze)
    monkeypatch.setattr(
        cleaning, "dedupe_bars", lambda df: sizes.append(df.count()) or dedupe(df)
    )
    assert_same_rows(cleaning.clean_bars(bronze, 5), expected)
    assert max(sizes) < 100_000


@pytest.mark.parametrize("dates", [1, 200, 1_000])
def test_partial_deduplication_keeps_top_ranked_row_at_any_cardinality(
    spark, monkeypatch, dates
):
    monkeypatch.setattr(cleaning, "_CROWDED_TICKER_ROWS", 100)
    monkeypatch.setattr(cleaning, "_THINNING_ROWS", 1_000)
    bronze = make_duplicate_bars(
        spark, 10_000, dates, "array('HOT', 'hot', NULL)[id % 3]"
    )
    assert_same_rows(cleaning.clean_bars(bronze, 5), cleaning.clean_bars(bronze))
