"""Task count, not task size, grows with the lake, regardless of the shuffle partition setting."""

import re

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from barlake.plans.refresh import refresh
from barlake.queries import dashboard, inputs, streams
from barlake.schemas import GOLD_MONTHLY
from barlake.session import clone_session
from barlake.sources import table as tables
from barlake.sources.folders import read_gold
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.sources.table import Table, with_small_splits, with_min_shuffle_partitions
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows

NUM_BUCKETS = 5
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def widths(monkeypatch, capsys):
    """Record shuffle partition counts for writes of bars, using ``NUM_BUCKETS`` buckets per lake."""
    counts = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        if {"date", "month"} & set(writer._df.columns):
            writer._df.explain()
            plan = capsys.readouterr().out
            counts.update(
                map(int, re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(inputs, "buckets_for", lambda spark, path: NUM_BUCKETS)
    return counts


@pytest.fixture
def small_reads(monkeypatch):
    """Record the names of files and directories read with small input splits."""
    names = set()
    original_read = DataFrameReader.parquet

    def spy_read(reader, path, **options):
        if reader._spark.conf.get(MAX_PARTITION_BYTES_KEY) == "32m":
            names.add(path.rsplit("/", 1)[-1])
        return original_read(reader, path, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read)
    return names


@pytest.mark.parametrize("wanted, used", [(2, 3), (11, 11)])
def test_min_shuffle_partitions_sets_lower_bound_for_one_plan(
    spark, capsys, wanted, used
):
    df = spark.range(4).selectExpr("id % 2 AS id")
    counts = with_min_shuffle_partitions(spark, df.groupBy("id").count(), wanted)
    counts.explain()
    assert re.findall(r"partitioning\(id#\w+, (\d+)\)", capsys.readouterr().out) == [
        str(used)
    ]
    assert sorted(collect_tuples(counts)) == [(0, 2), (1, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_refresh_uses_one_task_per_bucket(spark, odd_dir, widths):
    refresh(spark, inputs.Inputs(spark, odd_dir).bronze_lake().root)
    assert widths == {NUM_BUCKETS}


def test_refresh_interrupted_after_silver_restarts_with_same_parallelism(
    spark, odd_dir, widths
):
    def interrupt(message):
        raise InterruptedError

    root = inputs.Inputs(spark, odd_dir).bronze_lake().root
    with pytest.raises(InterruptedError):
        refresh(spark, root, progress=interrupt)
    widths.clear()
    refresh(spark, root)
    assert widths == {NUM_BUCKETS}


def test_gold_built_with_one_task_per_bucket_reads_back_all_rows(
    spark, odd_dir, widths
):
    monthly = inputs.Inputs(spark, odd_dir).gold_lake().gold_monthly
    assert widths == {NUM_BUCKETS}
    assert_same_rows(read_gold(spark, monthly.path, GOLD_MONTHLY), monthly.read())


def test_correction_alerts_join_silver_with_one_task_per_bucket(spark, odd_dir, widths):
    streams.stream_correction_alerts(spark, odd_dir)
    assert widths == {NUM_BUCKETS}


def test_crossover_detection_uses_one_task_per_bucket(
    spark, odd_dir, widths, monkeypatch
):
    find_crossovers = streams.CrossoverAlerts._crossings
    monkeypatch.setattr(
        streams.CrossoverAlerts,
        "_crossings",
        lambda *args: widths.clear() or find_crossovers(*args),
    )
    streams.stream_crossover_alerts(spark, odd_dir)
    assert widths == {NUM_BUCKETS}


def test_dashboard_views_are_sorted_with_one_task_per_bucket(spark, odd_dir, widths):
    dashboard.dashboard_page(spark, odd_dir)
    assert widths == {NUM_BUCKETS}


@pytest.mark.parametrize(
    "given, used",
    [("134217728b", "32m"), ("1GB", "32m"), ("16m", "16m"), ("4096", "4096")],
)
def test_with_small_splits_caps_split_size(spark, given, used):
    session = clone_session(spark, {MAX_PARTITION_BYTES_KEY: given})
    assert with_small_splits(session).conf.get(MAX_PARTITION_BYTES_KEY) == used
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == given


def test_refresh_sizes_tasks_by_row_count_regardless_of_bronze_compression(
    spark, root, tmp_path, small_reads, monkeypatch
):
    monkeypatch.setattr(tables, "_LARGEST_BUCKET_ROWS", 400)
    bronze_path = str(tmp_path / "landed")
    prices = [f"1D AS {name}" for name in ("open", "high", "low", "close")]
    columns = ["string(id) AS ticker", "'2025-01-02' AS date", *prices, "1L AS volume"]
    spark.range(2_000).selectExpr(*columns).write.parquet(bronze_path)
    totals = refresh(spark, root, bronze_path=bronze_path)
    assert [layer.n_rows for layer in totals.collect()] == [2_000] * 4
    assert Lake(spark, root).buckets == 5
    assert small_reads == {"landed", "silver"}


def test_new_lake_keeps_row_based_bucket_count_after_restart(
    spark, odd_dir, monkeypatch
):
    def interrupt(message):
        raise InterruptedError

    raw = inputs.Inputs(spark, odd_dir)
    monkeypatch.setattr(
        tables, "_LARGEST_BUCKET_ROWS", raw.read("bronze_bars").count() // 4 + 1
    )
    lake = raw.empty_lake()
    with pytest.raises(InterruptedError):
        refresh(
            spark, lake.root, bronze_path=raw.path("bronze_bars"), progress=interrupt
        )
    refresh(spark, lake.root, bronze_path=raw.path("bronze_bars"))
    layers = lake.silver, lake.gold_daily, lake.gold_monthly
    assert {
        lake.buckets,
        *(tables.read_bucket_count(spark, table.path) for table in layers),
    } == {4}


@pytest.mark.parametrize("build", [inputs.Inputs.silver_lake, inputs.Inputs.full_lake])
def test_new_lake_builds_silver_from_small_splits(spark, odd_dir, small_reads, build):
    build(inputs.Inputs(spark, odd_dir))
    assert "bronze_bars.parquet" in small_reads


def test_crossover_detection_partitions_are_not_coalesced(spark, odd_dir, root):
    bars = inputs.Inputs(spark, odd_dir).bars()
    job = streams.CrossoverAlerts(Lake(spark, root, NUM_BUCKETS))
    assert job._crossings(bars, bars).rdd.getNumPartitions() == NUM_BUCKETS


def test_merge_parallelism_scales_with_message_batch_size(
    spark, odd_dir, root, widths, monkeypatch
):
    feed = inputs.Inputs(spark, odd_dir).read("bar_feed")
    monkeypatch.setattr(tables, "_LARGEST_BUCKET_ROWS", feed.count() // 4 + 1)
    monkeypatch.setattr(Table, "replace", lambda table, keys, rows: None)
    with Scratch(spark) as scratch:
        Lake(spark, root).fed_bars.merge(feed, scratch)
    assert widths == {4}
