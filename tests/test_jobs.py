"""Tests for batch job idempotency, failure recovery and consistency across layers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.plans import maintenance, refresh
from barlake.plans.ingest import import_bronze, ingest
from barlake.plans.serving import (
    build_dashboard_pages,
    build_dashboard_views,
    build_standard_reports,
)
from barlake.queries.inputs import RUN_TIME, Inputs
from barlake.schemas import BRONZE, FEED, IMPORTED_BARS, PROVIDER_FRAMES
from barlake.sources import table as tables
from barlake.sources.folders import AdoptedTable
from barlake.sources.lake import Lake
from barlake.sources.table import IncompleteTableError
from tests.builders import day, create_df, collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def snapshot_lake(lake):
    return {
        name: lake.read(name).drop("ingestion_timestamp").toArrow()
        for name in lake.layers
    }


def assert_unchanged(lake, snapshot):
    for name, rows in snapshot_lake(lake).items():
        assert_same_rows(rows, snapshot[name])


def test_incomplete_silver_is_rejected_then_rebuilt_by_refresh(spark, inputs):
    lake = inputs.full_lake()
    snapshot = snapshot_lake(lake)
    # Fail after the last shuffle so that the old files have already been deleted.
    shuffled_df = lake.silver.colocate(inputs.silver())
    failing_df = shuffled_df.withColumn(
        "price_range", F.raise_error("stop").cast("double")
    )
    with pytest.raises(Exception, match="stop"):
        lake.silver.overwrite(failing_df)
    with pytest.raises(IncompleteTableError):
        refresh.build_gold_daily(spark, lake.root)
    refresh.refresh(spark, lake.root, RUN_TIME)
    assert_unchanged(lake, snapshot)


def test_refresh_with_empty_bronze_empties_all_layers(spark, inputs):
    lake = inputs.full_lake()
    lake.bronze.overwrite(create_df(spark, BRONZE, []))
    assert collect_tuples(refresh.refresh(spark, lake.root)) == [
        (name, 0, 0, 0, 0) for name in lake.layers
    ]


def test_volume_sum_overflow_does_not_fail_refresh(spark, root):
    rows = [
        ("A", f"2025-01-0{n}", 1.0, 1.0, 1.0, 1.0, 2**63 - 1, 2025, 1) for n in (2, 3)
    ]
    lake = Lake(spark, root, buckets=2)
    lake.bronze.overwrite(create_df(spark, BRONZE, rows))
    assert collect_tuples(refresh.refresh(spark, root))[1] == ("silver", 2, 1, 2, None)
    assert collect_tuples(
        lake.read("gold_monthly"), "monthly_volume", "trading_days"
    ) == [(None, 2)]


def test_import_bronze_reads_ticker_partitions_and_rejects_self_import(
    spark, root, tmp_path
):
    rows = [
        (ticker, "2025-01-02", 1.0, 1.0, 1.0, 1.0, 1, 2025, 1)
        for ticker in ("0001", "0700")
    ]
    create_df(spark, BRONZE, rows).write.partitionBy("ticker").parquet(
        str(tmp_path / "raw")
    )
    import_bronze(spark, root, str(tmp_path / "raw"), buckets=5)
    with pytest.raises(ValueError, match="into itself"):
        import_bronze(spark, root, f"{root}/bronze/")
    assert refresh.build_silver(spark, root) == {"bronze": 2, "silver": 2}
    lake = Lake(spark, root)
    assert lake.buckets == 5 and sorted(collect_tuples(lake.read("bronze"))) == rows


def test_compaction_preserves_rows_and_writes_one_sorted_file_per_year(spark, inputs):
    lake = inputs.gold_lake(monthly=False)
    compacted_df = maintenance.compact_gold_by_year(spark, lake.root).read()
    assert_same_rows(compacted_df, lake.read("gold_daily"))
    partition_dirs = sorted(path.split("/")[-2] for path in compacted_df.inputFiles())
    assert partition_dirs == [f"year={year}" for year in (1970, 2024, 2025, 2099)]
    keys = collect_tuples(compacted_df.filter("year = 2025"), "ticker", "date")
    assert keys == sorted(keys)


def test_quarantine_fails_on_row_count_mismatch(spark, inputs, root, monkeypatch):
    rejected_rows = maintenance.rejected_rows
    monkeypatch.setattr(
        maintenance, "rejected_rows", lambda df: rejected_rows(df).distinct()
    )
    with pytest.raises(maintenance.ReconciliationError):
        maintenance.quarantine_rejects(spark, root, inputs.path("bronze_bars"))


def test_reports_read_compacted_gold_unless_stale(spark, inputs):
    def run_latest_close_report():
        report_df = build_standard_reports(spark, lake.root, 2025)["latest_close"]
        return "daily_by_year" in report_df.inputFiles()[0], collect_tuples(
            report_df, "ticker"
        )

    lake = inputs.full_lake()
    listed_tickers = [("0700",), ("AAA",)]
    maintenance.compact_gold_by_year(spark, lake.root)
    maintenance.purge_unlisted(
        spark, lake.root, create_df(spark, "ticker string", listed_tickers)
    )
    assert run_latest_close_report() == (True, listed_tickers)
    lake.gold_daily.delete(create_df(spark, "ticker string", listed_tickers[:1]))
    assert run_latest_close_report() == (False, listed_tickers[1:])


def test_dashboards_reject_incomplete_gold(spark, inputs):
    lake = inputs.gold_lake()
    shuffled_df = lake.gold_daily.colocate(inputs.daily())
    with pytest.raises(Exception, match="stop"):
        lake.gold_daily.overwrite(
            shuffled_df.withColumn("ma_7", F.raise_error("stop").cast("double"))
        )
    with pytest.raises(IncompleteTableError):
        build_dashboard_views(spark, lake.root, ["AAA"])
    with pytest.raises(IncompleteTableError):
        build_dashboard_pages(spark, lake.root, inputs.read("dashboard_selections"))


def test_bucket_count_scales_with_bronze_size(spark, inputs, monkeypatch):
    lake = inputs.bronze_lake()
    monkeypatch.setattr(tables, "_LARGEST_BUCKET_BYTES", 10_000)
    refresh.refresh(spark, lake.root)
    bucket_counts = {
        tables.read_bucket_count(spark, x.path) for x in (lake.silver, lake.gold_daily)
    }
    assert (
        bucket_counts == {Lake(spark, lake.root).buckets}
        and min(bucket_counts) > lake.buckets
    )
    assert lake.gold_daily.read_tickers(["ONE"]).count() == 1


def test_build_gold_reads_external_silver_once(
    spark, inputs, root, tmp_path, monkeypatch
):
    external_path = str(tmp_path / "silver")
    read_paths = []
    original_read = AdoptedTable.read
    inputs.silver().write.parquet(external_path)
    monkeypatch.setattr(
        AdoptedTable,
        "read",
        lambda table: read_paths.append(table.path) or original_read(table),
    )
    counts = refresh.build_gold(spark, root, external_path)
    assert read_paths.count(external_path) == 1
    assert counts == {
        "silver": inputs.silver().count(),
        "gold_monthly": inputs.monthly().count(),
    }
    daily = Lake(spark, root).read("gold_daily")
    assert_same_rows(daily, inputs.daily().select(daily.columns))
    with pytest.raises(ValueError, match="overwritten"):
        refresh.build_gold(spark, root, f"{root}/gold")
