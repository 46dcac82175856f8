"""Tests for writing, updating and recovering a partitioned table."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from barlake.concurrency import run_concurrently
from barlake.schemas import INT, STRING, build_schema
from barlake.sources import files
from barlake.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from barlake.sources.table import (
    BUCKET_COLUMN,
    IncompleteTableError,
    Table,
    buckets_for,
)
from tests.builders import create_df, collect_tuples

SCHEMA = build_schema(ticker=STRING, year=INT, value=INT)
TICKERS = ["0700", "700", "A", "a", "A/B=C", "^X Y", "", "100%"]
ROWS = [(ticker, year, 1) for ticker in TICKERS for year in (2024, 2025)] + [
    ("A", 1970, 1)
]


@pytest.fixture
def table(spark, root):
    table = Table(
        spark,
        root,
        SCHEMA,
        3,
        partition_by=(BUCKET_COLUMN, "year"),
        sort_by=("ticker",),
    )
    table.overwrite(create_df(spark, SCHEMA, ROWS))
    return table


def stored(table):
    return sorted(collect_tuples(table.open().read()))


def list_data_files(table):
    return set(Path(table.path).glob("bucket=*/year=*/*.parquet"))


def test_tickers_round_trip_and_are_sorted_within_files(table):
    assert stored(table) == sorted(ROWS)
    assert len(list_data_files(table)) == len(
        {file.parent for file in list_data_files(table)}
    )
    for file in list_data_files(table):
        tickers = pq.ParquetFile(file).read()["ticker"].to_pylist()
        assert tickers == sorted(tickers)


def test_reads_and_updates_by_ticker_prune_other_buckets(table):
    (bucket_dir,) = {
        file.parents[1]
        for file in list_data_files(table)
        if file.parent.name == "year=1970"
    }
    for file in list_data_files(table):
        if bucket_dir not in file.parents:
            file.write_text("corrupted for this test")
    table = replace(table, buckets=50)
    assert len(collect_tuples(table.read_tickers(["A"]))) == 3
    assert len(collect_tuples(table.view().filter("ticker = 'A'"))) == 3
    updates_df = create_df(table.spark, SCHEMA, [("A", 2025, 2)])
    table.replace(updates_df.select("ticker"), updates_df)
    assert collect_tuples(table.read_matching(updates_df.select("ticker"))) == [
        ("A", 2025, 2)
    ]


def test_overwrite_clears_all_partitions_even_in_dynamic_mode(spark, table):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.overwrite(create_df(spark, SCHEMA, []))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert stored(table) == []


def test_upsert_rewrites_only_affected_partitions(spark, table):
    old_files = list_data_files(table)
    replace(table, buckets=50).upsert(
        create_df(spark, SCHEMA, [("A", 2025, 2)]), ["ticker"]
    )
    assert stored(table) == sorted({*ROWS, ("A", 2025, 2)} - {("A", 2025, 1)})
    assert (
        len(old_files - list_data_files(table))
        == len(list_data_files(table) - old_files)
        == 1
    )
    assert not list(Path(table.path).glob("_updates/*"))


def test_replace_clears_partitions_with_no_remaining_rows(spark, table):
    updates_df = create_df(spark, SCHEMA, [("A", 2026, 3)])
    table.replace(updates_df.select("ticker"), updates_df)
    assert stored(table) == sorted(
        [row for row in ROWS if row[0] != "A"] + [("A", 2026, 3)]
    )
    table.delete(create_df(spark, SCHEMA, ROWS).select("ticker"))
    assert stored(table) == []


def test_append_new_adds_each_key_once(spark, table):
    incoming_df = create_df(spark, SCHEMA, [("A", 2025, 9), ("Z", 2025, 9)])
    for _ in range(2):
        table.append_new(incoming_df, ["ticker"])
    assert stored(table) == sorted([*ROWS, ("Z", 2025, 9)])


def test_interrupted_commit_is_recovered_on_open(spark, table, monkeypatch):
    def delete_old_files_then_crash(self, staging_dir):
        for partition_dir in Path(staging_dir).glob("rows/bucket=*/year=*"):
            for file in Path(self.path, *partition_dir.parts[-2:]).glob("*.parquet"):
                file.unlink()
        raise InterruptedError

    updates_df = create_df(spark, SCHEMA, [("A", 2025, 2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", delete_old_files_then_crash)
        table.replace(updates_df.select("ticker"), updates_df)
    unaffected_rows = [row for row in ROWS if row[0] != "A"]
    assert not set(unaffected_rows) <= set(collect_tuples(table.read()))
    assert stored(table) == sorted([*unaffected_rows, ("A", 2025, 2)])

    table.upsert(create_df(spark, SCHEMA, [("A", 2025, 3)]), ["ticker"])
    assert stored(table) == sorted([*unaffected_rows, ("A", 2025, 3)])


def test_only_writers_recover_and_replay_the_full_commit(spark, table, monkeypatch):
    original_rename = files.rename

    def crash_before_final_rename(spark, src, dst):
        if dst.endswith("_published"):
            raise InterruptedError
        original_rename(spark, src, dst)

    rows = [("A", 2024, 2), ("A", 2025, 2)]
    old_files = list_data_files(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", crash_before_final_rename)
        table.upsert(create_df(spark, SCHEMA, rows), ["ticker"])
    # Simulate a partial commit: one of the two partitions has neither its old nor its new file.
    missing_file, _ = list_data_files(table) - old_files
    missing_file.unlink()
    partial_commit_files = list_data_files(table)
    with pytest.raises(IncompleteTableError):
        table.checked()
    assert list_data_files(table) == partial_commit_files
    assert stored(table) == sorted({*ROWS, *rows} - {("A", 2024, 1), ("A", 2025, 1)})
    assert (
        len(old_files - list_data_files(table))
        == len(list_data_files(table) - old_files)
        == 2
    )
    assert len(pq.read_table(table.path)) == len(ROWS)


def test_missing_table_reads_as_empty_but_fails_to_open(spark, root):
    table = Table(spark, root, SCHEMA, 3)
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    with pytest.raises(IncompleteTableError):
        table.open()


def test_upsert_rejects_unknown_file_layout(spark, root):
    df = create_df(spark, SCHEMA, [("A", 2025, 1)])
    df.write.partitionBy("ticker").parquet(root)
    with pytest.raises(IncompleteTableError):
        Table(spark, root, SCHEMA, 3).upsert(df, ["ticker"])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    with Scratch(spark) as outer:
        outer_df = outer.materialize(spark.range(3))
        with Scratch(spark) as inner:
            inner.materialize(spark.range(3))
        assert inner.path.startswith(get_checkpoint_dir(spark))
        assert not Path(inner.path.removeprefix("file:")).exists()
        assert outer_df.count() == 3


def test_scratch_scope_cleans_up_its_own_files_across_threads(spark):
    def is_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert is_on_disk(scoped_df)
    assert (
        is_on_disk(outer_df)
        and is_on_disk(materialize(outer_df))
        and not is_on_disk(scoped_df)
    )


@pytest.fixture
def row_shuffles(table, monkeypatch, capsys):
    """Count the shuffles by ticker in each data write, with automatic broadcast joins disabled."""
    counts = []
    write = DataFrameWriter.parquet
    conf_key = "spark.sql.autoBroadcastJoinThreshold"

    def spy_write(writer, path):
        if "value" in writer._df.columns:
            writer._df.explain()
            counts.append(
                len(re.findall(r"Exchange \w+\(ticker", capsys.readouterr().out))
            )
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    table.spark.conf.set(conf_key, "-1")
    yield counts
    table.spark.conf.unset(conf_key)


def test_replace_shuffles_existing_rows_once(spark, table, row_shuffles):
    updates_df = create_df(spark, SCHEMA, [("A", 2026, 3)])
    table.replace(updates_df.select("ticker"), updates_df)
    assert row_shuffles == [1, 0]


def test_upsert_shuffles_existing_rows_once(spark, table, row_shuffles):
    rows = [("A", 2025, 2), ("A", 2025, 3), (None, 2025, 4)]
    for _ in range(2):
        table.upsert(create_df(spark, SCHEMA, rows), ["ticker"])
    assert row_shuffles == [1, 0, 1, 0]
    expected = [*({*ROWS, *rows} - {("A", 2025, 1)}), (None, 2025, 4)]
    assert sorted(collect_tuples(table.read()), key=str) == sorted(expected, key=str)


def test_delete_does_not_shuffle_existing_rows(spark, table, row_shuffles):
    table.delete(create_df(spark, "ticker string", [("A",)]))
    assert row_shuffles == [0, 0]
    assert stored(table) == sorted(row for row in ROWS if row[0] != "A")
    assert len(list_data_files(table)) == len(
        {file.parent for file in list_data_files(table)}
    )


@pytest.mark.parametrize("size", [600 << 20, 4 << 30, 100 << 30])
def test_buckets_stay_small_enough_to_sort_in_memory(spark, root, monkeypatch, size):
    monkeypatch.setattr(files, "size_in_bytes", lambda spark, path: size)
    assert size / buckets_for(spark, root) <= 16 << 20
