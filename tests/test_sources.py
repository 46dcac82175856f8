"""Tests for providers, external directories, the catalog and the checkpoint directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.plans.ingest import ingest, ingest_export
from barlake.plans.refresh import refresh
from barlake.schemas import BRONZE, DOUBLE, GOLD_DAILY, INT, STRING, build_schema
from barlake.sources.folders import read_gold
from barlake.sources.lake import Lake
from barlake.sources.providers import ClientProvider
from barlake.sources.scratch import get_checkpoint_dir
from tests.builders import day, create_df, collect_tuples


def make_bronze_row(ticker, date="2024-06-03"):
    return (ticker, date, 1.0, 2.0, 0.5, 1.5, 10, int(date[:4]), int(date[5:7]))


def test_ingest_calls_client_once_per_ticker_and_tolerates_errors(
    spark, root, tmp_path
):
    call_log_path = str(tmp_path / "calls.txt")

    def download(ticker, start, end):
        with open(call_log_path, "a") as log:
            log.write(ticker + os.linesep)
        dates = pd.to_datetime(["2024-12-31", "2025-01-01", "2025-01-03"])
        values = {"Close": 1.5, "High": 2.0, "Low": 0.5, "Open": 1.0, "Volume": 10}
        bars = pd.DataFrame(values, index=dates.rename("Date"))
        if ticker == "FAILS":
            raise TimeoutError("no answer")
        if ticker == "TWO LEVELS":
            bars.columns = pd.MultiIndex.from_product([bars.columns, ["OTHER"]])
            return bars.tz_localize("Asia/Tokyo").rename_axis("Price")
        return bars[:0] if ticker == "EMPTY" else bars

    lake = Lake(spark, root, buckets=2)
    existing_rows = [
        make_bronze_row(ticker) for ticker in ("EMPTY", "FAILS", "UNLISTED")
    ]
    lake.bronze.overwrite(
        create_df(spark, BRONZE, existing_rows + [make_bronze_row("PLAIN")] * 2)
    )
    tickers = ["PLAIN", "PLAIN", "TWO LEVELS", "EMPTY", "FAILS"]
    tickers_df = create_df(
        spark, "ticker string", [(ticker,) for ticker in [*tickers, None, ""]]
    )

    provider = ClientProvider(download, concurrency=2)
    statuses = ingest(
        spark, root, tickers_df, provider, day("2025-01-01"), day("2025-01-03")
    )

    assert sorted(collect_tuples(statuses)) == [
        ("EMPTY", "empty", 0, None),
        ("FAILS", "error", 0, "TimeoutError: no answer"),
        ("PLAIN", "ok", 1, None),
        ("TWO LEVELS", "ok", 1, None),
    ]
    new_rows = [
        make_bronze_row(ticker, "2025-01-01") for ticker in ("PLAIN", "TWO LEVELS")
    ]
    assert sorted(collect_tuples(lake.read("bronze"))) == sorted(
        existing_rows + new_rows
    )
    assert sorted(Path(call_log_path).read_text().splitlines()) == sorted(set(tickers))


@pytest.mark.parametrize(
    "headers",
    [
        ["Date", "Open", "High", "Low", "Close", "Volume", "Price"],
        ["Price", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "close"],
        [
            str((name, "B.R"))
            for name in ("Date", "Open", "High", "Low", "Close", "Volume", "Adj")
        ],
    ],
)
def test_ingest_export_normalizes_header_variants(spark, root, headers):
    schema = "a date, b double, c double, d double, e double, f double, g double"
    export = create_df(
        spark, schema, [(day("2024-06-03"), 1, 2, 0.5, 1.5, 10.9, 99)]
    ).toDF(*headers)
    ingest_export(spark, root, export, "0700")
    assert collect_tuples(Lake(spark, root).read("bronze")) == [make_bronze_row("0700")]


def test_read_gold_uses_partition_values_only_for_columns_missing_from_files(
    spark, root
):
    columns_by_path = {
        "ticker=0700/year=2024/a.parquet": {"close": [1.0]},
        "ticker=AAA/a.parquet": {"close": [2.0], "ticker": ["BBB"], "extra": [1]},
        "x/y/ticker=A%2FB+ %5E%25/a.parquet": {
            "year": pa.array([2025], "int32"),
            "close": [3.0],
        },
        "old_ticker=X/a.parquet": {"close": [4.0]},
        "ticker=100%/a.parquet": {"close": [5.0]},
    }
    for path, columns in columns_by_path.items():
        Path(root, path).parent.mkdir(parents=True)
        pq.write_table(pa.table(columns), Path(root, path))
    Path(root, "notes.txt").write_text("not Parquet")
    df = read_gold(spark, root, build_schema(close=DOUBLE, ticker=STRING, year=INT))
    assert sorted(collect_tuples(df)) == [
        (1, "0700", 2024),
        (2, "BBB", None),
        (3, "A/B+ ^%", 2025),
        (4, None, None),
        (5, "100%", None),
    ]


def test_missing_or_empty_directory_reads_as_empty_df_with_schema(spark, tmp_path):
    for directory in (tmp_path, tmp_path / "missing"):
        df = read_gold(spark, str(directory), GOLD_DAILY)
        assert df.schema.simpleString() == GOLD_DAILY.simpleString() and df.isEmpty()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:/shared"


def test_local_session_creates_checkpoint_dir_once():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert Path(dirs[-1]).is_dir()
