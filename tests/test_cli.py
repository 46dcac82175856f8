"""End-to-end tests of the CLI commands against a temporary lake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake.cli import main
from barlake.plans.serving import build_dashboard_views
from barlake.queries.inputs import Inputs
from barlake.queries.statements import load_statements
from barlake.schemas import BAR_VALUES
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def barlake(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))

    def run_cli(command, *options):
        output_dir = tmp_path_factory.mktemp("output")
        main([command, "--root", root, "--output", str(output_dir), *options])
        return {
            table_dir.name: pq.read_table(table_dir)
            for table_dir in output_dir.iterdir()
        }

    run_cli("import", "--source", f"{odd_dir}/bronze_bars.parquet")
    run_cli("silver", "--run-time", "2026-01-02T00:00")
    run_cli("gold")
    return run_cli


def test_reports_match_reference_sql(barlake, odd_dir):
    reports = barlake("reports", "--today", "2026-01-02", "--year", "2025")
    assert len(reports) == 8
    for name, table in reports.items():
        assert_same_rows(table, run_sql(load_statements()[f"report_{name}"], odd_dir))


def test_dashboard_and_sql_commands(barlake):
    views = barlake("dashboard", "--tickers", "0700", "AAA", "--end", "2024-09-03")
    assert sorted(views["kpi_cards"]["ticker"].to_pylist()) == ["0700", "AAA"]
    assert views["candlestick"]["ticker"].to_pylist() == ["0700"] * 2
    assert views["heatmap"].column_names[-1] == "2099-12"
    default_signals = barlake("dashboard", "--only", "signals")["signals"]
    assert default_signals["ticker"].to_pylist() == ["", "0700", "A/B=C %2F+"]
    sql_output = barlake(
        "sql", "--statement", "SELECT max(year) AS year FROM gold_daily_enriched"
    )
    assert sql_output["result"].to_pylist() == [{"year": 2099}]


def test_backfill_infers_ticker_from_partition_path(barlake, tmp_path):
    bar = {"date": "2020-01-02", **dict.fromkeys(BAR_VALUES, "2.7")}
    (tmp_path / "ticker=0042").mkdir()
    pq.write_table(
        pa.Table.from_pylist([bar]), tmp_path / "ticker=0042" / "bars.parquet"
    )
    (written_row,) = barlake("backfill", "--source", str(tmp_path))[
        "written"
    ].to_pylist()
    assert (written_row["ticker"], written_row["close"], written_row["volume"]) == (
        "0042",
        2.7,
        2,
    )


def test_dashboard_views_are_empty_without_gold_tables(spark, root):
    assert all(view.isEmpty() for view in build_dashboard_views(spark, root).values())


def test_invalid_arguments_fail_fast(barlake, odd_dir, empty_dir):
    with pytest.raises(SystemExit, match="whole lake"):
        barlake("purge", "--ticker-list", f"{empty_dir}/ticker_list.parquet")
    with pytest.raises(SystemExit, match="--recorded or --client"):
        barlake("ingest", "--ticker-list", f"{odd_dir}/ticker_list.parquet")
    with pytest.raises(SystemExit, match="unknown"):
        barlake("reports", "--only", "typo")
