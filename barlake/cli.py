"""Command-line interface with one subcommand per job."""

import datetime as dt
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators.shaping import HISTORY_START, listed_tickers
from barlake.plans import daily, ingest, maintenance, merge, refresh, serving
from barlake.session import build_session
from barlake.sources.catalog import register_tables
from barlake.sources.folders import read_with_paths
from barlake.sources.lake import ExternalTablePaths, Lake
from barlake.sources.providers import ClientProvider, Provider, RecordedProvider
from barlake.streaming import alerts, bars, landing
from barlake.streaming.runner import read_feed

FEED_JOBS = {
    job.name: job
    for job in (
        landing.FeedLanding,
        landing.FeedHealth,
        bars.CurrentBars,
        bars.MonthlyBars,
        bars.GoldDaily,
        bars.SignalBoard,
        alerts.CrossoverAlerts,
        alerts.CorrectionAlerts,
    )
}

_DAY = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--source": {"required": True, "help": "the Parquet file or folder to take in"},
    "--buckets": {
        "type": int,
        "help": "ticker buckets of the new lake (default: by size)",
    },
    "--bronze": {"help": "raw bars to read in place of the lake's own bronze"},
    "--silver": {
        "help": "a silver table that another tool wrote, to read in place of the lake's"
    },
    "--gold-daily": {"help": "likewise for daily gold, flat or in ticker= folders"},
    "--gold-monthly": {"help": "likewise for monthly gold"},
    "--chart-ticker": {
        "help": "the ticker of the candlestick chart (default: the first)"
    },
    "--selections": {
        "required": True,
        "help": "Parquet with saved dashboard selections",
    },
    "--ticker": {"required": True},
    "--tickers": {"nargs": "+", "help": "default: the first three"},
    "--ticker-list": {"required": True, "help": "Parquet with a ticker column"},
    "--recorded": {"help": "Parquet with recorded provider calls"},
    "--client": {"metavar": "MODULE:FUNCTION", "help": "download(ticker, start, end)"},
    "--concurrency": {
        "type": int,
        "default": 16,
        "help": "simultaneous provider calls",
    },
    "--start": _DAY,
    "--end": _DAY,
    "--today": {**_DAY, "help": "default: the current date in UTC"},
    "--year": {"type": int, "help": "default: the year of --today"},
    "--run-time": {"type": dt.datetime.fromisoformat, "help": "default: now"},
    "--incremental": {
        "action": "store_true",
        "help": "rebuild only the fetched tickers",
    },
    "--database": {"help": "also register gold as external tables of this database"},
    "--job": {"required": True, "choices": list(FEED_JOBS)},
    "--interval": {"help": "such as '5 minutes' (default: stop once caught up)"},
    "--only": {"nargs": "+", "help": "names of the results to produce (default: all)"},
    "--statement": {"required": True, "help": "Spark SQL"},
}
_FETCH_OPTIONS = (
    "--ticker-list",
    "--recorded",
    "--client",
    "--concurrency",
    "--start",
    "--today",
)
_GOLD_OPTIONS = ("--gold-daily", "--gold-monthly")
_SELECTION_OPTIONS = ("--tickers", "--start", "--end", "--chart-ticker")

Results = Mapping[str, DataFrame] | None
Command = Callable[[SparkSession, Namespace], Results]


def _run_import(spark: SparkSession, args: Namespace) -> Results:
    """Initialize a lake from existing raw bars."""
    ingest.import_bronze(spark, args.root, args.source, args.buckets)


def _run_ingest(spark: SparkSession, args: Namespace) -> Results:
    """Fetch the listed tickers and replace their histories in bronze."""
    tickers = _read_ticker_list(spark, args)
    provider = _create_provider(spark, args)
    start = _resolve_start_date(args)
    return {
        "statuses": ingest.ingest(
            spark, args.root, tickers, provider, start, _resolve_today(args)
        )
    }


def _run_ingest_export(spark: SparkSession, args: Namespace) -> Results:
    """Replace one ticker's history in bronze with a provider export."""
    export_df = spark.read.parquet(args.source)
    ingest.ingest_export(
        spark,
        args.root,
        export_df,
        args.ticker,
        _resolve_start_date(args),
        _resolve_today(args),
    )


def _run_silver(spark: SparkSession, args: Namespace) -> Results:
    """Rebuild silver from bronze."""
    refresh.build_silver(spark, args.root, args.run_time, args.bronze)


def _run_gold(spark: SparkSession, args: Namespace) -> Results:
    """Rebuild both gold tables from silver."""
    refresh.build_gold(spark, args.root, args.silver)


def _run_refresh(spark: SparkSession, args: Namespace) -> Results:
    """Rebuild silver and gold from bronze."""
    return {"layers": refresh.refresh(spark, args.root, args.run_time, args.bronze)}


def _run_daily(spark: SparkSession, args: Namespace) -> Results:
    """Ingest, rebuild silver and gold, and register the gold tables."""
    fetch_args = (
        _read_ticker_list(spark, args),
        _create_provider(spark, args),
        _resolve_today(args),
        _resolve_start_date(args),
    )
    return {
        "latest": daily.run_daily(
            spark, args.root, *fetch_args, args.incremental, args.database
        )
    }


def _run_upsert(spark: SparkSession, args: Namespace) -> Results:
    """Merge a batch of feed messages into silver."""
    feed_df = spark.read.schema(schemas.FEED).parquet(args.source)
    return {"written": merge.upsert_feed(spark, args.root, feed_df, args.run_time)}


def _run_revisions(spark: SparkSession, args: Namespace) -> Results:
    """Store every version of the feed's bars."""
    merge.build_revisions(
        spark, args.root, spark.read.schema(schemas.FEED).parquet(args.source)
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> Results:
    """Backfill gaps in silver from a Parquet directory of string-typed bars."""
    source_df = read_with_paths(spark, args.source, schemas.TEXT_BAR)
    return {"written": merge.backfill(spark, args.root, source_df, args.run_time)}


def _run_quarantine(spark: SparkSession, args: Namespace) -> Results:
    """Quarantine the bronze rows rejected during cleaning."""
    maintenance.quarantine_rejects(spark, args.root, args.bronze)


def _run_purge(spark: SparkSession, args: Namespace) -> Results:
    """Delete tickers that are not in the ticker list from all layers."""
    ticker_list = _read_ticker_list(spark, args)
    if listed_tickers(ticker_list).isEmpty():
        raise SystemExit("the ticker list is empty, so this would purge the whole lake")
    return {"rows": maintenance.purge_unlisted(spark, args.root, ticker_list)}


def _run_compact(spark: SparkSession, args: Namespace) -> Results:
    """Write a copy of daily gold compacted by year, which reports read until gold changes."""
    maintenance.compact_gold_by_year(spark, args.root)


def _run_stream(spark: SparkSession, args: Namespace) -> Results:
    """Run a streaming job on the feed's input directory."""
    job = FEED_JOBS[args.job](Lake(spark, args.root))
    job.start(read_feed(spark, args.source), args.interval).awaitTermination()


def _run_reports(spark: SparkSession, args: Namespace) -> Results:
    """Run the standard reports on gold."""
    today = _resolve_today(args)
    year = args.year or today.year
    return _select_results(
        serving.build_standard_reports(
            spark, args.root, year, today, _get_gold_overrides(args)
        ),
        args,
    )


def _run_dashboard(spark: SparkSession, args: Namespace) -> Results:
    """Compute the dashboard's views for one selection."""
    selection = args.tickers, args.start, args.end, args.chart_ticker
    return _select_results(
        serving.build_dashboard_views(
            spark, args.root, *selection, _get_gold_overrides(args)
        ),
        args,
    )


def _run_pages(spark: SparkSession, args: Namespace) -> Results:
    """Compute the dashboard's views for a table of saved selections."""
    selections = spark.read.schema(schemas.SELECTIONS).parquet(args.selections)
    return _select_results(
        serving.build_dashboard_pages(
            spark, args.root, selections, _get_gold_overrides(args)
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> Results:
    """Run a statement on gold_daily_enriched and gold_monthly_aggregates."""
    register_tables(spark, args.root, adopted=_get_gold_overrides(args))
    return {"result": spark.sql(args.statement)}


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "import": (_run_import, ("--source", "--buckets")),
    "ingest": (_run_ingest, _FETCH_OPTIONS),
    "ingest-export": (
        _run_ingest_export,
        ("--source", "--ticker", "--start", "--today"),
    ),
    "silver": (_run_silver, ("--bronze", "--run-time")),
    "gold": (_run_gold, ("--silver",)),
    "refresh": (_run_refresh, ("--bronze", "--run-time")),
    "daily": (_run_daily, (*_FETCH_OPTIONS, "--incremental", "--database")),
    "upsert": (_run_upsert, ("--source", "--run-time")),
    "revisions": (_run_revisions, ("--source",)),
    "backfill": (_run_backfill, ("--source", "--run-time")),
    "quarantine": (_run_quarantine, ("--bronze",)),
    "purge": (_run_purge, ("--ticker-list",)),
    "compact": (_run_compact, ()),
    "stream": (_run_stream, ("--job", "--source", "--interval")),
    "reports": (_run_reports, (*_GOLD_OPTIONS, "--year", "--today", "--only")),
    "dashboard": (_run_dashboard, (*_GOLD_OPTIONS, *_SELECTION_OPTIONS, "--only")),
    "pages": (_run_pages, (*_GOLD_OPTIONS, "--selections", "--only")),
    "sql": (_run_sql, (*_GOLD_OPTIONS, "--statement")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and preview each result, or write it in full if ``--output`` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in (args.command(spark, args) or {}).items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barlake", description="Jobs on a lake of daily price bars."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        subcommand.add_argument("--root", required=True, help="the lake's folder")
        subcommand.add_argument(
            "--output", help="a new folder for the results, as Parquet"
        )
        for option in options:
            subcommand.add_argument(option, **_OPTIONS[option])
    return parser


def _create_provider(spark: SparkSession, args: Namespace) -> Provider:
    if bool(args.recorded) == bool(args.client):
        raise SystemExit("give either --recorded or --client")
    if args.recorded:
        return RecordedProvider(
            spark.read.schema(schemas.PROVIDER_FRAMES).parquet(args.recorded)
        )
    return ClientProvider(pkgutil.resolve_name(args.client), args.concurrency)


def _read_ticker_list(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.ticker_list).select("ticker")


def _get_gold_overrides(args: Namespace) -> ExternalTablePaths:
    return {"gold_daily": args.gold_daily, "gold_monthly": args.gold_monthly}


def _resolve_start_date(args: Namespace) -> dt.date:
    return args.start or HISTORY_START


def _resolve_today(args: Namespace) -> dt.date:
    return args.today or dt.datetime.now(dt.timezone.utc).date()


def _select_results(results: Mapping[str, DataFrame], args: Namespace) -> Results:
    if unknown := set(args.only or ()) - set(results):
        raise SystemExit(f"unknown {sorted(unknown)}; choose from {list(results)}")
    return {name: results[name] for name in args.only or results}
