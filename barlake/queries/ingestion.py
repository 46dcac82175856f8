"""Queries for ingesting bars from the provider and from external files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.dates import to_timestamp_ntz
from barlake.operators import imports, restatements, shaping
from barlake.operators.cleaning import cast_numeric, clean_bars
from barlake.operators.feed import get_latest_versions, filter_valid_messages
from barlake.operators.merging import upsert_bars
from barlake.operators.shaping import HISTORY_START
from barlake.plans.ingest import FetchResult, fetch_bars, get_fetched_tickers, ingest
from barlake.queries.inputs import FETCH_DATE, Inputs
from barlake.schemas import BAR_COLUMNS


def shape_provider_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid provider frames into bronze rows within the history date range."""
    frames = Inputs(spark, data_dir).read("provider_frames")
    return shaping.shape_frames(frames, end=FETCH_DATE, keep=["frame_id"])


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed ticker's fetch status: successful, empty or failed."""
    return _fetch_listed_tickers(Inputs(spark, data_dir)).statuses


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fetched tickers' histories and return the resulting bronze table."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.bronze_lake()
    ingest(
        spark,
        lake.root,
        inputs.read("ticker_list"),
        inputs.provider(),
        run_date=FETCH_DATE,
    )
    return lake.read("bronze")


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bars added, removed and changed by the fetch for each fetched ticker."""
    inputs = Inputs(spark, data_dir)
    fetch_result = _fetch_listed_tickers(inputs)
    fetched_tickers = get_fetched_tickers(fetch_result.statuses)
    aligned_bars = restatements.align_old_and_new_bars(
        inputs.read("bronze_bars"), fetch_result.bars, fetched_tickers
    )
    return restatements.summarize_restatements(aligned_bars, fetched_tickers)


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and dividends by comparing fetched bars with the previous day's snapshot."""
    inputs = Inputs(spark, data_dir)
    cutoff = to_timestamp_ntz(dt.datetime.combine(FETCH_DATE, dt.time.min))
    messages = filter_valid_messages(
        inputs.read("bar_feed").filter(F.col("sent_at") < cutoff)
    )
    existing_bars = upsert_bars(
        inputs.bars(), get_latest_versions(messages).select(*BAR_COLUMNS)
    )
    return restatements.detect_adjustment_events(
        existing_bars, clean_bars(_fetch_listed_tickers(inputs).bars)
    )


def cast_text_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast imported text bars to typed columns, nulling invalid values and flagging complete rows."""
    typed_bars = imports.cast_bar_columns(Inputs(spark, data_dir).read("imported_bars"))
    return typed_bars.select("file_path", *BAR_COLUMNS, "is_complete")


def recover_path_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per imported Parquet file, ticker and ticker origin (file contents or path)."""
    bars = imports.recover_partition_key(Inputs(spark, data_dir).read("imported_bars"))
    return bars.groupBy("file_path", "ticker", "origin").agg(
        F.count("*").alias("n_rows")
    )


def union_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bronze, feed and imported bars by column name."""
    inputs = Inputs(spark, data_dir)
    table_names = ("bronze_bars", "bar_feed", "imported_bars")
    tables = {name: cast_numeric(inputs.read(name)) for name in table_names}
    return imports.union_with_source_label(tables, "source")


def _fetch_listed_tickers(inputs: Inputs) -> FetchResult:
    return fetch_bars(
        inputs.read("ticker_list"), inputs.provider(), HISTORY_START, FETCH_DATE
    )
