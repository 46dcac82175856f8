"""Ingestion jobs for the bronze layer."""

import datetime as dt
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators.shaping import (
    HISTORY_START,
    ingest_status,
    listed_tickers,
    shape_export,
    shape_frames,
)
from barlake.schemas import FETCH_TIME
from barlake.sources import files
from barlake.sources.lake import Lake
from barlake.sources.providers import Provider
from barlake.sources.scratch import materialize

log = logging.getLogger(__name__)


class FetchResult(NamedTuple):
    """Fetched bronze rows, per-ticker fetch statuses and the timestamps of successful fetches."""

    bars: DataFrame
    statuses: DataFrame
    times: DataFrame


def fetch_bars(
    ticker_list: DataFrame, provider: Provider, start: dt.date, end: dt.date
) -> FetchResult:
    """Fetch bars once per distinct listed ticker for the date range ``[start, end)``."""
    tickers = listed_tickers(ticker_list)
    responses = provider.answers(tickers, start, end)
    statuses = materialize(
        ingest_status(tickers, responses, start, end, keep=["fetched_at"])
    )
    fetch_times = statuses.filter(F.col("status") == "ok").select(FETCH_TIME.names)
    return FetchResult(
        shape_frames(responses, start, end), statuses.drop("fetched_at"), fetch_times
    )


def import_bronze(
    spark: SparkSession, root: str, source: str, buckets: int | None = None
) -> None:
    """Initialize a lake from raw Parquet bars at ``source``, flat or partitioned by ticker.

    Sets the bronze bucket count, which by default is derived from the size of ``source``.
    """
    lake = Lake(spark, root, buckets, adopted={"bronze": source})
    if files.paths_overlap(spark, source, lake.bronze.path):
        raise ValueError(f"{source} cannot be imported into itself")
    lake.bronze.overwrite(lake.read("bronze"))


def ingest(
    spark: SparkSession,
    root: str,
    ticker_list: DataFrame,
    provider: Provider,
    start: dt.date = HISTORY_START,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Replace the bronze history of each listed ticker for which the provider returns bars.

    Fetches the full history, from ``start`` to the day before ``run_date``, because splits and
    dividends restate historical bars. Tickers with a failed or empty fetch keep their existing
    rows. Returns each ticker's :func:`~barlake.operators.shaping.ingest_status`.
    """
    end = run_date or dt.datetime.now(dt.timezone.utc).date()
    fetch_result = fetch_bars(ticker_list, provider, start, end)
    lake = Lake(spark, root)
    status_counts, *_ = run_concurrently(
        spark,
        fetch_result.statuses.groupBy("status").count().collect,
        partial(
            lake.bronze.replace,
            get_fetched_tickers(fetch_result.statuses),
            fetch_result.bars,
        ),
        partial(lake.fetch_times.upsert, fetch_result.times, ["ticker"]),
    )
    log.info("fetch statuses: %s", dict(status_counts))
    return fetch_result.statuses


def ingest_export(
    spark: SparkSession,
    root: str,
    export: DataFrame,
    ticker: str,
    start: dt.date = HISTORY_START,
    run_date: dt.date | None = None,
) -> None:
    """Replace one ticker's history with a manual provider export. An empty export is a no-op."""
    history = shape_export(export, ticker, start, run_date)
    Lake(spark, root).bronze.upsert(history, ["ticker"])


def get_fetched_tickers(statuses: DataFrame) -> DataFrame:
    """Return the tickers whose fetch returned bars."""
    return statuses.filter(F.col("status") == "ok").select("ticker")
