"""Price providers that take a DataFrame of distinct tickers and return at most one response each.

A response (:data:`barlake.schemas.PROVIDER_RESPONSE`) contains the provider's raw frame or an error
message, along with the UTC request time in ``fetched_at``. Frames are converted to bronze rows
downstream in Spark.
"""

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.functions.dates import to_timestamp_ntz
from barlake.schemas import PROVIDER_RESPONSE
from barlake.sources.scratch import materialize


class Provider(Protocol):
    """Interface for the price sources used by the ingestion job."""

    def answers(self, tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        """Return price histories from ``start`` up to ``end``, identical on every evaluation."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays the latest recorded response for each ticker."""

    frames: DataFrame

    def answers(self, tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        # Find the latest frame using three narrow columns, then join back on its unique ID. This
        # avoids shuffling all histories of a frequently requested ticker to one task.
        latest_ids = (
            self.frames.groupBy("ticker")
            .agg(
                F.max_by("frame_id", F.struct("fetched_at", "frame_id")).alias(
                    "frame_id"
                )
            )
            .join(tickers, "ticker", "left_semi")
        )
        latest_frames = self.frames.join(
            latest_ids.select("frame_id"), "frame_id", "left_semi"
        )
        return latest_frames.select(*PROVIDER_RESPONSE.names, "fetched_at")


@dataclass(frozen=True)
class ClientProvider:
    """Calls ``download(ticker, start, end)`` on the executors, ``concurrency`` calls at a time.

    ``download`` returns a pandas DataFrame indexed by date, with one- or two-level column headers.
    Exceptions are recorded as that ticker's error and do not affect other tickers.
    """

    download: Callable[[str, dt.date, dt.date], pd.DataFrame | None]
    concurrency: int = 16

    def answers(self, tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        arrow_schema = to_arrow_schema(PROVIDER_RESPONSE)

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ticker in batch["ticker"].to_pylist():
                    response = {"ticker": ticker, **self._call(ticker, start, end)}
                    yield pa.RecordBatch.from_pylist([response], arrow_schema)

        partitioned_tickers = tickers.select("ticker").repartition(
            self.concurrency, "ticker"
        )
        now = to_timestamp_ntz(dt.datetime.now(dt.timezone.utc))
        # Materialize so that reusing the result or losing an executor does not repeat the requests.
        responses = partitioned_tickers.mapInArrow(fetch_responses, PROVIDER_RESPONSE)
        return materialize(responses.withColumn("fetched_at", now))

    def _call(self, ticker: str, start: dt.date, end: dt.date) -> dict:
        try:
            return _to_provider_response(self.download(ticker, start, end))
        except Exception as error:
            return {"error_text": f"{type(error).__name__}: {error}"}


def _to_provider_response(frame: pd.DataFrame | None) -> dict:
    if frame is None or frame.empty:
        return {"index_name": "Date", "headers": [], "bars": []}
    headers = [
        levels if isinstance(levels, tuple) else (levels,) for levels in frame.columns
    ]
    dates = [None if pd.isna(ts) else ts.date() for ts in pd.to_datetime(frame.index)]
    cells = (
        frame.apply(pd.to_numeric, errors="coerce").astype(float).to_numpy().tolist()
    )
    return {
        "index_name": str(frame.index.name),
        "headers": [[str(level) for level in levels] for levels in headers],
        "bars": [{"bar_date": date, "cells": row} for date, row in zip(dates, cells)],
    }
