"""Helpers for building small test DataFrames."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.operators.indicators import to_silver
from barlake.schemas import BAR

day = dt.date.fromisoformat


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a StructType or a DDL string."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df, *columns):
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def make_bars(spark, closes, start="2025-01-01"):
    """Build bars on consecutive weekdays from each ticker's closes. NaN marks a missing bar."""
    dates = pd.bdate_range(start, periods=max(map(len, closes.values()))).date
    rows = [
        (ticker, date, close, close, close, close, 100)
        for ticker, series in closes.items()
        for date, close in zip(dates, np.asarray(series, float).tolist())
        if not np.isnan(close)
    ]
    return create_df(spark, BAR, rows)


def make_silver(spark, returns, start="2025-01-01"):
    """Build silver rows by compounding each ticker's returns. NaN marks a missing bar."""
    closes = {
        ticker: np.where(
            np.isnan(series), np.nan, 100 * np.nancumprod(1 + np.asarray(series))
        )
        for ticker, series in returns.items()
    }
    return to_silver(make_bars(spark, closes, start))


def build_returns_matrix(silver_df, year=2025, min_returns=120):
    """Pivot valid daily returns into a date-by-ticker matrix using pandas."""
    pdf = (
        silver_df.select("ticker", "date", "year", "daily_return").toArrow().to_pandas()
    )
    valid_pdf = pdf[(pdf.daily_return.abs() <= 0.5) & (pdf.year == year)]
    matrix = valid_pdf.pivot(index="date", columns="ticker", values="daily_return")
    return matrix.loc[:, matrix.count() >= min_returns]
