"""Query inputs: raw tables, the layers derived from them and the snapshot dates."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.concurrency import run_concurrently
from barlake.operators.cleaning import add_year_month, clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver, filter_with_lookback
from barlake.operators.rollups import monthly_bars
from barlake.plans.ingest import import_bronze
from barlake.plans.refresh import (
    write_gold,
    write_gold_daily,
    write_gold_monthly,
    write_silver,
)
from barlake.sources.lake import Lake
from barlake.sources.providers import RecordedProvider
from barlake.sources.scratch import Scratch
from barlake.sources.table import (
    buckets_for,
    choose_bucket_count_for_rows,
    with_small_splits,
)

# Snapshot dates: bronze covers the years through REPORT_YEAR, reports run as of TODAY, and the
# provider responses were recorded on FETCH_DATE.
REPORT_YEAR = 2025
TODAY = dt.date(2026, 1, 2)
RUN_TIME = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
FETCH_DATE = dt.date(2026, 1, 8)

RAW_TABLES = {
    "bronze_bars": schemas.BRONZE,
    "ticker_list": schemas.TICKER_LIST,
    "provider_frames": schemas.PROVIDER_FRAMES,
    "bar_feed": schemas.FEED,
    "imported_bars": schemas.IMPORTED_BARS,
    "dashboard_selections": schemas.SELECTIONS,
    "exchange_calendar": schemas.EXCHANGE_CALENDAR,
    "ticker_exchanges": schemas.TICKER_EXCHANGES,
}


class Inputs:
    """Reader for a data directory that stores each of ``RAW_TABLES`` as ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table_name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(RAW_TABLES[table_name]).parquet(
            self.path(table_name)
        )

    def read_in_small_splits(self, table_name: str) -> DataFrame:
        """Like :meth:`read` with small splits, for tasks that sort or shuffle their entire input."""
        return Inputs(with_small_splits(self.spark), self.data_dir).read(table_name)

    def provider(self) -> RecordedProvider:
        """Return a provider that replays the responses recorded in the data directory."""
        return RecordedProvider(self.read("provider_frames"))

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the cleaned bars, optionally filtered to ``tickers``."""
        bars = clean_bars(self.read("bronze_bars"))
        if tickers is None:
            return bars
        return bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")

    def silver(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the silver rows, computed on demand like the gold layers."""
        return to_silver(self.bars(tickers), RUN_TIME)

    def daily(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the daily gold rows. Spark prunes the metrics that a query does not use."""
        return to_gold_daily(self.silver(tickers))

    def recent_daily(self, days: int) -> DataFrame:
        """Return the daily gold rows dated on or after ``TODAY`` minus ``days``."""
        start_date = TODAY - dt.timedelta(days)
        daily = to_gold_daily(filter_with_lookback(self.silver(), start_date))
        return daily.filter(daily["date"] >= start_date)

    def monthly(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the monthly gold rows without daily return statistics."""
        return monthly_bars(add_year_month(self.bars(tickers)))

    def months_of(self, year: int) -> DataFrame:
        """Return one year of :meth:`monthly`. Filters on date, as the year column may be wrong."""
        bronze = self.read("bronze_bars")
        year_bars = bronze.filter(
            bronze["date"].between(f"{year:04d}-01-01", f"{year:04d}-12-31")
        )
        return monthly_bars(add_year_month(clean_bars(year_bars)))

    def empty_lake(self, sizing_table: str = "bronze_bars") -> Lake:
        """Create an empty, application-scoped lake with a bucket count based on a raw table."""
        buckets_by_size = buckets_for(self.spark, self.path(sizing_table))
        buckets = max(
            buckets_by_size, choose_bucket_count_for_rows(self.read(sizing_table))
        )
        return Lake(self.spark, Scratch(self.spark).path, buckets)

    def bronze_lake(self) -> Lake:
        """Create a lake containing the bronze layer."""
        lake = self.empty_lake()
        import_bronze(self.spark, lake.root, self.path("bronze_bars"), lake.buckets)
        return lake

    def silver_lake(self) -> Lake:
        """Create a lake containing the silver layer, reading the raw bronze rows in place."""
        lake = self.empty_lake()
        write_silver(lake, self.read_in_small_splits("bronze_bars"), RUN_TIME)
        return lake

    def gold_lake(self, monthly: bool = True) -> Lake:
        """Create a lake containing only daily gold and, if ``monthly`` is true, monthly gold."""
        lake = self.empty_lake()
        bars = clean_bars(self.read_in_small_splits("bronze_bars"), lake.buckets)
        write_gold_daily(lake, to_silver(bars, RUN_TIME))
        if monthly:
            write_gold_monthly(lake, lake.read_in_small_splits("gold_daily"))
        return lake

    def full_lake(self) -> Lake:
        """Create a lake containing all four layers."""
        lake = self.empty_lake()
        run_concurrently(
            self.spark,
            partial(import_bronze, self.spark, lake.root, self.path("bronze_bars")),
            partial(
                write_silver, lake, self.read_in_small_splits("bronze_bars"), RUN_TIME
            ),
        )
        write_gold(lake)
        return lake
