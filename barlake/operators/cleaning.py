"""Parse, validate and deduplicate raw rows into one typed bar per ticker and date."""

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import matches_date_format, parse_date
from barlake.functions.numbers import parse_number, parse_whole_number, truncate_to_long
from barlake.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES, PRICES

# Deduplication keeps the row that sorts highest by these columns for each ticker and date.
PRECEDENCE = ("volume", "close", "open", "high", "low")

# Spark orders NaN above infinity, so one comparison rules out both.
_HAS_PRICES = " AND ".join(
    f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in PRICES
)

# Skew threshold: more rows than a century of trading days means a ticker was ingested repeatedly.
_CROWDED_TICKER_ROWS = 30_000
# Number of rows of skewed tickers that a task buffers before deduplicating them locally.
_THINNING_ROWS = 100_000


def clean_bars(bronze: DataFrame, partitions: int | None = None) -> DataFrame:
    """Parse ``bronze``, drop incomplete rows and deduplicate by ticker and date.

    If ``partitions`` is set, the output is partitioned by ``repartition(partitions, "ticker")``
    and deduplication reuses that shuffle. Only skewed tickers are deduplicated beforehand, with
    their rows distributed by date.
    """
    rows = parse_complete_rows(bronze)
    if partitions is None:
        return dedupe_bars(rows)
    skewed_tickers = (
        bronze.groupBy("ticker").count().filter(F.col("count") > _CROWDED_TICKER_ROWS)
    )
    skewed_tickers = F.broadcast(skewed_tickers.select("ticker"))
    deduped_skewed = dedupe_bars(
        _drop_nearby_duplicates(rows.join(skewed_tickers, "ticker", "semi"))
    )
    non_skewed = rows.join(skewed_tickers, "ticker", "anti").select(
        deduped_skewed.columns
    )
    return dedupe_bars(
        non_skewed.union(deduped_skewed).repartition(partitions, "ticker")
    )


def _drop_nearby_duplicates(rows: DataFrame) -> DataFrame:
    """Partially deduplicate complete rows by ticker and date, using a bounded map-side buffer.

    :func:`dedupe_bars` sorts all rows in a task, and duplicates compress so well that even a small
    file split may hold millions. The highest-precedence row for each key is always kept.
    """
    buffer_limit = _THINNING_ROWS

    def dedupe_table(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([(name, "descending") for name in PRECEDENCE])
        grouped = sorted_table.group_by(list(BAR_KEY), use_threads=False)
        deduped = grouped.aggregate([(name, "first") for name in BAR_VALUES])
        column_names = [*BAR_KEY, *(f"{name}_first" for name in BAR_VALUES)]
        return pa.table(deduped.select(column_names).columns, schema=table.schema)

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= buffer_limit:
                deduped = dedupe_table(pa.Table.from_batches(buffer))
                buffer = deduped.to_batches()
                row_count = len(deduped)
                if row_count > buffer_limit // 2:
                    yield from buffer
                    buffer, row_count = [], 0
        yield from buffer

    bars = rows.select(*BAR_COLUMNS)
    return bars.mapInArrow(dedupe_batches, bars.schema)


def parse_complete_rows(raw: DataFrame) -> DataFrame:
    """Cast the date, price and volume columns, dropping rows where any is missing or invalid."""
    # Checking the format in a separate filter, not inside parse_date, runs the regex once per row.
    well_formed = raw.filter(matches_date_format(F.col("date")))
    return drop_incomplete(
        cast_numeric(well_formed.withColumn("date", F.col("date").try_cast("date")))
    )


def cast_numeric(rows: DataFrame) -> DataFrame:
    """Cast string or numeric prices to double and volume to long. Invalid values become null."""
    casts = {}
    for name, dtype in rows.dtypes:
        if name in PRICES and dtype == "string":
            casts[name] = parse_number(rows[name])
        elif name in PRICES and dtype != "double":
            casts[name] = rows[name].cast("double")
        elif name == "volume" and dtype in ("double", "float"):
            casts[name] = truncate_to_long(rows[name])
        elif name == "volume" and dtype != "bigint":
            casts[name] = parse_whole_number(rows[name].cast("string"))
    return rows.withColumns(casts) if casts else rows


def is_complete() -> Column:
    """Check whether a typed row has a date, four finite prices and a volume. Never null."""
    return F.expr(f"date IS NOT NULL AND {_HAS_PRICES} AND volume IS NOT NULL")


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop incomplete rows, keeping zero, negative and inconsistent values for audits to report."""
    return rows.filter(is_complete())


def rejection_reason() -> Column:
    """Return the first failed completeness check for a row with a string date, or null if none."""
    return (
        F.when(parse_date(F.col("date")).isNull(), "bad_date")
        .when(~F.expr(_HAS_PRICES), "bad_price")
        .when(F.col("volume").isNull(), "no_volume")
    )


def dedupe_bars(rows: DataFrame, **measures: Column) -> DataFrame:
    """Deduplicate by ticker and date using ``PRECEDENCE``, regardless of input row order.

    Uses an aggregate rather than a window, so duplicates are combined before the shuffle and a
    repeatedly ingested ticker is distributed by date. ``measures`` are additional aggregates to
    compute for each ticker and date.
    """
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    deduped = rows.groupBy(*BAR_KEY).agg(
        F.max(F.struct(*PRECEDENCE)).alias("best"), *extra_aggs
    )
    return deduped.selectExpr(
        *BAR_KEY, *(f"best.{name}" for name in BAR_VALUES), *measures
    )


def add_year_month(rows: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``date``."""
    return rows.withColumns({"year": F.year("date"), "month": F.month("date")})


def add_ingestion_timestamp(
    rows: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Add ``ingestion_timestamp`` from ``run_time`` (default: now), treating naive times as UTC."""
    if run_time is None:
        return rows.withColumn("ingestion_timestamp", F.current_timestamp())
    timestamp = (
        run_time if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc)
    )
    return rows.withColumn("ingestion_timestamp", F.lit(timestamp))
