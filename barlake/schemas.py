"""Explicit schemas for the input data and the lake layers.

Schemas are never inferred: inference would parse the ticker ``0700`` in a partition directory name
as the integer 700, and it fails on a table with no data files.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()

BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUES)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_OHLCV_SCHEMA = build_schema(
    open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG
)

RAW_BAR = build_schema(build_schema(ticker=STRING, date=STRING), _OHLCV_SCHEMA)
BAR = build_schema(build_schema(ticker=STRING, date=DATE), _OHLCV_SCHEMA)

BRONZE = build_schema(RAW_BAR, year=INT, month=INT)
SILVER = build_schema(
    BAR,
    year=INT,
    month=INT,
    daily_return=DOUBLE,
    price_range=DOUBLE,
    day_of_week=INT,
    ingestion_timestamp=TIMESTAMP,
)
GOLD_DAILY = build_schema(
    SILVER, ma_7=DOUBLE, ma_30=DOUBLE, volatility_7=DOUBLE, volatility_30=DOUBLE
)
MONTHLY_BAR = build_schema(
    ticker=STRING,
    year=INT,
    month=INT,
    monthly_open=DOUBLE,
    monthly_high=DOUBLE,
    monthly_low=DOUBLE,
    monthly_close=DOUBLE,
    monthly_volume=LONG,
)
GOLD_MONTHLY = build_schema(
    MONTHLY_BAR,
    avg_daily_return=DOUBLE,
    monthly_volatility=DOUBLE,
    trading_days=LONG,
    monthly_return=DOUBLE,
)
BAR_VERSION = build_schema(BAR, message_id=LONG, sent_at=TIMESTAMP_NTZ)
FETCH_TIME = build_schema(ticker=STRING, fetched_at=TIMESTAMP_NTZ)
QUARANTINE = build_schema(RAW_BAR, reason=STRING)

TICKER_LIST = build_schema(entry_id=LONG, ticker=STRING)
PROVIDER_RESPONSE = build_schema(
    ticker=STRING,
    error_text=STRING,
    index_name=STRING,
    headers=ArrayType(ArrayType(STRING)),
    bars=ArrayType(build_schema(bar_date=DATE, cells=ArrayType(DOUBLE))),
)
PROVIDER_FRAMES = build_schema(
    PROVIDER_RESPONSE, frame_id=LONG, fetched_at=TIMESTAMP_NTZ
)
FEED = build_schema(build_schema(message_id=LONG, sent_at=TIMESTAMP_NTZ), RAW_BAR)
TEXT_BAR = build_schema(**dict.fromkeys(BAR_COLUMNS, STRING))
IMPORTED_BARS = build_schema(TEXT_BAR, file_path=STRING, remark=STRING)
EXCHANGE_CALENDAR = build_schema(exchange_id=LONG, date=DATE, is_open=BOOLEAN)
TICKER_EXCHANGES = build_schema(listing_id=LONG, ticker=STRING, exchange_id=LONG)
SELECTIONS = build_schema(
    selection_id=LONG,
    tickers=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
    chart_ticker=STRING,
)
