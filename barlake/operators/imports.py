"""Import bars from external files, where all columns are strings and the ticker is often only in
the file path.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import parse_date
from barlake.operators.cleaning import cast_numeric, clean_bars, is_complete


def extract_partition_value(path: Column, key: str) -> Column:
    """Extract the first Hive-style ``key=`` partition value in a path; null if missing or empty."""
    return F.nullif(
        F.regexp_extract(path, f"(?:^|/){re.escape(key)}=([^/]*)/", 1), F.lit("")
    )


def recover_partition_key(df: DataFrame, key: str = "ticker") -> DataFrame:
    """Filter to rows from Parquet files and fill null ``key`` values from ``file_path``.

    ``origin`` records the source of the value: ``file``, ``path`` or ``none``.
    """
    file_value = F.col(key)
    path_value = extract_partition_value(F.col("file_path"), key)
    origin = (
        F.when(file_value.isNotNull(), "file")
        .when(path_value.isNotNull(), "path")
        .otherwise("none")
    )
    parquet_rows = df.filter(F.col("file_path").endswith(".parquet"))
    return parquet_rows.withColumns(
        {"origin": origin, key: F.coalesce(file_value, path_value)}
    )


def cast_bar_columns(df: DataFrame) -> DataFrame:
    """Cast the bar columns, setting invalid values to null, and add ``is_complete``."""
    typed = cast_numeric(df.withColumn("date", parse_date(F.col("date"))))
    return typed.withColumn("is_complete", is_complete())


def clean_imported_bars(df: DataFrame) -> DataFrame:
    """Clean imported bars, dropping rows whose ticker cannot be determined."""
    return clean_bars(recover_partition_key(df).filter(F.col("ticker") != ""))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Apply :func:`union_by_name`, adding each table's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
