"""Assertions that compare Spark results with DuckDB queries over the same raw tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.queries.inputs import RAW_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in RAW_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
):
    """Assert that column names, types and values match, within floating-point tolerance."""
    actual, expected = (
        _normalize_for_comparison(data, ordered) for data in (actual, expected)
    )
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str):
    """Assert that ``actual`` matches the query, including row order if it ends in ORDER BY."""
    assert_same_rows(actual, run_sql(query, data_dir), ordered="\nORDER BY" in query)


def _normalize_for_comparison(data: DataFrame | pa.Table, ordered: bool) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    if ordered:
        return table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
