"""Apply recursive NumPy computations to each ticker's time series.

Window functions cannot feed a result into the next row, as exponential averages, stop rules and
model fits require. Spark still handles the shuffle and sort; the kernel receives a single series
whose length is bounded by the number of calendar days.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.schemas import STRING, build_schema

Columns = Mapping[str, Sequence]


def apply_per_ticker(
    bars: DataFrame,
    input_columns: Sequence[str],
    kernel: Callable[..., Columns | None],
    output_schema: StructType,
) -> DataFrame:
    """Call ``kernel`` once per ticker, passing ``input_columns`` as arrays in date order.

    The kernel returns equal-length columns matching ``output_schema``, or ``None`` for no rows; NaN
    and NaT become null. The result also includes ``ticker``. Unlike ``applyInPandas``, this sends
    many tickers per Arrow batch, which matters when there are millions of short series.
    """
    schema = build_schema(build_schema(ticker=STRING), output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_ticker(batches):
            tickers = table["ticker"]
            arrays = [table[name].to_numpy() for name in input_columns]
            starts = _find_series_starts(tickers)
            results = {}
            for start, stop in zip(starts, [*starts[1:], len(table)]):
                if result := kernel(*(array[start:stop] for array in arrays)):
                    results[start] = result
            if results:
                yield from _build_result_table(
                    tickers, results, arrow_schema
                ).to_batches()

    sorted_bars = bars.repartition("ticker").sortWithinPartitions("ticker", "date")
    return sorted_bars.select("ticker", *input_columns).mapInArrow(
        process_partition, schema
    )


def _find_series_starts(tickers: pa.ChunkedArray) -> list[int]:
    is_boundary = pc.not_equal(tickers[1:], tickers[:-1]).to_numpy()
    return [0, *(np.flatnonzero(is_boundary) + 1).tolist()]


def _rebatch_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no ticker spans a batch boundary."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_start = _find_series_starts(table["ticker"])[-1]
        pending_batches = table.slice(last_start).to_batches()
        if last_start:
            yield table.slice(0, last_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_result_table(
    tickers: pa.ChunkedArray, results: dict[int, Columns], schema: pa.Schema
) -> pa.Table:
    fields = list(schema)[1:]
    lengths = [len(result[fields[0].name]) for result in results.values()]
    columns = [tickers.take(np.repeat(list(results), lengths))]
    for field in fields:
        values = np.concatenate([result[field.name] for result in results.values()])
        columns.append(pa.array(values, field.type, from_pandas=True))
    return pa.table(columns, names=schema.names)
