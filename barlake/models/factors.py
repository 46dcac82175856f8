"""Statistical factor decomposition of one year of returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from barlake.schemas import DOUBLE, INT, STRING, build_schema
from barlake.similarity.vectors import (
    DAYS_PER_YEAR,
    lists_to_matrix,
    build_return_vectors,
    build_year_matrix,
)
from barlake.sources.scratch import materialize

_EXPOSURE_SCHEMA = build_schema(
    ticker=STRING, factor=INT, exposure=DOUBLE, explained_share=DOUBLE
)
_GRAM_SLICE_SCHEMA = build_schema(slice=INT, values=ArrayType(DOUBLE))
_N_SLICES = 61


def compute_return_factors(
    silver: DataFrame, year: int, k: int = 3, min_returns: int = 120
) -> DataFrame:
    """Compute each ticker's exposure to the top ``k`` singular vectors of ticker-by-day returns.

    These are the eigenvectors of the day-by-day Gram matrix, which is aggregated in one pass and
    whose size depends only on the calendar. Each factor's largest-magnitude entry is made positive.
    """
    vectors = materialize(build_return_vectors(silver, year, min_returns))
    gram = _compute_gram_matrix(vectors, year)
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :k] for array in np.linalg.eigh(gram)
    )
    is_nonzero = eigenvalues > DAYS_PER_YEAR * np.finfo(float).eps * eigenvalues[0]
    factors = [
        factor * np.sign(factor[abs(factor).argmax()])
        for factor in eigenvectors.T[is_nonzero]
    ]
    explained_shares = eigenvalues[is_nonzero] / gram.trace()

    def compute_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = np.nan_to_num(build_year_matrix(batch, year))
            for factor_id, (factor, share) in enumerate(
                zip(factors, explained_shares), start=1
            ):
                factor_ids = np.full(len(batch), factor_id, dtype=np.int32)
                columns = [
                    batch["ticker"],
                    factor_ids,
                    returns @ factor,
                    np.full(len(batch), share),
                ]
                yield pa.record_batch(columns, names=_EXPOSURE_SCHEMA.names)

    return vectors.mapInArrow(compute_exposures, _EXPOSURE_SCHEMA)


def _compute_gram_matrix(vectors: DataFrame, year: int) -> np.ndarray:
    """Sum the per-partition Gram matrices by slice to avoid a single-reducer bottleneck."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((DAYS_PER_YEAR, DAYS_PER_YEAR))
        for batch in batches:
            returns = np.nan_to_num(build_year_matrix(batch, year))
            gram += returns.T @ returns
        slices = [
            np.arange(_N_SLICES, dtype=np.int32),
            pa.array(list(gram.reshape(_N_SLICES, -1))),
        ]
        yield pa.record_batch(slices, names=_GRAM_SLICE_SCHEMA.names)

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(lists_to_matrix(batch["values"]).sum(axis=0) for batch in batches)
        yield pa.record_batch(
            [pa.array(key), pa.array([total])], names=_GRAM_SLICE_SCHEMA.names
        )

    partials = vectors.select("days", "returns").mapInArrow(
        compute_partial_gram, _GRAM_SLICE_SCHEMA
    )
    slices = (
        partials.groupBy("slice").applyInArrow(sum_slices, _GRAM_SLICE_SCHEMA).toArrow()
    )
    if not len(slices):
        return np.zeros((DAYS_PER_YEAR, DAYS_PER_YEAR))
    return lists_to_matrix(slices.sort_by("slice")["values"]).reshape(
        DAYS_PER_YEAR, DAYS_PER_YEAR
    )
