"""Quantize a vector space into cells so that Spark can group nearby vectors by cell ID."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_CENTROIDS = 128
# A level has converged when an iteration reduces the squared error by less than this fraction.
_MIN_IMPROVEMENT = 0.02

BatchUnpacker = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


@dataclass(frozen=True)
class ResidualQuantizer:
    """Multi-level k-means quantizer, with each level fitted to the residuals of previous levels.

    A cell combines one centroid per level, so a few small codebooks can encode many cells.
    """

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, unpack: BatchUnpacker, n_dims: int, n_cells: int
    ) -> "ResidualQuantizer":
        """Fit codebooks for about ``n_cells`` cells on all vectors in ``df``.

        ``unpack`` converts a record batch into matrices of vectors. Each k-means iteration is one
        Spark job, which collects only per-centroid sums to the driver.
        """
        n_levels = math.ceil(math.log(n_cells, _MAX_CENTROIDS))
        codebooks = ()
        for level in range(n_levels):
            # Initialize centroids near the origin so the first assignment uses direction only.
            n_centroids = math.ceil(n_cells ** (1 / n_levels))
            centroids = (
                np.random.default_rng(level)
                .normal(0, 1e-6, (n_centroids, n_dims))
                .astype(np.float32)
            )
            prev_error, error = math.inf, np.finfo(float).max
            while error < (1 - _MIN_IMPROVEMENT) * prev_error:
                prev_error, (centroids, error) = error, cls(
                    (*codebooks, centroids)
                )._refit(df, unpack)
            codebooks = (*codebooks, centroids)
        return cls(codebooks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        return self._assign(vectors)[0]

    def cells_around(self, vector: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` cells most likely to contain the vector's neighbours.

        Uses beam search, scoring each cell by its centroids' excess cost over the nearest centroid
        at each level. The vector's own cell comes first.
        """
        residuals = vector[None].astype(np.float32)
        cells = np.zeros(1, np.int64)
        excess_costs = np.zeros(1)
        for centroids in self.codebooks:
            costs = _compute_centroid_costs(residuals, centroids)
            total_costs = (
                excess_costs[:, None] + costs - costs.min(axis=1, keepdims=True)
            ).ravel()
            best_idx = total_costs.argsort(kind="stable")[:n_probes]
            beam_idx, centroid_idx = np.divmod(best_idx, len(centroids))
            residuals = residuals[beam_idx] - centroids[centroid_idx]
            excess_costs = total_costs[best_idx]
            cells = cells[beam_idx] * len(centroids) + centroid_idx
        return cells

    def _assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell ID and final residual of each vector."""
        residuals = vectors.astype(np.float32)
        cells = np.zeros(len(vectors), dtype=np.int64)
        for centroids in self.codebooks:
            nearest = _compute_centroid_costs(residuals, centroids).argmin(axis=1)
            residuals = residuals - centroids[nearest]
            cells = cells * len(centroids) + nearest
        return cells, residuals

    def _refit(self, df: DataFrame, unpack: BatchUnpacker) -> tuple[np.ndarray, float]:
        """Run one k-means iteration on the last level.

        Return the updated centroids and the squared error before the update.
        """
        centroids = self.codebooks[-1]
        n_centroids, n_dims = centroids.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_dims + 2, n_centroids))
            for vectors in (vectors for batch in batches for vectors in unpack(batch)):
                cells, residuals = self._assign(vectors)
                terms = *residuals.T, np.ones(len(cells)), (residuals**2).sum(axis=1)
                centroid_idx = cells % n_centroids
                sums += [np.bincount(centroid_idx, term, n_centroids) for term in terms]
            yield pa.record_batch({"place": np.arange(sums.size), "term": sums.ravel()})

        partial_sums = df.mapInArrow(compute_partial_sums, "place long, term double")
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum("term").alias("sum"))
            .toArrow()
            .sort_by("place")
        )
        *residual_sums, counts, errors = (
            totals["sum"].to_numpy().reshape(-1, n_centroids)
        )
        updated_centroids = centroids + (residual_sums / counts.clip(min=1)).T
        return updated_centroids.astype(np.float32), errors.sum()


def _compute_centroid_costs(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, minus each vector's squared norm."""
    return (centroids**2).sum(axis=1) - vectors @ (2 * centroids.T)
