"""Find each ticker's most correlated peers without an all-pairs comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.ordering import get_top_k_per_group
from barlake.schemas import DOUBLE, LONG, STRING, build_schema
from barlake.similarity.search import build_search_tiles
from barlake.similarity.tiles import BLOCK_SIZE, CorrelationPairs, Tile
from barlake.similarity.vectors import filter_comparable_vectors, build_return_vectors
from barlake.sources.scratch import materialize

PEERS = build_schema(ticker=STRING, peer=STRING, n_days=LONG, correlation=DOUBLE)

# Round correlations to this many decimals for ranking, so floating-point noise does not break ties.
_TIE_DIGITS = 12


def find_correlated_peers(
    silver: DataFrame,
    year: int,
    k: int = 5,
    min_correlation: float = 0.8,
    min_days: int = 120,
    miss_rate: float = 0.03,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's top ``k`` peers by return correlation in ``year``.

    A peer needs at least ``min_correlation`` over at least ``min_days`` overlapping days. Reported
    values are exact, but a peer near the threshold is missed with probability about ``miss_rate``.
    """

    def find_top_k_in_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        top_pairs = CorrelationPairs(
            *(np.empty(0, dtype) for dtype in (int, int, np.int64, float))
        )
        for pairs in tile.pairs(min_days, min_correlation):
            swapped = pairs._replace(first=pairs.second, second=pairs.first)
            top_pairs = _get_top_k_pairs_per_ticker(
                CorrelationPairs(*map(np.concatenate, zip(top_pairs, pairs, swapped))),
                k,
            )
        ticker_columns = [
            tile.tickers.take(top_pairs.first),
            tile.tickers.take(top_pairs.second),
        ]
        return pa.table(
            [*ticker_columns, top_pairs.n_days, top_pairs.correlation],
            names=PEERS.names,
        )

    comparable = materialize(
        filter_comparable_vectors(build_return_vectors(silver, year, min_days))
    )
    # Ties are broken by ticker, so only the first k + 1 duplicates of a series can be peers. The
    # last of those has the same peers as all later duplicates and serves as their representative.
    search_vectors = materialize(
        get_top_k_per_group(comparable, ["fingerprint"], ["ticker"], k + 1)
    )
    tiles = build_search_tiles(
        search_vectors, year, min_correlation, miss_rate, block_size
    )
    candidates = tiles.applyInArrow(find_top_k_in_tile, PEERS)
    scored = candidates.withColumn("strength", F.round("correlation", _TIE_DIGITS))
    top_peers = get_top_k_per_group(scored, ["ticker"], ["-strength", "peer"], k)
    representatives = search_vectors.filter(f"position > {k}").selectExpr(
        "fingerprint", "ticker AS stand_in"
    )
    # Spark can split joins skewed by many duplicates only if the other sides are plain scans.
    return (
        comparable.join(representatives, "fingerprint", "left")
        .select("ticker", F.least("ticker", "stand_in").alias("searched_as"))
        .join(
            materialize(top_peers).withColumnRenamed("ticker", "searched_as"),
            "searched_as",
        )
        .select(PEERS.names)
    )


def _get_top_k_pairs_per_ticker(pairs: CorrelationPairs, k: int) -> CorrelationPairs:
    order = np.lexsort(
        (pairs.second, -pairs.correlation.round(_TIE_DIGITS), pairs.first)
    )
    sorted_first = pairs.first[order]
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_first, sorted_first) < k
    ]
    return CorrelationPairs(*(column[top_k_idx] for column in pairs))
