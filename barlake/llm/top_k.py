"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Vector dimensions are split into ``m`` parts. Each part produces one list of partial scores per
query, and a vector's score is the sum of its partial scores (Cao and Wang, "Efficient Top-K Query
Calculation in Distributed Networks", 2004).

1. Gather the top entries of every list. Their k-th best score is a safe lower bound, the *cutoff*.
2. Broadcast the cutoffs. A vector that reaches a cutoff must score at least ``cutoff / m`` in some
   list, so only those entries are collected. Vectors collected from every list raise the cutoff,
   and the others are pruned if their upper bound is below it.
3. Compute exact scores for the remaining partially scored candidates.

When a vector is not collected from a list, the threshold alone is a loose upper bound and would
retain a fraction of all pairs. Each list is therefore bucketed into histogram cells below the
threshold, and the upper bound of the vector's cell is used (based on Michel et al., "KLEE", 2005).

Queries are broadcast in blocks of bounded size, so the vectors are scanned without a shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrays import chunk_by_size, concat_ranges
from barlake.operators.joins import broadcast_if_small
from barlake.operators.ordering import rank_rows, get_top_k_per_group
from barlake.sources.scratch import Scratch

BLOCK_COMPONENTS = 1 << 20

# Limit the squared norm so that scores and their bounds fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
_NO_CUTOFF = -(2**62)
_TILE_SCORES = 1 << 21
_CELLS_PER_THRESHOLD = 32


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the norm is
    large enough (2**31 after scaling) to overflow scores. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(F.col("vec_id").cast("long"), scaled.alias("vector"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = scaled_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    vector = F.max(F.transform("vector", lambda x: F.floor(x)))
    return valid_df.groupBy("vec_id").agg(vector.alias("vector"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    n_parts: int = 2,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by :func:`quantize`. The vector with the query's own
    id is excluded. Ties go to the smaller id, a query with fewer than ``k`` candidates returns all
    of them, and shorter vectors are zero-padded. Empty input produces no rows. Queries are
    broadcast in blocks of ``block_components`` values; neither that nor ``n_parts`` affects the
    result.
    """
    result_scratch = Scratch(vectors.sparkSession)
    with Scratch(vectors.sparkSession) as scratch:
        # Among identical vectors only the k + 1 smallest ids can match (one may be the query).
        deduped = get_top_k_per_group(
            vectors.select("vec_id", "vector"), ["vector"], ["vec_id"], k + 1
        )
        candidates = scratch.materialize(deduped.drop("position"))
        queries = queries.select("vec_id", "vector").toDF("query_id", "query")
        queries = scratch.materialize(rank_rows(queries, [], ["query_id"]))
        n_queries, n_dims = queries.agg(F.count("*"), F.max(F.size("query"))).first()
        block_size = max(1, block_components // max(n_dims or 0, k))
        block_results = []
        for start_rank in range(1, max(1, n_queries) + 1, block_size):
            block = queries.filter(
                F.col("rank").between(start_rank, start_rank + block_size - 1)
            )
            block = block.select("query_id", "query")
            block_results.append(
                _search_block(candidates, block, k, n_parts, result_scratch)
            )
    ranked = reduce(DataFrame.unionByName, block_results)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _search_block(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    n_parts: int,
    result_scratch: Scratch,
) -> DataFrame:
    """Run the three TPUT phases for one block of queries.

    Anything broadcast without a size check has a bounded number of rows per query.
    """
    sc = candidates.sparkSession.sparkContext
    with Scratch(candidates.sparkSession) as scratch:
        query_broadcast = sc.broadcast(queries.toArrow())
        get_local_top = partial(_local_top_entries, query_broadcast, k + 1, n_parts)
        top_entries = candidates.mapInArrow(
            get_local_top, "query_id long, part long, vec_id long, score long"
        )
        top_entries = get_top_k_per_group(
            top_entries, ["query_id", "part"], ["-score", "vec_id"], k + 1
        )
        top_entries = F.broadcast(top_entries.select("query_id", "vec_id").distinct())
        top_entries = _compute_exact_scores(top_entries, candidates, queries)
        queries = queries.join(_get_kth_cutoffs(top_entries, k), "query_id", "left")
        queries = scratch.materialize(
            queries.fillna({"cutoff": _NO_CUTOFF, "last_id": 0})
        )
        query_broadcast.destroy()

        query_broadcast = sc.broadcast(queries.toArrow())
        apply_threshold = partial(_entries_above_threshold, query_broadcast, n_parts)
        schema = "query_id long, vec_id long, score long, is_complete boolean"
        entries = scratch.materialize(candidates.mapInArrow(apply_threshold, schema))
        query_broadcast.destroy()
        complete = entries.filter("is_complete").drop("is_complete")
        incomplete = entries.filter(~F.col("is_complete"))
        incomplete = incomplete.join(
            F.broadcast(_get_kth_cutoffs(complete, k)), "query_id", "left"
        )
        incomplete = incomplete.filter(
            F.col("cutoff").isNull() | (F.col("score") >= F.col("cutoff"))
        )

        incomplete = broadcast_if_small(
            scratch.materialize(incomplete.select("query_id", "vec_id"))
        )
        rescored = _compute_exact_scores(incomplete, candidates, queries)
        return result_scratch.materialize(
            _select_top_k(complete.unionByName(rescored), k)
        )


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    non_self_scores = scores.filter(F.col("query_id") != F.col("vec_id"))
    return get_top_k_per_group(non_self_scores, ["query_id"], ["-score", "vec_id"], k)


def _get_kth_cutoffs(scores: DataFrame, k: int) -> DataFrame:
    kth = _select_top_k(scores, k).filter(F.col("position") == k)
    return kth.select(
        "query_id", F.col("score").alias("cutoff"), F.col("vec_id").alias("last_id")
    )


def _compute_exact_scores(
    pairs: DataFrame, candidates: DataFrame, queries: DataFrame
) -> DataFrame:
    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
    joined = pairs.join(candidates, "vec_id").join(F.broadcast(queries), "query_id")
    return joined.select("query_id", "vec_id", score.alias("score"))


def _to_padded_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``n_dims`` components."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), n_dims)
    components = vectors.values.to_numpy()[
        concat_ranges(vectors.offsets.to_numpy()[:-1], lengths)
    ]
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = components
    return matrix


def _partial_scores(
    queries: pa.Table, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield a query slice, vector ids and scores indexed by (part, query, vector) for each tile."""
    query_vectors = queries["query"].combine_chunks()
    n_dims = int(query_vectors.value_lengths().to_numpy().max(initial=1))
    left = _to_padded_matrix(query_vectors, n_dims)
    for batch in batches:
        for rows in chunk_by_size(np.full(len(batch), n_dims), _TILE_SCORES):
            ids = batch["vec_id"][rows].to_numpy()
            right = _to_padded_matrix(batch["vector"][rows], n_dims)
            # float64 matrix multiplication is faster, and exact as long as no sum exceeds 2**53.
            score_bound = (
                n_dims * float(np.abs(left).max(initial=0)) * float(np.abs(right).max())
            )
            right = right.T.astype(np.float64 if score_bound < 2**53 else np.int64)
            for query_slice in chunk_by_size(
                np.full(len(left), n_parts * len(ids)), _TILE_SCORES
            ):
                parts = zip(
                    np.array_split(left[query_slice], n_parts, 1),
                    np.array_split(right, n_parts),
                )
                yield query_slice, ids, np.array(
                    [x.astype(y.dtype) @ y for x, y in parts], np.int64
                )


def _local_top_entries(
    shared: Broadcast, size: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's top ``size`` partial scores for each query and part."""
    queries = shared.value
    sentinel = np.iinfo(np.int64).min
    top_scores = np.full((n_parts, len(queries), size), sentinel)
    top_ids = np.zeros_like(top_scores)
    for query_slice, ids, scores in _partial_scores(queries, n_parts, batches):
        scores = np.concatenate([top_scores[:, query_slice], scores], axis=2)
        top_idx = np.argpartition(scores, -size, axis=2)[:, :, -size:]
        prev_ids = np.take_along_axis(
            top_ids[:, query_slice], np.minimum(top_idx, size - 1), axis=2
        )
        top_ids[:, query_slice] = np.where(
            top_idx < size, prev_ids, ids[np.maximum(top_idx - size, 0)]
        )
        top_scores[:, query_slice] = np.take_along_axis(scores, top_idx, axis=2)
    valid_idx = part_idx, query_idx, _ = np.nonzero(top_scores != sentinel)
    yield pa.record_batch(
        {
            "query_id": queries["query_id"].to_numpy()[query_idx],
            "part": part_idx,
            "vec_id": top_ids[valid_idx],
            "score": top_scores[valid_idx],
        }
    )


def _entries_above_threshold(
    shared: Broadcast, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that meet the threshold in some list and whose upper bound meets the cutoff."""
    queries = shared.value
    query_ids, cutoffs, last_ids = (
        queries[name].to_numpy() for name in ("query_id", "cutoff", "last_id")
    )
    for query_slice, ids, scores in _partial_scores(queries, n_parts, batches):
        # Ids greater than the k-th result's lose the tie-break, so they must score cutoff + 1.
        min_scores = cutoffs[query_slice, None] + (ids > last_ids[query_slice, None])
        thresholds = -(-min_scores // n_parts)
        query_idx, vector_idx = np.nonzero(scores.max(axis=0) >= thresholds)
        scores = scores[:, query_idx, vector_idx]
        thresholds = thresholds[query_idx, vector_idx]
        meets_threshold = scores >= thresholds
        upper_bounds = np.where(
            meets_threshold, scores, _cell_upper_bounds(scores, thresholds)
        ).sum(axis=0)
        entries = {
            "query_id": query_ids[query_slice][query_idx],
            "vec_id": ids[vector_idx],
            "score": upper_bounds,
            "is_complete": meets_threshold.all(axis=0),
        }
        yield pa.record_batch(entries).filter(
            upper_bounds >= min_scores[query_idx, vector_idx]
        )


def _cell_upper_bounds(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Round each score up to its cell's maximum. Equal-width cells descend from threshold - 1."""
    cell_widths = np.maximum(np.abs(thresholds) // _CELLS_PER_THRESHOLD, 1)
    return scores + (thresholds - 1 - scores) % cell_widths
