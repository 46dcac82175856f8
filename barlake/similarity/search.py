"""Generate candidate ticker pairs with locality-sensitive hashing (LSH).

Tickers are hashed by the signs of random projections of their returns (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002) into several hash tables, and compared only
within a bucket. Correlated tickers are very likely to collide in at least one table.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.schemas import INT
from barlake.similarity.tiles import group_by_tile
from barlake.similarity.vectors import DAYS_PER_YEAR, build_year_matrix
from barlake.sources.scratch import materialize

# Shuffling a ticker to one more bucket costs about as much as this many comparisons.
_COMPARISONS_PER_REPLICA = 500
# With fewer bits, most pairs would collide in at least one table and be compared.
_MIN_BITS = 7


class LshParams(NamedTuple):
    """LSH parameters: ``tables`` independent hashes of ``bits`` bits each."""

    bits: int
    tables: int


def choose_lsh_params(n_tickers: int, cosine: float, miss_rate: float) -> LshParams:
    """Choose the cheapest parameters that meet ``miss_rate`` at the given ``cosine`` similarity."""
    if not 0 < miss_rate < 1:
        raise ValueError(f"miss_rate must lie between 0 and 1, not {miss_rate}")
    bit_match_prob = 1 - math.acos(min(cosine, 0.999)) / math.pi
    candidates = [
        LshParams(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-(bit_match_prob**bits)))
        )
        for bits in range(_MIN_BITS, 32)
    ]
    return min(
        candidates,
        key=lambda p: p.tables * (n_tickers / 2**p.bits + _COMPARISONS_PER_REPLICA),
    )


def build_search_tiles(
    vectors: DataFrame,
    year: int,
    min_correlation: float,
    miss_rate: float,
    block_size: int,
) -> GroupedData:
    """Group a year's ``vectors`` by LSH bucket, splitting skewed buckets into multiple tiles."""
    length_percentiles = F.percentile_approx(F.size("days"), [0.1, 0.9])
    n_tickers, length_range = vectors.agg(F.count("*"), length_percentiles).first()
    # Non-overlapping days reduce the cosine similarity between two tickers' vectors.
    overlap = length_range[0] / length_range[1] if n_tickers else 1.0
    lsh_params = choose_lsh_params(
        n_tickers, min_correlation * math.sqrt(overlap), miss_rate
    )
    bucket_keys = ["table", "code"]
    hashed = materialize(vectors.withColumn("codes", _codes(lsh_params, year)))
    members = hashed.select("*", F.posexplode("codes").alias(*bucket_keys)).select(
        *vectors.columns,
        *bucket_keys,
        F.slice("codes", 1, F.col("table")).alias("earlier_codes"),
    )
    bucket_sizes = members.groupBy(bucket_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    # Materialize so that Spark has size statistics and broadcasts this side only if it is small.
    skewed_buckets = materialize(bucket_sizes.filter(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    return group_by_tile(
        members.join(skewed_buckets, bucket_keys, "left"), bucket_keys, n_blocks
    )


def _codes(lsh_params: LshParams, year: int) -> Column:
    @F.arrow_udf(ArrayType(INT))
    def compute_hash_codes(days: pa.Array, returns: pa.Array) -> pa.Array:
        matrix = build_year_matrix(pa.table({"days": days, "returns": returns}), year)
        centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
        # Clip so that an outlier on a day missing from a peer cannot dominate a vector's direction.
        clip_limit = 4 * np.nanstd(matrix, axis=1, keepdims=True)
        clipped = np.nan_to_num(centred.clip(-clip_limit, clip_limit))
        hashes = np.empty((len(matrix), lsh_params.tables), dtype=np.int32)
        for table in range(lsh_params.tables):
            hyperplanes = np.random.default_rng(table).standard_normal(
                (DAYS_PER_YEAR, lsh_params.bits)
            )
            hashes[:, table] = (clipped @ hyperplanes > 0) @ (
                1 << np.arange(lsh_params.bits)
            )
        offsets = np.arange(0, hashes.size + 1, lsh_params.tables, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    return compute_hash_codes("days", "returns")
