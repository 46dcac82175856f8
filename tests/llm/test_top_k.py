import math
import random

import pytest

from barlake.llm import queries
from barlake.llm.top_k import quantize, top_k
from barlake.sources.scratch import Scratch
from tests.llm.plain import assert_same_as_sql
from tests.llm.samples import with_conflicting_columns

INVALID_EMBEDDINGS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [math.inf, 0.0]),
]
INVALID_EMBEDDINGS += [(904, [1e30]), (None, [1.0])]


def make_quantized_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(df))


def reference_top_k(rows, query_stride, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in sorted(rows)
    }
    results = []
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        neighbors = sorted(
            quantized.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbors, 1)
        ]
    return results


@pytest.mark.parametrize(
    "n_parts, block_components", [(2, 1 << 20), (3, 400), (9, 1 << 20)]
)
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(
    spark, n_parts, block_components
):
    rng = random.Random(n_parts)
    rows = [(i, [rng.gauss(0, 1) for _ in range(7)]) for i in range(200)]
    rows += [
        (i, [rng.choice([-1, 0, 1]) / 1024 for _ in range(7)]) for i in range(200, 400)
    ]
    rows += [(i, [2.0] * 7) for i in range(400, 600)]
    rows += [
        (600, [0.0] * 7),
        (610, []),
        (620, [1.0]),
        (621, [0.5] * 9),
        rows[3],
        (4, [9.0]),
    ]
    rows += [
        (630, [1e6 + 0.001, 0.001]),
        (631, [1e6 + 0.001, 0.002]),
        (-10, [-3.0] * 7),
    ]
    vectors = make_quantized_vectors(spark, rows + INVALID_EMBEDDINGS)
    result = top_k(
        vectors, vectors.filter("vec_id % 10 = 0"), 10, n_parts, block_components
    )
    assert sorted(result.collect()) == reference_top_k(rows, 10, 10)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-2.0])]]
)
def test_fewer_than_k_candidates(spark, rows):
    vectors = make_quantized_vectors(spark, rows)
    assert sorted(top_k(vectors, vectors).collect()) == reference_top_k(rows, 1, 10)


def test_materializes_few_candidate_pairs_between_phases(spark, monkeypatch):
    pair_counts = []
    original_materialize = Scratch.materialize

    def materialize_spy(scratch, df):
        materialized_df = original_materialize(scratch, df)
        if {"query_id", "vec_id"} <= set(materialized_df.columns):
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "materialize", materialize_spy)
    rng = random.Random(0)
    rows = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(5000)]
    vectors = make_quantized_vectors(spark, rows)
    result = top_k(vectors, vectors.filter("vec_id % 500 = 0"))
    assert sorted(result.collect()) == reference_top_k(rows, 500, 10)
    assert max(pair_counts) < 0.03 * 10 * len(rows)


def test_nearest_vectors_query_matches_sql(spark, data_dir):
    result = queries.nearest_vectors(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_as_sql(result, queries.NEAREST_VECTORS_SQL, data_dir)
