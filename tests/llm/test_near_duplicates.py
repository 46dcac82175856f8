import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import queries
from barlake.llm.minhash import (
    similarity,
    similarity_bounds,
    compute_sketches,
    weigh_shingles,
)
from barlake.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.plain import reference_split_words
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    words,
)


def reference_shingle_weights(text, width=5):
    tokens = reference_split_words(text)
    counts = Counter(
        " ".join(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    )
    return {
        shingle: 1 + math.log(count) for shingle, count in counts.items() if shingle
    }


def reference_similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(p / a, q / b) for (p, q), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def reference_clusters(rows):
    """Group rows into near-duplicate clusters by brute-force pairwise comparison."""
    clusters = []
    for row in rows:
        weights, matched, unmatched = reference_shingle_weights(row[1]), [], []
        for members in clusters:
            is_match = any(
                (other_row[1] or "") == (row[1] or "")
                or not weights.keys().isdisjoint(other_weights)
                and reference_similarity(weights, other_weights) >= 0.8 - 1e-9
                for other_row, other_weights in members
            )
            (matched if is_match else unmatched).append(members)
        clusters = [*unmatched, sum(matched, [(row, weights)])]
    return [[row for row, _ in members] for members in clusters]


def min_doc_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def assert_matches_reference(result_df, rows):
    clusters = reference_clusters(rows)
    expected = [
        (doc_id, min_doc_id(members)) for members in clusters for doc_id, _ in members
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def make_near_duplicate(seed, edits, n_words=154):
    tokens = [
        f"{x}x{edits[i]}" if i in edits else x
        for i, x in enumerate(words(seed, n_words))
    ]
    return " ".join(tokens)


def test_minhash_estimate_and_upper_bound_agree_with_exact_similarity():
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=size))
        for size in (1, 4, 9, 30, 200, 2000)
    ]
    shingles = weigh_shingles(pa.array(texts), 1)
    sketches = compute_sketches(shingles, 4096)
    bounds = similarity_bounds(shingles)
    for i, j in np.ndindex(len(texts), len(texts)):
        exact = reference_similarity(
            reference_shingle_weights(texts[i], 1),
            reference_shingle_weights(texts[j], 1),
        )
        assert similarity(shingles, i, j) == pytest.approx(exact)
        assert np.mean(sketches[i] == sketches[j]) == pytest.approx(exact, abs=0.03)
        assert i == j or bounds[i, j] >= exact - 1e-12


def test_sketches_are_independent_of_batching():
    texts = [make_text(size, size) for size in (0, 3, 50, 5000)]
    unbatched = [
        compute_sketches(weigh_shingles(pa.array([text]), 5), 192)[0] for text in texts
    ]
    assert np.array_equal(
        compute_sketches(weigh_shingles(pa.array(texts), 5), 192), unbatched
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain = [
        (10 - n, make_near_duplicate("chain", {10 + 6 * i: 0 for i in range(3 * n)}))
        for n in range(6)
    ]
    rows = make_edge_case_rows() + chain
    rows += [(20, make_text("edge", 104)), (21, make_text("edge", 84))]
    rows += [(22, make_text("below", 104)), (23, make_text("below", 83))]
    rows += [
        (24, "Three short words"),
        (25, "three, SHORT words!"),
        (26, "three short"),
    ]
    rows += [(27, "!?"), (None, make_text("long", 29_000))]
    docs = documents(spark, rows)
    assert_matches_reference(near_duplicate_classes(docs), rows)

    deduplicated_df = drop_near_duplicates(docs)
    expected = [(min_doc_id(members),) for members in reference_clusters(rows)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(expected)
    assert {(5,), (20,), (22,), (23,)} <= set(expected) and not {(10,), (21,)} & set(
        expected
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_finds_all_matches_when_candidate_group_exceeds_block_size(spark):
    rng = random.Random(4)
    rows = [
        (i, make_near_duplicate("crowd", {rng.randrange(154): i})) for i in range(60)
    ]
    # Pairs that resemble the large cluster but meet the similarity threshold only with each other.
    for i in range(100, 160, 2):
        edits = {pos: i for pos in rng.sample(range(5, 150, 5), 4)}
        rows += [
            (i, make_near_duplicate("crowd", edits)),
            (i + 1, make_near_duplicate("crowd", edits) + " more"),
        ]
    # With a few single-row LSH bands, many pairs are compared only in the large candidate group.
    settings = NearDuplicateSettings(bands=4, rows=1, block_bytes=30_000)
    assert_matches_reference(
        near_duplicate_classes(documents(spark, rows), settings), rows
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_duplicate_classes_query_matches_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert_matches_reference(queries.duplicate_classes(spark, data_dir), rows)
