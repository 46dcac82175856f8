import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import queries
from barlake.llm.substrings import remove_duplicate_substrings
from barlake.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_table_rows,
)


def reference_remove_substrings(rows, length):
    """Return the expected ``(doc_id, removed spans, kept bytes)`` for each row."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[row] = spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )
    return [(row[0], *results[row]) for row in rows]


def assert_matches_reference(result, rows, length):
    actual = [
        (x.doc_id, list(map(tuple, x.removed)), bytes(x.kept)) for x in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_substrings(rows, length))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=60),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, depth):
    text = np.array(values * 2, np.uint8)
    suffixes = sort_suffixes(text, depth)
    strings = [text[start:][:depth].tobytes().ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and strings == sorted(strings)
    pairs = zip(strings, strings[1:])
    expected_lcp = [
        max(n for n in range(depth + 1) if a[:n] == b[:n]) for a, b in pairs
    ]
    assert common_prefix_lengths(text, suffixes, depth).tolist() == [0, *expected_lcp]


def test_edge_case_documents_and_min_length_boundary(spark):
    passage = make_text("passage").encode("ascii", "ignore").decode()
    rows = make_edge_case_rows() + [
        (5, f"A{passage}"),
        (4, f"B{passage[:100]}B"),
        (6, f"C{passage[:99]}C"),
        (7, passage[:60]),
        (8, passage[60:120]),
        (9, "y" * 100),
        (10, "z" * 101),
        (11, f"{make_text('self')}#{make_text('self')}"),
        (12, "é" + passage[:110]),
        (13, "©" + passage[:110]),
        (None, passage),
    ]
    docs = documents(spark, rows)
    result = remove_duplicate_substrings(docs)
    assert_matches_reference(result, rows, 100)
    assert_columns_preserved(result, docs, ["removed", "kept"])


def test_self_overlapping_repeats_near_min_length(spark):
    rng = random.Random(2)

    def make_periodic_text():
        period = rng.randbytes(rng.randint(1, 30)).hex()
        return (period * 100)[: len(period) + rng.randint(99, 102)] + rng.randbytes(
            50
        ).hex()

    rows = [(i, make_periodic_text()) for i in range(600)]
    assert_matches_reference(
        remove_duplicate_substrings(documents(spark, rows)), rows, 100
    )


@pytest.mark.parametrize("length", [3, 14, 100])
def test_finds_all_duplicates_when_skewed_anchors_exceed_shard_size(spark, length):
    rng = random.Random(length)
    line = make_text("common line", 12)
    rows = [
        (i, line.join("".join(rng.choices("ab", k=14)) for _ in range(3)))
        for i in range(150)
    ]
    assert_matches_reference(
        remove_duplicate_substrings(documents(spark, rows), length, shard_fragments=20),
        rows,
        length,
    )


def test_empty_table_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert_matches_reference(
        remove_duplicate_substrings(documents(spark, [(1, None)])), [(1, None)], 100
    )


def test_repeated_passages_query_matches_reference(spark, data_dir):
    expected = []
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    for doc_id, spans, kept_bytes in reference_remove_substrings(rows, 100):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                digest.hexdigest(),
            )
        )
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )
