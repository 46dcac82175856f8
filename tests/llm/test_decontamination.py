import random
import re

import pytest

from barlake.llm import queries
from barlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.plain import assert_same_as_sql, reference_split_words
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
)

ADDED_COLUMNS = ["n_words", "hit_words", "item_ids"]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_find_contamination(text, items, ngram_size):
    doc_words = reference_split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_split_words(item)
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if width
        }
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("pass_bytes", [1 << 20, 8_000])
def test_edge_case_documents_and_items_match_reference(spark, pass_bytes):
    question = make_text("question", 25)
    items = [
        (10, question),
        (9, question),
        (9, make_text("twice")),
        (None, make_text("one id", 12)),
    ]
    items += [
        (3, None),
        (4, "..."),
        (5, "IT'S"),
        (6, "x" * 20_000),
        (7, "across two texts"),
    ]
    rows = make_edge_case_rows() + [
        (1, f"{make_text(1)} {re.sub(' ', ' -- ', question.title())}"),
        (2, " ".join(question.split()[3:12])),
        (3, " ".join(question.split()[3:13])),
        (4, "across two"),
        (5, "texts across two"),
        (6, "texts " + "x" * 19_999),
    ]
    docs = documents(spark, rows)
    result_df = find_contamination(docs, benchmark(spark, items), pass_bytes=pass_bytes)
    expected = [
        (doc_id, *reference_find_contamination(text, items, 10))
        for doc_id, text in rows
    ]
    assert sort_rows(result_df.select("doc_id", *ADDED_COLUMNS).collect()) == sort_rows(
        expected
    )
    assert_columns_preserved(result_df, docs, ADDED_COLUMNS)


def test_finds_overlapping_matches_of_all_lengths_with_small_vocabulary(spark):
    rng = random.Random(1)

    def random_text(max_words):
        return " ".join(
            rng.choices(["a", "b", "ab", "abababababa"], k=rng.randint(0, max_words))
        )

    items = [(i, random_text(9)) for i in range(40)]
    rows = [(i, random_text(120)) for i in range(150)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), window=6
    )
    expected = [
        (doc_id, *reference_find_contamination(text, items, 6)) for doc_id, text in rows
    ]
    assert sort_rows(result_df.select("doc_id", *ADDED_COLUMNS).collect()) == sort_rows(
        expected
    )


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = drop_contaminated(
        docs, benchmark(spark, [(1, make_text("twice", 10))])
    )
    expected = [row for row in make_edge_case_rows() if row[1] != make_text("twice")]
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_columns_preserved(filtered_df, docs)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_benchmark_overlap_query_matches_sql(spark, data_dir):
    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_same_as_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, data_dir)
