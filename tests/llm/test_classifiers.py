"""Tests for the toxicity and quality classifiers. Insults and low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pytest

from barlake.llm import queries, toxicity
from barlake.llm.quality import (
    classify_quality,
    fit_preferences,
    rank_documents,
    text_features,
)
from barlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_table_rows,
    words,
)

INSULTS = ["dolt", "nitwit", "blockhead", "oaf"]
# Training must ignore these: null label, null id, conflicting labels, no matching document.
INVALID_LABELS = [(9003, None), (None, 1), (9007, 0), (9007, 1), (123_456, 1)]


def make_toxic_text(seed, n_words=60, n_insults=3):
    rng = random.Random(seed)
    tokens = words(seed, n_words)
    for insult in rng.choices(INSULTS, k=n_insults):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_low_quality_text(seed):
    tokens = words(seed, 60)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:4] * 15)][
        seed % 3
    ]


def labels(spark, label_col, rows):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, make_toxic_text(i) if i % 5 == 0 else make_text(i)) for i in range(400)]
    # Near-duplicates of one toxic text; the model must not learn their benign words as toxic.
    rows += [
        (400 + 5 * i, f"{make_toxic_text('crowd', 200)} quince {i}") for i in range(80)
    ]
    train_labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (9001, 0),
        (9005, 0),
    ]
    train_labels = labels(spark, "toxic", train_labels + INVALID_LABELS)
    return fit_toxicity(documents(spark, rows + make_edge_case_rows()), train_labels)


def test_drops_only_toxic_documents_from_unseen_data(spark, model):
    clean = make_edge_case_rows() + [(i, make_text(i)) for i in range(1000, 1200)]
    clean += [(1, "a loaf, doltish unitwit"), (2, "quince")]
    toxic = [(i, make_toxic_text(i, n_insults=1)) for i in range(2000, 2100)]
    toxic += [
        (3, make_text("long", 30_000) + " OAF!"),
        (None, "dolt"),
        (4, "Nitwits, blockheads"),
    ]
    docs = documents(spark, clean + toxic)
    filtered_df = drop_toxic(docs, model)
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(clean)
    assert_columns_preserved(filtered_df, docs)


def test_toxicity_score_depends_only_on_text(spark, model):
    scored = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len({(row.text or "", row.toxicity) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert all(0 < row.toxicity < 1 for row in scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_out_of_vocabulary_words_do_not_change_toxicity_prediction(spark, model):
    oov_words = [f"{i}zzzz" for i in range(100)]
    texts = [
        " ".join([*oov_words[:pos], "dolt", *oov_words[pos:]]) for pos in range(101)
    ]
    docs = documents(spark, list(enumerate([" ".join(oov_words), "dolt", *texts])))
    clean_score, *toxic_scores = (
        row.toxicity for row in score_toxicity(docs, model).sort("doc_id").collect()
    )
    assert clean_score < 0.7 <= min(toxic_scores)


def test_window_compression_gain_includes_partial_code_matches():
    rng = random.Random(1)
    window = rng.randbytes(8 * toxicity.WINDOW_CODES)
    clean = rng.randbytes(214)
    # The shared bytes span two adjacent codes without fully covering either.
    toxic = rng.randbytes(100) + window[81:95] + rng.randbytes(100)
    sizes = [
        len(toxicity._create_compressor(x).compress(window + bytes(64)))
        for x in (clean, toxic)
    ]
    codes = np.frombuffer(window, np.uint64)
    (gain,) = toxicity._sum_top_gains(clean, toxic, codes, np.array([0, len(codes)]))
    assert gain == sizes[0] - sizes[1] > 0


@pytest.mark.parametrize("marks", [[], [(9005, 1)], [(9005, 1), (9002, 0)]])
def test_keeps_all_documents_with_insufficient_toxicity_labels(spark, marks):
    docs = documents(spark, make_edge_case_rows())
    model = fit_toxicity(docs, labels(spark, "toxic", marks))
    assert drop_toxic(docs, model).count() == len(make_edge_case_rows())


def test_quality_classifies_unlabelled_documents_and_computes_exact_quantiles(spark):
    rows = [
        (i, make_low_quality_text(i) if i % 4 == 0 else make_text(i, 20 + i % 90))
        for i in range(400)
    ]
    train_labels = (
        [(i, int(i % 4 > 0)) for i in range(250)] + [(9005, 1)] * 2 + INVALID_LABELS
    )
    docs = documents(spark, rows + make_edge_case_rows())
    scored = classify_quality(docs, labels(spark, "quality", train_labels)).collect()
    assert len(scored) == len(rows + make_edge_case_rows())
    unlabelled = [row for row in scored if row.doc_id in range(250, 400)]
    assert sum((row.score >= 0.3) != (row.doc_id % 4 > 0) for row in unlabelled) <= 2
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.quantile == sum(x.strength < row.strength for x in scored) / len(
            scored
        )
    for tied_ids in [(9001, 9002), (9005, 9006)]:
        assert len({row[1:] for row in scored if row.doc_id in tied_ids}) == 1


def test_learns_ranking_from_pairwise_preferences(spark):
    features_df = text_features(
        documents(spark, [(i, make_text(i, 10 * 2**i)) for i in range(8)])
    )
    pairs = [(i + 1, i) for i in range(7)] + [(None, 1), (3, 99)]
    weights = fit_preferences(
        features_df, spark.createDataFrame(pairs, "winner long, loser long")
    )
    ranked = rank_documents(features_df, weights).orderBy("quantile").collect()
    assert [row.doc_id for row in ranked] == list(range(8))


def test_quality_keeps_all_documents_without_usable_labels(spark):
    labels_df = labels(spark, "quality", [(9005, 0)])
    scores = {
        row.score
        for row in classify_quality(
            documents(spark, make_edge_case_rows()), labels_df
        ).collect()
    }
    assert len(scores) == 1 and min(scores) >= 0.3
    assert classify_quality(documents(spark, []), labels_df).collect() == []


@pytest.mark.parametrize(
    "query, column, n_folds, fold, threshold",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_query_holdout_accuracy(
    spark, data_dir, query, column, n_folds, fold, threshold
):
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", column))
    scored = query(spark, data_dir).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert row.predicted == (row.score >= threshold)
    is_correct = [
        x.predicted == true_labels[x.doc_id]
        for x in scored
        if x.held_out and x.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)
