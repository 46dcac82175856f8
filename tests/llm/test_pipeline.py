"""End-to-end tests for the corpus pipeline. All insults and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
)
from tests.llm.test_personal_data import (
    make_shared_suffix_corpus,
    track_slot_search_counts,
)


def write_corpus(spark, corpus_dir, doc_rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents(spark, doc_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows and assert that the original columns are preserved."""
    rows_by_stage, input_dfs = {}, []

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            input_dfs.append(docs)
            assert_columns_preserved(docs, input_dfs[0])
            rows = docs.select("doc_id", "text", "n_chars").collect()
            assert all(
                x.n_chars == (None if x.text is None else len(x.text)) for x in rows
            )
            rows_by_stage[name] = sort_rows(row[:2] for row in rows)
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*x) for x in corpus_pipeline.STAGES]
    )
    return rows_by_stage


def test_each_stage_filters_or_masks_expected_rows(
    spark, tmp_path, tokenizer_file, stage_inputs
):
    toxic = [
        (i, f"{make_text(i, 30)} nitwit {make_text(-i, 30)}") for i in range(200, 260)
    ]
    duplicates = [
        (9002, ""),
        (None, None),
        (9005, make_text("twice")),
        (9006, make_text("twice")),
    ]
    clean = [(i, make_text(i)) for i in range(200)] + make_edge_case_rows()
    for row in duplicates:
        clean.remove(row)
    duplicates += [(300, make_text(7)), (301, make_text(8) + " more")]
    contaminated = [(400, f"{make_text(400)} {make_text('item', 12)}")]
    with_pii = [(500, f"{make_text(500)} jo@mail.example")]
    masked = [(500, f"{make_text(500)} [EMAIL]")]
    label_rows = [(i, int(i >= 200)) for i in range(250)]
    rows = clean + with_pii + contaminated + duplicates + toxic
    corpus_dir = write_corpus(
        spark, tmp_path, rows, label_rows, [(1, make_text("item", 30))]
    )

    sequences_df = corpus_pipeline.run(spark, corpus_dir)

    assert stage_inputs == {
        "toxicity": sort_rows(rows),
        "near_duplicates": sort_rows(clean + with_pii + contaminated + duplicates),
        "decontamination": sort_rows(clean + with_pii + contaminated),
        "personal_data": sort_rows(clean + with_pii),
        "packing": sort_rows(clean + masked),
    }
    assert sequences_df.filter("start = 0").count() == len(clean + masked)
    token_bytes = b"".join(
        row.ids
        for row in sequences_df.filter("doc_id = 500").orderBy("start").collect()
    )
    *token_ids, eos_id = np.frombuffer(token_bytes, "<u4")
    assert (Tokenizer.from_file(tokenizer_file).decode(token_ids), eos_id) == (
        masked[0][1],
        0,
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert sequences_df.collect() == [] and "sequence_id" in sequences_df.columns


def test_pii_slot_search_skips_texts_matching_only_a_common_word(spark, monkeypatch):
    counts = track_slot_search_counts(monkeypatch)
    docs = documents(spark, make_shared_suffix_corpus())
    masked_df = corpus_pipeline.redact_pii(spark, docs, "")
    assert masked_df.filter(F.col("text").endswith("[EMAIL]")).count() == 12
    assert counts == [12]
