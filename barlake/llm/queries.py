"""Queries that take ``(spark, data_dir)`` and run a corpus operator over its full input table.

The results are compact reports: counts and checksums replace the texts, spans and ids that the
operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import quality, toxicity
from barlake.llm.corpus import (
    SEQUENCE_TOKENS,
    Corpus,
    is_quality_holdout,
    is_toxicity_holdout,
)
from barlake.llm.decontamination import find_contamination
from barlake.llm.frames import text_or_empty
from barlake.llm.near_duplicates import near_duplicate_classes
from barlake.llm.packing import pack_sequences
from barlake.llm.personal_data import FORMATS, find_personal_data
from barlake.llm.substrings import remove_duplicate_substrings
from barlake.llm.token_store import read_documents, write_token_store
from barlake.llm.top_k import quantize, top_k
from barlake.llm.urls import classify_urls
from barlake.sources.scratch import Scratch

# Vectors whose id is a multiple of this value are used as search queries.
QUERY_ID_STEP = 100

# DuckDB SQL equivalents of two queries. Each table must be exposed as a view of the same name.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, NULL AS item_id, text, true AS is_document
    FROM documents
    UNION ALL
    SELECT NULL, NULL, CAST(item_id AS VARCHAR), text, false FROM benchmark
), worded AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded
    WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT row, item_id, is_document, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ')
                FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM worded JOIN widths ON is_document OR width = least(len(words), 10)
), hits AS (
    SELECT found.row, item.item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM windows found JOIN windows item USING (phrase)
    WHERE found.is_document AND NOT item.is_document
), totals AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.row IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON worded.row = totals.row WHERE is_document
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, max([floor(1024 * CAST(x AS DOUBLE)) FOR x IN embedding]) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site list, falling back to rules mined from its verdicts."""
    corpus = Corpus(spark, data_dir)
    classified = classify_urls(corpus.read("pages"), corpus.site_list())
    mined_rule = F.array_join("mined_rule", " ").alias("mined_rule")
    return classified.select("page_id", "host", "path", "rule", "verdict", mined_rule)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.read("documents"), corpus.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        _array_size(F.col("hit_words")).alias("n_hit"),
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(Corpus(spark, data_dir).read("documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fixed-format span counts and checksum, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(Corpus(spark, data_dir).read("documents")).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(serialize_spans(filter_spans(*FORMATS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.read("documents")
    model = toxicity.fit_toxicity(docs, corpus.training_labels(is_toxicity_holdout()))
    scored = toxicity.score_toxicity(docs, model)
    return _select_predictions(
        scored, F.col("toxicity"), toxicity.THRESHOLD, is_toxicity_holdout()
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read them back and summarize each one."""
    corpus = Corpus(spark, data_dir)
    path = Scratch(spark).path
    write_token_store(corpus.read("documents"), path, corpus.encoder())
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        Corpus(spark, data_dir).read("documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th embedding."""
    vectors = quantize(Corpus(spark, data_dir).read("embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    corpus = Corpus(spark, data_dir)
    labels = corpus.training_labels(is_quality_holdout())
    scored = quality.classify_quality(corpus.read("documents"), labels)
    return _select_predictions(
        scored, F.col("score"), quality.THRESHOLD, is_quality_holdout()
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into training sequences with power-of-two lengths."""
    corpus = Corpus(spark, data_dir)
    sequences = pack_sequences(
        corpus.read("documents"), corpus.encoder(), SEQUENCE_TOKENS
    )
    return summarize_pieces(sequences).drop("ids")


def summarize_pieces(sequences: DataFrame) -> DataFrame:
    """Return packed pieces with checksums. Each piece fills its sequence, so its offset is 0."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")


def _select_predictions(
    scored: DataFrame, score: Column, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )
