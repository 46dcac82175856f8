"""Exact substring deduplication using sharded suffix arrays.

Building one suffix array over the corpus would shuffle many times its size. Instead, the corpus is
sharded so that identical substrings are always compared:

1. Every *window* (a substring of the minimum length) has an *anchor*: the minimum hash of its byte
   n-grams. Identical windows share an anchor, as do most adjacent ones. A run of windows with the
   same anchor is a *fragment*. A fragment with a unique anchor contains no duplicates.
2. The remaining fragments are partitioned by anchor into small shards. In a shard's suffix array,
   identical windows are adjacent and share a long prefix; all but the earliest are duplicates.
3. Hot anchors are salted across several shards. The first occurrence of each window in those shards
   is repartitioned by its content, repeating until all copies of a window have been compared.

Hashes are only used to route windows to shards. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_bounds,
    load_uint64,
    keep_first_bytes,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_bounds,
    struct_array,
)
from barlake.llm.frames import (
    Workspace,
    doc_id,
    join_lookup,
    iter_text_chunks,
    text_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from barlake.llm.suffix_array import common_prefix_lengths, sort_suffixes
from barlake.operators.joins import broadcast_if_small

MIN_BYTES = 100
SHARD_FRAGMENTS = 8192

_MAX_ID = 2**63 - 1
# Hashing makes twenty passes over eight bytes per input byte, so chunks should fit in CPU cache.
_HASH_BYTES = 48 << 10
_ANCHOR_SCHEMA = "row long, start int, n_windows int, anchor long, copies int"
_FRAGMENT_SCHEMA = (
    "doc_id long, row long, start int, anchor long, parts long, content binary"
)
_MATCH_SCHEMA = "doc_id long, row long, start int, end int, parts long, content binary"
_REMOVAL_SCHEMA = "removed array<struct<start: int, end: int>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_fragments: int = SHARD_FRAGMENTS
) -> DataFrame:
    """Deduplicate substrings, adding each document's ``removed`` byte ranges and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier: in
    a document with a smaller id, or at a lower offset in the same one. Substrings may overlap,
    never cross documents, and are matched against the original input. ``removed`` lists the maximal
    ranges, with ``start`` and an exclusive ``end``. ``kept`` is binary because a range may end
    inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document and
    get the same result. Other columns pass through. ``shard_fragments`` controls the size of the
    suffix arrays and does not affect the result.
    """
    if min_bytes < 1 or shard_fragments < 2:
        raise ValueError("min_bytes must be at least 1 and shard_fragments at least 2")
    texts = docs.select(
        _document_key().alias("id"), text_or_empty().alias("text")
    ).select("id.*", "text")
    with Workspace(docs.sparkSession) as workspace:
        duplicates = _find_duplicate_ranges(
            texts, min_bytes, shard_fragments, workspace
        )
        spans = duplicates.groupBy("doc_id", "row").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        spans = spans.select(F.struct("doc_id", "row").alias("id"), "spans")
        spans = Workspace(docs.sparkSession).materialize(spans)
    spans_col = unique_column_name(docs, "spans")
    removal = text_udf(_remove_spans, _REMOVAL_SCHEMA)(
        text_or_empty(), F.col(spans_col)
    )
    docs_with_spans = join_lookup(
        docs, _document_key(), spans.hint("shuffle_hash"), spans_col
    )
    return with_struct_fields(docs_with_spans, removal, "removed", "kept").drop(
        spans_col
    )


def _document_key() -> Column:
    """Return the composite key that identifies and orders documents."""
    non_null_id = F.coalesce(doc_id(), F.lit(_MAX_ID))
    return F.struct(
        non_null_id.alias("doc_id"), F.xxhash64(doc_id(), text_or_empty()).alias("row")
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, shard_size: int, workspace: Workspace
) -> DataFrame:
    """Return possibly overlapping byte ranges of duplicate windows: ``doc_id, row, start, end``."""
    shared = workspace.materialize(_find_shared_fragments(texts, length))
    hot_anchors = (
        shared.filter(F.col("total") > shard_size).select("anchor", "total").distinct()
    )
    hot_anchors = broadcast_if_small(workspace.materialize(hot_anchors))
    n_salts = F.coalesce(F.ceil(F.col("total") / shard_size), F.lit(1)).alias("parts")
    fragment_specs = (
        shared.drop("total")
        .join(hot_anchors, "anchor", "left")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "n_windows", "anchor", n_salts)).alias(
                "wanted"
            )
        )
    )
    fragments = texts.join(
        workspace.materialize(fragment_specs).hint("shuffle_hash"), "row"
    )
    fragments = fragments.mapInArrow(
        partial(_extract_fragments, length), _FRAGMENT_SCHEMA
    )

    duplicates, n_fragments = [], shared.count()
    while True:
        matches = _match_fragments(
            fragments, length, n_shards=n_fragments // shard_size + 1
        )
        matches = workspace.materialize(matches)
        duplicates.append(matches.filter(F.col("content").isNull()))
        fragments = matches.filter(F.col("content").isNotNull()).withColumns(
            {
                "anchor": F.xxhash64("content"),
                "parts": F.ceil(F.col("parts") / shard_size),
            }
        )
        if not (n_fragments := fragments.count()):
            return reduce(DataFrame.unionByName, duplicates)


def _find_shared_fragments(texts: DataFrame, length: int) -> DataFrame:
    """Return the locations of fragments whose anchor is not unique, with the anchor's ``total``.

    Counts are pre-aggregated to avoid skew: only the first fragment per anchor in each batch is
    shuffled to the anchor's partition, carrying the batch's count. The rest are already known to be
    shared, so they are salted across partitions and get a total of 0.
    """
    anchored = texts.select("row", "text").mapInArrow(
        partial(_anchor_batches, length), _ANCHOR_SCHEMA
    )
    salt = F.when(F.col("copies") == 0, F.hash("row", "start", F.spark_partition_id()))
    total = F.sum("copies").over(Window.partitionBy("anchor", "scatter"))
    counted = anchored.withColumn("scatter", salt).withColumn("total", total)
    return counted.filter(F.col("total") != 1).drop("copies", "scatter")


def _match_fragments(fragments: DataFrame, length: int, n_shards: int) -> DataFrame:
    def find_duplicates(shard: pa.Table) -> pa.Table:
        return _find_shard_duplicates(shard, length)

    salt = F.pmod(F.xxhash64("row", "start"), F.col("parts"))
    shard_id = F.pmod(F.xxhash64("anchor", salt), F.lit(n_shards)).alias("shard")
    sharded = fragments.select(shard_id, "doc_id", "row", "start", "parts", "content")
    return sharded.groupBy("shard").applyInArrow(find_duplicates, _MATCH_SCHEMA)


def _anchor_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _compute_anchors(chunk, length)
            for chunk in iter_text_chunks(batch, _HASH_BYTES)
        ]
        row, start, n_windows, anchor, weight = map(np.concatenate, zip(*results))
        order = np.argsort(anchor)
        run_starts = run_bounds(anchor[order])[:-1]
        copies = np.zeros(len(anchor), np.int32)
        copies[np.minimum.reduceat(order, run_starts)] = np.add.reduceat(
            weight[order], run_starts
        )
        yield pa.record_batch(
            {
                "row": row,
                "start": start.astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": anchor.view(np.int64),
                "copies": copies,
            }
        )


def _compute_anchors(chunk: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the row, start, window count, anchor and weight of each fragment.

    If its anchor n-gram repeats in this chunk, a fragment may match itself, so it gets weight 2.
    """
    data, bounds = flatten_bytes(chunk["text"])
    ngram_size = min(32, (length + 2) // 3)
    ngrams_per_window = length - ngram_size + 1
    hashes = _hash_strings(data, ngram_size, beyond=length)
    min_hashes, covered = hashes, 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    runs = np.union1d(run_bounds(min_hashes[: len(data)]), bounds)
    text_idx = np.searchsorted(bounds, runs[:-1], "right") - 1
    stops = np.minimum(runs[1:], bounds[text_idx + 1] - length + 1)
    # Periodic text has a single anchor throughout, so split long runs into normal-sized fragments.
    n_fragments = (
        np.maximum(stops - runs[:-1] + ngrams_per_window - 1, 0) // ngrams_per_window
    )
    starts = np.repeat(runs[:-1], n_fragments) + ngrams_per_window * concat_ranges(
        0, n_fragments
    )
    n_windows = np.minimum(np.repeat(stops, n_fragments) - starts, ngrams_per_window)
    text_idx = np.repeat(text_idx, n_fragments)
    anchors = min_hashes[starts]
    low_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
    weights = 1 + np.isin(anchors, low_hashes[1:][low_hashes[1:] == low_hashes[:-1]])
    return (
        chunk["row"].to_numpy()[text_idx],
        starts - bounds[text_idx],
        n_windows,
        anchors,
        weights,
    )


def _hash_strings(data: np.ndarray, ngram_size: int, beyond: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each offset, including ``beyond`` offsets past the end."""
    n_hashes = len(data) + beyond
    blocks = keep_first_bytes(load_uint64(data, beyond + ngram_size), ngram_size)
    blocks ^= blocks >> 29
    hashes = blocks[:n_hashes] * GOLDEN_RATIO_64
    for offset in range(8, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += blocks[min(offset, ngram_size - 8) :][:n_hashes]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_keys = np.column_stack([batch["doc_id"], batch["row"]])
        unique_idx = np.unique(doc_keys, axis=0, return_index=True)[1]
        for chunk in iter_text_chunks(batch.take(unique_idx)):
            data, bounds = flatten_bytes(chunk["text"])
            text_idx = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
            start, n_windows, anchor, n_salts = chunk["wanted"].flatten().flatten()
            sizes = n_windows.to_numpy() + (length - 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "row": chunk["row"].take(text_idx),
                    "start": start,
                    "anchor": anchor,
                    "parts": n_salts,
                    "content": _extract_substrings(
                        data, bounds[text_idx] + start.to_numpy(), sizes
                    ),
                }
            )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return binary_array(data[concat_ranges(starts, sizes)], lengths_to_bounds(sizes))


def _find_shard_duplicates(shard: pa.Table, length: int) -> pa.Table:
    """Return runs of duplicate windows (null ``content``) and unresolved windows (non-null)."""
    sort_keys = ["doc_id", "row", "start"]
    shard = shard.group_by(shard.column_names, use_threads=False).aggregate([])
    shard = shard.sort_by([(key, "ascending") for key in sort_keys])
    doc_ids, rows, starts, n_salts = (
        shard[name].to_numpy() for name in [*sort_keys, "parts"]
    )
    contents = shard["content"].combine_chunks().dictionary_encode()

    # Build the suffix array over distinct fragments and use it to give identical windows one id.
    text, bounds = flatten_bytes(contents.dictionary)
    suffixes = sort_suffixes(text, length)
    group_ids = np.zeros(len(text), np.int64)
    group_ids[suffixes] = (
        np.cumsum(common_prefix_lengths(text, suffixes, length) < length) - 1
    )

    content_idx = contents.indices.to_numpy()
    n_windows = np.diff(bounds)[content_idx] - length + 1
    windows = concat_ranges(bounds[content_idx], n_windows)
    window_bounds = lengths_to_bounds(n_windows)
    doc_ranks = np.searchsorted(
        run_bounds(doc_ids, rows), np.arange(len(shard)), "right"
    )
    positions = concat_ranges(doc_ranks << 32 | starts, n_windows)
    group_ids = group_ids[windows]
    min_positions = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, group_ids, positions)
    is_duplicate = min_positions[group_ids] < positions

    runs = run_bounds(is_duplicate, positions - np.arange(len(positions)))
    duplicate_runs = np.flatnonzero(is_duplicate[runs[:-1]])
    unresolved = np.flatnonzero(np.repeat(n_salts > 1, n_windows) & ~is_duplicate)
    first_window = np.concatenate([runs[duplicate_runs], unresolved])
    last_window = np.concatenate([runs[duplicate_runs + 1] - 1, unresolved])
    fragment_idx = np.searchsorted(window_bounds, first_window, "right") - 1
    unresolved_bytes = _extract_substrings(
        text, windows[unresolved], np.full(len(unresolved), length)
    )
    return pa.table(
        {
            "doc_id": doc_ids[fragment_idx],
            "row": rows[fragment_idx],
            "start": positions[first_window].astype(np.int32),
            "end": (positions[last_window] + length).astype(np.int32),
            "parts": n_salts[fragment_idx],
            "content": pa.concat_arrays(
                [pa.nulls(len(duplicate_runs), pa.binary()), unresolved_bytes]
            ),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    text_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(bounds[text_idx] + field.to_numpy())
        for field in spans.flatten().flatten()
    )
    gaps_before = np.cumsum(starts > np.roll(ends, 1))
    runs = run_bounds(text_idx, gaps_before)
    text_idx, starts, ends = text_idx[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]
    span_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed = struct_array(
        start=(starts - bounds[text_idx]).astype(np.int32),
        end=(ends - bounds[text_idx]).astype(np.int32),
    )
    return struct_array(
        removed=list_array(removed, span_bounds),
        kept=binary_array(
            data[keep_mask], bounds - lengths_to_bounds(ends - starts)[span_bounds]
        ),
    )
