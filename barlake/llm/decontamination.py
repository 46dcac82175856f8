"""Benchmark contamination detection using Wu-Manber multi-pattern search.

The patterns are the word n-grams of all benchmark items. A shift table maps the last block of bytes
in the search window to the distance the window can advance without skipping a match. When the shift
is zero, the block's hash and the window's prefix select a bucket of patterns, which are then
compared byte for byte (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

The benchmark is broadcast, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    load_uint64,
    keep_first_bytes,
    list_array,
    chunk_by_size,
    concat_ranges,
    struct_array,
)
from barlake.llm.frames import (
    text_udf,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from barlake.llm.words import count_windows, split_words
from barlake.operators.ordering import add_running_total
from barlake.sources.scratch import Scratch

WINDOW_WORDS = 10
PASS_BYTES = 16 << 20

_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
# Use one search table per length class so that short patterns don't limit shifts for longer ones.
_LENGTH_CLASSES = (8, 16, 32)
# The scan is vectorized over lanes of this many bytes, each with its own search window.
_LANE_BYTES = 256
_MAX_COMPARISONS = 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each document.

    ``benchmark`` has ``item_id`` and ``text``. Every n-gram of ``window`` words in an item is a
    search pattern. Shorter items are matched in full, and items with no words are ignored.
    ``hit_words`` holds the sorted, zero-based positions of the words covered by any match.
    ``item_ids`` holds the distinct matched ids, sorted as strings; an item with a null id only
    contributes to ``hit_words``. Null and empty texts have no words, and an empty benchmark matches
    nothing. Rows, including duplicates, are processed independently; other columns pass through.

    At most ``pass_bytes`` of the benchmark, plus one item, are broadcast at a time. A larger
    benchmark takes several passes over the corpus, with the same result.
    """
    match_col = unique_column_name(docs, "found")
    annotated_df = _add_benchmark_matches(
        docs, benchmark, window, pass_bytes, match_col
    )
    return with_struct_fields(
        annotated_df, F.col(match_col), "n_words", "hit_words", "item_ids"
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop documents in which :func:`find_contamination` finds a match; keep the rest unchanged."""
    match_col = unique_column_name(docs, "found")
    annotated_df = _add_benchmark_matches(
        docs, benchmark, window, pass_bytes, match_col
    )
    return annotated_df.filter(F.size(F.col(match_col)["hit_words"]) == 0).drop(
        match_col
    )


def _add_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int, match_col: str
) -> DataFrame:
    spark = docs.sparkSession
    search_udfs = (
        text_udf(
            partial(
                _search_texts, spark.sparkContext.broadcast(_build_index(items, window))
            ),
            _MATCH_SCHEMA,
        )
        for items in _iter_benchmark_chunks(benchmark, pass_bytes)
    )
    docs = docs.withColumn(match_col, next(search_udfs)(text_or_empty()))
    scratch = Scratch(spark)
    for search_udf in search_udfs:
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.materialize(docs)
        prev_matches, new_matches = F.col(match_col), search_udf(text_or_empty())
        merged_fields = [
            F.sort_array(F.array_union(prev_matches[field], new_matches[field])).alias(
                field
            )
            for field in ("hit_words", "item_ids")
        ]
        docs = docs.withColumn(
            match_col,
            F.struct(prev_matches["n_words"].alias("n_words"), *merged_fields),
        )
    return docs


def _iter_benchmark_chunks(benchmark: DataFrame, pass_bytes: int) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    sized_df = items_df.distinct().withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    cumulative_df = add_running_total(sized_df, [], ["item_id", "text"], "size")
    with Scratch(benchmark.sparkSession) as scratch:
        chunk_col = F.floor(F.col("total_before") / pass_bytes).alias("part")
        chunked_df = scratch.materialize(
            cumulative_df.select("item_id", "text", chunk_col)
        )
        for chunk_id in range((chunked_df.agg(F.max("part")).first()[0] or 0) + 1):
            yield chunked_df.filter(F.col("part") == chunk_id).toArrow()


def _build_index(items: pa.Table, window: int) -> dict:
    """Build the patterns, as byte ranges of the concatenated words, and their search tables."""
    items = items.sort_by("item_id")
    ids = items["item_id"].combine_chunks().dictionary_encode()
    words = split_words(items["text"].combine_chunks())
    n_words = np.diff(words.bounds)
    n_windows = count_windows(n_words, window)
    word_starts = concat_ranges(words.bounds[:-1], n_windows)
    widths = np.repeat(np.minimum(n_words, window), n_windows).astype(np.int32)
    starts = words.spaces[word_starts].astype(np.int32)
    lengths = (words.spaces[word_starts + widths] - starts + 1).astype(np.int32)
    length_classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    pattern_groups = [
        np.flatnonzero(length_classes == class_id).astype(np.int32)
        for class_id in np.unique(length_classes)
    ]
    text_u64 = load_uint64(words.line)
    return {
        "line": words.line,
        "starts": starts,
        "lengths": lengths,
        "widths": widths,
        "items": np.repeat(ids.indices.fill_null(-1).to_numpy(), n_windows),
        "item_ids": ids.dictionary,
        "tables": [
            _build_search_table(
                text_u64, group, starts[group], int(lengths[group].min())
            )
            for group in pattern_groups
        ],
    }


def _build_search_table(
    text_u64: np.ndarray, patterns: np.ndarray, starts: np.ndarray, min_length: int
) -> dict:
    """Build the shift table and hash buckets over the first ``span`` bytes of each pattern."""
    span = min(min_length, 64)
    block_size = min(8, (span + 1) // 2)
    last_offset = span - block_size
    bits = min(26, max(16, (4 * len(patterns) * (last_offset + 1)).bit_length()))
    table = {"span": span, "block": block_size, "bits": bits}
    shifts = np.full(1 << bits, last_offset + 1, np.uint8)
    for offset in range(last_offset + 1):
        shifts[_hash_block(text_u64[starts + offset], block_size, bits)] = (
            last_offset - offset
        )
    buckets = _hash_bucket(table, text_u64, starts)
    order = np.argsort(buckets)
    return table | {
        "shifts": shifts,
        "buckets": buckets[order],
        "patterns": patterns[order],
    }


def _hash_block(values: np.ndarray, block_size: int, bits: int) -> np.ndarray:
    block = keep_first_bytes(values, block_size) >> (64 - 8 * block_size)
    return (block * GOLDEN_RATIO_64 >> (64 - bits)).view(np.int64)


def _hash_bucket(table: dict, text_u64: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Combine each search window's suffix and prefix hashes into a bucket key."""
    block_size = table["block"]
    suffix_hash = _hash_block(
        text_u64[starts + table["span"] - block_size], block_size, table["bits"]
    )
    return suffix_hash << 32 | _hash_block(text_u64[starts], block_size, 32)


def _search_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index = shared.value
    words = split_words(texts)
    is_hit = np.zeros(words.bounds[-1], bool)
    text_item_pairs = np.zeros(0, np.int64)
    for starts, patterns in _find_occurrences(index, words.line):
        word_starts = np.searchsorted(words.spaces, starts)
        widths = index["widths"][patterns]
        text_indices = np.searchsorted(words.bounds, word_starts, "right") - 1
        within_text = word_starts + widths <= words.bounds[text_indices + 1]
        is_hit[concat_ranges(word_starts[within_text], widths[within_text])] = True
        items = index["items"][patterns]
        text_item_pairs = np.union1d(
            text_item_pairs, (text_indices << 32 | items)[within_text & (items >= 0)]
        )
    hits = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hits, words.bounds)
    hits -= np.repeat(words.bounds[:-1], np.diff(hit_bounds))
    item_bounds = np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1))
    return struct_array(
        n_words=np.diff(words.bounds),
        hit_words=list_array(hits.astype(np.int32), hit_bounds),
        item_ids=list_array(
            index["item_ids"].take(text_item_pairs & 0xFFFFFFFF), item_bounds
        ),
    )


def _find_occurrences(
    index: dict, text_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start positions and pattern indices for the matches in ``text_bytes``."""
    if "loads" not in index:
        index["loads"] = load_uint64(index["line"])
    text_u64 = load_uint64(text_bytes)
    for table in index["tables"]:
        candidates = _find_candidate_starts(table, text_u64)
        buckets = _hash_bucket(table, text_u64, candidates)
        bucket_starts = np.searchsorted(table["buckets"], buckets)
        bucket_sizes = (
            np.searchsorted(table["buckets"], buckets, "right") - bucket_starts
        )
        for chunk in chunk_by_size(bucket_sizes, _MAX_COMPARISONS):
            patterns = table["patterns"][
                concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            yield _verify_matches(
                index,
                text_u64,
                np.repeat(candidates[chunk], bucket_sizes[chunk]),
                patterns,
            )


def _find_candidate_starts(table: dict, text_u64: np.ndarray) -> np.ndarray:
    """Return the start positions of the search windows that the shift table cannot rule out."""
    span, block_size = table["span"], table["block"]
    n_starts = len(text_u64) - span + 1
    positions = np.arange(0, n_starts, _LANE_BYTES)
    lane_ends = np.minimum(positions + _LANE_BYTES, n_starts)
    candidates = [positions[:0]]
    while len(positions):
        shifts = table["shifts"][
            _hash_block(
                text_u64[positions + (span - block_size)], block_size, table["bits"]
            )
        ]
        candidates.append(positions[shifts == 0])
        positions = positions + np.maximum(shifts, 1)
        is_active = positions < lane_ends
        positions = positions[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def _verify_matches(
    index: dict, text_u64: np.ndarray, positions: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate positions and patterns that match over the full pattern length."""
    starts = index["starts"][patterns]
    lengths = index["lengths"][patterns]
    is_match = positions + lengths <= len(text_u64)
    pending, offset = np.flatnonzero(is_match), 0
    while len(pending):
        difference = (
            text_u64[positions[pending] + offset]
            ^ index["loads"][starts[pending] + offset]
        )
        is_match[pending] = keep_first_bytes(difference, lengths[pending] - offset) == 0
        offset += 8
        pending = pending[is_match[pending] & (lengths[pending] > offset)]
    return positions[is_match], patterns[is_match]
