"""Build training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length, and segments of equal
length form a bucket. Every segment is a complete sequence, so no sequence crosses a document
boundary or needs padding; a trainer samples each batch from one bucket (Pouransari et al., "Dataset
Decomposition", 2024).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrays import binary_array, lengths_to_bounds, concat_ranges
from barlake.llm.frames import Workspace, sort_documents, iter_text_chunks
from barlake.llm.tokenizing import ENCODE_BYTES, DocumentEncoder
from barlake.operators.joins import broadcast_if_small

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, number long"
)


def pack_sequences(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int = 1024
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, doc_id, start, length, doc_tokens, ids``.

    Each document is split into as many ``max_length`` sequences as fit, then successively shorter
    ones. ``start`` is the token offset in the document, and ``ids`` holds little-endian unsigned
    32-bit integers. Sequence ids are consecutive from 0, ordered by descending length and then by
    ``doc_id`` (nulls last) and ``start``.

    A null or empty text produces one sequence containing only the end token. Duplicate rows are
    packed separately, other columns are ignored, and empty input returns no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    workspace = Workspace(docs.sparkSession)
    split_docs = sort_documents(docs).mapInArrow(
        partial(_split_documents, encoder, max_length), _PIECE_SCHEMA
    )
    sequences = workspace.materialize(
        split_docs.withColumn("slice", F.spark_partition_id()), compression="zstd"
    )
    counts = sequences.groupBy("length", "slice").count()
    running_total = F.sum("count").over(Window.orderBy(F.desc("length"), "slice"))
    offsets = counts.select(
        "length", "slice", (running_total - F.col("count")).alias("first")
    )
    with_offsets = sequences.join(
        broadcast_if_small(workspace.materialize(offsets)), ["length", "slice"]
    )
    sequence_id = (F.col("first") + F.col("number")).alias("sequence_id")
    return with_offsets.select(
        sequence_id, "doc_id", "start", "length", "doc_tokens", "ids"
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet directory, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path, compression="zstd")


def _split_documents(
    encoder: DocumentEncoder, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into sequences; ``number`` is the index within the partition and bucket."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    bucket_offsets = np.zeros(len(bucket_lengths), np.int64)
    for batch in batches:
        for chunk in iter_text_chunks(batch, ENCODE_BYTES):
            token_ids, doc_bounds = encoder(chunk["text"])
            n_tokens = np.diff(doc_bounds)
            counts = n_tokens[:, None] // bucket_lengths
            counts[:, 1:] %= 2
            lengths = np.repeat(np.tile(bucket_lengths, len(chunk)), counts.ravel())
            local_idx = concat_ranges(
                (bucket_offsets + counts.cumsum(axis=0) - counts).ravel(),
                counts.ravel(),
            )
            bucket_offsets += counts.sum(axis=0)
            doc_idx = np.repeat(np.arange(len(chunk)), counts.sum(axis=1))
            sequence_bounds = lengths_to_bounds(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": sequence_bounds[:-1] - doc_bounds[doc_idx],
                    "length": lengths,
                    "doc_tokens": n_tokens[doc_idx],
                    "ids": binary_array(token_ids, sequence_bounds),
                    "number": local_idx,
                }
            )
