"""On-disk storage for a tokenized corpus, using grammar-compressed shards with random access.

The token ids of all documents form one stream in ascending ``doc_id`` order. A store is a directory
with two Parquet tables:

``shards``
    One row per group of consecutive whole documents: the ``shard`` id, ``doc_ids``,
    ``doc_lengths``, ``n_tokens``, and the four fields of its :class:`~barlake.llm.grammar.Grammar`.
``index``
    The ``start`` offset of each shard in the stream. It is written last, so a partially written
    store cannot be read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    chunk_by_size,
)
from barlake.llm.frames import sort_documents, iter_text_chunks
from barlake.llm.grammar import Grammar, compress
from barlake.llm.tokenizing import ENCODE_BYTES, DocumentEncoder
from barlake.operators.joins import broadcast_if_small
from barlake.operators.ordering import add_running_total

SHARD_TOKENS = 1 << 18

_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_SHARD_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, n_tokens long, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
# Rows are large, so check the Parquet page size after every row and keep few rows per row group.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``docs`` and write a new store at ``path``. Fails if the store already exists.

    A shard holds up to ``shard_tokens`` tokens, or a single longer document. A null or empty text
    is stored as just the end-of-document token. Null ids sort last, rows with the same id are
    ordered by a hash of their text, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces an empty store.
    """
    shards = sort_documents(docs).mapInArrow(
        partial(_encode_shards, encoder, shard_tokens), _SHARD_SCHEMA
    )
    shards_with_ids = shards.withColumn("shard", F.monotonically_increasing_id())
    shards_with_ids.write.options(**_PARQUET_OPTIONS).parquet(
        f"{path}/shards", compression="zstd"
    )
    shard_sizes = docs.sparkSession.read.parquet(f"{path}/shards").select(
        "shard", "n_tokens"
    )
    index = add_running_total(shard_sizes, [], ["shard"], "n_tokens")
    index.withColumnRenamed("total_before", "start").write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = _with_shard_offsets(
        spark.read.parquet(f"{path}/shards"), spark.read.parquet(f"{path}/index")
    )
    return shards.mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only shards that overlap the range are read, and only the symbols that cover it are expanded.
    """
    shard_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    index = spark.read.parquet(f"{path}/index").filter(overlaps)
    min_shard, max_shard = index.agg(F.min("shard"), F.max("shard")).first()
    shards = spark.read.parquet(f"{path}/shards").filter(
        F.col("shard").between(min_shard, max_shard)
    )
    decode = partial(_decode_range, start, stop)
    return _with_shard_offsets(shards, index).mapInArrow(
        decode, "start long, ids binary"
    )


def _with_shard_offsets(shards: DataFrame, index: DataFrame) -> DataFrame:
    return shards.join(broadcast_if_small(index.select("shard", "start")), "shard")


def _encode_shards(
    encoder: DocumentEncoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch, ENCODE_BYTES):
            ids, bounds = encoder(chunk["text"])
            lengths = np.diff(bounds)
            for doc_slice in chunk_by_size(lengths, shard_tokens):
                tokens = ids[bounds[doc_slice.start] : bounds[doc_slice.stop]]
                list_bounds = np.array([0, doc_slice.stop - doc_slice.start])
                yield pa.record_batch(
                    {
                        "doc_ids": list_array(chunk["doc_id"][doc_slice], list_bounds),
                        "doc_lengths": list_array(lengths[doc_slice], list_bounds),
                        "n_tokens": [len(tokens)],
                        **{
                            name: [data]
                            for name, data in compress(tokens).to_bytes().items()
                        },
                    }
                )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        ids = Grammar.from_bytes(shard).expand(0, shard["n_tokens"])
        bounds = lengths_to_bounds(shard["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": binary_array(ids, bounds),
            }
        )


def _decode_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        local_start = max(start - shard["start"], 0)
        local_stop = min(stop - shard["start"], shard["n_tokens"])
        ids = Grammar.from_bytes(shard).expand(local_start, local_stop)
        yield pa.record_batch(
            {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
        )
