"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrays import chunk_by_size
from barlake.sources.scratch import Scratch

# Kernels use tens of bytes of memory per byte of text, so text is processed in chunks.
CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A scratch directory for steps with corpus-sized shuffles.

    Spark normally keeps shuffle files until their references are garbage collected. This class
    releases them as soon as the step's result is materialized.
    """

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return super().materialize(rows, **options)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so it doesn't collide with existing columns."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of an expensive ``struct`` as columns, evaluating it only once."""
    struct_col = unique_column_name(rows, "fields")
    fields = {name: F.col(struct_col)[name] for name in names}
    return rows.withColumn(struct_col, struct).withColumns(fields).drop(struct_col)


def join_lookup(
    rows: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table with unique keys, adding the value as ``output_col``.

    If ``lookup_df`` is materialized, Spark can split a skewed key across several tasks.
    """
    key_col = unique_column_name(rows, "key")
    return (
        rows.withColumn(key_col, join_key)
        .join(lookup_df.toDF(key_col, output_col), key_col, "left")
        .drop(key_col)
    )


def sort_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, globally sorted by ``doc_id``.

    Null ids sort last, and ties are broken by a hash of the text. Exact duplicates may be spread
    across adjacent partitions.
    """
    keyed_df = docs.select(
        doc_id().alias("doc_id"),
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("variant"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "variant", "origin"]
    return (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that chunks its inputs by the first column's text size."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_size(_byte_lengths(columns[0]), CHUNK_BYTES)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, result_type)


def iter_text_chunks(
    batch: pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with up to ``max_bytes`` of text; oversized rows get their own slice."""
    return (
        batch[chunk] for chunk in chunk_by_size(_byte_lengths(batch["text"]), max_bytes)
    )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
