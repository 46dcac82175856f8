"""Labels for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import doc_id


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_unambiguous_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` once per document labelled 0 or 1, dropping conflicts."""
    typed = labels.select(
        doc_id().alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )
    valid = typed.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    unique_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    return valid.groupBy("doc_id").agg(unique_label).dropna()
