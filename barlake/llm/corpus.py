"""Corpus table access and settings for the built-in jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labels import in_fold
from barlake.llm.tokenizing import DocumentEncoder
from barlake.llm.urls import ALLOW, BLOCK

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 1024

# URL allow/block rules as (verdict, host, path).
SITE_LIST = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def is_toxicity_holdout() -> Column:
    """Check whether a document is in the toxicity holdout set (one third of documents)."""
    return in_fold(1, 3)


def is_quality_holdout() -> Column:
    """Check whether a document is in the quality holdout set (one fifth of documents)."""
    return in_fold(0, 5)


class Corpus:
    """A directory with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

    Each is a Parquet table named ``NAME.parquet``. The vocabulary file is loaded from
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tokenizer_dir = tokenizer_dir

    def read(self, table: str) -> DataFrame:
        """Read a corpus table by name."""
        return self.spark.read.parquet(f"{self.data_dir}/{table}.parquet")

    def training_labels(self, is_holdout: Column) -> DataFrame:
        """Return the labels outside the holdout set."""
        return self.read("labels").filter(~is_holdout)

    def encoder(self) -> DocumentEncoder:
        """Create a document encoder from the tokenizer file."""
        tokenizer_dir = self.tokenizer_dir or os.environ["TOKENIZER_DIR"]
        return DocumentEncoder(
            self.spark, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
        )

    def site_list(self) -> DataFrame:
        """Return ``SITE_LIST`` as a DataFrame."""
        entries = F.array([F.struct(*map(F.lit, entry)) for entry in SITE_LIST])
        return (
            self.spark.range(1)
            .select(F.inline(entries))
            .toDF("verdict", "host", "path")
        )
