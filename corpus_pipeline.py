"""Pipeline that converts raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT

``CORPUS`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
full output of the previous one. Stage outputs are materialized as Parquet in the shared directory,
so losing an executor only reruns tasks from the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.corpus import SEQUENCE_TOKENS, Corpus, is_toxicity_holdout
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.frames import Workspace
from barlake.llm.near_duplicates import drop_near_duplicates
from barlake.llm.packing import pack_sequences, write_buckets
from barlake.llm.personal_data import mask_personal_data
from barlake.llm.queries import summarize_pieces
from barlake.llm.toxicity import drop_toxic, fit_toxicity
from barlake.session import build_session
from barlake.sources.scratch import scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents with a compression classifier. Keep all rows if no labels are usable."""
    labels_df = Corpus(spark, sf_dir).training_labels(is_toxicity_holdout())
    return drop_toxic(docs, fit_toxicity(docs, labels_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per exact or near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).read("benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize_and_chunk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences. Null or empty text yields only the EOS token."""
    return summarize_pieces(
        pack_sequences(docs, Corpus(spark, sf_dir).encoder(), SEQUENCE_TOKENS)
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("personal_data", redact_pii),
    ("packing", tokenize_and_chunk),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the training sequences.

    Empty input yields no sequences. All stages but the last preserve extra columns of any name.
    """
    docs = Corpus(spark, sf_dir).read("documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        previous_workspace = workspace
        workspace = Workspace(spark)
        # Delete the stage's input and intermediate tables once its output is materialized.
        with previous_workspace, scratch_scope(spark):
            docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the sequences, partitioned by length."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
