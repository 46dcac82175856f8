"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results that are reused or must not be recomputed (such as provider responses) are materialized as
Parquet. This truncates their lineage and makes them resilient to executor loss.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.files import TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark local property, set on the submitting thread and inherited by its child threads.
_SCOPE_KEY = "barlake.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="barlake-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


class Scratch(TempFolder):
    """A temporary folder under the shared checkpoint directory.

    It is deleted on exit when used as a context manager, and otherwise when the enclosing
    :func:`scratch_scope` or the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            spark.sparkContext.getLocalProperty(_SCOPE_KEY)
            or get_checkpoint_dir(spark),
        )
        self.remove_at_exit()

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` to this folder with the given Parquet ``options`` and read them back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Return a materialized copy of ``rows``, valid until the scratch scope or application ends."""
    return Scratch(rows.sparkSession).materialize(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables created within the block.

    In a long-lived session, wrap each job in a scope and write or collect its results inside it.
    """
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_SCOPE_KEY)
    with Scratch(spark) as scope:
        sc.setLocalProperty(_SCOPE_KEY, scope.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, parent_scope)
