"""Helpers for the Hadoop FileSystem API. Paths can be any URI that Spark can read."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in (first, second)
    )
    return inner.startswith(outer)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def has_visible_entry(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains any entry that Spark does not treat as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path)
    while entries and entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def list_subfolders_containing(
    spark: SparkSession, path: str, *names: str
) -> list[str]:
    """List the immediate subfolders of ``path`` that contain any of the files in ``names``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    folders = [f"{path}/{entry.getPath().getName()}" for entry in entries]
    return [
        folder
        for folder in folders
        if any(exists(spark, f"{folder}/{x}") for x in names)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.draft", text)
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, old)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


class TempFolder:
    """A newly created, randomly named temporary folder. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/barlake-{uuid.uuid4().hex}"
        self._system, self._location = resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
