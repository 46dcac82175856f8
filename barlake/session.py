"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session that defaults to the UTC time zone with the Spark UI disabled.

    If ``master`` is omitted, the master configured by ``spark-submit`` is used.
    """
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("barlake").config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides``, without affecting jobs in other threads."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(name) != value:
            session.conf.set(name, value)
    return session
