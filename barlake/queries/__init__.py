"""Predefined queries: each takes a SparkSession and a raw data directory and returns a DataFrame.

They run the operators and jobs against a dated snapshot of the data (see :mod:`.inputs`). Queries
that need persisted tables build their own lake in the session's shared scratch directory.
"""
