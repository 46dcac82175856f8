"""Cluster highly correlated tickers using connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.components import connected_components
from barlake.schemas import LONG, STRING, build_schema
from barlake.similarity.tiles import BLOCK_SIZE, Tile, choose_block_count, group_by_tile
from barlake.similarity.vectors import filter_comparable_vectors, build_return_vectors
from barlake.sources.scratch import materialize

_SUMMARY = build_schema(node=STRING, parent=STRING, n_links=LONG)


def correlation_groups(
    silver: DataFrame,
    year: int,
    min_correlation: float = 0.85,
    min_days: int = 120,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's edge count and connected component, labelled by its minimum ticker.

    Two tickers share an edge if their correlation is at least ``min_correlation`` over at least
    ``min_days`` overlapping days of ``year``. Tiles emit only each ticker's edge count and minimum
    connected ticker, not the edges, so the output stays small even with many near-duplicates.

    One missed edge can split a group, so the search is exhaustive. For ``n`` distinct tickers,
    compute cost is ``O(n^2)`` and shuffle volume is ``O(n^2 / block_size)``.
    """

    def summarize_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        copy_counts = tile.rows["copies"].to_numpy()
        labels = np.arange(len(rows))
        n_links = np.zeros(len(rows), dtype=np.int64)
        for src, dst, _, _ in tile.pairs(min_days, min_correlation):
            np.add.at(n_links, np.r_[src, dst], copy_counts[np.r_[dst, src]])
            labels = _merge_labels(labels, src, dst)
        columns = [tile.tickers, tile.tickers.take(labels), n_links]
        return pa.table(columns, names=_SUMMARY.names).filter(n_links > 0)

    vectors = materialize(build_return_vectors(silver, year, min_days))
    comparable = filter_comparable_vectors(vectors)
    # Tickers with identical returns are always connected, so deduplicate them into one graph node.
    nodes = materialize(
        comparable.groupBy("fingerprint").agg(
            F.min("ticker").alias("ticker"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("days", "returns")),
        )
    )
    n_blocks = choose_block_count(nodes.sparkSession, nodes.count(), block_size)
    tiles = group_by_tile(nodes, [], F.lit(n_blocks))
    groups = materialize(
        _assign_node_groups(
            nodes, materialize(tiles.applyInArrow(summarize_tile, _SUMMARY))
        )
    )
    ticker_groups = comparable.select("ticker", "fingerprint").join(
        groups, "fingerprint"
    )
    return vectors.join(ticker_groups, "ticker", "left").select(
        "ticker",
        F.coalesce("group_ticker", "ticker").alias("group_ticker"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _assign_node_groups(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the group label, group size and per-ticker edge count for each fingerprint."""
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        nodes.select("fingerprint", "copies", F.col("ticker").alias("node"))
        .join(connected_components(summaries), "node", "left")
        .withColumn("group_ticker", F.coalesce("parent", "node"))
    )
    # Materialize: Spark can split the skewed join for a large group only if this side is a scan.
    group_sizes = materialize(
        labelled.groupBy("group_ticker").agg(F.sum("copies").alias("group_size"))
    )
    return (
        labelled.join(link_counts, "node", "left")
        .join(group_sizes, "group_ticker")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    )


def _merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the given edges, keeping the minimum label."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
