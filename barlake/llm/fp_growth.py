"""Parallel FP-growth for class association rules (based on Li et al., "PFP", 2008).

A *path* is an ascending list of items with counts of its rows that have the label (``hits``) and
that lack it (``misses``). Each item's conditional pattern base is mined in a single task. Spark's
built-in FP-growth enumerates every frequent itemset, which is 2**n for n co-occurring items.
Tracking both counts allows a branch to be pruned as soon as it cannot contain a minimal rule.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_Path = tuple[tuple[int, ...], int, int]
_RULE_SCHEMA = pa.schema(
    {"items": pa.list_(pa.int64()), "hits": pa.int64(), "misses": pa.int64()}
)


def grow_rules(paths: DataFrame, min_hits: float, min_confidence: float) -> DataFrame:
    """Mine itemsets of two or more items that meet ``min_hits`` and ``min_confidence``.

    Input and output both have ``items``, ``hits`` and ``misses``. No input item may be a rule by
    itself, and mining is fastest if frequent items have low ids. The result includes every minimal
    rule, with exact counts, and may also include non-minimal ones.
    """

    def mine_group(base: pa.Table) -> pa.Table:
        prefixes, hits, misses = (
            base[name].to_pylist() for name in ("prefix", "hits", "misses")
        )
        prefix_paths = list(zip(map(tuple, prefixes), hits, misses))
        rules = _mine_conditional_base(
            base["item"][0].as_py(), prefix_paths, min_hits, min_confidence
        )
        return pa.Table.from_pylist(
            [dict(zip(_RULE_SCHEMA.names, rule)) for rule in rules], _RULE_SCHEMA
        )

    totals = [F.sum(name).alias(name) for name in ("hits", "misses")]
    exploded_df = paths.groupBy("items").agg(*totals).select("*", F.posexplode("items"))
    bases = exploded_df.groupBy(
        F.col("col").alias("item"), F.slice("items", 1, "pos").alias("prefix")
    )
    # Small inputs can be slow to mine, so set the partition count to stop AQE coalescing by size.
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bases = bases.agg(*totals).repartition(n_partitions, "item").groupBy("item")
    return bases.applyInArrow(mine_group, "items array<long>, hits long, misses long")


def _mine_conditional_base(
    suffix_item: int, base: list[_Path], min_hits: float, min_confidence: float
) -> Iterator[_Path]:
    """Yield the rules that extend ``suffix_item`` with items from its conditional pattern base."""

    def meets_confidence(hits: int, misses: int) -> bool:
        return hits / (hits + misses) >= min_confidence

    stack = [((suffix_item,), base)]
    while stack:
        items, paths = stack.pop()
        hits, misses = Counter(), Counter()
        for prefix, n_hits, n_misses in paths:
            for item in prefix:
                hits[item] += n_hits
                misses[item] += n_misses
        total_misses = sum(n_misses for _, _, n_misses in paths)
        # Prune items that exclude no misses, since they cannot improve confidence.
        candidates = {
            item
            for item in hits
            if hits[item] >= min_hits and misses[item] < total_misses
        }
        rule_items = {
            item for item in candidates if meets_confidence(hits[item], misses[item])
        }
        yield from (((*items, item), hits[item], misses[item]) for item in rule_items)
        if remaining_items := candidates - rule_items:
            # No extension can exclude misses that contain every remaining item.
            min_misses = sum(
                n_misses
                for prefix, _, n_misses in paths
                if remaining_items.issubset(prefix)
            )
            if meets_confidence(
                max(hits[item] for item in remaining_items), min_misses
            ):
                bases = _conditional_bases(paths, remaining_items)
                stack += [((*items, item), bases[item]) for item in remaining_items]


def _conditional_bases(
    paths: list[_Path], candidates: set[int]
) -> dict[int, list[_Path]]:
    """Build an FP-tree over ``candidates`` and return each item's conditional pattern base."""
    root, nodes = {}, defaultdict(list)
    for path, hits, misses in paths:
        children = root
        items = tuple(item for item in path if item in candidates)
        for depth, item in enumerate(items):
            if item not in children:
                nodes[item].append([items[:depth], 0, 0])
                children[item] = nodes[item][-1], {}
            node, children = children[item]
            node[1] += hits
            node[2] += misses
    return {item: list(map(tuple, item_nodes)) for item, item_nodes in nodes.items()}
