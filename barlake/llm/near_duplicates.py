"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one *node*. Nodes whose sketches match on a whole band share a
*bucket*, and all buckets with the same minimum node, their *hub*, form a *candidate group*. Tasks
verify each group against the full texts and return only the edges that merge clusters, so candidate
pairs are never materialized.

A large group is partitioned into blocks that each include the hub, which is enough to merge a large
set of near-identical texts. If the group still spans several clusters, its blocks are compared
pairwise, skipping pairs that lie in one cluster or where an exact bound rules out any match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    list_array,
    mix64,
    parent_indices,
)
from barlake.llm.frames import (
    Workspace,
    doc_id,
    join_lookup,
    text_digest,
    iter_text_chunks,
    unique_column_name,
    text_or_empty,
)
from barlake.llm.minhash import (
    similarity,
    similarity_bounds,
    compute_sketches,
    weigh_shingles,
)
from barlake.llm.words import SHINGLE_WORDS
from barlake.operators.components import connected_components
from barlake.operators.joins import broadcast_if_small
from barlake.operators.ordering import add_running_total

_TOLERANCE = 1e-9
_SKETCH_BYTES = 128 << 10
# Minimum size counted for each text, which caps the number of texts in a block.
_MIN_TEXT_BYTES = 4096
# Each hub block costs only one extra copy of the hub, so keep them small to balance the load.
_HUB_BLOCK_TEXTS = 64


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching texts whose weighted shingle similarity is at least ``threshold``.

    LSH misses a pair of similarity ``s`` with probability ``(1 - s ** rows) ** bands``: by
    default 6e-5 at 0.8 and 3e-11 at 0.9. A task verifies two blocks of ``block_bytes`` at a time.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    rows: int = 6
    block_bytes: int = 2 << 20


def near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the minimum id in its cluster.

    A cluster is a connected component of matching documents. Case (A-Z), ASCII punctuation and
    whitespace are ignored. A text shorter than a shingle is treated as one shingle. A text without
    words matches only exact duplicates, and null is treated as empty. ``class_id`` is null only if
    no member has an id. Rows with duplicate ids are clustered by their own texts, other columns are
    ignored, and empty input returns no rows.
    """
    doc_digests, clusters = _assign_classes(docs, settings)
    return doc_digests.join(clusters, "digest").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`near_duplicate_classes` cluster, unchanged.

    Null ids sort last. Ties are broken by text digest and then by the remaining columns.
    """
    _, clusters = _assign_classes(docs, settings)
    leaders = clusters.filter("is_leader").select(
        F.struct("digest", "class_id"), "is_leader"
    )
    key_col, rank_col, keep_col = (
        unique_column_name(docs, name) for name in ("identity", "number", "stays")
    )
    join_key = F.struct(text_digest().alias("digest"), doc_id().alias("class_id"))
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    # Spark also applies this window limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ranked = docs.withColumns({key_col: join_key, rank_col: tiebreaker}).withColumn(
        rank_col, row_number
    )
    deduped = ranked.filter(F.col(rank_col) == 1)
    return (
        join_lookup(deduped, F.col(key_col), leaders, keep_col)
        .filter(keep_col)
        .drop(key_col, rank_col, keep_col)
    )


def _assign_classes(
    docs: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, digest`` per input row and ``class_id, is_leader`` per digest."""
    texts = docs.select(
        doc_id().alias("doc_id"),
        text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    output_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        schema = "doc_id long, digest binary, size int, buckets array<long>"
        sketched = workspace.materialize(
            texts.mapInArrow(partial(_band_batches, settings), schema)
        )
        nodes = workspace.materialize(_assign_node_ids(sketched))
        members = workspace.materialize(_build_candidate_groups(nodes, workspace))
        node_texts = workspace.materialize(
            _get_candidate_texts(texts, nodes, members, workspace)
        )

        blocks_needed = F.greatest(
            F.sum("size") / settings.block_bytes, F.count("*") / _HUB_BLOCK_TEXTS
        )
        groups = workspace.materialize(
            members.groupBy("hub").agg(F.ceil(blocks_needed).alias("n_blocks"))
        )
        members = members.join(broadcast_if_small(groups), "hub")
        roots = connected_components(
            _verify_candidates(_assign_hub_blocks(members), node_texts, settings)
        )
        unresolved = _filter_unresolved_groups(
            members.filter(F.col("n_blocks") > 1), roots, workspace
        )
        if not unresolved.isEmpty():
            block_pairs = _build_block_pairs(
                unresolved, node_texts, settings, workspace
            )
            roots = connected_components(
                roots.unionByName(_verify_candidates(block_pairs, node_texts, settings))
            )

        leaders = nodes.select(
            F.col("node").alias("root"), F.col("doc_id").alias("class_id")
        )
        clusters = _with_roots(nodes, roots).join(leaders, "root")
        is_leader = (F.col("node") == F.col("root")).alias("is_leader")
        return (
            output_workspace.materialize(sketched.select("doc_id", "digest")),
            output_workspace.materialize(
                clusters.select("digest", "class_id", is_leader)
            ),
        )


def _assign_node_ids(sketched: DataFrame) -> DataFrame:
    """Deduplicate by digest, keep the minimum ``doc_id``, and assign ``node`` ids in that order."""
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.greatest(F.first("size"), F.lit(_MIN_TEXT_BYTES)).alias("size"),
        F.first("buckets").alias("buckets"),
    )
    sorted_nodes = nodes.orderBy(F.asc_nulls_last("doc_id"), "digest")
    return sorted_nodes.withColumn("node", F.monotonically_increasing_id())


def _build_candidate_groups(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``hub, node, size`` for each member of each candidate group, including the hub."""
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("count")
    )
    hubs = workspace.materialize(buckets.filter(F.col("count") > 1).drop("count"))
    return (
        node_buckets.join(broadcast_if_small(hubs), "bucket")
        .select("hub", "node", "size")
        .distinct()
    )


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``text`` of each ``node`` that belongs to a candidate group."""
    join_key = F.struct("doc_id", "digest").alias("identity")
    candidates = workspace.materialize(
        nodes.join(members, "node", "semi").select(join_key, "node")
    )
    matched = texts.select(join_key, "text").join(
        broadcast_if_small(candidates), "identity"
    )
    return matched.select("node", "text").dropDuplicates(["node"])


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks and replicate its hub to every block."""
    hashed_block = F.array(F.pmod(F.xxhash64("hub", "node"), F.col("n_blocks")))
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(hashed_block)
    assigned = members.select("hub", "node", F.explode(blocks).alias("block"))
    return assigned.withColumns({"other_block": F.col("block"), "root": F.col("node")})


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column with the minimum node id in each node's cluster."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("root", F.coalesce("parent", "node")).drop("parent")


def _filter_unresolved_groups(
    members: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of candidate groups that span multiple clusters, with their roots."""
    members = workspace.materialize(_with_roots(members, roots))
    groups = members.groupBy("hub").agg(
        (F.min("root") < F.max("root")).alias("is_divided")
    )
    hubs = workspace.materialize(groups.filter("is_divided").select("hub"))
    return members.join(broadcast_if_small(hubs), "hub")


def _build_block_pairs(
    members: DataFrame,
    node_texts: DataFrame,
    settings: NearDuplicateSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the members of each block pair within a group that could contain a new match.

    Members are assigned to blocks in order of cluster and uniqueness (the ``oddness`` column). Two
    texts can match only if their uniqueness scores sum to at most ``max_uniqueness``. This prunes
    texts that are candidates only because they share a common passage.
    """
    max_uniqueness = 1 / settings.threshold - 1 + _TOLERANCE
    uniqueness = _compute_uniqueness(node_texts.join(members, "node", "semi"), settings)
    members = members.join(uniqueness, "node", "left").fillna({"oddness": 0.0})
    members = workspace.materialize(members.filter(F.col("oddness") <= max_uniqueness))
    assigned = add_running_total(members, ["hub"], ["root", "oddness", "node"], "size")
    block = F.floor(F.col("total_before") / settings.block_bytes)
    assigned = workspace.materialize(assigned.withColumn("block", block))

    only_root = F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root")
    blocks = assigned.groupBy("hub", "block").agg(
        only_root, F.min("oddness").alias("oddness")
    )
    blocks = workspace.materialize(blocks)
    other_blocks = blocks.toDF("hub", "other_block", "other_root", "other_oddness")
    pairs = blocks.join(other_blocks, "hub").filter(
        (F.col("block") <= F.col("other_block"))
        & F.coalesce(F.col("only_root") != F.col("other_root"), F.lit(True))
        & (F.col("oddness") + F.col("other_oddness") <= max_uniqueness)
    )
    side = F.explode(F.array_distinct(F.array("block", "other_block"))).alias("side")
    pair_sides = pairs.select("hub", "block", "other_block", side)
    return assigned.withColumnRenamed("block", "side").join(pair_sides, ["hub", "side"])


def _compute_uniqueness(
    node_texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute each node's ratio of unique to shared shingle weight within ``node_texts``."""
    schema = "shingle long, count long, node long, share double"
    shingles = node_texts.mapInArrow(partial(_count_shingles, settings), schema)
    doc_freqs = shingles.groupBy("shingle").agg(
        F.sum("count").alias("count"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    uniqueness = F.sum("share") / F.greatest(1 - F.sum("share"), F.lit(_TOLERANCE))
    return (
        doc_freqs.filter(F.col("count") == 1)
        .groupBy("node")
        .agg(uniqueness.alias("oddness"))
    )


def _verify_candidates(
    block_pairs: DataFrame, node_texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``node, parent`` edges that merge clusters with similar texts in a block pair."""

    def verify_block_pair(block_pair: pa.Table) -> pa.Table:
        return _link_similar_texts(block_pair, settings)

    group_keys = ["hub", "block", "other_block"]
    candidates = block_pairs.select(*group_keys, "node", "root").join(
        node_texts, "node"
    )
    return candidates.groupBy(group_keys).applyInArrow(
        verify_block_pair, "node long, parent long"
    )


def _band_batches(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = iter_text_chunks(batch, _SKETCH_BYTES)
        buckets = pa.concat_arrays(
            [_hash_bands(chunk["text"], settings) for chunk in chunks]
        )
        size = pc.binary_length(batch["text"]).cast(pa.int32())
        doc_digests = batch.select(["doc_id", "digest"])
        yield doc_digests.append_column("size", size).append_column("buckets", buckets)


def _hash_bands(texts: pa.Array, settings: NearDuplicateSettings) -> pa.Array:
    """Hash each band of each text's sketch to an LSH bucket. Texts without words get no buckets."""
    weighted = weigh_shingles(texts, settings.shingle_words)
    has_words = np.diff(weighted.bounds) > 0
    registers = compute_sketches(weighted, settings.bands * settings.rows)[has_words]
    buckets = np.arange(settings.bands, dtype=np.uint64)
    for row in np.split(registers, settings.rows, axis=1):
        buckets = mix64(buckets * GOLDEN_RATIO_64 + row)
    return list_array(
        buckets.view(np.int64).ravel(), lengths_to_bounds(has_words * settings.bands)
    )


def _count_shingles(
    settings: NearDuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per chunk and its normalized weight in one text."""
    for batch in batches:
        for chunk in iter_text_chunks(batch):
            weighted = weigh_shingles(chunk["text"], settings.shingle_words)
            shingles, first_idx, counts = np.unique(
                weighted.shingles, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "count": counts,
                    "node": chunk["node"].take(
                        parent_indices(weighted.bounds)[first_idx]
                    ),
                    "share": weighted.shares()[first_idx],
                }
            )


def _link_similar_texts(
    block_pair: pa.Table, settings: NearDuplicateSettings
) -> pa.Table:
    threshold = settings.threshold - _TOLERANCE
    weighted = weigh_shingles(
        block_pair["text"].combine_chunks(), settings.shingle_words
    )
    is_candidate = np.triu(similarity_bounds(weighted) >= threshold, 1)
    initial_roots = block_pair["root"].to_numpy()
    roots = initial_roots.copy()
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (roots != roots[i])):
            min_root, max_root = sorted((roots[i], roots[j]))
            if min_root != max_root and similarity(weighted, i, j) >= threshold:
                roots[roots == max_root] = min_root
    is_merged = roots != initial_roots
    return pa.table({"node": initial_roots[is_merged], "parent": roots[is_merged]})
