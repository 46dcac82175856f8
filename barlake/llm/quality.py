"""Document quality scoring with Bradley-Terry pairwise ranking.

A document's *strength* is a weighted sum of its text features. The probability that one document
is preferred to another is modelled as the logistic function of their strength difference, and the
weights minimise the logistic loss on feature differences. Strengths only define a ranking, so the
cutoff for rejecting documents is set at a corpus quantile.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrays import flatten_bytes, list_array, parent_indices
from barlake.llm.frames import doc_id, text_udf, text_or_empty
from barlake.llm.labels import get_unambiguous_labels
from barlake.llm.words import hash_shingles, hash_words, split_words, count_hashes
from barlake.operators.ordering import rank_rows, add_running_total
from barlake.sources.scratch import materialize

THRESHOLD = 0.3
MAX_PAIRS = 100_000

# Byte classes whose relative frequencies are features. The remainder is lowercase and non-ASCII.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
N_FEATURES = len(_BYTE_KINDS) + 6

_PAIRINGS = 4
_RIDGE = 1.0
_MAX_NEWTON_STEPS = 200
_QUANTILE_STEPS = 10_000


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``quantile`` and ``score`` for each row of ``docs``.

    ``labels`` (``doc_id``, ``quality``) marks good documents 1 and bad ones 0. The weights are
    fitted on at most ``max_pairs`` good/bad pairs; quantiles are computed over the whole corpus.
    ``score`` increases with strength from 0 to 1 and crosses ``threshold`` at the quantile that
    misclassifies the fewest labelled documents.

    Identical texts tie on all three values, and null text is treated as empty. Null labels,
    conflicting labels and null ids are excluded from training. If either class is missing, all
    documents tie and meet the threshold. Other columns are ignored, and empty input produces empty
    output.
    """
    features = materialize(text_features(docs))
    labels = materialize(
        get_unambiguous_labels(labels, "quality").join(features, "doc_id", "semi")
    )
    weights = fit_preferences(features, build_preference_pairs(labels), max_pairs)
    ranked = materialize(rank_documents(features, weights))
    cutoff = find_best_quantile(ranked, labels) if any(weights) else 0.0
    return calibrate_scores(ranked, cutoff, threshold)


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for text length, character classes and repetition."""
    features = text_udf(_compute_features, "array<double>")(text_or_empty())
    return docs.select(doc_id().alias("doc_id"), features.alias("features"))


def build_preference_pairs(labels: DataFrame) -> DataFrame:
    """Build (``winner``, ``loser``) preference pairs from one ``label`` per ``doc_id``.

    Both classes are ordered by hash and paired by rank at a few offsets, cycling through the
    smaller class. Every document appears in a pair, and the pair count is a small multiple of the
    label count.
    """
    ranked = rank_rows(
        labels.withColumn("lot", F.xxhash64("doc_id")), ["label"], ["lot", "doc_id"]
    )
    class_counts = dict(labels.groupBy("label").count().collect())
    n_buckets = max(1, min(class_counts.get(0, 0), class_counts.get(1, 0)))
    buckets = F.array(
        [
            (F.col("rank") + offset) % n_buckets
            for offset in range(min(_PAIRINGS, n_buckets))
        ]
    )
    winners = (
        ranked.filter("label = 1")
        .select("doc_id", F.explode(buckets))
        .toDF("winner", "seat")
    )
    losers = (
        ranked.filter("label = 0").select("doc_id", buckets[0]).toDF("loser", "seat")
    )
    return winners.join(losers, "seat").select("winner", "loser")


def fit_preferences(
    features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit feature weights to the (``winner``, ``loser``) id pairs in ``preferences``.

    Uses at most ``max_pairs`` pairs, sampled by hash. Pairs with an unknown or null id are dropped,
    and feature rows are deduplicated by id. If there are no pairs, all weights are 0.
    """
    sampled = preferences.select("winner", "loser").dropna()
    sampled = sampled.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    sampled = materialize(sampled)
    ids = F.broadcast(
        sampled.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    )
    features_by_id = (
        features.join(ids, "doc_id", "semi").groupBy("doc_id").agg(F.max("features"))
    )
    pairs = sampled.join(features_by_id.toDF("winner", "won"), "winner")
    pairs = pairs.join(features_by_id.toDF("loser", "lost"), "loser")
    difference = F.zip_with("won", "lost", lambda left, right: left - right).alias(
        "difference"
    )
    table = pairs.select("winner", "loser", difference).toArrow()
    table = table.sort_by([("winner", "ascending"), ("loser", "ascending")])
    differences = table["difference"].combine_chunks().flatten().to_numpy()
    return tuple(_minimise_loss(differences.reshape(-1, N_FEATURES)).tolist())


def rank_documents(features: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Return ``doc_id``, ``strength`` and ``quantile``, the exact fraction of weaker documents."""
    strength = sum(
        F.col("features")[index] * weight for index, weight in enumerate(weights)
    )
    strengths = features.select("doc_id", strength.alias("strength"))
    distribution = add_running_total(
        strengths.groupBy("strength").count(), [], ["strength"], "count"
    )
    quantile = F.col("total_before") / max(1, features.count())
    distribution = materialize(
        distribution.select("strength", quantile.alias("quantile"))
    )
    return strengths.join(distribution, "strength").select(
        "doc_id", "strength", "quantile"
    )


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the cutoff quantile, in steps of 0.01%, with the fewest misclassifications."""
    step = F.floor(F.col("quantile") * _QUANTILE_STEPS).alias("step")
    net_positives = (
        ranked.join(labels, "doc_id").groupBy(step).agg(F.sum(2 * F.col("label") - 1))
    )
    error_deltas = np.zeros(_QUANTILE_STEPS + 1)
    for step_index, delta in net_positives.collect():
        error_deltas[step_index + 1] = delta
    errors = error_deltas.cumsum()
    best_steps = np.flatnonzero(errors == errors.min())
    return float(best_steps[len(best_steps) // 2] / _QUANTILE_STEPS)


def calibrate_scores(
    ranked: DataFrame, cutoff: float, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` in [0, 1] that is below ``threshold`` exactly when ``quantile < cutoff``."""
    is_accepted = F.col("quantile") >= cutoff
    bounds = F.max(F.when(~is_accepted, F.col("strength"))), F.min(
        F.when(is_accepted, F.col("strength"))
    )
    decision_boundary = F.coalesce(
        (bounds[0] + bounds[1]) / 2, bounds[0] + 1, bounds[1] - 1, F.lit(0.0)
    )
    sigmoid_midpoint = ranked.agg(decision_boundary).first()[0] - math.log(
        threshold / (1 - threshold)
    )
    return ranked.withColumn(
        "score", 1 / (1 + F.exp(sigmoid_midpoint - F.col("strength")))
    )


def _compute_features(texts: pa.Array) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    n_kinds = len(_BYTE_KINDS) + 1
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, chars in enumerate(_BYTE_KINDS, 1):
        byte_to_kind[list(chars.encode())] = kind
    bin_indices = np.repeat(n_kinds * np.arange(len(texts)), np.diff(bounds))
    bin_indices += np.frombuffer(
        data.tobytes().translate(byte_to_kind.tobytes()), np.uint8
    )
    kind_counts = np.bincount(bin_indices, minlength=n_kinds * len(texts)).reshape(
        -1, n_kinds
    )

    words = split_words(texts)
    hashes = hash_words(words)
    doc_indices = parent_indices(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)
    _, counts, distinct_bounds = count_hashes(hashes, words.bounds)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, parent_indices(distinct_bounds), counts - 1)
    adjacent_repeat_docs = doc_indices[1:][
        (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ]
    shingles, shingle_bounds = hash_shingles(hashes, words.bounds)
    repeated_shingles = np.diff(
        shingle_bounds - count_hashes(shingles, shingle_bounds)[2]
    )

    features = np.column_stack(
        [
            np.sqrt(kind_counts[:, 1:] / np.maximum(np.diff(bounds), 1)[:, None]),
            np.log(n_words),
            np.log1p(np.diff(words.spaces[words.bounds]) / n_words),
            np.diff(distinct_bounds) / n_words,
            max_repeats / n_words,
            np.bincount(adjacent_repeat_docs, minlength=len(texts)) / n_words,
            repeated_shingles / n_words,
        ]
    )
    return list_array(features.ravel(), N_FEATURES * np.arange(len(texts) + 1))


def _minimise_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised logistic loss on scaled features using damped Newton steps."""
    scales = np.sqrt((differences**2).sum(axis=0) / max(1, len(differences))) + 1e-3
    scaled = differences / scales

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -scaled @ weights).sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(N_FEATURES)
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _RIDGE * weights - error_probs @ scaled
        hessian = (
            scaled.T * (error_probs * (1 - error_probs))
        ) @ scaled + _RIDGE * np.eye(N_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step <= 1e-10 * current_loss:
            return weights / scales
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError(f"the ranking did not converge in {_MAX_NEWTON_STEPS} steps")
