"""Compression-based toxicity classifier.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves
over the non-toxic one. A document's top window gains are summed and calibrated to a probability.

Toxic documents consist mostly of neutral words, so dictionaries trained on raw text differ mainly
by noise. Two steps remove it. Words and their stems are encoded as eight-byte codes, so a match
never starts inside a harmless word. Non-discriminative words are trained into a shared suffix that
is appended to both dictionaries, so their contribution cancels out.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    load_uint64,
    keep_first_bytes,
    mix64,
    parent_indices,
    concat_ranges,
)
from barlake.llm.frames import doc_id, iter_text_chunks, text_udf, text_or_empty
from barlake.llm.labels import get_unambiguous_labels
from barlake.llm.words import hash_shingles, hash_words, split_words, count_hashes
from barlake.sources.scratch import Scratch

THRESHOLD = 0.7
WINDOW_CODES = 96
DICTIONARY_BYTES = 16 << 10
MAX_EXAMPLES = 5000
MAX_EXAMPLE_BYTES = 8 << 20

_BEST_WINDOWS = 3
_CALIBRATION_FOLDS = 4
_COPY_MARKS = 4
_STEM_BYTES = 5
# zstandard needs training data of about a hundred times the dictionary size.
_TRAINER_BYTES = 256 * DICTIONARY_BYTES
# A word or stem is discriminative for a class if it is this many times as frequent there, and the
# difference is significant at this level after correcting for multiple tests over the vocabulary.
_MIN_RATE_RATIO = 25
_SIGNIFICANCE = 0.5
# zstandard stores a block uncompressed unless it shrinks enough. Zero padding ensures that it does.
_FILLER_CODES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and a calibration curve from sorted gains to probabilities."""

    ordinary: bytes
    toxic: bytes
    gains: tuple[float, ...]
    probabilities: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Text without words has gain 0."""
        return text_udf(partial(_score, self), "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Whole documents are sampled by id hash, up to ``max_examples`` and ``max_example_bytes`` per
    class. Null ids and null or conflicting labels are dropped, and exact and near duplicates count
    once. Calibration uses out-of-fold gains. If either class has no examples, every text scores
    0.5.
    """
    examples, class_sizes = _sample_examples(
        docs, labels, max_examples, max_example_bytes
    )
    codes, bounds, classes = _deduplicate_examples(examples)
    if len(set(classes)) < 2:
        return ToxicityModel(b"", b"", (0.0,), (0.5,))
    trainer = _DictionaryTrainer(codes, bounds, classes)
    folds = np.arange(len(classes)) % _CALIBRATION_FOLDS
    gains = np.zeros(len(classes))
    for fold in np.unique(folds):
        held_out = _select(codes, bounds, folds == fold)
        gains[folds == fold] = _sum_top_gains(
            *trainer.dictionaries(folds != fold), *held_out
        )
    weights = (class_sizes / np.bincount(classes))[classes]
    calibration = _calibrate(gains, classes, weights / weights.min())
    return ToxicityModel(*trainer.dictionaries(folds >= 0), *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] based only on the text. Null text is treated as empty."""
    return docs.withColumn("toxicity", model.score(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows with toxicity below ``threshold``, leaving the columns unchanged."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return sampled ``label`` and ``text`` rows and the labelled document count per class."""
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    labelled = sizes.join(get_unambiguous_labels(labels, "toxic"), "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.materialize(labelled.withColumn("lot", F.xxhash64("doc_id")))
        counts = dict(labelled.groupBy("label").count().collect())
        eligible = labelled.filter(F.col("size") <= max_bytes)
        non_toxic, toxic = (
            eligible.filter(F.col("label") == label)
            .orderBy("lot", "doc_id")
            .limit(max_examples)
            for label in (0, 1)
        )
        running_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("lot", "doc_id")
        )
        sampled = non_toxic.withColumn("total", running_bytes).union(
            toxic.withColumn("total", running_bytes)
        )
        sampled = sampled.filter(F.col("total") <= max_bytes)
        examples = texts.join(
            F.broadcast(sampled.select("doc_id", "label", "lot")), "doc_id"
        )
        examples = examples.toArrow()
    sorted_examples = examples.sort_by(
        [(name, "ascending") for name in ("label", "lot", "text")]
    )
    return sorted_examples, np.array([counts.get(0, 0), counts.get(1, 0)])


def _deduplicate_examples(
    examples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop near duplicates and return the word codes, bounds and classes of the remaining examples.

    Otherwise every rare word in a heavily duplicated toxic document would look discriminative. An
    example is a duplicate if it shares a MinHash value with an earlier example of the same class.
    """
    seen, unique_examples, classes = set(), [], []
    salts = GOLDEN_RATIO_64 * np.arange(_COPY_MARKS, dtype=np.uint64)[:, None]
    for chunk in (
        chunk for batch in examples.to_batches() for chunk in iter_text_chunks(batch)
    ):
        codes, bounds = _encode_words(chunk["text"])
        shingles, shingle_bounds = hash_shingles(codes[1::2], bounds // 2)
        for row, label in enumerate(chunk["label"].to_pylist()):
            doc_shingles = shingles[shingle_bounds[row] : shingle_bounds[row + 1]]
            minhashes = mix64(doc_shingles + salts).min(
                axis=1, initial=np.iinfo(np.uint64).max
            )
            dedup_keys = {(label, minhash) for minhash in minhashes.tolist()}
            if seen.isdisjoint(dedup_keys):
                unique_examples.append(codes[bounds[row] : bounds[row + 1]])
                classes.append(label)
            seen |= dedup_keys
    codes = np.concatenate([np.zeros(0, np.uint64), *unique_examples])
    return (
        codes,
        lengths_to_bounds([len(example) for example in unique_examples]),
        np.array(classes),
    )


class _DictionaryTrainer:
    """Trains compression dictionaries on any subset of the examples."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, classes: np.ndarray):
        self._codes = codes
        self._bounds = bounds
        self._classes = classes
        encoded = pa.array(codes).dictionary_encode()
        self._words = encoded.indices.to_numpy()
        self._n_words = len(encoded.dictionary)
        self._distinct, _, self._distinct_bounds = count_hashes(self._words, bounds)

    def dictionaries(self, example_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Return the non-toxic and toxic dictionaries trained on the selected examples."""
        class_masks = [example_mask & (self._classes == label) for label in (0, 1)]
        class_words = [
            _select(self._distinct, self._distinct_bounds, mask)[0]
            for mask in class_masks
        ]
        doc_freqs = np.array(
            [np.bincount(words, minlength=self._n_words) for words in class_words]
        )
        is_discriminative = _find_discriminative_words(
            doc_freqs, np.sum(class_masks, axis=1, keepdims=True)
        )
        shared_suffix = self._train(example_mask, ~is_discriminative.any(axis=0))
        non_toxic, toxic = (
            self._train(class_masks[label], is_discriminative[label])
            for label in (0, 1)
        )
        return non_toxic + shared_suffix, toxic + shared_suffix

    def _train(self, example_mask: np.ndarray, vocab_mask: np.ndarray) -> bytes:
        """Train a dictionary on the selected examples, using only the words in ``vocab_mask``."""
        corpus = self._codes[
            np.repeat(example_mask, np.diff(self._bounds)) & vocab_mask[self._words]
        ]
        if corpus.nbytes <= DICTIONARY_BYTES:
            return corpus.tobytes()
        starts = range(
            0, len(corpus), WINDOW_CODES * math.ceil(corpus.nbytes / _TRAINER_BYTES)
        )
        windows = [corpus[start : start + WINDOW_CODES].tobytes() for start in starts]
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, windows, k=64, d=8, split_point=1.0
        )
        return trained.as_bytes()


def _find_discriminative_words(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return a per-class mask of discriminative words, using a G-test and a minimum rate ratio."""
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    log_ratios = np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    log_likelihood_ratio = (observed * log_ratios).sum(axis=(0, 1))
    n_tested = max(1, np.count_nonzero(doc_freqs.sum(axis=0) > 2))
    rates = doc_freqs / np.maximum(class_sizes, 1)
    return (log_likelihood_ratio > np.log(n_tested / _SIGNIFICANCE)) & (
        rates > _MIN_RATE_RATIO * rates[::-1]
    )


def _calibrate(
    gains: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression of class on gain, shrunk toward the mean by one pseudo-count."""
    unique_gains, gain_idx = np.unique(gains, return_inverse=True)
    pools = []
    for toxic, total in zip(
        np.bincount(gain_idx, weights * classes), np.bincount(gain_idx, weights)
    ):
        pool = np.array([toxic, total, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    toxic, total, pool_sizes = np.transpose(pools)
    rates = np.maximum.accumulate((toxic + toxic.sum() / total.sum()) / (total + 1))
    return tuple(unique_gains.tolist()), tuple(
        np.repeat(rates, pool_sizes.astype(int)).tolist()
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    gains = _sum_top_gains(model.ordinary, model.toxic, *_encode_words(texts))
    return pa.array(np.interp(gains, model.gains, model.probabilities))


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as a stem hash and a full-word hash; return codes and per-text bounds."""
    words = split_words(texts)
    stem_bytes = np.minimum(np.diff(words.spaces) - 1, _STEM_BYTES)
    stems = mix64(
        ~keep_first_bytes(load_uint64(words.line)[words.spaces[:-1] + 1], stem_bytes)
    )
    return np.column_stack([stems, hash_words(words)]).ravel(), 2 * words.bounds


def _select(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(bounds)
    return values[np.repeat(mask, lengths)], lengths_to_bounds(lengths[mask])


def _sum_top_gains(
    non_toxic_dict: bytes, toxic_dict: bytes, codes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the positive gains of each text's top ``_BEST_WINDOWS`` windows."""
    n_codes = np.diff(bounds)
    window_bounds = lengths_to_bounds(-(-n_codes // WINDOW_CODES))
    padded_codes = np.zeros(window_bounds[-1] * WINDOW_CODES, np.uint64)
    padded_codes[concat_ranges(window_bounds[:-1] * WINDOW_CODES, n_codes)] = codes
    windows = np.pad(
        padded_codes.reshape(-1, WINDOW_CODES), [(0, 0), (0, _FILLER_CODES)]
    )
    gains = _window_gains(non_toxic_dict, toxic_dict, windows)
    text_idx = parent_indices(window_bounds)
    top_idx = np.lexsort([-gains, text_idx])[
        concat_ranges(0, np.diff(window_bounds)) < _BEST_WINDOWS
    ]
    return np.bincount(text_idx[top_idx], gains[top_idx].clip(min=0), len(n_codes))


def _window_gains(
    non_toxic_dict: bytes, toxic_dict: bytes, windows: np.ndarray
) -> np.ndarray:
    """Compress each window with both dictionaries and return the bytes saved by the toxic one."""
    non_toxic_sizes, toxic_sizes = (
        np.fromiter(
            map(len, map(_create_compressor(dict_bytes).compress, windows)), np.int64
        )
        for dict_bytes in (non_toxic_dict, toxic_dict)
    )
    return non_toxic_sizes - toxic_sizes


def _create_compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    # Faster strategies miss some matches, and they miss different ones with each dictionary.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=16,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
