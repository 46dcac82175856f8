"""Document tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern, and no token crosses a split.
Text can therefore be split into pieces wherever that pattern guarantees a boundary, and the token
ids of each piece can be cached. The output matches the library's at a fraction of the cost. Other
tokenizer types receive each text unsplit.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
)

# Token ids are stored and returned as packed little-endian unsigned 32-bit integers.
ID_DTYPE = "<u4"
ENCODE_BYTES = 4 << 20

_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 500
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class DocumentEncoder:
    """Tokenizes documents on executors. The tokenizer file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int = 0):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds. The only special token added is ``end_id``."""
        # Workers reuse broadcast values across tasks, so the piece cache stored here persists too.
        state = self._shared.value
        if "pieces" not in state:
            state["pieces"] = _PieceEncoder(state["definition"])
        ids, bounds = state["pieces"].encode(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


class _PieceEncoder:
    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cut = _build_split_table(json.loads(definition))
        self._remembered = self._by_library(pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        split_offsets = self._cuts(data, bounds)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        ids = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        id_bounds = ids.offsets.to_numpy()[np.searchsorted(split_offsets, bounds)]
        return ids.values.to_numpy(), id_bounds.astype(np.int64)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        after_multibyte = np.flatnonzero(is_split[1:] & (data > 127)) + 1
        is_split[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], _WIDE_SPACE_BYTES
        )
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        piece_idx = pc.index_in(self._remembered["piece"], pieces)
        cache_hits = piece_idx.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(pieces)), cache_hits)
        new_entries = self._by_library(pieces.take(cache_misses))
        ids = self._remembered["ids"].filter(piece_idx.is_valid())
        if self._remembered.nbytes < _MAX_CACHE_BYTES:
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        ids = pa.concat_arrays([*ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _by_library(self, pieces: pa.Array) -> pa.Table:
        texts = pieces.cast(pa.string()).to_pylist()
        ids, counts = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        flat_ids = np.array(ids, ID_DTYPE)
        return pa.table(
            {"piece": pieces, "ids": list_array(flat_ids, lengths_to_bounds(counts))}
        )


def _build_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by adjacent bytes packed into 16 bits.

    Splits fall between a letter and a following ASCII non-letter, and before a run of whitespace.
    """
    is_split = np.zeros((256, 256), bool)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        letters = list(string.ascii_letters.encode())
        is_split[np.ix_(letters, np.setdiff1d(np.arange(128), letters))] = True
        is_split[ord("!") :, list(b" \t\r\n")] = True
        for token in added_tokens:
            token_bytes = list(token["content"].encode())
            is_split[token_bytes[:-1], token_bytes[1:]] = False
    return is_split.ravel()
