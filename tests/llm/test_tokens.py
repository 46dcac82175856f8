"""Tests for tokenization, the grammar-compressed token store, and sequence packing."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from barlake.llm import queries
from barlake.llm.grammar import Grammar, compress
from barlake.llm.packing import pack_sequences, write_buckets
from barlake.llm.token_store import read_documents, read_range, write_token_store
from barlake.llm.tokenizing import DocumentEncoder
from tests.llm.plain import reference_token_ids
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_text,
    read_table_rows,
)

EDGE_CASE_CHARS = [
    *"aZs1 \n\t\r\x0b\x1c.'|<é漢😀\x00\x7f\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\u0301"
]
EDGE_CASE_CHARS += ["'ll", "the", "  ", "<|endoftext|>", "endoftext|>"]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_file):
    return DocumentEncoder(spark, tokenizer_file)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, tokenizer_file, name):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    encoder = DocumentEncoder(spark, path, end_id=7)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=300), st.data()
)
def test_grammar_round_trips_any_token_range(ids, data):
    grammar = Grammar.from_bytes(
        compress(np.array(ids, np.uint32), min_uses=2).to_bytes()
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_repeats_compress_to_nested_rules():
    grammar = compress(np.array([5, 6, 7] * 4096, np.uint32))
    assert len(grammar.sequence) < 20 and len(grammar.rules) < 20
    assert grammar.lengths.max() > 1000


def test_grammar_round_trips_symbols_beyond_uint16_range():
    ids = np.concatenate([np.arange(65_000), np.tile(np.arange(2000), 6)]).astype(
        np.uint32
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert len(grammar.lengths) > 1 << 16
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_token_store_round_trips_edge_case_documents_in_order(
    spark, encoder, tokenizer_file, tmp_path
):
    rows = make_edge_case_rows() + [(i, make_text(i)) for i in range(60)]
    path = str(tmp_path / "my tokens")
    write_token_store(documents(spark, rows), path, encoder, shard_tokens=1000)
    stored_docs = read_documents(spark, path).orderBy("start").collect()

    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(tokenizer_file, [row[1] for row in rows]),
    )
    assert sort_rows(
        (x.doc_id, unpack_token_ids(x.ids)) for x in stored_docs
    ) == sort_rows(expected)
    sort_keys = [(x.doc_id is None, x.doc_id or 0) for x in stored_docs]
    assert sort_keys == sorted(sort_keys)
    assert [x.start for x in stored_docs] == [
        0,
        *accumulate(x.n_tokens for x in stored_docs[:-1]),
    ]

    token_stream = unpack_token_ids(b"".join(x.ids for x in stored_docs))
    for start, stop in [
        (0, 1),
        (777, 5000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (50, 50),
    ]:
        chunks = read_range(spark, path, start, stop).orderBy("start").collect()
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == token_stream[start:stop]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, rows), path, encoder)


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, encoder, tokenizer_file, tmp_path
):
    rows = make_edge_case_rows()
    packed_df = pack_sequences(documents(spark, rows), encoder, max_length=64)
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_file, [row[1] for row in rows])
    ):
        start = 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    sequences = packed_df.orderBy("sequence_id").collect()
    assert sort_rows(
        (*x[1:-1], unpack_token_ids(x.ids)) for x in sequences
    ) == sort_rows(expected)
    assert [x.sequence_id for x in sequences] == list(range(len(expected)))
    sort_keys = [(-x.length, x.doc_id is None, x.doc_id or 0) for x in sequences]
    assert sort_keys == sorted(sort_keys)

    repacked_df = pack_sequences(
        documents(spark, rows[::-1]).repartition(5), encoder, max_length=64
    )
    assert repacked_df.orderBy("sequence_id").collect() == sequences
    write_buckets(packed_df, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("length=*"))) == 7


def test_empty_tables(spark, encoder, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert pack_sequences(documents(spark, []), encoder).collect() == []


def test_max_length_must_be_power_of_two(spark, encoder):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), encoder, max_length=1000)


def test_token_store_and_packing_queries_match_reference_tokenizer(
    spark, data_dir, tokenizer_file
):
    doc_ids, texts = zip(
        *sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    )
    token_ids = dict(zip(doc_ids, reference_token_ids(tokenizer_file, texts)))
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids[doc_id]), checksum(token_ids[doc_id]))
        for doc_id, start in zip(token_ids, starts)
    ]
    assert sorted(queries.stored_tokens(spark, data_dir).collect()) == expected

    packed_counts = Counter()
    for row in sorted(queries.packed_sequences(spark, data_dir).collect()):
        assert (row.start, row.offset, row.doc_tokens) == (
            packed_counts[row.doc_id],
            0,
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert 1024 % row.length == 0
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
