"""Tests for byte-level BPE, using tiktoken on unchunked texts as the reference."""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktally.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from blocktally.llm.queries import (
    BYTE_BPE_RANKS_FILE,
    byte_bpe_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    load_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def chunked_encoders() -> list:
    return [
        BytePairCodec(
            resolve_tokenizer_path(BYTE_BPE_RANKS_FILE), chunk_chars=size
        ).encoder()
        for size in (1, 5)
    ]


def test_query_digests_match_tiktoken(spark, corpus, library):
    expected = []
    for doc_id, text in load_corpus_texts(corpus).items():
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    result_df = byte_bpe_round_trip(spark, corpus)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 2
    )
    assert_same_rows(collect_tuples(result_df), expected)


@settings(max_examples=400, deadline=None)
@given(st.text(" \t\n\r\u00a0\u0085\x1c'stlre19.!,é漢。、😀", max_size=40))
def test_chunking_at_safe_boundaries_preserves_token_ids(
    library, chunked_encoders, text
):
    for encode in chunked_encoders:
        assert encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_edge_case_and_very_long_texts_round_trip(small_batches, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 1_200_000 + "x",
        "a" * 300_000,
        "漢字。" * 50_000,
        "word, " * 100_000,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(small_batches, texts).coalesce(2), "token_ids", "decoded"
    )
    decoded_df = codec.decode(codec.encode(documents_df)).cache()
    assert_conflicting_columns_preserved(decoded_df)
    assert dict(collect_tuples(decoded_df.select("doc_id", "decoded"))) == {
        i: (t or "").encode() for i, t in enumerate(texts)
    }


def test_encode_checked_uses_single_python_udf_step(small_batches, codec, library):
    checked_df = codec.encode_checked(
        create_documents_df(small_batches, EDGE_CASE_TEXTS)
    ).drop("text")
    assert physical_plan(checked_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        collect_tuples(checked_df),
        [
            (i, library.encode_ordinary(t or ""), True)
            for i, t in enumerate(EDGE_CASE_TEXTS)
        ],
    )


def test_decode_returns_raw_bytes(spark, codec, library):
    lead_byte_id = library.encode_single_token(b"\xe6")
    df = create_df(
        spark,
        [(0, [lead_byte_id]), (1, None), (2, [None, lead_byte_id, None, lead_byte_id])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(collect_tuples(codec.decode(df.coalesce(1)).drop("token_ids"))) == {
        0: b"\xe6",
        1: b"",
        2: b"\xe6\xe6",
    }


def test_empty_input(spark, codec):
    assert (
        collect_tuples(codec.decode(codec.encode(create_documents_df(spark, [])))) == []
    )
