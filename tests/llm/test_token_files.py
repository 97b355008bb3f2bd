"""Test token files against the tokenizers library's whole-text encoding and NumPy memory maps."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blocktally.llm import batches
from blocktally.llm.json_tokenizer import JsonTokenizer
from blocktally.llm.queries import (
    WORD_TOKENIZER_FILE,
    token_file_round_trip,
    resolve_tokenizer_path,
)
from blocktally.llm.task_files import new_file
from blocktally.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    create_documents_df,
    load_corpus_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer() -> JsonTokenizer:
    return JsonTokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True)


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


def test_round_trip_query_matches_reference_token_ids(spark, corpus, library_ids):
    expected, start = [], 0
    for doc_id, text in load_corpus_texts(corpus).items():
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(collect_tuples(token_file_round_trip(spark, corpus)), expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\u00a0\x1c\u0301'sSΣİe1.<|>漢", max_size=25),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encode, library_ids, texts):
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_encoding_is_correct_when_cache_is_full(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(batches, "CACHE_BYTES", 200)
    encode = tokenizer.encoder()
    for text in (f"a b word{n} word{n // 2}" for n in range(40)):
        assert encode(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize(("end_id", "token_type"), [(None, "<u2"), (70_000, "<u4")])
def test_shards_are_flat_arrays_ordered_by_doc_id(
    small_batches, tmp_path, tokenizer, library_ids, end_id, token_type
):
    rows = [
        (None, "no id"),
        (None, "none either"),
        (-(2**63), None),
        (0, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    rows += [*((n, f"text {n}") for n in range(2, 60)), (2**63 - 1, "x " * 2_200_000)]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        )
    )
    documents_df = with_conflicting_columns(
        create_df(small_batches, rows[::-1], "doc_id long, text string")
    )
    output_dir = tmp_path / "tokens"
    manifest = sorted(
        write_token_files(
            documents_df, tokenizer, str(output_dir), end_id=end_id
        ).collect()
    )
    token_lists = [
        library_ids("x") * 2_200_000 if doc_id == 2**63 - 1 else library_ids(text)
        for doc_id, text in rows
    ]
    token_lists = [ids + [end_id] * bool(end_id) for ids in token_lists]
    starts = np.cumsum([0, *map(len, token_lists)]).tolist()

    shards = [
        (shard.base, output_dir / f"shard-{shard.shard:06d}") for shard in manifest
    ]
    assert len(shards) > 1
    assert np.concatenate(
        [np.memmap(f"{path}.tokens", token_type) for _, path in shards]
    ).tolist() == sum(token_lists, [])
    assert [
        base + offset
        for base, path in shards
        for offset in np.memmap(f"{path}.offsets", "<u8")[:-1].tolist()
    ] == starts[:-1]
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_lists)
    ]
    assert_same_rows(
        collect_tuples(read_token_files(small_batches, str(output_dir))), expected
    )


@pytest.mark.parametrize(
    ("doc_id", "text"), [("NULL", "concat('text ', id)"), ("7", "'the same text'")]
)
def test_skewed_doc_id_is_distributed_across_shards(
    spark, tmp_path, tokenizer, library_ids, doc_id, text
):
    documents_df = spark.range(800, numPartitions=8).selectExpr(
        f"bigint({doc_id}) AS doc_id", f"{text} AS text"
    )
    manifest = write_token_files(
        documents_df, tokenizer, str(tmp_path / "tokens"), shard_bytes=1_000
    ).collect()
    assert max(shard.documents for shard in manifest) <= 200

    expected, start = [], 0
    for row in sorted(
        documents_df.collect(), key=lambda row: zlib.crc32(row.text.encode())
    ):
        ids = library_ids(row.text)
        expected.append((row.doc_id, start, len(ids), ids))
        start += len(ids)
    assert_same_rows(
        collect_tuples(read_token_files(spark, str(tmp_path / "tokens"))), expected
    )


def test_handles_empty_input_and_null_text(spark, tmp_path, tokenizer):
    for name, texts, expected in (("none", [], []), ("blank", [None], [(0, 0, 0, [])])):
        write_token_files(
            create_documents_df(spark, texts), tokenizer, str(tmp_path / name)
        )
        assert collect_tuples(read_token_files(spark, str(tmp_path / name))) == expected


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        JsonTokenizer(path, by_word=True)
    expected = Tokenizer.from_file(str(path)).encode("a  b\n").ids
    assert JsonTokenizer(path).encoder()(pa.array(["a  b\n", ""])).to_pylist() == [
        expected,
        [],
    ]


def test_failed_write_attempt_leaves_no_visible_file(tmp_path):
    with pytest.raises(ConnectionError), new_file(
        f"file:{tmp_path}/shard"
    ) as failed_stream:
        failed_stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with new_file(f"file:{tmp_path}/shard") as retry_stream:
            retry_stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
