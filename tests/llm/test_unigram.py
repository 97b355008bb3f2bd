"""Test token counts against the tokenizers library's unigram model."""

from __future__ import annotations

import random
from itertools import product

import pytest
import sentencepiece
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from blocktally.llm.queries import (
    PIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    token_counts,
    resolve_tokenizer_path,
)
from blocktally.llm.unigram import UnigramCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    load_corpus_texts,
    with_conflicting_columns,
)
from tests.support import collect_tuples

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def counter() -> UnigramCounter:
    return UnigramCounter.from_sentencepiece(
        resolve_tokenizer_path(PIECE_MODEL_FILE), ranked=True
    )


def test_query_matches_reference_token_counts(spark, corpus, counter):
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *BYTE_PIECES, *counter.scores.items()], 0, True)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex("▁*[^▁]*"), "isolated"
    )
    counts = dict(collect_tuples(token_counts(spark, corpus)))
    # Unlike SentencePiece, the tokenizers library treats a literal "<0xNN>" in the text as that byte's token.
    texts = {
        doc_id: text
        for doc_id, text in load_corpus_texts(corpus).items()
        if "<0x" not in text
    }
    assert all(
        counts[doc_id] == len(reference_tokenizer.encode(sp_processor.normalize(text)))
        for doc_id, text in texts.items()
    )
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, sp_processor.encode(list(texts.values())))), rel=0.05
    )


@pytest.mark.parametrize(
    ("unit", "byte_fallback"), [(1.0, False), (0.1, False), (9.0, True)]
)
def test_tie_breaking_and_unknown_characters_match_reference(
    small_batches, tmp_path, unit, byte_fallback
):
    rng = random.Random(unit)
    multi_char_pieces = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("ab▁é", repeat=length)
    ]
    # Scores roughly proportional to piece length cause many ties between segmentations with different token counts.
    vocab = [
        (piece, -unit * (len(piece) - rng.choice([0, 0, 0, 1])))
        for piece in [*"ab▁", *rng.sample(multi_char_pieces, 90)]
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram([("<unk>", 0.0), *BYTE_PIECES, *vocab], 0, byte_fallback)
    )
    reference_tokenizer.normalizer, reference_tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.Metaspace(),
    )
    reference_tokenizer.save(str(tmp_path / "unigram.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaabbBé 漢", k=rng.randint(1, 40))) for _ in range(600)),
    ]
    counts_df = UnigramCounter.from_tokenizer_file(tmp_path / "unigram.json").count(
        create_documents_df(small_batches, texts)
    )
    assert dict(collect_tuples(counts_df.drop("text"))) == {
        n: len(reference_tokenizer.encode(text or "")) for n, text in enumerate(texts)
    }


def test_handles_long_duplicate_and_null_texts(spark, counter):
    texts = [
        None,
        "",
        "the " * 299_999 + "the",
        "the " * 299_999 + "the",
        "\n" * 100_000,
    ]
    counts_df = counter.count(
        with_conflicting_columns(create_documents_df(spark, texts), "n_tokens")
    ).cache()
    assert_conflicting_columns_preserved(counts_df)
    assert dict(collect_tuples(counts_df.select("doc_id", "n_tokens"))) == {
        0: 0,
        1: 0,
        2: 300_000,
        3: 300_000,
        4: 100_001,
    }


def test_handles_empty_input(spark, counter):
    assert collect_tuples(counter.count(create_documents_df(spark, []))) == []


def test_rejects_non_unigram_model():
    with pytest.raises(ValueError, match="BPE"):
        UnigramCounter.from_tokenizer_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
