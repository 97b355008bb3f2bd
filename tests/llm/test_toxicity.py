"""Test the toxicity model's held-out accuracy and sentence-level attribution. The insults are made-up words."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from blocktally.llm import toxicity
from blocktally.llm.queries import toxicity_scores
from blocktally.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    connect_duckdb,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

INSULTS = ["grumblewort", "snarfhound", "blix"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_texts_with_insults(count: int) -> list[tuple[str, str | None]]:
    """Generate (text, toxic sentence or None) pairs; every fifth text has one sentence containing an insult."""
    rng, cases = random.Random(8), []
    for n in range(count):
        sentences = [
            f"{random_text(rng, rng.randint(3, 12))}. "
            for _ in range(rng.randint(2, 25))
        ]
        toxic_sentence = (
            None
            if n % 5
            else f"😀 {random_text(rng, 4)} {rng.choice(INSULTS).title()}! "
        )
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence or "")
        cases.append(("".join(sentences), toxic_sentence))
    return cases


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    # Exclude low-quality documents: they are cut from full documents and inherit their label,
    # even if the toxic sentence was removed.
    labels = dict(
        connect_duckdb(corpus)
        .execute("SELECT doc_id, toxic FROM labels WHERE quality = 1")
        .fetchall()
    )
    rows = toxicity_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.05 * confusion_matrix[1, 1]
    )


def test_locates_toxic_sentences_from_document_level_labels(spark):
    cases = make_texts_with_insults(600)
    documents_df = create_documents_df(spark, [text for text, _ in cases])
    model = fit_toxicity(
        documents_df,
        create_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA),
    )
    for row in model.score(documents_df.filter("doc_id >= 400")).collect():
        toxic_sentence = cases[row.doc_id][1]
        assert [row.text[span.start : span.end] for span in row.offending] == [
            toxic_sentence
        ] * bool(toxic_sentence)
        assert (row.score >= 0.3) == bool(toxic_sentence)


def test_document_score_is_noisy_or_of_sentence_scores(small_batches):
    model = ToxicityModel(bias=-20.0, weights={"blix": 20.0, "snarf-": 21.0})
    texts = [
        "Blix. ok\nblix!",
        "snarfs",
        f"{'calm words here. ' * 100_000}blix",
        "x" * 500_000,
        *EDGE_CASE_TEXTS,
        "snarfs",
    ]
    scored_df = model.score(
        with_conflicting_columns(
            create_documents_df(small_batches, texts), "score", "verdict"
        )
    ).cache()
    assert_conflicting_columns_preserved(scored_df)
    expected = [
        0.75,
        1 / (1 + math.exp(-1)),
        0.5,
        *[0] * (1 + len(EDGE_CASE_TEXTS)),
        1 / (1 + math.exp(-1)),
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, abs=1e-3)


def test_fit_respects_sample_limits_with_edge_case_rows(spark, monkeypatch):
    training_samples = []
    original_bags_cls = toxicity._Bags
    monkeypatch.setattr(
        toxicity,
        "_Bags",
        lambda texts: training_samples.append(texts.to_pylist())
        or original_bags_cls(texts),
    )
    rows = [(n, text) for n, (text, _) in enumerate(make_texts_with_insults(300))]
    documents_df = create_df(
        spark,
        [*rows, *rows, (None, "blix"), (300, None), (301, "x" * 99_999)],
        "doc_id long, text string",
    )
    labels_df = create_df(
        spark,
        [*((n, int(n % 5 == 0)) for n in range(302)), (0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    fit_toxicity(
        with_conflicting_columns(documents_df, "toxic", "lot"),
        labels_df,
        max_documents=40,
    )
    fit_toxicity(documents_df, labels_df, max_bytes=20_000)
    assert (
        len(set(training_samples[0])) == len(training_samples[0])
        and 25 <= len(training_samples[0]) <= 40
    )
    assert 15_000 < len("".join(training_samples[1]).encode()) <= 20_000


def test_handles_empty_input(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_tuples(model.score(create_documents_df(spark, []))) == []
    assert model.score(create_documents_df(spark, ["anything"])).first().score < 1e-6
