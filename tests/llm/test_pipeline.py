"""Tests for the corpus pipeline, validating each stage's output against its input."""

from __future__ import annotations

import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blocktally import LedgerError
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import brute_force_similar_pairs
from tests.support import components, create_df, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    corpus_pipeline.run(spark, corpus, str(tmp_path))
    documents = pq.read_table(f"{corpus}/documents.parquet")
    *stage_tables, encoded_table = (
        pq.read_table(tmp_path / "corpus_pipeline" / name)
        for name, _ in corpus_pipeline.STAGES
    )
    input_rows = {row["doc_id"]: row for row in documents.to_pylist()}
    assert all(
        row == input_rows[row["doc_id"]]
        for table in stage_tables
        for row in table.to_pylist()
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted(table["doc_id"].to_pylist()) for table in stage_tables
    )
    texts = {doc_id: row["text"] for doc_id, row in input_rows.items()}

    assert 0.75 * len(input_rows) < len(filtered_ids) < len(input_rows) and all(
        len(split_words(texts[doc_id])) >= 20 for doc_id in filtered_ids
    )
    assert (
        exact_dedup_ids
        == sorted({texts[doc_id]: doc_id for doc_id in reversed(filtered_ids)}.values())
        != filtered_ids
    )
    groups = components(
        list(
            brute_force_similar_pairs(
                [texts[doc_id] for doc_id in exact_dedup_ids], 5, "0.8"
            )
        )
    )
    assert groups and set(exact_dedup_ids) - set(near_dedup_ids) == {
        exact_dedup_ids[i] for group in groups for i in sorted(group)[1:]
    }
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )
    assert (
        0.98
        < sum(len(split_words(texts[doc_id])) for doc_id in mixed_ids)
        / sum(len(split_words(texts[doc_id])) for doc_id in near_dedup_ids)
        < 1.02
    )
    assert sorted(encoded_table["doc_id"].to_pylist()) == mixed_ids and all(
        encoded_table["round_trips"].to_pylist()
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, corpus):
    rng = random.Random(9)
    long_text = random_text(rng, 50_000)
    short_text = random_text(rng, 40)
    rows = [
        (1, long_text, None, None, None),
        (1, long_text, None, None, None),
        (2, f"{long_text} more", None, None, 0),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            [*rows, (None, short_text, None, None, 1), (3, None, None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).checkpoint()
    assert_conflicting_columns_preserved(docs)
    assert Counter(collect_tuples(docs.select("doc_id", "round_trips"))) == {
        (1, True): 1,
        (None, True): 1,
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id >= 5000")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 5002"
            if calls.count("second") > 1
            else "isnull(raise_error('stopped'))"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    for _ in range(2):
        assert sorted(
            collect_tuples(
                corpus_pipeline.run(spark, corpus, str(tmp_path)).select("doc_id")
            )
        ) == [(5000,), (5001,)]
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_resume_fails_when_corpus_has_changed(
    spark, corpus, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    source_dir = shutil.copytree(corpus, tmp_path / "corpus")
    corpus_pipeline.run(spark, str(source_dir), str(tmp_path))
    pq.write_table(
        pq.read_table(f"{corpus}/{table}.parquet").slice(1),
        source_dir / f"{table}.parquet",
    )
    with pytest.raises(LedgerError, match="other arguments"):
        corpus_pipeline.run(spark, str(source_dir), str(tmp_path))


def test_unrelated_table_is_not_treated_as_completed_stage(spark, corpus, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "corpus_pipeline/quality_rules"))
    with pytest.raises(LedgerError, match="whole stage"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))


def test_empty_corpus(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus}/{table}.parquet").slice(0, 0),
            tmp_path / f"{table}.parquet",
        )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
