"""Tests for text statistics (against a pure Python reference) and the calibrated rules' false rejection bound."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blocktally.llm.columns import deterministic_uniform
from blocktally.llm.quality import QualityRule, calibrate_thresholds, drop_low_quality
from blocktally.llm.queries import quality_verdicts
from blocktally.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    connect_duckdb,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"
NOISE_RULE = QualityRule(
    "noise", "noise", tuple(1 - step / 100 for step in range(1, 21))
)


def compute_expected_statistics(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    word_chars = "".join(tokens)
    symbol_count = sum(char in "#*$%&|<>" for char in word_chars)
    uppercase_line_chars = sum(
        len(line)
        for line in lines
        if {"Lu", "Ll"} & set(map(unicodedata.category, line)) == {"Lu"}
    )
    return (
        len(tokens),
        len(word_chars),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        uppercase_line_chars,
    )


def make_noisy_documents(spark, strata: int, each: int):
    """Create documents with uniform noise if good (a cutoff c rejects a fraction 1 - c) and noise above 0.8 if bad."""
    df = spark.range(strata * each).select(
        F.col("id").alias("doc_id"),
        F.expr(f"nullif(id div {each}, 0) AS lang"),
        F.expr("int(id % 2) AS quality"),
        F.lit(100).alias("n_words"),
        F.lit(0).alias("n_repeat_words"),
    )
    draw = deterministic_uniform(5, "doc_id")
    return df.withColumn(
        "noise", F.when(F.col("quality") == 1, draw).otherwise(0.8 + draw / 5)
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a ", "b\n", "\n", "É#|\r\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 6)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        f"{random_text(rng, 150_000)} {'1 2 3 4 5 6 7 8 ' * 2}",
        "ab " * 100_000,
    ]
    statistics_df = with_text_statistics(create_documents_df(spark, texts)).select(
        "doc_id", *STATISTIC_COLUMNS
    )
    assert_same_rows(
        collect_tuples(statistics_df),
        [(i, *compute_expected_statistics(text)) for i, text in enumerate(texts)],
    )


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    df = make_noisy_documents(spark, strata=30, each=6_000)
    report = (
        calibrate_thresholds(df, df, rules=[NOISE_RULE], max_false_rejection=0.1)
        .report()
        .collect()
    )
    assert len(report) == 30 and None in {row.stratum for row in report}
    for row in report:
        assert 0.04 < 1 - row.cutoffs["noise"] <= 0.1
        n, p = row.good_documents, row.risk_bound
        log_pmf_terms = (
            math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            for k in range(n)
        )
        tail_probability = sum(
            math.exp(next(log_pmf_terms)) for _ in range(row.false_rejections + 1)
        )
        assert p <= 0.1 and tail_probability == pytest.approx(0.05 / 30, rel=1e-5)


def test_stratum_with_few_labels_falls_back_to_base_rule(shuffled):
    df = make_noisy_documents(shuffled, strata=2, each=4_000)
    thresholds = calibrate_thresholds(
        df, df.filter("doc_id < 4040"), rules=[NOISE_RULE]
    )
    assert [row.stratum for row in thresholds.report().collect()] == [None]
    rejected_df = (
        thresholds.judge(df)
        .filter("NOT kept")
        .select("lang", "failed_rules")
        .distinct()
    )
    assert collect_tuples(rejected_df) == [(None, ["noise"])]


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    quality_by_id = dict(
        connect_duckdb(corpus_dir)
        .execute("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    rows = quality_verdicts(spark, corpus_dir).collect()
    assert all(
        row.base_failed
        == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    confusion_matrix = Counter(
        (quality_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(4)
    good_rows = [(i, None, random_text(rng, 30)) for i in range(200)] + [
        (None, None, random_text(rng, 30))
    ]
    bad_rows = [
        (i, None, random_text(rng, 30).replace(" ", "### ")) for i in range(200, 220)
    ]
    documents_df = create_df(
        spark,
        [*good_rows, good_rows[0], *bad_rows, (300, "xx", None)],
        "doc_id long, lang string, text string",
    )
    labels_df = create_df(
        spark,
        [*((i, int(i < 200)) for i in range(215)), (0, 0), (None, 0), (216, None)],
        LABELS_SCHEMA,
    )
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents_df, "kept", "n_words", "quality"), labels_df
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert_same_rows(
        collect_tuples(filtered_df.select("doc_id", "lang", "text")),
        [*good_rows, good_rows[0]],
    )
    assert "Python" not in physical_plan(filtered_df)


def test_empty_labels_or_documents(spark):
    documents_df = create_documents_df(
        spark, [random_text(random.Random(5), 30), "short"]
    ).withColumn("lang", F.lit("en"))
    assert collect_tuples(
        drop_low_quality(documents_df, create_df(spark, [], LABELS_SCHEMA)).select(
            "doc_id"
        )
    ) == [(0,)]
    assert (
        collect_tuples(
            drop_low_quality(
                documents_df.limit(0), create_df(spark, [(0, 1)], LABELS_SCHEMA)
            )
        )
        == []
    )


def test_cutoffs_must_be_monotonic():
    with pytest.raises(ValueError, match="all rise or all fall"):
        QualityRule("muddled", "n_words", (1, 3, 2))
