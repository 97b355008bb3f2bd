"""Tests for source mixing: per-source target sizes and the sampling that meets them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blocktally.llm.columns import deterministic_uniform
from blocktally.llm.mixing import (
    BANDS_PER_DOUBLING,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from blocktally.llm.queries import source_mix
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    load_corpus_texts,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Allocate targets by weight, repeatedly capping each at three times its source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_query_meets_all_source_targets(spark, corpus):
    rows = source_mix(spark, corpus).collect()
    rows_by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text))
        for doc_id, text in load_corpus_texts(corpus).items()
    }
    for row in rows:
        rows_by_source[row.source].append(row)
    sorted_sources = [*sorted(set(rows_by_source) - {None}), None]
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = compute_expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= 0.05 * targets[source]
        )
        assert {
            row.copies - targets[source] // sizes[source]
            for row in source_rows
            if row.size
        } <= {0, 1}


def test_redistributes_excess_until_no_target_exceeds_cap(shuffled):
    sizes = {"a": 1_000, "B": 1, "é": 70, "😀": 110, "\uffff": 0, None: 400}
    documents_df = create_df(
        shuffled,
        [(i, source, "w " * size) for i, (source, size) in enumerate(sizes.items())],
        DOCUMENTS_SCHEMA,
    )
    weights_df = assign_cyclic_weights(documents_df, (1, 2, 3))
    assert dict(collect_tuples(weights_df)) == {
        "B": 1,
        "a": 2,
        "é": 3,
        "\uffff": 1,
        "😀": 2,
        None: 3,
    }
    targets = dict(
        collect_tuples(
            allocate_copies(documents_df, weights_df).select("source", "target")
        )
    )
    assert targets == pytest.approx(
        compute_expected_targets(sizes, dict(collect_tuples(weights_df)))
    )


def test_sample_selects_lowest_odds_ratios_and_matches_inclusion_probabilities(split):
    documents_df = split.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "1 + id % 100 AS tokens"
    )
    options = {"size": F.col("tokens"), "share": 1.8, "size_power": 1, "seed": 7}
    allocated_df = allocate_copies(
        documents_df, create_df(split, [("s", 1.0)], WEIGHTS_SCHEMA), **options
    )
    rows = collect_tuples(
        allocated_df.select(
            "doc_id",
            "size",
            F.col("copies") - 1,
            deterministic_uniform(7, "doc_id", "size"),
        )
    )
    low, high = 0.0, 1.0
    for _ in range(60):
        scale = (low + high) / 2
        below_target = (
            sum(min(1, scale * size) * size for size in range(1, 101)) < 0.8 * 5_050
        )
        low, high = (scale, high) if below_target else (low, scale)

    bands = defaultdict(list)
    sampled_counts = Counter()
    for _, size, extra_copies, draw in rows:
        probability = min(1, scale * size)
        bands[math.floor(math.log2(size) * BANDS_PER_DOUBLING)].append(
            (draw / (1 - draw) * (1 - probability) / probability, -extra_copies)
        )
        sampled_counts[size] += extra_copies
    for band in bands.values():
        outcomes = [outcome for _, outcome in sorted(band)]
        assert outcomes == sorted(outcomes)
    assert all(
        sampled_counts[size] == 300 for size in range(1, 101) if scale * size >= 1
    )
    assert all(
        abs(sampled_counts[size] / 300 - min(1, scale * size)) < 0.12
        for size in range(2, 101)
    )
    assert sum(size * count for size, count in sampled_counts.items()) == pytest.approx(
        0.8 * 5_050 * 300, rel=0.001
    )

    repartitioned_df = allocate_copies(
        documents_df.repartition(7),
        create_df(split, [("s", 1.0)], WEIGHTS_SCHEMA),
        **options,
    )
    assert dict(
        collect_tuples(repartitioned_df.select("doc_id", F.col("copies") - 1))
    ) == {row[0]: row[2] for row in rows}


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z z"),
        (2, "a", None),
        (3, None, "p q r"),
        (4, "b", "s " * 9),
    ]
    weights_df = create_df(
        spark,
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("b", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(
            create_df(spark, rows, DOCUMENTS_SCHEMA), "size", "copies", "col"
        ),
        weights_df,
    )
    assert_conflicting_columns_preserved(mixed_df)
    assert_same_rows(
        collect_tuples(mixed_df.select("doc_id", "source", "text")),
        [*rows[:3], rows[4]] * 2,
    )
    assert "Python" not in physical_plan(mixed_df)


def test_copies_per_document_are_capped(spark):
    documents_df = create_df(
        spark, [(1, "a", "w " * 500_000), (2, "a", "w")], DOCUMENTS_SCHEMA
    )
    allocated_df = allocate_copies(
        documents_df, create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA), share=50
    )
    assert sorted(collect_tuples(allocated_df.select("size", "target", "copies"))) == [
        (1, 1_500_003, 3),
        (500_000, 1_500_003, 3),
    ]


def test_empty_input(spark):
    documents_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert (
        collect_tuples(
            mix_sources(documents_df, assign_cyclic_weights(documents_df, [1]))
        )
        == []
    )
