"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from blocktally.llm.jaccard import JaccardJoin
from blocktally.llm.queries import jaccard_components
from blocktally.llm.shingles import ordered_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    lower_ascii,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, components, create_df, collect_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = split_words(lower_ascii(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(
    texts: list, width: int, threshold: str
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [
        (i, shingle_set)
        for i, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def make_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates by repeated copying and editing. The small vocabulary puts many pairs near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [rng.choices(vocabulary, k=length) for length in (2, 6, 12, 25, 40, 60, 90)]
    for _ in range(220):
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 2)] = rng.choices(
                vocabulary[:4], k=rng.randint(0, 2)
            )
        texts.append(variant)
    sampled = rng.sample(texts, 170)
    return [rng.choice([" ", " ", "\n"]).join(text) for text in sampled]


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(spark, jaccard_components, corpus)


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, "0.9"), (2, "0.7"), (4, "0.85"), (5, "1")]
)
def test_components_match_brute_force(split, width, threshold):
    texts = [*make_near_duplicates(width), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    component_ids = {
        i: min(group)
        for group in components(
            list(brute_force_similar_pairs(texts, width, threshold))
        )
        for i in group
    }
    join = JaccardJoin(
        create_documents_df(split, texts),
        shingle_words=width,
        threshold=float(threshold),
    )
    expected = [
        (i, len(shingles(text, width)), component_ids.get(i, i))
        for i, text in enumerate(texts)
    ]
    assert_same_rows(collect_tuples(join.components()), expected)


def test_finds_all_similar_pairs(shuffled):
    texts = [*make_near_duplicates(0), "", ""]
    similar_pairs = brute_force_similar_pairs(texts, 3, "0.75")
    join = JaccardJoin(
        create_documents_df(shuffled, texts), shingle_words=3, threshold=0.75
    )
    canonical_ids = [texts.index(text) for text in texts]
    assert_same_rows(collect_tuples(join.membership()), list(enumerate(canonical_ids)))
    expected_pairs = [
        (a, b, float(similarity))
        for (a, b), similarity in similar_pairs.items()
        if {a, b} <= set(canonical_ids)
    ]
    assert_same_rows(collect_tuples(join.pairs()), expected_pairs)
    assert_same_rows(
        collect_tuples(join.link_counts()),
        [(i, sum(i in pair for pair in similar_pairs)) for i in range(len(texts))],
    )


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    letters = "abcdefghijklmnopqrst"
    rng = random.Random(1)
    prefix = random_text(rng, 60_000)
    suffix = random_text(rng, 60_000)
    texts = [" ".join(letters), " ".join(letters[:17]), " ".join(letters[4:])]
    components_df = JaccardJoin(
        create_documents_df(spark, texts), shingle_words=1, threshold=0.85
    ).components()
    assert sorted(collect_tuples(components_df)) == [(0, 20, 0), (1, 17, 0), (2, 16, 2)]
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {random_text(rng, 60_000)}",
        f"new start {prefix} {suffix}",
    ]
    assert sorted(
        collect_tuples(
            JaccardJoin(create_documents_df(spark, texts))
            .representatives()
            .select("doc_id")
        )
    ) == [(0,), (1,)]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    base_words = random_text(random.Random(2), 150).split()
    pair_counts = []
    original_verify = JaccardJoin._verify
    texts = [
        " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]])
        for i in range(3_000)
    ]

    def spy_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", spy_verify)
    assert collect_tuples(
        JaccardJoin(create_documents_df(spark, texts))
        .components()
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 3 * len(texts)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (4, "A  b"),
        (9, "a b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (4, "d"),
    ]
    documents_df = create_df(
        spark, [*rows, (1, None), (1, None), (2, " ")], "doc_id long, text string"
    )
    deduplicated_df = (
        JaccardJoin(with_conflicting_columns(documents_df, "component_id", "stays"))
        .representatives()
        .cache()
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    actual = [
        (doc_id, " ".join(split_words(lower_ascii(text))))
        for doc_id, text in collect_tuples(deduplicated_df.select("doc_id", "text"))
    ]
    assert_same_rows(
        actual, [(4, "a b"), (None, "c"), (4, "d"), (1, ""), (1, ""), (2, "")]
    )


def test_duplicates_with_same_or_null_id_are_shingled_once(spark, monkeypatch):
    input_counts = []

    def spy_ordered_sets(texts_df, *args):
        input_counts.append(texts_df.count())
        return ordered_sets(texts_df, *args)

    monkeypatch.setattr("blocktally.llm.jaccard.ordered_sets", spy_ordered_sets)
    documents_df = create_df(
        spark,
        [(7, "a b"), (None, "c d")] * 500 + [(8, "A b")],
        "doc_id long, text string",
    )
    expected = [(7, 1, 7), (None, 1, None)] * 500 + [(8, 1, 7)]
    assert_same_rows(collect_tuples(JaccardJoin(documents_df).components()), expected)
    assert input_counts == [3]


def test_empty_input_and_blank_texts(spark):
    assert (
        collect_tuples(JaccardJoin(create_documents_df(spark, [])).components()) == []
    )
    assert sorted(
        collect_tuples(JaccardJoin(create_documents_df(spark, [None, ""])).components())
    ) == [(0, 0, 0), (1, 0, 1)]
