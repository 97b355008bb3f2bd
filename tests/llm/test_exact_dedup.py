"""Tests for exact deduplication."""

from __future__ import annotations

import hashlib

from blocktally.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from blocktally.llm.queries import exact_copies
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples

# A published MD5 collision pair (Stevens, 2024).
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{x}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for x in "AE"
]

EDGE_CASE_ROWS = [
    (3, None),
    (2, ""),
    (5, "a"),
    (5, "a"),
    (6, "a"),
    (5, "b"),
    (None, "a"),
    (None, "c"),
    (None, "c"),
    (7, "A"),
]


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(spark, exact_copies, corpus)


def test_hash_collisions_are_not_duplicates(any_strategy):
    first, second = MD5_COLLISION_TEXTS
    assert hashlib.md5(first.encode()).digest() == hashlib.md5(second.encode()).digest()
    for texts, expected_keep_ids in (
        ([first, second], [0, 1]),
        ([first, second, first], [0, 1, 0]),
        (MD5_COLLISION_TEXTS * 2, [0, 1] * 2),
    ):
        marked_df = mark_exact_duplicates(
            create_documents_df(any_strategy, texts)
        ).orderBy("doc_id")
        assert [row.keep_id for row in marked_df.collect()] == expected_keep_ids


def test_handles_nulls_and_duplicate_rows(any_strategy):
    documents_df = create_df(any_strategy, EDGE_CASE_ROWS, "doc_id long, text string")
    groups_by_text = {
        None: (2, 2),
        "": (2, 2),
        "a": (5, 4),
        "b": (5, 1),
        "c": (None, 2),
        "A": (7, 1),
    }
    expected = [
        (doc_id, text, *groups_by_text[text], doc_id == groups_by_text[text][0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_tuples(mark_exact_duplicates(documents_df)), expected)
    assert_same_rows(
        collect_tuples(drop_exact_duplicates(documents_df)),
        [(2, ""), (5, "a"), (5, "b"), (None, "c"), (7, "A")],
    )


def test_ignore_case_is_ascii_only_and_long_texts_are_compared_in_full(spark):
    long_prefix = "Lorem É " * 300_000
    texts = [
        "École",
        "école",
        "ÉCOLE",
        f"{long_prefix}x",
        f"{long_prefix}y",
        f"{long_prefix}X",
    ]
    marked_df = mark_exact_duplicates(
        create_documents_df(spark, texts), ignore_case=True
    ).orderBy("doc_id")
    assert collect_tuples(marked_df.select("keep_id")) == [
        (0,),
        (1,),
        (0,),
        (3,),
        (4,),
        (3,),
    ]


def test_preserves_other_columns_and_uses_no_python_udfs(shuffled):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(
            create_documents_df(shuffled, ["a"] * 9), "KEPT", "variant", "collided"
        )
    )
    assert_conflicting_columns_preserved(marked_df)
    assert (
        marked_df.columns[-3:] == ["keep_id", "group_size", "kept"]
        and "KEPT" not in marked_df.columns
    )
    assert "Python" not in physical_plan(marked_df)


def test_empty_input(spark):
    assert collect_tuples(drop_exact_duplicates(create_documents_df(spark, []))) == []
