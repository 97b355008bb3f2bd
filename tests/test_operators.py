"""Test the generic operators against brute-force results, using both broadcast and salted joins."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blocktally.functions.units import exact_sum
from blocktally.operators.asof import (
    MAX_POSITION,
    MIN_POSITION,
    IntervalIndex,
    asof_lookup,
    to_validity_intervals,
)
from blocktally.operators.joins import Lookup, salted_join
from blocktally.operators.ranking import (
    group_quantiles,
    quantile,
    top_n_per_group,
    with_positions,
    with_rank,
)
from blocktally.operators.running import (
    distinct_with_running,
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
    with_running,
)
from blocktally.operators.runs import collapse_runs
from blocktally.operators.segments import Spans
from blocktally.operators.spreading import with_unique_id
from blocktally.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    physical_plan,
    collect_tuples,
)


def make_skewed_histories(values: list) -> list[tuple]:
    """Return (key, position, value) rows with negative positions, long gaps and one hot key."""
    rng = random.Random(0)
    key_positions = {
        (rng.choice("aaaabc"), rng.randint(-40, 60) * rng.choice([1, 1, 9]))
        for _ in range(150)
    }
    return [
        (key, position, rng.choice(values)) for key, position in sorted(key_positions)
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.integers(MIN_POSITION, MAX_POSITION)
        | st.sampled_from([MIN_POSITION, MAX_POSITION])
    )
)
def test_exact_sum_does_not_overflow(spark, values):
    non_null_values = [value for value in values if value is not None]
    total_df = create_df(spark, [(value,) for value in values], "v bigint").agg(
        exact_sum("v")
    )
    assert collect_tuples(total_df) == [
        (sum(non_null_values) if non_null_values else None,)
    ]


def test_running_aggregates_across_chunk_boundaries(any_strategy):
    rows = make_skewed_histories([None, None, None, -2, 1, 5, 9])
    aggregates = {
        "before": previous_non_null("v"),
        "after": next_non_null("v"),
        "best": running_max("v"),
        "total": running_sum("v"),
        "rest": running_sum("v", descending=True),
    }
    expected = []
    for key, position, value in rows:
        current = [] if value is None else [value]
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        nearest = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        sums = (sum(preceding + current), sum(current + following))
        expected.append(
            (
                key,
                position,
                value,
                *nearest,
                max(preceding + current, default=None),
                *sums,
            )
        )
    result = with_running(
        create_df(any_strategy, rows, "k string, p bigint, v bigint"),
        ["k"],
        "p",
        **aggregates,
    )
    assert_same_rows(collect_tuples(result), expected)


@pytest.mark.parametrize(("copies", "merged_first"), [(2, False), (500, True)])
def test_deduplicates_in_separate_shuffle_only_when_duplicates_skew_a_chunk(
    split, copies, merged_first
):
    rows = [("a", position, position * 7 % 5) for position in range(200)]
    history_df = create_df(
        split, rows + [rows[9]] * copies, "key string, at bigint, value bigint"
    )
    result = distinct_with_running(
        history_df, ["key"], "at", before=previous_non_null("value")
    )
    assert ("HashAggregate" in physical_plan(result)) == merged_first
    assert sorted(collect_tuples(result)) == [
        (*row, rows[position - 1][2] if position else None)
        for position, row in enumerate(rows)
    ]


def test_collapse_runs_across_chunk_boundaries(any_strategy):
    rows = make_skewed_histories(list("xxxxy"))
    expected = []
    for key, history in groupby(rows, lambda row: row[0]):
        for run_number, (value, run) in enumerate(
            groupby(history, lambda row: row[2]), start=1
        ):
            positions = [row[1] for row in run]
            expected.append(
                (key, run_number, value, positions[0], positions[-1], len(positions))
            )
    history_df = create_df(
        any_strategy, rows, "k string, p bigint, v string"
    ).withColumn("n", F.lit(1))
    assert_same_rows(
        collect_tuples(collapse_runs(history_df, ["k"], "p", "v", sums=["n"])), expected
    )


@pytest.mark.parametrize(
    "marks", [[], [5], [-30, -1, 0, 1, 17, 900], [MIN_POSITION, 3, 4, 5, 2**62]]
)
def test_asof_join_matches_latest_record_at_or_before_position(any_strategy, marks):
    positions = [*range(-35, 40, 3), 899, 900, 900, MIN_POSITION, MAX_POSITION, None]
    expected = [
        (p, max((m for m in marks if p is not None and m <= p), default=None))
        for p in positions
    ]
    index = IntervalIndex(
        to_validity_intervals(
            create_df(any_strategy, [(m, m) for m in marks], "p long, mark long"), "p"
        )
    )
    assert_same_rows(
        collect_tuples(
            index.join(
                create_df(any_strategy, [(p,) for p in positions], "p long"),
                "p",
                "left",
            )
        ),
        expected,
    )


def test_asof_lookup_skips_nulls_in_both_directions(split):
    lookup_df = create_df(
        split,
        [(0, "a", "A"), (20, None, "B"), (40, "c", None)],
        "p long, low string, high string",
    )
    positions_df = create_df(split, [(-1,), (0,), (20,), (20,), (41,)], "p long")
    result = asof_lookup(positions_df, lookup_df, "p", before=["low"], after=["high"])
    assert sorted(collect_tuples(result)) == [
        (-1, None, "A"),
        (0, "a", "A"),
        (20, "a", "B"),
        (41, "c", None),
    ]


def test_spans_handle_overlapping_duplicate_and_empty_ranges(any_strategy):
    spans = [
        (0, 9),
        (0, 9),
        (5, 5),
        (5, 30),
        (-4, 0),
        (20, 19),
        (None, 8),
        (50, None),
        (40, 44),
    ]
    span_index = Spans(
        create_df(any_strategy, spans, "block_low long, block_high long")
    )
    joined_df = span_index.spread(
        span_index.label(any_strategy.range(-9, 60).toDF("block"))
    )
    non_null_spans = {span for span in spans if None not in span}
    assert_same_rows(
        collect_tuples(joined_df),
        [
            (block, low, high)
            for low, high in non_null_spans
            for block in range(low, high + 1)
        ],
    )


def test_positions_totals_and_quantiles_across_partitions(any_strategy):
    rows = [
        (None if key == "b" else key, value)
        for key, _, value in make_skewed_histories([1, 1, 1, 1, 2, 30, 400])
    ]
    ranked_df = with_positions(
        create_df(any_strategy, rows, "g string, v long").repartition(3),
        ["g"],
        ["v"],
        accumulate="v",
    )
    groups = {
        group: sorted(value for g, value in rows if g == group) for group, _ in rows
    }
    expected = [
        (group, value, position, len(values), Decimal(total), Decimal(sum(values)))
        for group, values in groups.items()
        for position, (value, total) in enumerate(
            zip(values, accumulate(values)), start=1
        )
    ]
    assert_same_rows(collect_tuples(ranked_df), expected)
    fractions = (0.0, 0.5, 0.83, 1.0)
    for group, *actual in collect_tuples(
        ranked_df.groupBy("g").agg(*(quantile("v", fraction) for fraction in fractions))
    ):
        assert actual == pytest.approx(np.quantile(groups[group], fractions))


@pytest.mark.parametrize(("size", "in_one_task"), [(7, True), (8, False)])
def test_group_quantiles_use_percentile_only_for_small_inputs(split, size, in_one_task):
    values = [n * n % 11 for n in range(size)]
    result = group_quantiles(
        create_df(split, [(None, v) for v in values], "key string, v bigint"),
        ["key"],
        "v",
        q=0.9,
    )
    assert ("percentile" in physical_plan(result)) == in_one_task
    assert collect_tuples(result) == [(None, pytest.approx(np.quantile(values, 0.9)))]


def test_ties_share_a_rank(any_strategy):
    values = [value for _, _, value in make_skewed_histories([1, 1, 1, 2, 3, 5, 8])]
    ranked_df = with_rank(
        create_df(any_strategy, [(value,) for value in values], "v long").repartition(
            3
        ),
        "v",
        "rank",
    )
    assert_same_rows(
        collect_tuples(ranked_df),
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_avoids_window_over_full_group(spark, limit):
    top_df = top_n_per_group(
        spark.range(5_000).selectExpr("id < 2 AS g", "id"), ["g"], [F.desc("id")], limit
    )
    assert sorted(collect_tuples(top_df.filter("NOT g").select("position", "id"))) == [
        (n, 5_000 - n) for n in range(1, limit + 1)
    ]
    assert "Window [" not in physical_plan(top_df) or "Partial" in physical_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_preserves_duplicates(shuffled, how):
    facts_df = shuffled.range(900, numPartitions=1).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = create_df(
        shuffled, [(0, "x"), (0, "y"), (1, "z"), (None, "never")], "k long, v string"
    )
    joined_df = salted_join(facts_df, lookup_df, ["k"], how)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(facts_df.join(lookup_df, "k", how))
    )
    key_partitions = collect_tuples(joined_df.select("k", F.spark_partition_id()))
    for hot_key in [0, None] if how == "left" else [0]:
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            == 4
        )


def test_unique_ids_are_independent_of_input_order(spark):
    rows = [(None, 1), (1, None), (2, 2), (2, 2), (3, 0)]
    results = [
        with_unique_id(create_df(spark, ordered_rows, "a int, b int").coalesce(1), "n")
        for ordered_rows in (rows, rows[::-1])
    ]
    assert set(collect_tuples(results[0])) == set(collect_tuples(results[1]))


def test_lookup_is_broadcast_only_within_size_threshold(shuffled):
    def get_join_plan(value: str) -> str:
        with configured(shuffled, {BROADCAST_BYTES.key: 1_000}):
            lookup = Lookup(create_df(shuffled, [(1, value)], "id long, v string"))
            return physical_plan(lookup.join(shuffled.range(2), ["id"]))

    assert "SortMergeJoin" not in get_join_plan("short")
    assert "SortMergeJoin" in get_join_plan("long" * 300)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_large_lookup_prefilters_by_hash_only_when_key_types_match(shuffled, key_type):
    with configured(shuffled, {BROADCAST_BYTES.key: 100}):
        lookup = Lookup(
            create_df(shuffled, [(1, "long" * 99), (5, "")], f"id {key_type}, v string")
        )
        joined_df = lookup.join(shuffled.range(4), ["id"])
        assert [row[0] for row in collect_tuples(joined_df)] == [1]
        assert ("LeftSemi" in physical_plan(joined_df)) == (key_type == "bigint")
