"""Test that sketch estimates and samples stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import combinations
from statistics import mean

import pytest

from blocktally import open_ledger
from blocktally.plans.audits import reward_audit_sample
from blocktally.plans.rewards import (
    approx_active_earners,
    approx_earner_overlap,
    approx_heavy_wallets,
    approx_reward_quantiles,
)
from tests.ledgers import write_ledger
from tests.support import configured, connect_duckdb, collect_tuples


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a ledger whose daily wallet, gateway and amount cardinality is too high for the sketches to be exact."""
    rng = random.Random(0)
    rewards = [
        (
            week,
            week * 604_800,
            "",
            f"w{int(200_000 ** rng.random())}",
            f"g{rng.randrange(60_000)}",
            amount,
        )
        for week in range(3)
        for amount in rng.sample(range(2**62), 70_000)
    ]
    return write_ledger(tmp_path_factory.mktemp("crowded"), rewards=rewards)


@pytest.fixture(params=["awkward", "generated", "crowded"])
def any_ledger(request, spark) -> Iterator[str]:
    """Yield each test ledger with small input partitions, so that partial sketches must be merged."""
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 200_000}):
        yield request.getfixturevalue(request.param)


def group_rewards_by(
    ledger_path: str, key_expr: str, value_expr: str, where: str = "true"
) -> dict:
    cursor = connect_duckdb(ledger_path).execute(f"""SELECT {key_expr}, {value_expr}
            FROM (SELECT *, make_timestamp(time * 1000000)::DATE AS day, date_trunc('week', day)::DATE AS week,
                      if(gateway = '1Wh4bh', 'securities', 'validator') AS kind FROM rewards)
            WHERE {where}""")
    groups = defaultdict(list)
    for key, value in cursor.fetchall():
        groups[key].append(value)
    return dict(groups)


def test_active_earners(spark, any_ledger):
    wallets_by_day = group_rewards_by(any_ledger, "day", "account", "amount > 0")
    gateways_by_day = group_rewards_by(
        any_ledger, "day", "gateway", "amount > 0 AND gateway <> '1Wh4bh'"
    )
    result = collect_tuples(approx_active_earners(spark, any_ledger))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(accounts)) for day, accounts in wallets_by_day.items()
    )
    for day, _, *estimates in result:
        for estimate, (earners, window_days) in zip(
            estimates,
            [
                (wallets_by_day, 1),
                (gateways_by_day, 1),
                (wallets_by_day, 30),
                (gateways_by_day, 30),
            ],
        ):
            exact = len(
                {
                    address
                    for offset in range(window_days)
                    for address in earners.get(day - timedelta(offset), [])
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_reward_quantiles(spark, any_ledger):
    groups = group_rewards_by(any_ledger, "(day, kind)", "amount")
    result = collect_tuples(approx_reward_quantiles(spark, any_ledger))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for day, kind, row_count, *estimates in result:
        amounts = sorted(groups[day, kind])
        assert estimates == sorted(estimates) and set(estimates) <= set(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * row_count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * row_count - 1


def test_heavy_wallets(spark, any_ledger):
    weekly_counts = {
        week: Counter(accounts)
        for week, accounts in group_rewards_by(any_ledger, "week", "account").items()
    }
    result = collect_tuples(approx_heavy_wallets(spark, any_ledger))
    weekly_totals = {week: counts.total() for week, counts in weekly_counts.items()}
    heavy_hitters = {
        (week, account)
        for week, counts in weekly_counts.items()
        for account in counts
        if 500 * counts[account] >= weekly_totals[week]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in result}
    for week, account, estimate, total in result:
        assert total == weekly_totals[week]
        assert (
            1000 * weekly_counts[week][account]
            >= total
            >= 1000 * abs(estimate - weekly_counts[week][account])
        )


def test_earner_overlap(spark, any_ledger):
    gateways_by_week = group_rewards_by(
        any_ledger, "week", "gateway", "amount > 0 AND gateway <> '1Wh4bh'"
    )
    result = collect_tuples(approx_earner_overlap(spark, any_ledger))
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(gateways_by_week), 2)
    )
    for week_a, week_b, union_size, intersection_size in result:
        a = set(gateways_by_week[week_a])
        b = set(gateways_by_week[week_b])
        assert 0 <= intersection_size <= union_size
        assert max(
            abs(union_size - len(a | b)), abs(intersection_size - len(a & b))
        ) <= max(0.05 * len(a | b), 2)


def test_audit_sample_has_expected_size_and_is_unbiased(spark, generated):
    row_expr = "(block, time, transaction_hash, account, gateway, amount)"
    strata = {
        key: set(rows)
        for key, rows in group_rewards_by(generated, "(day, kind)", row_expr).items()
    }
    samples = defaultdict(dict)
    for day, kind, sample_rank, stratum_size, *row in collect_tuples(
        reward_audit_sample(spark, generated)
    ):
        assert (
            stratum_size == len(strata[day, kind]) and tuple(row) in strata[day, kind]
        )
        samples[day, kind][tuple(row)] = sample_rank
    for key, rows in strata.items():
        assert sorted(samples[key].values()) == list(range(1, min(25, len(rows)) + 1))
    for col_index in (1, 3, 5):
        percentile_ranks = []
        for key, rows in strata.items():
            values = sorted(row[col_index] for row in rows)
            sampled_values = [row[col_index] for row in samples[key]]
            percentile_ranks += [
                (bisect_left(values, value) + bisect_right(values, value))
                / 2
                / len(values)
                for value in sampled_values
            ]
        assert 0.45 < mean(percentile_ranks) < 0.55


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, awkward):
    ledger = open_ledger(spark, awkward)
    duplicated_ledger = ledger.with_tables(
        rewards=ledger["rewards"].union(ledger["rewards"]).repartition(5)
    )
    sample = set(collect_tuples(reward_audit_sample(spark, ledger, size=3)))
    assert sample == set(
        collect_tuples(reward_audit_sample(spark, duplicated_ledger, size=3))
    )
    assert sample != set(
        collect_tuples(reward_audit_sample(spark, ledger, size=3, seed=1))
    )
