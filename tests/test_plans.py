"""Test the reports' physical plans: predicate pushdown, column pruning, fact table scans and join strategies."""

from __future__ import annotations

import re

import pytest

from blocktally import open_ledger
from blocktally.operators.asof import MAX_SCAN_RANGES, join_ranges
from blocktally.plans.fleet import hotspot_arrival_impact
from blocktally.plans.maps import daily_hex_rewards
from blocktally.plans.reports import (
    REPORTS,
    account_rewards,
    balance,
    hex_rewards,
    network_rewards,
    report_run,
    supply,
)
from blocktally.plans.rewards import payout_totals, validator_monthly_rewards
from blocktally.settings import ROWS_PER_TASK
from blocktally.streaming import (
    DistinctRewards,
    GatewayDays,
    PricedRewards,
    RewardSettlement,
)
from tests.ledgers import january_date
from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    create_df,
    physical_plan,
    collect_tuples,
)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed or written during the test."""
    captured_plans = []
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return captured_plans


def find_file_scans(plans: list[str], table: str) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def find_shuffles(plans: list[str]) -> list[str]:
    return [
        re.sub(r"#\w+", "", partitioning)
        for plan in plans
        for partitioning in re.findall(r"Exchange (\w+\(.*\))", plan)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_scans_facts_once_and_avoids_slow_operators(spark, awkward, plans, name):
    REPORTS[name].job(spark, awkward)
    assert len(
        find_file_scans(plans, "rewards") + find_file_scans(plans, "accounts")
    ) == (name not in ("block_span", "hotspots"))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "Python", "Pandas"):
        assert not any(slow_operator in plan for plan in plans)


@pytest.mark.parametrize(
    ("report", "table", "filters", "unread"),
    [
        (
            hex_rewards,
            "rewards",
            ["GreaterThanOrEqual(block,4)", "LessThanOrEqual(block,5)"],
            "account:",
        ),
        (
            network_rewards,
            "rewards",
            ["GreaterThanOrEqual(block,4)", "LessThanOrEqual(block,5)"],
            "gateway:",
        ),
        (
            account_rewards,
            "rewards",
            ["GreaterThanOrEqual(block,4)", "LessThanOrEqual(account,B)"],
            None,
        ),
        (
            supply,
            "accounts",
            ["GreaterThan(balance,0)", "LessThanOrEqual(block,5)"],
            "dc_balance:",
        ),
        (
            balance,
            "accounts",
            ["GreaterThanOrEqual(block,5)", "GreaterThanOrEqual(address,B)"],
            None,
        ),
    ],
)
def test_single_request_pushes_down_filters_and_prunes_columns(
    spark, worked, plans, report, table, filters, unread
):
    requests = {
        "report_windows": [(1, january_date(3), None)],
        "reward_requests": [(1, "B", january_date(2), january_date(3), None)],
        "balance_requests": [(1, "B", [january_date(3)], None)],
    }
    report(
        spark,
        open_ledger(spark, worked).with_tables(
            **{name: create_df(spark, rows, name) for name, rows in requests.items()}
        ),
    )
    (scan,) = find_file_scans(plans, table)
    pushed_filters, _, read_schema = scan.partition("PushedFilters")[2].partition(
        "ReadSchema"
    )
    assert all(condition in pushed_filters for condition in filters)
    assert unread is None or unread not in read_schema


@pytest.mark.parametrize("strict", [False, True])
def test_account_rewards_without_broadcast_scans_twice_and_salts_without_sorting(
    spark, awkward, plans, strict
):
    requests = [(n, "busy", january_date(n), january_date(20), None) for n in (1, 2, 3)]
    ledger = open_ledger(spark, awkward).with_tables(
        reward_requests=create_df(spark, requests, "reward_requests"),
        oracle_prices=create_df(spark, [(0, 1)], "oracle_prices"),
    )
    with configured(spark, NO_BROADCAST_CONF):
        account_rewards(spark, ledger, strict=strict)
    _, join_plan = (plan for plan in plans if find_file_scans([plan], "rewards"))
    assert len(find_file_scans(plans, "rewards")) == 2
    assert "_salt" in join_plan and "monotonically_increasing_id" not in join_plan


@pytest.mark.parametrize(
    ("reports", "columns"),
    [
        (
            ["hex_rewards", "network_rewards"],
            "block:bigint,time:bigint,gateway:string,amount:bigint",
        ),
        (["network_rewards"], "block:bigint,time:bigint,amount:bigint"),
    ],
)
def test_window_reports_share_one_column_pruned_scan(
    spark, worked, plans, reports, columns
):
    report_run(spark, worked, reports=reports)
    (scan,) = find_file_scans(plans, "rewards")
    assert f"struct<{columns}>" in scan and "LessThanOrEqual(block,5)" in scan


def test_validator_monthly_rewards_scans_rewards_once(spark, awkward, plans):
    plans.append(physical_plan(validator_monthly_rewards(spark, awkward)))
    assert len(find_file_scans(plans, "rewards")) == 1


def test_arrival_impact_scans_rewards_once(spark, awkward, plans):
    plans.append(physical_plan(hotspot_arrival_impact(spark, awkward)))
    assert len(find_file_scans(plans, "rewards")) == 1


def test_non_consecutive_days_push_down_disjoint_block_ranges(spark, worked, plans):
    daily_hex_rewards(spark, worked, days=[january_date(1), january_date(4)])
    (scan,) = find_file_scans(plans, "rewards")
    assert "LessThanOrEqual(block,4)),And(GreaterThanOrEqual(block,6)" in scan


def test_join_ranges_is_exact_above_max_scan_ranges(spark):
    ranges = {n: (n * n, n * n + n % 4 - 1) for n in range(2 * MAX_SCAN_RANGES)} | {
        -1: (-50, 90)
    }
    expected = [
        (block, key)
        for key, (low, high) in ranges.items()
        for block in range(low, high + 1)
    ]
    assert sorted(
        collect_tuples(join_ranges(spark.range(-99, 5_000), "id", ranges, "key"))
    ) == sorted(expected)


def test_settlement_batch_uses_one_shuffle_sized_by_row_count(spark, plans):
    payments_df = spark.range(90).selectExpr(
        "string(id % 9) AS account", "200 + id AS block", "1L AS amount"
    )
    states_df = spark.range(10).selectExpr("string(id) AS address", "300L AS block")
    job = RewardSettlement(spark)
    with configured(spark, {ROWS_PER_TASK.key: 20}):
        job.apply("first", job.prepare(payments_df, states_df))
        assert find_shuffles(plans) == ["hashpartitioning(stretch_start, account, 5)"]
        assert "Sort [account" in plans[-1].partition("Exchange")[2]
        assert find_shuffles([physical_plan(job.result())]) == find_shuffles(plans)
    assert (
        collect_tuples(job.result().select("entries", "settled_block"))
        == [(1, 300)] * 90
    )


def test_gateway_days_merges_batch_in_one_shuffle(spark, worked, plans):
    job = GatewayDays(spark)
    for batch_id in ("first", "second"):
        plans.clear()
        job.apply(batch_id, open_ledger(spark, worked)["rewards"])
        assert len(find_shuffles(plans)) == 1
        assert "Sort [gateway" in plans[-1].partition("Exchange")[2]
    assert len(job.result().inputFiles()) == len(job.days.partitions)


def test_distinct_rewards_counts_duplicates_without_scan_and_reads_state_once(
    spark, worked, plans
):
    job = DistinctRewards(spark)
    for batch_id in ("first", "second"):
        plans.clear()
        job.apply(batch_id, open_ledger(spark, worked)["rewards"])
    (duplicate_counts_plan,) = (plan for plan in plans if "surplus_amount" in plan)
    assert "FileScan" not in duplicate_counts_plan
    assert len(find_file_scans(plans, "rewards")) == 3
    assert (
        sum(
            f"{job.name}/rewards/data" in line
            for plan in plans
            for line in plan.splitlines()
        )
        == 1
    )


def test_priced_rewards_are_written_without_a_sort(spark, worked, plans, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    job = PricedRewards(spark, open_ledger(spark, worked)["oracle_prices"])
    original_append = job.statement.append

    def spy_append(batch_id, df, **options):
        writer_limits.append(int(df.sparkSession.conf.get(conf_key)))
        original_append(batch_id, df, **options)

    monkeypatch.setattr(job.statement, "append", spy_append)
    job.backfill(worked)
    write_plans = [plan for plan in plans if "usd_amount" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert min(writer_limits) > 1 and spark.conf.get(conf_key) == "0"


@pytest.mark.parametrize(("entries", "tasks"), [(30, 3), (300, 30)])
def test_payout_totals_aggregates_addresses_only_in_bounded_partitions(
    spark, worked, entries, tasks
):
    rewards_df = create_df(
        spark,
        [(1, 0, "", str(n % 7), str(n % 5), 1) for n in range(entries)],
        "rewards",
    )
    with configured(spark, {ROWS_PER_TASK.key: 20}):
        totals_df = payout_totals(
            spark, open_ledger(spark, worked).with_tables(rewards=rewards_df)
        )
    plan = physical_plan(totals_df)
    assert find_shuffles([plan])[-1] == f"hashpartitioning(time, address, {tasks})"
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert collect_tuples(totals_df.select("entries", "wallets", "gateways")) == [
        (entries, 7, 5)
    ]
