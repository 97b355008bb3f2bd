"""Test that breakdown jobs reconcile with their totals and that injected events are detected."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from blocktally.plans.fleet import hotspot_uptime, regional_outages
from blocktally.plans.holdings import disposal_cost_basis, disposal_lots
from blocktally.plans.rewards import weekly_reward_bridge
from tests.ledgers import UNITS_PER_TOKEN, january_date, write_ledger
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
)

NEW_YEAR_EPOCH_SECONDS = 1_704_067_200
DAY_SECONDS = 86_400


def make_noon_blocks(days):
    return [(day, datetime(2024, 1, 1, 12) + timedelta(days=day)) for day in days]


def test_lots_reconcile_with_cost_basis(spark, generated):
    lot_totals_df = (
        disposal_lots(spark, generated)
        .groupBy("address")
        .sum("units", "proceeds_usd", "cost_usd")
    )
    cost_basis_df = disposal_cost_basis(spark, generated).selectExpr(
        "address", "bigint(disposed)", "proceeds_usd", "cost_usd"
    )
    assert_same_rows(collect_tuples(lot_totals_df), collect_tuples(cost_basis_df))


def test_reward_bridge_reconciles_with_weekly_totals(spark, generated):
    changes = sorted(
        collect_tuples(
            weekly_reward_bridge(spark, generated).groupBy("week").sum("hnt_change")
        )
    )
    totals = connect_duckdb(generated).execute(
        """SELECT date_trunc('week', make_timestamp(time * 1000000)), sum(amount) / 1e8
           FROM rewards WHERE gateway <> '1Wh4bh' AND amount > 0 GROUP BY 1 ORDER BY 1"""
    )
    assert list(accumulate(change for _, change in changes)) == pytest.approx(
        [total for _, total in totals.fetchall()]
    )


def test_detects_city_outage_but_ignores_chain_halt(spark, tmp_path):
    # Synthetic data: five towns with ten hotspots each. Town 0 is offline on the third day; no hotspot earns on the fifth.
    town_by_address = {f"g{n}": f"town {n // 10}" for n in range(50)}
    ledger_dir = write_ledger(
        tmp_path,
        blocks=make_noon_blocks(range(7)),
        gateway_inventory=[
            (address, "full", "A", town, None, "", 1)
            for address, town in town_by_address.items()
        ],
        locations=[
            (town, None, town, None, "XX") for town in set(town_by_address.values())
        ],
        rewards=[
            (
                day,
                NEW_YEAR_EPOCH_SECONDS + day * DAY_SECONDS,
                "",
                "A",
                address,
                UNITS_PER_TOKEN,
            )
            for address, town in town_by_address.items()
            for day in (0, 1, 2, 3, 5)
            if (town, day) != ("town 0", 2)
        ],
    )
    outages_df = regional_outages(spark, ledger_dir)
    assert [row[:-1] for row in collect_tuples(outages_df)] == [
        (january_date(3), "XX", None, "town 0", 10, 10, 2.0)
    ]
    assert_matches_sql(outages_df, regional_outages, ledger_dir)


def test_independent_failures_are_not_regional_outages(spark, tmp_path):
    rng = random.Random(1)
    town_by_address = {f"g{n}": f"town {n // 30}" for n in range(3_000)}
    reward_days = [
        (address, day)
        for address in town_by_address
        for day in range(30)
        if rng.random() < 0.85
    ]
    ledger_dir = write_ledger(
        tmp_path,
        blocks=make_noon_blocks(range(31)),
        gateway_inventory=[
            (address, "full", "A", town, None, "", 1)
            for address, town in town_by_address.items()
        ],
        locations=[
            (town, None, town, None, "XX") for town in set(town_by_address.values())
        ],
        rewards=[
            (
                day,
                NEW_YEAR_EPOCH_SECONDS + day * DAY_SECONDS,
                "",
                "A",
                address,
                UNITS_PER_TOKEN,
            )
            for address, day in reward_days
        ],
    )
    assert collect_tuples(regional_outages(spark, ledger_dir)) == []


def test_chain_halt_delayed_reward_and_incomplete_day_are_not_outages(spark, tmp_path):
    reward_days_by_address = {"steady": (0, 1, 3, 4), "flaky": (0, 4, 5)}
    ledger_dir = write_ledger(
        tmp_path,
        blocks=make_noon_blocks([0, 1, 3, 4, 5]),
        gateway_inventory=[
            (address, "full", "A", None, None, "", 1)
            for address in reward_days_by_address
        ],
        rewards=[
            (
                day,
                NEW_YEAR_EPOCH_SECONDS + (day + 9 * (day == 1)) * DAY_SECONDS,
                "",
                "A",
                address,
                UNITS_PER_TOKEN,
            )
            for address, days in reward_days_by_address.items()
            for day in days
        ],
    )
    uptime_df = hotspot_uptime(spark, ledger_dir).select(
        "address", "uptime", "outages", "longest_outage_days"
    )
    assert_same_rows(
        collect_tuples(uptime_df), [("steady", 1.0, 0, 0), ("flaky", 0.5, 1, 2)]
    )


def test_partial_week_does_not_mark_devices_as_stopped(spark, tmp_path):
    reward_days = [
        ("mondays", 0),
        ("mondays", 7),
        ("mondays", 14),
        ("sundays", 6),
        ("sundays", 13),
        ("gone", 3),
    ]
    rewards = [
        (
            day,
            NEW_YEAR_EPOCH_SECONDS + day * DAY_SECONDS,
            "",
            "A",
            address,
            UNITS_PER_TOKEN,
        )
        for address, day in reward_days
    ]
    bridge_df = weekly_reward_bridge(
        spark,
        write_ledger(tmp_path, blocks=make_noon_blocks(range(17)), rewards=rewards),
    )
    expected_decreases = [
        (january_date(8), "stopped", 1, -1.0, True),
        (january_date(15), "pending", 1, -1.0, False),
    ]
    assert_same_rows(
        collect_tuples(bridge_df.filter("hnt_change < 0")), expected_decreases
    )
