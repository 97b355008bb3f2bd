"""Test rewards before and after a hotspot's arrival, using ledgers small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from blocktally.ledger import Ledger
from blocktally.operators.running import with_running
from blocktally.plans.fleet import hotspot_arrival_impact
from tests.ledgers import HUGE_AMOUNT
from tests.support import assert_same_rows, create_df, collect_tuples

DAILY_BLOCKS = [(day, datetime(2024, 1, day)) for day in range(1, 31)]


def compute_arrival_impact(spark, hotspots, rewards, blocks=DAILY_BLOCKS):
    tables = {
        "blocks": blocks,
        "gateway_inventory": [
            (address, "full", "A", None, cell, "", first_block)
            for address, cell, first_block in hotspots
        ],
        "rewards": [
            (block, 0, "", "A", gateway, amount) for gateway, block, amount in rewards
        ],
    }
    ledger = Ledger(
        spark,
        tables={
            name: create_df(spark, rows, name).coalesce(2)
            for name, rows in tables.items()
        },
    )
    return collect_tuples(
        hotspot_arrival_impact(spark, ledger).drop("time_low", "time_high")
    )


def test_running_totals_stop_at_end_of_last_window_per_hex(spark, monkeypatch):
    max_block_per_hex = []

    def spy_with_running(df, *args, **kwargs):
        max_block_per_hex.extend(collect_tuples(df.groupBy("hex").max("block")))
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(
        "blocktally.plans.fleet.arrivals.with_running", spy_with_running
    )
    rewards = [(gateway, block, 1) for gateway in "abc" for block in range(1, 31)]
    rows = compute_arrival_impact(
        spark, [("a", "x", 3), ("b", "x", 12), ("c", "y", 5)], rewards
    )
    assert sorted(max_block_per_hex) == [("x", 19), ("y", 12)]
    assert ("b", 7, 12, 19, True, 8, 8) in rows


def test_handles_null_keys_and_duplicate_rows(any_strategy):
    hotspots = [
        ("a", "x", 10),
        ("undated", "x", None),
        (None, "x", 3),
        ("nowhere", None, 24),
        *[("twin", "y", 10)] * 2,
    ]
    rewards = [
        ("a", 10, HUGE_AMOUNT),
        ("a", 10, HUGE_AMOUNT),
        ("a", 11, None),
        ("a", None, 7),
        ("a", 18, 7),
        (None, 10, 7),
    ]
    rewards += [
        ("undated", 2, 1),
        ("undated", 3, 20),
        ("undated", 17, 300),
        ("nowhere", 30, 4),
        ("twin", 12, 1),
    ]
    assert_same_rows(
        compute_arrival_impact(
            any_strategy,
            hotspots,
            rewards,
            [*DAILY_BLOCKS, (None, datetime(2024, 1, 31))],
        ),
        [
            ("a", -7, 3, 10, True, Decimal(2 * HUGE_AMOUNT), Decimal(20)),
            ("a", 7, 10, 17, True, Decimal(2 * HUGE_AMOUNT), Decimal(300)),
            (None, -7, 1, 3, False, Decimal(0), None),
            (None, 7, 3, 10, True, Decimal(0), None),
            ("nowhere", -7, 17, 24, True, Decimal(0), None),
            ("nowhere", 7, 24, 30, True, Decimal(4), None),
            # A duplicate address is credited once per inventory row.
            *[
                ("twin", -7, 3, 10, True, Decimal(0), Decimal(0)),
                ("twin", 7, 10, 17, True, Decimal(2), Decimal(2)),
            ]
            * 2,
        ],
    )
