"""Test the seven reports against a hand-computed example ledger: values, output files and strict mode."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from blocktally import LedgerError, open_ledger
from blocktally.functions.times import window_from_days
from blocktally.ledger.calendar import resolve_block_ranges
from blocktally.ledger.variables import get_numeric_chain_vars
from blocktally.plans.chain import current_day_span
from blocktally.plans.reports import (
    account_rewards,
    balance,
    block_span,
    hex_rewards,
    hotspots,
    network_rewards,
    supply,
)
from tests.ledgers import UNITS_PER_TOKEN, january_date
from tests.support import (
    assert_same_rows,
    create_df,
    read_json_documents,
    list_part_files,
    collect_tuples,
)


def replacing(spark, folder, **tables):
    return open_ledger(spark, folder).with_tables(
        **{name: create_df(spark, rows, name) for name, rows in tables.items()}
    )


def read_csv_records(folder) -> list[dict]:
    records = []
    for file in list_part_files(folder):
        with file.open(newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_block_span_includes_both_midnights_and_allows_inverted_ranges(
    spark, worked, tmp_path
):
    window_specs = [(1, None), (2, -1), (2, 1), (2, 0), (3, 1), (-1, 1), (5, 1)]
    windows = [
        (window_id, january_date(day), days)
        for window_id, (day, days) in enumerate(window_specs)
    ]
    result = block_span(
        spark, replacing(spark, worked, report_windows=windows), str(tmp_path)
    )
    spans = [row[3:] for row in sorted(collect_tuples(result))]
    assert spans == [(1, 4), (1, 4), (4, 5), (4, 4), (6, 5), (1, None), (None, 7)]
    assert {
        "window_id": 5,
        "blockspan": {"low": 1, "high": None},
        "timespan": {"low": "2023-12-30T00:00:00Z", "high": "2023-12-31T00:00:00Z"},
    } in read_json_documents(tmp_path / "block_span/json")


@pytest.mark.parametrize(
    "clock",
    [
        datetime(2024, 1, 2),
        datetime(2024, 1, 3, 8, 59, tzinfo=timezone(timedelta(hours=9))),
    ],
)
def test_current_day_span_uses_utc_date_of_clock(spark, worked, clock):
    assert collect_tuples(current_day_span(spark, worked, clock=clock)) == [
        (datetime(2024, 1, 2), datetime(2024, 1, 3), 4, 5)
    ]


def test_current_day_span_defaults_to_today(spark, worked):
    assert collect_tuples(current_day_span(spark, worked))[0][2:] == (None, 7)


def test_account_rewards(spark, worked, tmp_path):
    result = account_rewards(spark, worked, str(tmp_path)).filter("request_id = 1")
    assert_same_rows(
        collect_tuples(
            result.select(
                "block",
                "reward_type",
                "validator",
                "hnt",
                "usd_oracle_price",
                "usd_amount",
            )
        ),
        [
            (1, "validator", "g1", 1.0, None, None),
            (2, "securities", None, 0.5, 2.0, 1.0),
            (2, "validator", "g1", 1.5, 2.0, 3.0),
            (3, "validator", None, 0.25, 2.0, 0.5),
            (4, "validator", "g9", 4.0, 2.5, 10.0),
        ],
    )
    output_dir = tmp_path / "account_rewards"
    assert [
        record["validator"] for record in read_json_documents(output_dir / "json")
    ] == ["g1", None, "g1", None, "g9"]
    assert [
        (record["request_id"], record["timestamp"])
        for record in read_csv_records(output_dir / "csv")
    ] == [
        ("2", "2024-01-01T16:00:00Z"),
        ("2", "2024-01-02T12:00:00Z"),
    ]
    (rejected,) = read_json_documents(output_dir / "rejected")
    assert (rejected["request_id"], rejected["output_format"]) == (3, "xlsx")


@pytest.mark.parametrize(
    ("report", "column"), [(account_rewards, "block"), (balance, "position")]
)
def test_output_is_sorted_across_part_files(split, awkward, tmp_path, report, column):
    report(split, awkward, str(tmp_path))
    output_dir = tmp_path / report.__name__
    assert len(list_part_files(output_dir / "json")) > 1
    for records in (
        read_json_documents(output_dir / "json"),
        read_csv_records(output_dir / "csv"),
    ):
        sort_keys = [
            (int(record["request_id"]), int(record[column])) for record in records
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)


def test_hex_rewards_omits_null_avg_but_keeps_other_nulls(spark, worked, tmp_path):
    hex_rewards(spark, worked, str(tmp_path))
    hex_records = [
        record
        for record in read_json_documents(tmp_path / "hex_rewards/json")
        if record.pop("hex") == "8828308281fffff"
    ]
    assert sorted(hex_records, key=lambda record: record["window_id"]) == [
        {"window_id": 1, "amount": 5.5, "count": 2},
        {"window_id": 2, "amount": 5.7, "count": 2, "avg": 2.85},
        {"window_id": 3, "amount": 0.0, "count": 2},
        {"window_id": 4, "amount": None, "count": 2},
    ]


def test_hex_rewards_accepts_window_exceeding_timestamp_range(spark, worked):
    ledger = replacing(spark, worked, report_windows=[(1, january_date(1), 10**15)])
    assert sorted(row[2] for row in collect_tuples(hex_rewards(spark, ledger))) == [
        0.0,
        5.7,
    ]


def test_network_rewards(spark, worked, tmp_path):
    windows = [
        (1, january_date(2), None),
        (2, january_date(2), 0),
        (3, january_date(3), 1),
    ]
    result = network_rewards(
        spark,
        replacing(spark, worked, report_windows=windows),
        str(tmp_path),
        strict=True,
    )
    assert [row[4:] for row in sorted(collect_tuples(result))] == [
        pytest.approx((2.5625, 1.0, 4.0, 10.25, 2.625, 1.328768)),
        (None, 4.0, 4.0, 4.0, 4.0, 0.0),
        (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert {
        "window_id": 2,
        "securities_percent": 0.34,
        "consensus_percent": 0.06,
        "hotspots_online": 2,
        "hotspot_avg_rewards": None,
        "rewards": {"min": 4.0, "max": 4.0, "total": 4.0, "median": 4.0, "stddev": 0.0},
    } in read_json_documents(tmp_path / "network_rewards/json")


def test_numeric_chain_vars_parse_only_finite_decimals(spark):
    cases = {"1.25e-02": 0.0125, " .5 ": 0.5, "-3": -3.0}
    cases |= dict.fromkeys(
        ["", "fast", "NaN", "Infinity", "1e999", "0.3f", "0x1p3", "[1]", None]
    )
    vars_df = create_df(spark, [(repr(raw), raw) for raw in cases], "vars_inventory")
    expected = {repr(raw): parsed for raw, parsed in cases.items()} | {"absent": None}
    assert get_numeric_chain_vars(vars_df, list(expected)) == expected


def test_hotspots_are_written_newest_first(split, worked, tmp_path):
    hotspots(split, worked, str(tmp_path))
    records = read_json_documents(tmp_path / "hotspots/json")
    assert [(record["position"], record["address"]) for record in records] == list(
        enumerate(["g4", "g2", "g3", "g1", "g5"], 1)
    )
    assert "short_street" not in records[1] and records[1]["short_city"] == "SF"
    assert (records[3]["lat"], records[3]["lng"]) == pytest.approx(
        (37.7767023, -122.4184593)
    )
    assert [name for name, value in records[4].items() if value is None] == [
        "location",
        "online",
        "lat",
        "lng",
    ]


def test_supply_sums_peak_balances_and_preserves_request_order(split, worked, tmp_path):
    windows = [
        (window_id, january_date(day), None)
        for window_id, day in enumerate([5, 1, 2, 3, 4, 2, 0])
    ]
    supply(
        split,
        replacing(split, worked, report_windows=windows[::-1]),
        str(tmp_path),
        output_format="CSV",
    )
    assert [
        (record["date"], record["block"], record["hnt"])
        for record in read_csv_records(tmp_path / "supply/csv")
    ] == [
        ("2024-01-05", "7", "13.5"),
        ("2024-01-01", "1", "9.0"),
        ("2024-01-02", "4", "9.0"),
        ("2024-01-03", "5", "10.5"),
        ("2024-01-04", "5", "10.5"),
        ("2024-01-02", "4", "9.0"),
        ("2023-12-31", "", ""),
    ]


def test_balance_uses_max_values_without_forward_fill(spark, worked):
    assert sorted(collect_tuples(balance(spark, worked, strict=True))) == [
        (1, 1, january_date(5), 6, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, 2, january_date(2), 1, 30, 5.0, 2.5, 0.5, 1.0, 3.0),
        (1, 3, january_date(3), 4, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (2, 1, january_date(2), 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (2, 2, january_date(2), 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("report", "tables", "complaint"),
    [
        (block_span, {}, "outside the ledger"),
        (hex_rewards, {}, "outside the ledger"),
        (network_rewards, {}, "outside the ledger"),
        (
            network_rewards,
            {"vars_inventory": [("securities_percent", "most")]},
            "securities_percent",
        ),
        (account_rewards, {}, "no price"),
        (
            account_rewards,
            {"reward_requests": [(1, "A", january_date(8), january_date(9), None)]},
            "outside the ledger",
        ),
        (hotspots, {}, "missing_status"),
        (
            supply,
            {"report_windows": [(1, january_date(0), None)]},
            "before the first block",
        ),
        (
            balance,
            {"balance_requests": [(1, "A", [january_date(9)], None)]},
            "outside the ledger",
        ),
    ],
)
def test_strict_reports_fail_before_writing(
    spark, worked, tmp_path, report, tables, complaint
):
    with pytest.raises(LedgerError, match=complaint):
        report(spark, replacing(spark, worked, **tables), str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_balance_includes_blocks_timestamped_at_first_midnight(spark, worked):
    ledger = replacing(
        spark,
        worked,
        blocks=[
            (1, datetime(2024, 1, 1)),
            (2, datetime(2024, 1, 1)),
            (3, datetime(2024, 1, 1, 5)),
        ],
        accounts=[("A", 2, 7 * UNITS_PER_TOKEN, 9, 0, 0, 0, 0)],
        balance_requests=[(1, "A", [january_date(1)], None)],
    )
    assert collect_tuples(balance(spark, ledger).select("block", "hnt", "dc")) == [
        (1, 7.0, 9)
    ]


def test_overflowing_window_does_not_affect_other_windows(spark, worked):
    windows = [
        (1, january_date(2), 1),
        (2, january_date(2), 10**15),
        (3, january_date(2), -(2**63)),
    ]
    ledger = replacing(spark, worked, report_windows=windows)
    start = datetime(2024, 1, 2)
    expected = [
        (1, start, datetime(2024, 1, 3), 4, 5),
        (2, start, None, 4, 7),
        (3, None, start, 1, 4),
    ]
    assert_same_rows(collect_tuples(block_span(spark, ledger)), expected)
    with pytest.raises(LedgerError, match="beyond all timestamps"):
        block_span(spark, ledger, strict=True)


@pytest.mark.parametrize("start_type", ["timestamp", "timestamp_ntz"])
def test_window_from_timestamp_preserves_time_of_day(spark, start_type):
    # The session time zone switches to daylight saving time between the first two timestamps.
    timestamps = [datetime(2024, 3, day, 15, 30) for day in (9, 10, 11)]
    time_low, time_high = window_from_days("start", F.col("days"))
    windows_df = create_df(
        spark,
        [(timestamps[0], 1), (timestamps[2], -2)],
        f"start {start_type}, days int",
    )
    windows_df = windows_df.select(
        time_low.alias("time_low"), time_high.alias("time_high")
    )
    resolved_df = resolve_block_ranges(
        windows_df, create_df(spark, list(enumerate(timestamps)), "blocks")
    )
    assert_same_rows(
        collect_tuples(resolved_df),
        [(timestamps[0], timestamps[1], 0, 1), (timestamps[0], timestamps[2], 0, 2)],
    )
