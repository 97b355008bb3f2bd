"""Test exports, quarantine output and shared storage."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from blocktally import LedgerError, open_ledger
from blocktally.cli import main
from blocktally.functions.times import day_number
from blocktally.plans.audits import invalid_hotspots, invalid_rewards
from blocktally.plans.maps import daily_hex_rewards
from blocktally.plans.reports import block_span
from blocktally.sinks.editions import Editions
from blocktally.sinks.tables import BatchTable
from blocktally.storage import Folder, job_folder, shared_folder
from tests.ledgers import EDGE_CASE_TEXTS, january_date
from tests.support import list_part_files, collect_tuples

# Additional synthetic strings that are often corrupted during serialization.
HARD_TO_ESCAPE_TEXTS = [
    *EDGE_CASE_TEXTS,
    None,
    '"',
    '""',
    "\\",
    '\\"',
    "\r",
    "end\r",
    "\n",
    "\t",
    " ",
    "nul\0",
    "﻿",
    "{}",
    "x" * 9_999,
]


def test_failed_rerun_preserves_current_version(spark, tmp_path):
    output = Editions(Folder(spark, str(tmp_path)))
    assert output.current() is None and not output.is_made_from(None)
    with output.replacing("monday") as first_version:
        first_version.write_json("total.json", 1)
    with pytest.raises(InterruptedError), output.replacing("tuesday") as failed_version:
        failed_version.write_json("total.json", 2)
        raise InterruptedError
    assert output.current().read_json("total.json") == 1 and output.is_made_from(
        "monday"
    )
    assert output.superseded_folders() == [failed_version.path]


def test_backfill_overwrites_only_requested_partitions(spark, worked, tmp_path):
    def run_and_collect(source, **options):
        return sorted(
            collect_tuples(
                daily_hex_rewards(spark, source, str(tmp_path), **options).select(
                    "day", "amount"
                )
            )
        )

    def list_partition_files(day):
        table = BatchTable.open(
            Folder(spark, str(tmp_path / "daily_hex_rewards/table"))
        )
        return table.read([day_number(day)]).inputFiles()

    ledger = open_ledger(spark, worked)
    assert run_and_collect(ledger) == [(january_date(1), 5.5), (january_date(2), 0.2)]
    original_files = list_partition_files(january_date(1))
    assert {Path(file).parent.name for file in original_files} == {"date=2024-01-01"}
    duplicated_ledger = ledger.with_tables(
        rewards=ledger["rewards"].union(ledger["rewards"])
    )
    assert run_and_collect(duplicated_ledger, days=[january_date(2)]) == [
        (january_date(1), 5.5),
        (january_date(2), 0.4),
    ]
    no_rewards_ledger = ledger.with_tables(rewards=ledger["rewards"].limit(0))
    assert run_and_collect(
        no_rewards_ledger, days=[january_date(2), january_date(3)]
    ) == [(january_date(1), 5.5)]
    assert original_files and list_partition_files(january_date(1)) == original_files
    assert run_and_collect(no_rewards_ledger) == []


def test_concurrent_writer_fails_until_refreshed(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(Folder(spark, str(tmp_path)), "id bigint", "id") for _ in range(2)
    )
    first_writer.write("one", spark.range(1))
    with pytest.raises(LedgerError, match="another run"):
        second_writer.write("other", spark.range(1, 2))
    second_writer.refresh()
    second_writer.write("other", spark.range(1, 2))
    assert sorted(
        collect_tuples(BatchTable.open(Folder(spark, str(tmp_path))).read())
    ) == [(0,), (1,)]


def test_superseded_command_lists_only_replaced_folders(
    spark, worked, tmp_path, capsys
):
    def get_input_dirs(df):
        return {Path(file.removeprefix("file:")).parent for file in df.inputFiles()}

    dirs_before = get_input_dirs(daily_hex_rewards(spark, worked, str(tmp_path)))
    dirs_after = get_input_dirs(
        daily_hex_rewards(spark, worked, str(tmp_path), days=[january_date(2)])
    )
    assert main(["superseded", "--target", str(tmp_path)]) == 0
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert {Path(superseded_dir)} == dirs_before - dirs_after


@pytest.mark.parametrize(
    ("audit", "offender"), [(invalid_hotspots, "echo"), (invalid_rewards, "t1")]
)
def test_strict_audit_writes_quarantine_before_failing(
    spark, worked, tmp_path, audit, offender
):
    with pytest.raises(LedgerError):
        audit(spark, worked, str(tmp_path), strict=True)
    (row,) = collect_tuples(
        spark.read.parquet(str(tmp_path / audit.__name__ / "quarantine"))
    )
    assert offender in row


def test_rejects_target_containing_unrelated_files(spark, worked, tmp_path):
    unrelated_file = tmp_path / "block_span/json/notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(LedgerError, match="choose another target"):
        block_span(spark, worked, str(tmp_path))
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_existing_output_is_not_overwritten(spark, worked, tmp_path):
    block_span(spark, worked, str(tmp_path))
    original_files = list_part_files(tmp_path / "block_span/json")
    with pytest.raises(LedgerError, match="earlier run"):
        block_span(spark, worked, str(tmp_path))
    assert list_part_files(tmp_path / "block_span/json") == original_files


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    first_path, second_path = (job_folder(spark, None, "supply").path for _ in range(2))
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
