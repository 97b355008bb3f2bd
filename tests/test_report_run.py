"""Test the report entry point: manifest, argument validation, resuming interrupted runs and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from blocktally import LedgerError, open_ledger
from blocktally.cli import main
from blocktally.plans.reports import REPORTS, Request, report_run, supply
from blocktally.storage import Folder
from tests.ledgers import HUGE_AMOUNT, january_date, make_example_tables, write_ledger
from tests.support import (
    assert_same_rows,
    read_json_documents,
    list_part_files,
    collect_tuples,
)


def test_manifest_lists_all_seven_reports(spark, worked):
    assert_same_rows(
        collect_tuples(report_run(spark, worked)),
        [
            ("block_span", 4, 22.0, 0),
            ("account_rewards", 7, 16.25, 1),
            ("hex_rewards", 8, 11.2, 0),
            ("network_rewards", 4, 26.7, 0),
            ("hotspots", 5, 2.0, 0),
            ("supply", 4, 42.0, 0),
            ("balance", 5, 5.0, 1),
        ],
    )


def test_shared_scan_output_matches_standalone_reports(any_strategy, tmp_path):
    tables = make_example_tables()
    reports = ["hex_rewards", "network_rewards"]
    edge_cases = [
        (2, None, "g1", 3),
        (2, None, None, 5),
        (3, 7, "", 9),
        (3, 8, "g3", None),
        (None, 7, "g1", 1),
    ]
    edge_cases += [(5, 9, "g2", HUGE_AMOUNT)] * 2
    tables["rewards"] += [
        (block, time, "", "A", gateway, amount)
        for block, time, gateway, amount in edge_cases
    ]
    tables["gateway_inventory"] += [
        tables["gateway_inventory"][0],
        ("", "full", "A", None, "blank", None, 1),
    ]
    source = write_ledger(tmp_path / "ledger", **tables)

    def read_output_rows(report_dir):
        documents = read_json_documents(report_dir / "json")
        return [
            (*document.pop("rewards", {}).values(), *document.values())
            for document in documents
        ]

    report_run(any_strategy, source, str(tmp_path), reports)
    for name in reports:
        REPORTS[name].job(any_strategy, source, str(tmp_path))
        assert read_output_rows(tmp_path / name)
        assert_same_rows(
            read_output_rows(tmp_path / "report_run" / name),
            read_output_rows(tmp_path / name),
        )


def test_single_request_overrides_request_tables(spark, worked, tmp_path):
    request = Request((january_date(1), january_date(2)), account="A")
    reports = ["account_rewards", "balance", "supply"]
    manifest = report_run(
        spark, worked, str(tmp_path), reports, request=request, output_format="csv"
    )
    assert sorted(collect_tuples(manifest)) == [
        ("account_rewards", 5, 7.25, 0),
        ("balance", 2, 5.0, 0),
        ("supply", 2, 18.0, 0),
    ]
    assert all(
        list_part_files(tmp_path / "report_run" / report / "csv") for report in reports
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"reports": ["supply", "flow"]},
        {"reports": []},
        {"output_format": "xlsx"},
        {"reports": ["supply", "balance"], "request": Request((january_date(2),))},
    ],
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, worked, tmp_path, arguments
):
    with pytest.raises(LedgerError):
        report_run(spark, worked, str(tmp_path), **arguments)
    assert not list(tmp_path.iterdir())


def test_interrupted_run_resumes_without_duplicates(
    spark, worked, tmp_path, monkeypatch
):
    def fail_after_write(*args, **kwargs):
        supply(*args, **kwargs)
        raise InterruptedError

    run_dir = tmp_path / "report_run"
    reports = ["block_span", "supply"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(
            REPORTS, "supply", replace(REPORTS["supply"], job=fail_after_write)
        )
        report_run(spark, worked, str(tmp_path), reports)
    assert [entry.name for entry in (run_dir / "manifest").glob("*.json")] == [
        "block_span.json"
    ]
    assert not (run_dir / "supply").exists()

    committed_files = list_part_files(run_dir / "block_span/json")
    for _ in range(2):
        manifest = report_run(spark, worked, str(tmp_path), reports)
        assert sorted(collect_tuples(manifest)) == [
            ("block_span", 4, 22.0, 0),
            ("supply", 4, 42.0, 0),
        ]
    assert list_part_files(run_dir / "block_span/json") == committed_files
    assert len(read_json_documents(run_dir / "supply/json")) == 4
    with pytest.raises(LedgerError, match="other arguments"):
        report_run(spark, worked, str(tmp_path), reports, output_format="csv")


def test_moved_report_missing_from_manifest_is_recovered_only_if_complete(
    spark, worked, tmp_path, monkeypatch
):
    original_write_json = Folder.write_json

    def fail_on_manifest_write(folder, name, document):
        if folder.path.endswith("manifest"):
            raise InterruptedError
        original_write_json(folder, name, document)

    run_dir = tmp_path / "report_run"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", fail_on_manifest_write)
        report_run(spark, worked, str(tmp_path), ["block_span", "supply"])
    moved_files = list_part_files(run_dir / "block_span/json")
    assert collect_tuples(report_run(spark, worked, str(tmp_path), ["block_span"])) == [
        ("block_span", 4, 22.0, 0)
    ]
    assert list_part_files(run_dir / "block_span/json") == moved_files

    attempt = Folder(spark, str(run_dir / "supply")).read_json("_receipt.json")[
        "attempt"
    ]
    (run_dir / attempt / "supply").mkdir()
    with pytest.raises(LedgerError, match="whole report"):
        report_run(spark, worked, str(tmp_path), ["supply"])


def test_cli_report_run_and_list_commands(spark, worked, tmp_path, capsys):
    path_args = ["--source", worked, "--target", str(tmp_path)]
    assert (
        main(
            [
                "report",
                "block_span",
                "--dates",
                "2024-01-02",
                "--days",
                "-1",
                "--show",
                "1",
                *path_args,
            ]
        )
        == 0
    )
    (document,) = read_json_documents(tmp_path / "report_run/block_span/json")
    assert document["blockspan"] == {"low": 1, "high": 4}
    assert main(["run", "payout_totals", *path_args]) == 0
    assert spark.read.parquet(str(tmp_path / "payout_totals/table")).count() == 5
    assert main(["list"]) == 0
    assert main(["report", "--format", "xlsx", *path_args]) == 1
    captured = capsys.readouterr()
    assert '"blockspan":{"low":1,"high":4}' in captured.out
    assert (
        "daily_supply: Backfill" in captured.out
        and "unknown output format" in captured.err
    )


def test_job_keyword_parameters_are_exposed_as_cli_options(
    spark, worked, tmp_path, capsys
):
    path_args = ["--source", worked, "--target", str(tmp_path)]
    assert main(["run", "top_holders", "--limit", "1", *path_args]) == 0
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "top_holders/table")).select("address")
    ) == [("A",)]
    assert main(["run", "daily_token_flow", "--asset", "dc", *path_args]) == 0
    assert min(
        collect_tuples(spark.read.parquet(str(tmp_path / "daily_token_flow/table")))
    ) == (january_date(1), 119, 89, 1, 1)
    assert main(["run", "daily_hex_rewards", "--days", "2024-01-02", *path_args]) == 0
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("daily_hex_rewards/**/date=*")
    ] == [f"date={january_date(2)}"]
    assert main(["run", "invalid_rewards", "--strict", *path_args]) == 1
    assert "has no price" in capsys.readouterr().err


def test_rerun_with_different_table_overrides_is_rejected(spark, worked, tmp_path):
    ledger = open_ledger(spark, worked)
    first_ledger, second_ledger = (
        ledger.with_tables(
            report_windows=ledger["report_windows"].filter(f"window_id = {n}")
        )
        for n in "12"
    )
    for _ in range(2):
        assert collect_tuples(
            report_run(spark, first_ledger, str(tmp_path), ["block_span"]).select(
                "row_count"
            )
        ) == [(1,)]
    for other_ledger in (second_ledger, ledger):
        with pytest.raises(LedgerError, match="other arguments"):
            report_run(spark, other_ledger, str(tmp_path), ["block_span"])
