"""Entry point for running the seven reports, with a manifest and support for resuming interrupted runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blocktally.concurrency import run_concurrently
from blocktally.errors import LedgerError
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.plans.reports.balances import balance
from blocktally.plans.reports.directory import hotspots
from blocktally.plans.reports.hexes import hex_rewards
from blocktally.plans.reports.network import network_rewards
from blocktally.plans.reports.requests import Request, read_responses
from blocktally.plans.reports.spans import block_span
from blocktally.plans.reports.statements import account_rewards
from blocktally.plans.reports.token_supply import supply
from blocktally.plans.reports.totals import SharedScan
from blocktally.sinks.files import parse_format
from blocktally.storage import STAGING_DIR, Folder, job_folder

MANIFEST_SCHEMA = (
    "report string, row_count bigint, control_total double, rejected bigint"
)

_RECEIPT_FILE = "_receipt.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition: its job, its request table and the SQL aggregate used as its control total."""

    job: Callable[..., DataFrame]
    requests: str | None
    control_total: str
    takes_format: bool = False
    can_reject: bool = False
    shares_scan: bool = False


REPORTS = {
    "block_span": Report(block_span, "report_windows", "sum(double(block_high))"),
    "account_rewards": Report(
        account_rewards, "reward_requests", "sum(hnt)", can_reject=True
    ),
    "hex_rewards": Report(
        hex_rewards, "report_windows", "sum(amount)", shares_scan=True
    ),
    "network_rewards": Report(
        network_rewards, "report_windows", "sum(rewards_total)", shares_scan=True
    ),
    "hotspots": Report(hotspots, None, "count_if(online = 'online')"),
    "supply": Report(supply, "report_windows", "sum(hnt)", takes_format=True),
    "balance": Report(balance, "balance_requests", "sum(hnt)", can_reject=True),
}


def report_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
    *,
    request: Request | None = None,
    output_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run reports concurrently, write them to ``target/report_run/<report>`` and return the manifest.

    Reports read the source's request tables unless a single ``request`` is given. ``output_format`` applies
    to ``supply`` and to that request. Arguments are validated before anything is written.

    Each report is staged under ``_drafts/``, moved to its final directory once complete, and then recorded
    in ``manifest/`` with metrics computed by reading its files back. Rerunning with the same target and
    arguments skips completed reports and rebuilds the rest from scratch. Rerunning with a different source,
    table overrides or arguments raises an error.
    """
    names = list(dict.fromkeys(reports))
    unknown = [name for name in names if name not in REPORTS]
    if unknown or not names:
        raise LedgerError(
            f"unknown report(s) {unknown}; expected some of {', '.join(REPORTS)}"
        )
    output_format = parse_format(output_format)
    ledger = open_ledger(spark, source)
    run_args = {
        "source": ledger.identity(),
        "request": repr(request),
        "format": output_format,
        "strict": strict,
    }
    if request is not None:
        tables = {REPORTS[name].requests for name in names} - {None}
        ledger = ledger.with_tables(
            **{table: request.as_table(spark, table, output_format) for table in tables}
        )

    run_dir = job_folder(spark, target, "report_run")
    run_dir.claim(run_args)
    manifest_dir = run_dir / "manifest"
    shared_scan_reports = [
        name
        for name in names
        if REPORTS[name].shares_scan and not (run_dir / name).exists()
    ]
    shared = SharedScan() if len(shared_scan_reports) > 1 else None

    def run_report(name: str) -> None:
        if not (run_dir / name).exists():
            _stage_report(
                ledger, name, run_dir, output_format, strict, shared
            ).publish_as(run_dir / name)
        manifest_dir.write_json(f"{name}.json", _read_manifest_entry(run_dir, name))
        logger.info("finished report %s in %s", name, run_dir.path)

    manifest_files = manifest_dir.names()
    run_concurrently(
        spark,
        [
            partial(run_report, name)
            for name in names
            if f"{name}.json" not in manifest_files
        ],
    )
    return spark.read.schema(MANIFEST_SCHEMA).json(
        [f"{manifest_dir.path}/{name}.json" for name in names]
    )


def _stage_report(
    ledger: Ledger,
    name: str,
    run_dir: Folder,
    output_format: str,
    strict: bool,
    shared: SharedScan | None,
) -> Folder:
    """Write a report and a receipt file with its manifest entry to a new staging directory, and return it."""
    report = REPORTS[name]
    attempt_path = f"{STAGING_DIR}/{uuid.uuid4().hex}"
    staging_dir = run_dir / attempt_path / name
    options = {"output_format": output_format} if report.takes_format else {}
    options |= {"shared": shared} if report.shares_scan else {}
    exported = report.job(
        ledger.spark, ledger, (run_dir / attempt_path).path, strict=strict, **options
    )
    rejected_count = 0
    if report.can_reject:
        exported, rejected_count = read_responses(staging_dir, exported.schema)
    ((row_count, control_total),) = exported.selectExpr(
        "count(*)", f"double({report.control_total})"
    ).collect()
    entry = {
        "report": name,
        "row_count": row_count,
        "control_total": control_total or 0.0,
        "rejected": rejected_count,
    }
    staging_dir.write_json(_RECEIPT_FILE, {"attempt": attempt_path, "entry": entry})
    return staging_dir


def _read_manifest_entry(run_dir: Folder, name: str) -> dict:
    """Return the manifest entry of a published report.

    Object stores move directories file by file, so the report is complete only once its staging directory is gone.
    """
    report_dir = run_dir / name
    receipt = (
        report_dir.read_json(_RECEIPT_FILE)
        if _RECEIPT_FILE in report_dir.names()
        else None
    )
    if receipt is None or (run_dir / receipt["attempt"] / name).exists():
        raise LedgerError(
            f"{report_dir.path} does not hold a whole report; choose another target"
        )
    return receipt["entry"]
