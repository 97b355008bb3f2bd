"""Block span report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.ledger import Source, open_ledger
from blocktally.plans.reports.requests import resolve_report_windows
from blocktally.sinks.files import export_json
from blocktally.storage import job_folder


def block_span(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Resolve each window of ``report_windows`` to its first and last block.

    A window covers ``day_count`` days (default 1; negative looks back) from 00:00 UTC on ``report_date``,
    with both bounds inclusive. A bound with no matching block is null, as is a time outside the timestamp
    range; either raises if ``strict``. Writes one JSON document per window.
    """
    windows = resolve_report_windows(
        open_ledger(spark, source), default_days=1, strict=strict
    )
    documents = windows.select(
        "window_id",
        F.expr("struct(block_low AS low, block_high AS high) AS blockspan"),
        F.expr("struct(time_low AS low, time_high AS high) AS timespan"),
    )
    return export_json(
        documents, job_folder(spark, target, "block_span") / "json"
    ).selectExpr(
        "window_id",
        "timespan.low AS time_low",
        "timespan.high AS time_high",
        "blockspan.low AS block_low",
        "blockspan.high AS block_high",
    )
