"""Hex rewards report: rewards aggregated by hex for each requested window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.units import daily_average, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import get_hotspots_with_hex
from blocktally.operators.joins import Lookup
from blocktally.plans.reports.requests import resolve_report_windows
from blocktally.plans.reports.totals import SegmentTotals, SharedScan, segment_totals
from blocktally.sinks.files import export_json
from blocktally.storage import job_folder


def hex_rewards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
    shared: SharedScan | None = None,
) -> DataFrame:
    """Report the rewards and hotspot count of every hex with a hotspot, for each row of ``report_windows``.

    Windows look back one day by default. ``count`` includes idle and offline hotspots, and rewards of
    gateways without a hex are excluded. ``avg`` is the amount per day, for windows longer than a day.
    A window with a missing block bound has null amounts, or raises if ``strict``. Output is written as JSON.
    Pass ``shared`` to share one rewards scan with ``network_rewards`` on the same source.
    """
    ledger = open_ledger(spark, source)
    windows = resolve_report_windows(ledger, default_days=-1, strict=strict)
    totals = hex_totals(windows, ledger["rewards"], ledger["gateway_inventory"], shared)
    amount = scale_units("amount")
    report = totals.select(
        "window_id",
        "hex",
        amount.alias("amount"),
        "count",
        daily_average(amount, F.col("day_count")).alias("avg"),
    )
    output_dir = job_folder(spark, target, "hex_rewards")
    return export_json(report, output_dir / "json", omit_if_null=["avg"])


def hex_totals(
    windows: DataFrame,
    rewards: DataFrame,
    inventory: DataFrame,
    shared: SharedScan | None = None,
) -> DataFrame:
    """Compute the exact ``amount`` and hotspot ``count`` for every window and hex.

    Uses per-hex prefix sums at each segment boundary. A window's amount is the cumulative amount at its last
    segment minus the one before its first, so it needs only two rows per hex regardless of its length.
    """
    totals = segment_totals(windows, rewards, shared)
    window_bounds = totals.spans.locate(windows).selectExpr(
        "window_id",
        "day_count",
        "block_low IS NOT NULL AND block_high IS NOT NULL AS resolved",
        "stack(2, segment_before, -1, segment_last, 1) AS (segment, sign)",
    )
    return (
        Lookup(window_bounds)
        .join(_cumulative_amounts(totals, inventory), ["segment"])
        .groupBy("window_id", "day_count", "hex", "count")
        .agg(F.expr("sum(if(resolved, sign * amount, NULL)) AS amount"))
    )


def _cumulative_amounts(totals: SegmentTotals, inventory: DataFrame) -> DataFrame:
    """Return each hex's ``count`` and cumulative ``amount`` per ``segment``. Segment 0 precedes all rewards."""
    hotspots = get_hotspots_with_hex(inventory).select("address", "hex")
    hotspot_rewards = totals.by_gateway.join(hotspots, "address")
    hex_window = Window.partitionBy("hex").orderBy("segment")
    return (
        hotspots.selectExpr("hex", "0 AS segment", "0 AS amount", "1 AS count")
        .unionByName(
            hotspot_rewards.selectExpr("hex", "segment", "amount", "0 AS count")
        )
        .groupBy("hex", "segment")
        .agg(F.sum("amount").alias("amount"), F.sum("count").alias("count"))
        .withColumns(
            {
                "amount": F.sum("amount").over(hex_window),
                "count": F.sum("count").over(hex_window),
                "unchanged_until": F.lead(
                    "segment", default=totals.spans.segments.count + 1
                ).over(hex_window)
                - 1,
            }
        )
        .select(
            "hex",
            "amount",
            "count",
            F.explode(F.sequence("segment", "unchanged_until")).alias("segment"),
        )
    )
