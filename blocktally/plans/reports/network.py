"""Network rewards report: payout statistics and the average reward per hotspot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import LedgerError
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import compute_payout_statistics
from blocktally.ledger.variables import get_numeric_chain_vars
from blocktally.operators.segments import BLOCK_RANGE_COLUMNS
from blocktally.plans.reports.requests import resolve_report_windows
from blocktally.plans.reports.totals import SharedScan, segment_totals
from blocktally.sinks.files import export_json
from blocktally.storage import job_folder

# Chain variables for the payout shares that do not go to hotspots.
SHARE_COLUMNS = ("consensus_percent", "securities_percent", "poc_challengers_percent")

_STATISTICS = ("min", "max", "total", "median", "stddev")


def network_rewards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
    shared: SharedScan | None = None,
) -> DataFrame:
    """Summarize the payouts in each window of ``report_windows``. Windows look back one day by default.

    Statistics are computed over the totals per reward time, including securities and null gateways. The online
    count and the shares are current values, regardless of the window. A missing block bound or an invalid
    share raises if ``strict``; otherwise the dependent values are null. Writes one JSON document per window.
    Pass ``shared`` to share one rewards scan with ``hex_rewards`` on the same source.
    """
    ledger = open_ledger(spark, source)
    shares = get_numeric_chain_vars(ledger["vars_inventory"], SHARE_COLUMNS)
    invalid_vars = [name for name, value in shares.items() if value is None]
    if strict and invalid_vars:
        raise LedgerError(
            f"chain variable(s) absent or not a finite number: {', '.join(invalid_vars)}"
        )

    windows = resolve_report_windows(ledger, default_days=-1, strict=strict)
    documents = (
        with_payout_statistics(windows, ledger["rewards"], shared)
        .withColumn("hotspots_online", online_count(ledger["gateway_status"]))
        .select(
            "window_id",
            F.lit(shares["securities_percent"])
            .cast("double")
            .alias("securities_percent"),
            F.lit(shares["consensus_percent"])
            .cast("double")
            .alias("consensus_percent"),
            "hotspots_online",
            reward_per_hotspot(
                "rewards_total", "day_count", shares, "hotspots_online"
            ).alias("hotspot_avg_rewards"),
            F.struct(
                *(F.expr(f"rewards_{name} AS {name}") for name in _STATISTICS)
            ).alias("rewards"),
        )
    )
    exported = export_json(
        documents, job_folder(spark, target, "network_rewards") / "json"
    )
    return exported.selectExpr(
        "* EXCEPT (rewards)",
        *(f"rewards.{name} AS rewards_{name}" for name in _STATISTICS),
    )


def with_payout_statistics(
    windows: DataFrame, rewards: DataFrame, shared: SharedScan | None = None
) -> DataFrame:
    """Add payout statistics for each window's block range: 0 if it has no payouts, null if a bound is missing.

    Rewards are pre-aggregated into payouts before being replicated across overlapping ranges, and identical
    ranges are computed only once.
    """
    totals = segment_totals(windows, rewards, shared)
    payouts = (
        totals.spans.spread(totals.by_time)
        .groupBy(*BLOCK_RANGE_COLUMNS, "time")
        .agg(F.sum("amount").alias("amount"))
    )
    stats = compute_payout_statistics(payouts, BLOCK_RANGE_COLUMNS)
    default_sql = "if(block_low IS NULL OR block_high IS NULL, NULL, 0)"
    stat_exprs = (
        f"coalesce({name}, {default_sql}) AS {name}"
        for name in stats.columns
        if name not in BLOCK_RANGE_COLUMNS
    )
    return windows.join(stats, BLOCK_RANGE_COLUMNS, "left").selectExpr(
        *windows.columns, *stat_exprs
    )


def online_count(gateway_status: DataFrame) -> Column:
    """Return a scalar subquery counting the rows whose status is exactly ``online``, including duplicates."""
    return gateway_status.filter("online = 'online'").groupBy().count().scalar()


def reward_per_hotspot(
    total_col: str, days_col: str, shares: Mapping[str, float | None], online_col: str
) -> Column:
    """Return the hotspot share of the daily total per online hotspot; null for a missing share or zero divisor."""
    hotspot_share = F.lit(1.0)
    for share in shares.values():
        hotspot_share -= F.lit(share)
    return F.try_divide(
        F.try_divide(total_col, F.abs(days_col)) * hotspot_share, online_col
    )
