"""Wallet state queries on the ``accounts`` history: point-in-time balances, range aggregates and balance changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blocktally.functions.units import (
    clamp_non_negative,
    exact_sum,
    null_to_zero,
    scale_units,
)
from blocktally.operators.running import (
    RunningMeasure,
    distinct_with_running,
    previous_non_null,
)
from blocktally.operators.segments import Segments

# Maps each asset's report name to its ``accounts`` column, in the column order of the balance report.
ASSET_COLUMNS = {
    "dc": "dc_balance",
    "hnt": "balance",
    "mobile": "mobile_balance",
    "iot": "iot_balance",
    "hst": "security_balance",
    "staked_hnt": "staked_balance",
}


def get_balance_history(accounts: DataFrame, **measures: RunningMeasure) -> DataFrame:
    """Return deduplicated ``address``, ``block`` and ``balance`` rows, dropping null balances and clamping negatives to 0.

    Adds running ``measures`` over each wallet's history; see ``distinct_with_running``.
    """
    balances = accounts.filter("balance IS NOT NULL").select(
        "address", "block", clamp_non_negative("balance").alias("balance")
    )
    return distinct_with_running(balances, ["address"], "block", **measures)


def get_balance_changes(accounts: DataFrame) -> DataFrame:
    """Extend ``get_balance_history`` with the previous balance as ``before`` (initially 0) and the ``change``."""
    history = get_balance_history(accounts, before=previous_non_null("balance"))
    return history.fillna({"before": 0}).withColumn(
        "change", F.expr("balance - before")
    )


def get_daily_max_balances(daily_states: DataFrame) -> DataFrame:
    """Return the maximum of each of the six balance columns, computed independently, per ``address`` and ``day``."""
    return daily_states.groupBy("address", "day").agg(
        *(F.max(column).alias(column) for column in ASSET_COLUMNS.values())
    )


def reported_balance_columns() -> dict[str, Column]:
    """Return the six balance expressions by report name. Nulls and negatives become 0; all but ``dc`` are scaled."""
    return {
        asset: (
            clamp_non_negative(column)
            if asset == "dc"
            else scale_units(clamp_non_negative(column))
        )
        for asset, column in ASSET_COLUMNS.items()
    }


def get_holdings_as_of(
    accounts: DataFrame, cutoffs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each wallet's latest state as of each ``cutoff`` block in ``cutoffs``, with no lookback limit.

    The result has the columns of ``cutoffs``, ``address``, ``state_block`` and ``columns``, with null and negative
    values replaced by 0. ``cutoffs`` comes from the calendar and has at most one row per day.
    """
    segments = Segments.at(cutoffs)
    return forward_fill(
        _get_latest_segment_states(accounts, segments, columns), segments, cutoffs
    )


def forward_fill(
    segment_states: DataFrame, segments: Segments, cutoffs: DataFrame
) -> DataFrame:
    """Forward-fill each wallet's ``segment`` row to every cutoff until its next row, adding the ``cutoffs`` columns."""
    last_segment = (
        F.lead("segment", default=segments.count + 1).over(_segment_window()) - 1
    )
    filled = (
        segment_states.withColumn("last_segment", last_segment)
        .withColumn("segment", F.explode(F.sequence("segment", "last_segment")))
        .drop("last_segment")
    )
    segment_cutoffs = cutoffs.withColumn("segment", segments.ending_at("cutoff"))
    return filled.join(F.broadcast(segment_cutoffs), "segment").drop("segment")


def compute_peak_supply(accounts: DataFrame, segments: Segments) -> DataFrame:
    """Count the ``wallets`` ever funded as of each segment's ``cutoff`` and sum their peak balances as ``peak_total``.

    Each wallet contributes only the increases in its running maximum, so a single pass covers all cutoffs.
    """
    funded = segments.label(accounts.filter("balance > 0"))
    peaks = funded.groupBy("address", "segment").agg(F.max("balance").alias("peak"))
    previous_peak = F.max("peak").over(
        _segment_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = peaks.withColumn("before", previous_peak).select(
        "segment",
        F.isnull("before").cast("int").alias("wallets"),
        clamp_non_negative(F.col("peak") - null_to_zero("before")).alias("peak_total"),
    )
    return _compute_cumulative_totals(deltas, segments)


def compute_held_supply(accounts: DataFrame, segments: Segments) -> DataFrame:
    """Compute ``holders``, ``held_total`` and ``staked_total`` from the latest states as of each segment's ``cutoff``.

    Summing per-wallet deltas instead of balances avoids generating a row per cutoff for inactive wallets.
    """
    measures = {
        "holders": (F.col("balance") > 0).cast("int"),
        "held_total": F.col("balance"),
        "staked_total": F.col("staked_balance"),
    }
    delta_exprs = (
        (value - F.lag(value, default=0).over(_segment_window())).alias(name)
        for name, value in measures.items()
    )
    deltas = _get_latest_segment_states(
        accounts, segments, ["balance", "staked_balance"]
    ).select("segment", *delta_exprs)
    return _compute_cumulative_totals(deltas, segments)


def _segment_window() -> WindowSpec:
    """Return a per-wallet window ordered by segment. It holds at most one row per segment, regardless of state count."""
    return Window.partitionBy("address").orderBy("segment")


def _get_latest_segment_states(
    accounts: DataFrame, segments: Segments, columns: Sequence[str]
) -> DataFrame:
    latest_exprs = (
        F.expr(f"greatest(max_by({column}, block), 0) AS {column}")
        for column in columns
    )
    return (
        segments.label(accounts)
        .groupBy("address", "segment")
        .agg(F.max("block").alias("state_block"), *latest_exprs)
    )


def _compute_cumulative_totals(deltas: DataFrame, segments: Segments) -> DataFrame:
    """Compute exact cumulative sums of ``deltas`` at each ``cutoff``. The global window has only one row per segment."""
    measure_names = [name for name in deltas.columns if name != "segment"]
    zero_rows = deltas.sparkSession.range(
        1, segments.count + 1, numPartitions=1
    ).selectExpr("int(id) AS segment", *(f"0 AS {name}" for name in measure_names))
    running_totals = (
        F.sum(name).over(Window.orderBy("segment")).alias(name)
        for name in measure_names
    )
    return (
        deltas.unionByName(zero_rows)
        .groupBy("segment")
        .agg(*(exact_sum(name).alias(name) for name in measure_names))
        .select(segments.end_of("segment").alias("cutoff"), *running_totals)
    )
