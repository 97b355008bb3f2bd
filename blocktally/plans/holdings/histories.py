"""Per-wallet balance history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import timestamp_to_utc_date, month_of
from blocktally.functions.units import EXACT_DECIMAL_TYPE, scale_units
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.states import ASSET_COLUMNS, get_balance_history
from blocktally.operators.asof import MAX_POSITION, MIN_POSITION, IntervalIndex
from blocktally.operators.joins import Lookup
from blocktally.operators.running import (
    distinct_with_running,
    next_non_null,
    previous_non_null,
    running_max,
    running_sum,
    with_running,
)
from blocktally.operators.runs import collapse_runs
from blocktally.storage import checkpoint


def peak_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each funded wallet's peak balance (its contribution to the supply), peak block and maximum drawdown.

    Null balances are skipped and negative balances are treated as 0. ``peak_block`` is the first block at the peak.
    """
    return (
        get_balance_history(
            open_ledger(spark, source)["accounts"],
            best_before=running_max("balance", inclusive=False),
        )
        .fillna({"best_before": 0})
        .groupBy("address")
        .agg(
            F.max("balance").alias("peak"),
            F.expr("max(if(balance > best_before, block, NULL)) AS peak_block"),
            F.max_by("balance", "block").alias("latest"),
            F.expr("greatest(max(best_before - balance), 0) AS max_drawdown"),
        )
        .filter("peak > 0")
    )


def balance_history_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Convert wallet states to validity intervals per asset (SCD Type 2) for point-in-time lookups by block.

    ``to_block`` is exclusive, and null for the current value. Null values are skipped. States are
    compared in wide format, so only the changes are unpivoted.
    """
    states = open_ledger(spark, source)["accounts"]
    previous_values = {
        f"{asset}_before": previous_non_null(column)
        for asset, column in ASSET_COLUMNS.items()
    }
    stack_args = ", ".join(
        f"'{asset}', {column}, {asset}_before"
        for asset, column in ASSET_COLUMNS.items()
    )
    changes = checkpoint(
        distinct_with_running(states, ["address"], "block", **previous_values)
        .selectExpr(
            "address",
            "block AS from_block",
            f"stack({len(ASSET_COLUMNS)}, {stack_args}) AS (asset, amount, before)",
        )
        .filter("amount IS NOT NULL AND NOT amount <=> before")
        .drop("before")
    )
    intervals = with_running(
        changes,
        ["address", "asset"],
        "from_block",
        to_block=next_non_null("from_block"),
    )
    return intervals.select("address", "asset", "from_block", "to_block", "amount")


def average_wallet_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each wallet's monthly minimum and average balance, weighting each balance by its duration in blocks."""
    return monthly_holdings(open_ledger(spark, source), "balance")


def monthly_holdings(ledger: Ledger, column: str) -> DataFrame:
    """Compute ``avg_hnt``, ``min_hnt`` and ``funded_blocks`` per wallet and month for the given balance column.

    Blocks are numbered consecutively, so each weight is a difference of two numbers and balances are never exploded
    to one row per block. A month is one contiguous run of these numbers, or several if timestamps are out of order.
    """
    block_index = _build_block_number_index(ledger["blocks"])
    month_runs = collapse_runs(block_index.rows, [], "number", "month")
    month_index = IntervalIndex(
        month_runs.withColumnsRenamed(
            {"run_first": "valid_from", "run_last": "valid_to"}
        )
    )

    balances = ledger["accounts"].selectExpr("address", "block", f"{column} AS balance")
    numbered_balances = block_index.join(balances, "block").drop("month")
    states = month_index.join(numbered_balances, "number").drop("month")
    latest_states = states.groupBy("address", "number", "run").agg(
        F.expr("greatest(max_by(balance, block), 0) AS balance")
    )
    intervals = with_running(
        latest_states,
        ["address"],
        "number",
        carry_from=states,
        ends=next_non_null("number"),
        last_run=next_non_null("run"),
    )
    intervals_by_run = intervals.selectExpr(
        "address",
        "balance",
        "number",
        "ends",
        f"explode(sequence(run, coalesce(last_run, {month_index.count}))) AS run",
    )
    month_block_counts = month_index.rows.groupBy("month").agg(
        F.expr("sum(valid_to - valid_from + 1) AS month_blocks")
    )
    weight_sql = f"least(coalesce(ends, {MAX_POSITION}), valid_to + 1) - greatest(number, valid_from)"
    return (
        Lookup(month_index.rows.join(month_block_counts, "month"))
        .join(intervals_by_run, ["run"])
        .withColumn("weight", F.expr(weight_sql))
        .filter("weight > 0")
        .groupBy("address", "month")
        .agg(
            (
                scale_units(
                    F.expr(f"sum(cast(balance AS {EXACT_DECIMAL_TYPE}) * weight)")
                )
                / F.max("month_blocks")
            ).alias("avg_hnt"),
            scale_units(
                F.expr("if(sum(weight) < max(month_blocks), 0, min(balance))")
            ).alias("min_hnt"),
            F.expr("sum(if(balance > 0, weight, 0)) AS funded_blocks"),
        )
    )


def _build_block_number_index(blocks: DataFrame) -> IntervalIndex:
    """Build an index mapping a height to the ``number`` and ``month`` of the first block at or above it."""
    block_months = blocks.select(
        "height", month_of(timestamp_to_utc_date()).alias("month")
    )
    numbered_blocks = with_running(
        block_months,
        [],
        "height",
        number=running_sum("1"),
        below=previous_non_null("height"),
    )
    return IntervalIndex(
        numbered_blocks.selectExpr(
            f"coalesce(below + 1, {MIN_POSITION}) AS valid_from",
            "height AS valid_to",
            "number",
            "month",
        )
    )
