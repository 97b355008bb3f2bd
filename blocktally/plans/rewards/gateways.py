"""Per-gateway reward history: lifetime totals, payee changes and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.functions.times import epoch_to_utc_date
from blocktally.functions.units import exact_sum, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import get_payee_intervals
from blocktally.operators.ranking import with_rank
from blocktally.operators.runs import collapse_runs


def gateway_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum and rank the lifetime rewards of every gateway, including the securities marker. Ties share a rank."""
    totals = (
        open_ledger(spark, source)["rewards"]
        .filter("gateway IS NOT NULL")
        .groupBy("gateway")
        .agg(
            F.count("*").alias("entries"),
            F.min("block").alias("first_block"),
            F.max("block").alias("last_block"),
            exact_sum("amount").alias("amount"),
        )
        .withColumn("hnt", scale_units("amount"))
    )
    return with_rank(totals, "amount", "earnings_rank")


def gateway_payee_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each gateway's payee history from its rewards, since the inventory stores only the current owner.

    Returns one row per ``tenure``: a maximal run of the gateway's rewarded blocks with the same payee.
    """
    intervals = get_payee_intervals(open_ledger(spark, source)["rewards"])
    runs = collapse_runs(
        intervals,
        ["gateway"],
        "first_block",
        "account",
        until="last_block",
        sums=["entries", "amount"],
    )
    return runs.selectExpr(
        "gateway",
        "int(run) AS tenure",
        "account",
        "run_first AS first_block",
        "run_last AS last_block",
        "entries",
        "amount",
    )


def reward_spikes(
    spark: SparkSession,
    source: Source,
    *,
    factor: int = 10,
    lookback_days: int = 28,
    min_days: int = 7,
) -> DataFrame:
    """Return the days on which a gateway earned more than ``factor`` times its baseline.

    The baseline is the exact median over the gateway's earning days in the preceding ``lookback_days``, and
    requires at least ``min_days`` of them. The window input has one row per gateway and day, so each frame
    holds at most ``lookback_days`` rows.
    """
    lookback_window = (
        Window.partitionBy("gateway")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    # Bigint arrays are much cheaper than decimal arrays, so the rare sums that overflow 64 bits are collected separately.
    amount_cols = {
        "usual": F.col("as_bigint"),
        "huge": F.expr("if(as_bigint IS NULL, amount, NULL)"),
    }
    median_indices = (f"(baseline_days - {offset}) div 2" for offset in (1, 0))
    twice_median_sql = " + ".join(
        f"coalesce(get(usual, {idx}), get(huge, {idx} - size(usual)))"
        for idx in median_indices
    )
    return (
        open_ledger(spark, source)["rewards"]
        .filter(is_device())
        .groupBy("gateway", epoch_to_utc_date().alias("day"))
        .agg(exact_sum("amount").alias("amount"))
        .filter("amount > 0")
        .withColumn("as_bigint", F.col("amount").try_cast("bigint"))
        .withColumns(
            {
                name: F.sort_array(F.collect_list(col).over(lookback_window))
                for name, col in amount_cols.items()
            }
        )
        .withColumn("baseline_days", F.size("usual") + F.size("huge"))
        .withColumn("two_medians", F.expr(twice_median_sql))
        .filter(f"baseline_days >= {min_days} AND 2 * amount > {factor} * two_medians")
        .select(
            "gateway",
            "day",
            scale_units("amount").alias("hnt"),
            (scale_units("two_medians") / 2).alias("baseline_hnt"),
            "baseline_days",
        )
    )
