"""Reward concentration across wallets and monthly validator earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device, reward_type
from blocktally.functions.times import epoch_to_utc_date, month_of, week_of
from blocktally.functions.units import exact_sum, safe_divide, scale_units, usd_value
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.prices import highest_prices
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import with_positions
from blocktally.storage import checkpoint


def reward_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the concentration of positive rewards across wallets, per week and reward type.

    ``herfindahl`` is the sum of the squared wallet shares, and is 1 if a single wallet earns everything.
    ``majority_wallets`` is the minimum number of wallets that together earn more than half of the total.
    """
    group_cols = ["week", "reward_type"]
    wallet_totals = (
        open_ledger(spark, source)["rewards"]
        .filter("amount > 0")
        .groupBy(
            week_of(epoch_to_utc_date()).alias("week"),
            reward_type().alias("reward_type"),
            "account",
        )
        .agg(exact_sum("amount").alias("amount"))
    )
    share = safe_divide(F.col("amount"), F.col("group_total"))
    return (
        with_positions(
            wallet_totals.drop("account"),
            group_cols,
            [F.desc("amount")],
            accumulate="amount",
        )
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("wallets"),
            scale_units(F.max("group_total")).alias("hnt"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("herfindahl"),
            F.expr(
                "min(if(2 * running_total > group_total, position, NULL)) AS majority_wallets"
            ),
        )
    )


def validator_monthly_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each validator's monthly rewards in HNT and USD, along with its participation rate.

    Validators are rewarded gateways that are absent from the hotspot inventory, so they appear in no map or fleet
    report. ``participation`` is the fraction of the month's rewarded blocks in which the validator has an entry.
    """
    ledger = open_ledger(spark, source)
    hotspot_lookup = Lookup(
        ledger["gateway_inventory"].selectExpr(
            "address AS gateway", "true AS is_listed"
        ),
        stored=True,
    )
    # Group non-validator rewards under a null gateway so the same scan also yields each month's rewarded blocks.
    validator = F.when(is_device() & F.isnull("is_listed"), F.col("gateway"))
    block_totals = checkpoint(
        hotspot_lookup.join(
            ledger["rewards"].select("gateway", "time", "block", "amount"),
            ["gateway"],
            "left",
        )
        .groupBy(
            validator.alias("gateway"),
            month_of(epoch_to_utc_date()).alias("month"),
            "block",
        )
        .agg(F.count("*").alias("entries"), exact_sum("amount").alias("amount"))
    )
    monthly_totals = (
        highest_prices(ledger["oracle_prices"])
        .join(block_totals.filter("gateway IS NOT NULL"), "block", "left")
        .groupBy("gateway", "month")
        .agg(
            F.sum("entries").alias("entries"),
            F.count("*").alias("paid_blocks"),
            scale_units(F.sum("amount")).alias("hnt"),
            F.sum(usd_value("amount", "price")).alias("usd_amount"),
        )
    )
    block_counts = Lookup(
        block_totals.groupBy("month").agg(
            F.count_distinct("block").alias("month_blocks")
        )
    )
    return block_counts.join(monthly_totals, ["month"]).selectExpr(
        *monthly_totals.columns, "paid_blocks / month_blocks AS participation"
    )
