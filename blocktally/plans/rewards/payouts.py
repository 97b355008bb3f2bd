"""Payout aggregations. A payout is the set of reward entries with the same ``time``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import device_gateway
from blocktally.functions.times import SECONDS_PER_HOUR, utc_midnight
from blocktally.functions.units import exact_sum, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import resolve_block_ranges
from blocktally.ledger.earnings import compute_payout_statistics
from blocktally.operators.asof import with_range_sums
from blocktally.operators.spreading import estimate_partition_count


def payout_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the total of every payout, with exact distinct counts of its wallets and devices.

    Addresses rarely repeat within a payout, so map-side deduplication would hold nearly all of a task's input
    in memory. Rows are deduplicated after the shuffle instead, with the partition count sized to the row count.
    """
    rewards = open_ledger(spark, source)["rewards"]
    addresses = F.stack(
        F.lit(2), F.lit(True), "account", F.lit(False), device_gateway()
    ).alias("is_wallet", "address")
    distinct_earners = (
        rewards.select("time", addresses)
        .filter("address IS NOT NULL")
        .repartition(
            estimate_partition_count(spark, 2 * rewards.count()), "time", "address"
        )
        .distinct()
    )
    return (
        rewards.select("time", "amount")
        .unionByName(distinct_earners, allowMissingColumns=True)
        .groupBy("time")
        .agg(
            F.timestamp_seconds("time").alias("timestamp"),
            F.count_if(F.isnull("is_wallet")).alias("entries"),
            F.count_if("is_wallet").alias("wallets"),
            F.count_if(~F.col("is_wallet")).alias("gateways"),
            scale_units(exact_sum("amount")).alias("hnt"),
        )
    )


def daily_network_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the network report's payout statistics, plus the mean, for every day. Days without payouts get 0."""
    ledger = open_ledger(spark, source)
    rewards_with_day = ledger.calendar.with_day(ledger["rewards"])
    payouts = rewards_with_day.groupBy("day", "time").agg(
        exact_sum("amount").alias("amount")
    )
    return (
        ledger.calendar.days()
        .select("day")
        .join(compute_payout_statistics(payouts, ["day"]), "day", "left")
        .fillna(0)
    )


def hourly_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the block range and reward totals for every hour of the ledger's UTC days, to detect stalled payouts.

    As in the reports, both bounds are inclusive, so a block timestamped exactly on the hour counts in two hours.
    An hour before the first block or after the last has a missing block bound and null totals.
    """
    ledger = open_ledger(spark, source)
    hours = ledger.calendar.days().withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    hour_start = F.unix_seconds(utc_midnight("day")) + SECONDS_PER_HOUR * F.col("hour")
    windows = hours.select(
        F.timestamp_seconds(hour_start).alias("time_low"),
        F.timestamp_seconds(hour_start + SECONDS_PER_HOUR).alias("time_high"),
    )
    block_totals = (
        ledger["rewards"]
        .groupBy("block")
        .agg(F.count("*").alias("entries"), exact_sum("amount").alias("amount"))
    )
    totals = with_range_sums(
        resolve_block_ranges(windows, ledger["blocks"]),
        "block_low",
        "block_high",
        block_totals,
        "block",
    )
    return totals.withColumn("hnt", scale_units("amount")).drop("amount")
