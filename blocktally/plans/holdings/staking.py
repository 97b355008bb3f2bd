"""Staking yield."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_to_utc_date,
    month_of,
)
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.earnings import sum_rewards_by_gateway
from blocktally.plans.holdings.histories import monthly_holdings

_MICROS_PER_YEAR = 365 * SECONDS_PER_DAY * MICROS_PER_SECOND


def staking_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each wallet's monthly validator rewards as an annualized yield on its block-weighted average stake.

    Validators are gateways not listed in the inventory. Stakes without rewards and rewards without a stake are both
    included. A month's duration runs from its first block to its last; the yield is null if the stake or duration is 0.
    """
    ledger = open_ledger(spark, source)
    stakes = monthly_holdings(ledger, "staked_balance").filter("avg_hnt > 0")
    validator_rewards = (
        sum_rewards_by_gateway(
            build_block_day_index(ledger["blocks"]).join(
                ledger["rewards"].filter(is_device()), "block"
            ),
            "account",
            month_of("day").alias("month"),
        )
        .join(ledger["gateway_inventory"], "address", "left_anti")
        .groupBy(F.col("account").alias("address"), "month")
        .agg(
            F.count("*").alias("validators"),
            scale_units(F.sum("amount")).alias("reward_hnt"),
        )
    )
    epoch_micros = F.unix_micros("timestamp")
    duration_years = (
        (F.max(epoch_micros) - F.min(epoch_micros)) / _MICROS_PER_YEAR
    ).alias("years")
    month_durations = (
        ledger["blocks"]
        .groupBy(month_of(timestamp_to_utc_date()).alias("month"))
        .agg(duration_years)
    )
    stakes_and_rewards = stakes.selectExpr(
        "address", "month", "avg_hnt AS avg_staked_hnt"
    ).join(validator_rewards, ["address", "month"], "full")
    return (
        stakes_and_rewards.fillna(0)
        .join(F.broadcast(month_durations), "month")
        .selectExpr(
            *stakes_and_rewards.columns,
            "try_divide(reward_hnt, avg_staked_hnt * years) AS annual_yield",
        )
    )
