"""Reward aggregations by payout and by gateway.

Rewards are always aggregated per gateway before being joined to the inventory. Map-side partial aggregation
removes the skew from the busiest gateways, so the join has few rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.functions.units import exact_sum, null_to_zero, scale_units
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import group_quantiles
from blocktally.storage import checkpoint

# Small enough that few devices change owner within a single chunk.
PAYEE_CHUNK_BLOCKS = 8_192


def sum_rewards_by_gateway(
    rewards_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Sum ``amount`` exactly by gateway and ``group_cols``, renaming the gateway to ``address`` as in the inventory."""
    gateway_rewards_df = rewards_df.filter("gateway IS NOT NULL").withColumnRenamed(
        "gateway", "address"
    )
    return gateway_rewards_df.groupBy("address", *group_cols).agg(
        exact_sum("amount").alias("amount")
    )


def with_earnings(inventory_df: DataFrame, rewards_df: DataFrame) -> DataFrame:
    """Add each hotspot's exact total reward ``amount``, or 0 if it has no rewards."""
    return inventory_df.join(
        sum_rewards_by_gateway(rewards_df), "address", "left"
    ).withColumn("amount", null_to_zero("amount"))


def get_payee_intervals(rewards_df: DataFrame) -> DataFrame:
    """Group each device's rewarded blocks into disjoint, not necessarily maximal, intervals with a single payee.

    Returns ``gateway``, ``account``, ``first_block``, ``last_block``, ``entries`` and the exact ``amount``. A chunk
    of blocks in which a device paid only one wallet becomes one interval. Only the few remaining chunks are
    aggregated per block, using the minimum ``account`` as the payee when a block has several.
    """
    keys = ["gateway", "stretch"]
    agg_exprs = [
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
        F.count("*").alias("entries"),
        exact_sum("amount").alias("amount"),
    ]
    device_rewards_df = rewards_df.filter(is_device()).selectExpr(
        "gateway",
        "account",
        "block",
        "amount",
        f"block div {PAYEE_CHUNK_BLOCKS} AS stretch",
    )
    per_wallet_df = checkpoint(
        device_rewards_df.groupBy(*keys, "account").agg(*agg_exprs)
    )
    multi_payee_lookup = Lookup(
        per_wallet_df.groupBy(keys)
        .agg(F.count("*").alias("wallets"))
        .filter("wallets > 1")
    )
    single_payee_df = (
        multi_payee_lookup.join(per_wallet_df, keys, "left")
        .filter("wallets IS NULL")
        .drop("stretch", "wallets")
    )
    per_block_df = (
        multi_payee_lookup.join(device_rewards_df, keys)
        .groupBy("gateway", "block")
        .agg(F.min("account").alias("account"), *agg_exprs)
    )
    return checkpoint(single_payee_df.unionByName(per_block_df.drop("block")))


def compute_payout_statistics(
    payouts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute summary statistics per group from one row per payout with its exact ``amount``.

    Returns the count as ``payouts`` and, in tokens, ``rewards_min``, ``_max``, ``_total``, ``_avg``, ``_median``
    (exact) and ``_stddev`` (sample; 0 for a single payout).
    """
    return group_quantiles(
        payouts_df.select(*group_cols, "amount", scale_units("amount").alias("hnt")),
        group_cols,
        "hnt",
        F.count("*").alias("payouts"),
        F.min("hnt").alias("rewards_min"),
        F.max("hnt").alias("rewards_max"),
        scale_units(F.sum("amount")).alias("rewards_total"),
        (scale_units(F.sum("amount")) / F.count("*")).alias("rewards_avg"),
        scale_units(null_to_zero(F.stddev_samp("amount"))).alias("rewards_stddev"),
        rewards_median=0.5,
    ).select(
        *group_cols,
        "payouts",
        *(
            f"rewards_{stat}"
            for stat in ("min", "max", "total", "avg", "median", "stddev")
        ),
    )
