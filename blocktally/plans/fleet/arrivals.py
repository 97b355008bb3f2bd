"""Impact of a new hotspot on the rewards in its hex."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import window_from_days
from blocktally.functions.units import EXACT_DECIMAL_TYPE, exact_sum
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import resolve_block_ranges
from blocktally.operators.asof import MIN_POSITION, IntervalIndex, to_validity_intervals
from blocktally.operators.joins import Lookup
from blocktally.operators.running import running_sum, with_running
from blocktally.storage import checkpoint

_WINDOW_KEYS = ["address", "day_count"]


def hotspot_arrival_impact(
    spark: SparkSession, source: Source, *, day_counts: Sequence[int] = (-7, 7)
) -> DataFrame:
    """Compare the rewards of each hotspot and of the other hotspots in its hex before and after it was added.

    The arrival time is the timestamp of the latest block at or below ``first_block``; hotspots with no such block are
    excluded. Each value in ``day_counts`` defines a window relative to that time, which is ``complete`` if it lies
    within the chain's time range. Amounts are exact base units, and ``others_amount`` is null if the hex is null.
    """
    ledger = open_ledger(spark, source)
    blocks = ledger["blocks"]
    rewards = ledger["rewards"].selectExpr("gateway AS address", "block", "amount")
    hotspots = ledger["gateway_inventory"].selectExpr(
        "address", "location_hex AS hex", "first_block"
    )
    time_low, time_high = window_from_days("timestamp", F.col("day_count"))
    time_ranges = (
        IntervalIndex(to_validity_intervals(blocks, "height"))
        .join(hotspots, "first_block")
        .withColumn("day_count", F.explode(F.lit(sorted(set(day_counts)))))
        .select(
            "address",
            "hex",
            "day_count",
            time_low.alias("time_low"),
            time_high.alias("time_high"),
        )
    )
    windows = checkpoint(resolve_block_ranges(checkpoint(time_ranges), blocks))
    min_time, max_time = (
        blocks.agg(agg_func("timestamp")).scalar() for agg_func in (F.min, F.max)
    )
    return windows.join(
        _sum_window_rewards(windows, hotspots, rewards), _WINDOW_KEYS, "left"
    ).select(
        *windows.drop("hex").columns,
        ((F.col("time_low") >= min_time) & (F.col("time_high") <= max_time)).alias(
            "complete"
        ),
        F.expr(f"cast(coalesce(own, 0) AS {EXACT_DECIMAL_TYPE}) AS own_amount"),
        F.expr(
            f"cast(in_hex - coalesce(own, 0) AS {EXACT_DECIMAL_TYPE}) AS others_amount"
        ),
    )


def _sum_window_rewards(
    windows: DataFrame, hotspots: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Sum the rewards in each window for the hotspot (``own``) and for its entire hex (``in_hex``).

    ``in_hex`` is computed as the difference of two running totals to avoid a self-join on hotspots.
    """
    boundaries = windows.filter("hex IS NOT NULL").selectExpr(
        *_WINDOW_KEYS,
        "hex",
        "stack(2, least(block_low - 1, block_high), -1, block_high, 1) AS (block, sign)",
    )
    attributed_rewards = checkpoint(
        _attribute_rewards(windows, boundaries, hotspots, rewards)
    )
    block_totals = checkpoint(
        attributed_rewards.filter("hex IS NOT NULL")
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("hex", "block")
        .agg(exact_sum("amount").alias("amount"), F.expr("count(sign) > 0 AS is_end"))
    )
    running_totals = with_running(
        block_totals, ["hex"], "block", so_far=running_sum("amount")
    )
    boundary_totals = Lookup(
        running_totals.filter("is_end").select("hex", "block", "so_far")
    )
    return (
        boundary_totals.join(boundaries, ["hex", "block"])
        .unionByName(attributed_rewards.filter("hex IS NULL"), allowMissingColumns=True)
        .groupBy(_WINDOW_KEYS)
        .agg(
            exact_sum("amount").alias("own"),
            F.expr("sum(if(sign > 0, so_far, -so_far)) AS in_hex"),
        )
    )


def _attribute_rewards(
    windows: DataFrame, boundaries: DataFrame, hotspots: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Return one row per reward and aggregate that its ``amount`` contributes to, using a single join.

    Each row is keyed either by a window of the reward's hotspot or by its ``hex``; the other keys are null.
    A hex's running total is never read past the last of its window ``boundaries``, so later rewards are excluded.
    """
    hex_upper_bounds = Lookup(
        boundaries.groupBy("hex").agg(F.max("block").alias("block_high"))
    )
    hex_ranges = hex_upper_bounds.join(
        hotspots.select("address", "hex"), ["hex"]
    ).withColumn("block_low", F.lit(MIN_POSITION))
    block_ranges = windows.select(*_WINDOW_KEYS, "block_low", "block_high").unionByName(
        hex_ranges, allowMissingColumns=True
    )
    return (
        Lookup(block_ranges)
        .join(rewards, ["address"])
        .filter("block BETWEEN block_low AND block_high")
        .selectExpr(
            "if(hex IS NULL, address, NULL) AS address",
            "day_count",
            "hex",
            "block",
            "amount",
        )
    )
