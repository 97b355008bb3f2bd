"""Map dates and timestamps to block heights."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import (
    timestamp_to_utc_date,
    utc_midnight,
    window_from_days,
)
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import find_nearest_blocks
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint


def current_day_span(
    spark: SparkSession, source: Source, *, clock: datetime | None = None
) -> DataFrame:
    """Return a single row with the block range of the UTC day containing ``clock``.

    ``clock`` defaults to the current time, and a naive datetime is treated as UTC. The range covers the whole day,
    including blocks with a timestamp after ``clock``.
    """
    clock = clock or datetime.now(timezone.utc)
    today = (clock.astimezone(timezone.utc) if clock.tzinfo else clock).date()
    time_low, time_high = window_from_days(F.expr(f"DATE'{today}'"), F.lit(1))
    timestamp = F.col("timestamp")
    sort_key = F.struct("timestamp", "height")
    return open_ledger(spark, source)["blocks"].select(
        time_low.alias("time_low"),
        time_high.alias("time_high"),
        F.min_by("height", F.when(timestamp >= time_low, sort_key)).alias("block_low"),
        F.max_by("height", F.when(timestamp <= time_high, sort_key)).alias(
            "block_high"
        ),
    )


def daily_block_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the block range of every UTC day in the ledger, including days without blocks.

    ``shared_blocks`` counts blocks timestamped exactly at the midnight ending the day. Reports count them in both days.
    """
    ledger = open_ledger(spark, source)
    block_counts = (
        ledger["blocks"]
        .withColumn("stamped_on", timestamp_to_utc_date())
        .withColumn("shared", F.col("timestamp") == utc_midnight("stamped_on"))
        .selectExpr(
            "stack(2, stamped_on, true, false, stamped_on - 1, false, shared) AS (day, inside, at_close)"
        )
        .groupBy("day")
        .agg(
            F.count_if("inside").alias("block_count"),
            F.count_if("at_close").alias("shared_blocks"),
        )
    )
    return (
        ledger.calendar.days()
        .join(block_counts, "day", "left")
        .fillna(0, ["block_count", "shared_blocks"])
    )


def boundary_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest blocks before and after each reward time, and count the rewards recorded in neither block.

    Reports filter rewards by block, so ``entries_elsewhere`` may be reported on a different day than their timestamp.
    """
    ledger = open_ledger(spark, source)
    reward_time = F.timestamp_seconds("time").alias("instant")
    reward_counts = checkpoint(
        ledger["rewards"]
        .groupBy("time", "block")
        .agg(reward_time, F.count("*").alias("entries"))
    )
    return (
        Lookup(find_nearest_blocks(reward_counts, ledger["blocks"]))
        .join(reward_counts, ["instant"])
        .groupBy("time", "block_before", "block_after")
        .agg(
            F.sum("entries").alias("entries"),
            F.expr(
                "sum(if(block <=> block_before OR block <=> block_after, 0, entries)) AS entries_elsewhere"
            ),
        )
    )
