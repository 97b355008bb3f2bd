"""Daily token price aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import timestamp_to_utc_date
from blocktally.functions.units import exact_sum, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.prices import highest_prices


def daily_price_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily open, high, low, close (OHLC) and average price over blocks that have a price.

    ``reward_weighted_price`` is the average price weighted by the positive rewards in those blocks.
    """
    ledger = open_ledger(spark, source)
    blocks = ledger["blocks"].select(
        F.col("height").alias("block"), timestamp_to_utc_date().alias("day")
    )
    block_rewards = (
        ledger["rewards"]
        .filter("amount > 0")
        .groupBy("block")
        .agg(exact_sum("amount").alias("earned"))
    )
    return (
        highest_prices(ledger["oracle_prices"])
        .join(blocks, "block")
        .withColumn("price", scale_units("price"))
        .join(block_rewards, "block", "left")
        .groupBy("day")
        .agg(
            F.min_by("price", "block").alias("price_open"),
            F.max("price").alias("price_high"),
            F.min("price").alias("price_low"),
            F.max_by("price", "block").alias("price_close"),
            F.avg("price").alias("price_avg"),
            F.expr(
                "sum(double(earned) * price) / double(sum(earned)) AS reward_weighted_price"
            ),
        )
    )
