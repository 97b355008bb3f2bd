"""Fleet health: per-owner summaries and idle hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import SECONDS_PER_DAY
from blocktally.functions.units import null_to_zero, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import sum_rewards_by_gateway
from blocktally.ledger.hotspots import get_online_addresses
from blocktally.storage import checkpoint


def owner_fleet_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each owner's fleet: size, online hotspots, hexes covered, earnings and top-earning hotspot.

    ``fleet_hnt`` is the hotspots' lifetime earnings, and ``owner_hnt`` is the portion paid to the current owner.
    """
    ledger = open_ledger(spark, source)
    account_rewards = checkpoint(sum_rewards_by_gateway(ledger["rewards"], "account"))
    hotspot_rewards = account_rewards.groupBy("address").agg(
        F.sum("amount").alias("earned")
    )
    online_hotspots = get_online_addresses(ledger["gateway_status"]).withColumn(
        "online", F.lit(True)
    )
    return (
        ledger["gateway_inventory"]
        .join(
            account_rewards.selectExpr("address", "account AS owner", "amount AS kept"),
            ["address", "owner"],
            "left",
        )
        .join(hotspot_rewards, "address", "left")
        .join(online_hotspots, "address", "left")
        .groupBy("owner")
        .agg(
            F.count("*").alias("hotspots"),
            F.count("online").alias("online_hotspots"),
            F.count_distinct("location_hex").alias("hexes"),
            scale_units(null_to_zero(F.sum("earned"))).alias("fleet_hnt"),
            scale_units(null_to_zero(F.sum("kept"))).alias("owner_hnt"),
            F.expr(
                "min_by(address, struct(-coalesce(earned, 0), address)) AS best_hotspot"
            ),
        )
    )


def idle_online_hotspots(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Find online hotspots that have never earned, or earned nothing in the ``days`` before the latest block.

    These hotspots lower the average reward per hotspot in the network report.
    """
    ledger = open_ledger(spark, source)
    latest_block_time = (
        ledger["blocks"].selectExpr("unix_seconds(max(timestamp))").scalar()
    )
    last_reward_times = (
        ledger["rewards"]
        .filter("amount > 0")
        .groupBy(F.expr("gateway AS address"))
        .agg(F.max("time").alias("time"))
    )
    return (
        ledger["gateway_inventory"]
        .join(get_online_addresses(ledger["gateway_status"]), "address")
        .join(last_reward_times, "address", "left")
        .withColumn("idle_seconds", latest_block_time - F.col("time"))
        .filter(f"time IS NULL OR idle_seconds > {days * SECONDS_PER_DAY}")
        .selectExpr(
            "address",
            "owner",
            "timestamp_seconds(time) AS last_earned",
            f"idle_seconds div {SECONDS_PER_DAY} AS idle_days",
        )
    )
