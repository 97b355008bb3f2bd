"""Reward aggregations by hex. The inventory's hex string is used as is, without validation."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.gateways import normalize_mode
from blocktally.functions.times import day_number, epoch_to_utc_date
from blocktally.functions.units import BASE_UNITS_PER_TOKEN, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import sum_rewards_by_gateway, with_earnings
from blocktally.ledger.hotspots import get_hotspots_with_hex
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import group_quantiles
from blocktally.sinks.tables import BatchTable
from blocktally.storage import job_folder

# Hexes with at least this many hotspots are reported in a single bucket.
TOP_HEX_COUNT = 10


def daily_hex_rewards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill rewards per hex into a table partitioned by day, and return that table.

    ``earning`` counts the hotspots rewarded that day and ``count`` counts all hotspots in the hex. If ``days``
    is given, only those days' blocks are read and only their partitions are overwritten, even if now empty.
    """
    ledger = open_ledger(spark, source)
    hotspots = get_hotspots_with_hex(ledger["gateway_inventory"]).select(
        "address", "hex"
    )
    covered_days = None if days is None else filter(ledger.calendar.covers, days)
    daily_rewards = (
        sum_rewards_by_gateway(
            ledger.calendar.with_day(ledger["rewards"], only=covered_days), "day"
        )
        .join(hotspots, "address")
        .groupBy("hex", "day")
        .agg(
            scale_units(F.sum("amount")).alias("amount"), F.count("*").alias("earning")
        )
        .join(hotspots.groupBy("hex").count(), "hex")
    )
    schema = "day date, hex string, amount double, earning bigint, count bigint"
    table = BatchTable(
        job_folder(spark, target, "daily_hex_rewards") / "table",
        schema,
        "unix_date(day)",
        by_date=True,
    )
    table.write(
        f"run-{uuid.uuid4().hex}",
        daily_rewards,
        replacing=table.partitions if days is None else map(day_number, days),
    )
    return table.read()


def hex_crowding_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, exact median and p90 of lifetime earnings per hotspot, by hex density and hotspot mode."""
    ledger = open_ledger(spark, source)
    hotspots = get_hotspots_with_hex(ledger["gateway_inventory"]).select(
        "address", "hex", "mode"
    )
    hex_density = hotspots.groupBy("hex").agg(
        F.expr(f"int(least(count(*), {TOP_HEX_COUNT})) AS crowding")
    )
    hotspot_earnings = with_earnings(
        Lookup(hex_density).join(hotspots, ["hex"]), ledger["rewards"]
    ).select(
        "crowding",
        normalize_mode().alias("mode"),
        "amount",
        scale_units("amount").alias("hnt"),
    )
    return group_quantiles(
        hotspot_earnings,
        ["crowding", "mode"],
        "hnt",
        F.count("*").alias("hotspots"),
        (scale_units(F.sum("amount")) / F.count("*")).alias("avg_hnt"),
        median_hnt=0.5,
        p90_hnt=0.9,
    )


def hex_reward_trends(
    spark: SparkSession, source: Source, *, min_days: int = 14
) -> DataFrame:
    """Fit a least-squares line to each hex's daily rewards, from its first reward to the ledger's latest.

    Days without rewards count as 0. They add nothing to the sums and the days are consecutive, so the fit has
    a closed form and needs no gap filling. ``r_squared`` is null for a constant series.
    """
    ledger = open_ledger(spark, source)
    hex_window = Window.partitionBy("hex")
    series = (
        sum_rewards_by_gateway(ledger["rewards"], epoch_to_utc_date().alias("day"))
        .join(get_hotspots_with_hex(ledger["gateway_inventory"]), "address")
        .groupBy("hex", "day")
        .agg(F.sum("amount").alias("y"))
        .withColumns(
            {
                "first_day": F.min("day").over(hex_window),
                "total": F.sum("y").over(hex_window),
            }
        )
        .withColumn(
            "n",
            F.datediff(
                ledger["rewards"].agg(epoch_to_utc_date("max(time)")).scalar(),
                "first_day",
            )
            + 1,
        )
        .filter(f"n >= {max(min_days, 2)}")
    )
    # Deviations from the mean are scaled by 2 for x and by n for y so that they stay exact integers.
    moments = series.groupBy("hex", "first_day", "n", "total").agg(
        F.expr("double(total) / n AS mean"),
        F.expr("(pow(n, 3) - n) / 12 AS xx"),
        F.expr("double(sum((2 * datediff(day, first_day) - n + 1) * y)) / 2 AS xy"),
        F.expr(
            "(sum(pow(n * y - total, 2)) + (n - count(*)) * pow(total, 2)) / pow(n, 2) AS yy"
        ),
    )
    return moments.selectExpr(
        "hex",
        "first_day",
        "n AS day_count",
        f"xy / xx / {BASE_UNITS_PER_TOKEN} AS slope",
        f"(mean - xy / xx * (n - 1) / 2) / {BASE_UNITS_PER_TOKEN} AS intercept",
        "try_divide(xy * xy, xx * yy) AS r_squared",
    )
