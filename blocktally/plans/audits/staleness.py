"""Staleness audits for the stored prices and hexes that reports depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.cells import (
    HEX_RESOLUTION,
    cell_ancestor,
    cell_resolution,
    cell_to_string,
)
from blocktally.functions.units import exact_sum, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import with_earnings
from blocktally.ledger.hotspots import get_hotspots_with_valid_location
from blocktally.operators.asof import MAX_POSITION, IntervalIndex
from blocktally.operators.running import next_non_null, with_running


def stale_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how long each oracle price was used to value rewards, and the USD impact of its staleness.

    Returns one row per oracle block that priced a reward, using its highest price. ``oldest_blocks`` is the
    price's maximum age in blocks when used. ``usd_at_stake`` is the change in its rewards' value at the next price.
    """
    ledger = open_ledger(spark, source)
    prices = (
        ledger["oracle_prices"]
        .groupBy("block")
        .agg(scale_units(F.max("price")).alias("usd_price"))
    )
    with_next_price = with_running(
        prices,
        [],
        "block",
        next_block=next_non_null("block"),
        next_usd_price=next_non_null("usd_price"),
    )
    price_intervals = with_next_price.withColumnRenamed(
        "block", "price_block"
    ).selectExpr(
        "*",
        "price_block AS valid_from",
        f"coalesce(next_block - 1, {MAX_POSITION}) AS valid_to",
    )
    return (
        IntervalIndex(price_intervals)
        .join(ledger["rewards"], "block")
        .groupBy("price_block", "next_block", "usd_price", "next_usd_price")
        .agg(
            F.expr("max(block - price_block) AS oldest_blocks"),
            F.count("*").alias("entries"),
            scale_units(exact_sum("amount")).alias("hnt"),
        )
        .selectExpr("*", "hnt * (next_usd_price - usd_price) AS usd_at_stake")
    )


def stale_hex_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the hotspots whose stored hex does not match their location, with the misattributed rewards.

    The hex report groups by the stored string. ``reason`` is ``missing`` if it is null, which excludes the hotspot,
    ``other_case`` if it differs only in letter case, which splits a hex into two groups, and ``other_hex`` otherwise.
    Invalid locations and those coarser than the hex resolution cannot determine a hex and are skipped.
    """
    ledger = open_ledger(spark, source)
    mismatched_df = (
        get_hotspots_with_valid_location(ledger["gateway_inventory"])
        .filter(cell_resolution("cell") >= HEX_RESOLUTION)
        .withColumn("true_hex", cell_to_string(cell_ancestor("cell", HEX_RESOLUTION)))
        .filter("NOT location_hex <=> true_hex")
    )
    reason = (
        F.when(F.isnull("location_hex"), "missing")
        .when(F.lower("location_hex") == F.col("true_hex"), "other_case")
        .otherwise("other_hex")
    )
    return with_earnings(mismatched_df, ledger["rewards"]).select(
        "address",
        "location",
        "location_hex",
        "true_hex",
        reason.alias("reason"),
        scale_units("amount").alias("hnt"),
    )
