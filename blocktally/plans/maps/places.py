"""Reward aggregations by city, state and country. Names are matched exactly, and null forms its own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.cells import HEX_RESOLUTION, cell_ancestor, cell_resolution
from blocktally.functions.times import epoch_to_utc_date, month_of
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import sum_rewards_by_gateway, with_earnings
from blocktally.ledger.hotspots import (
    PLACE_LEVELS,
    PLACE_COLUMNS,
    get_hotspots_with_valid_location,
    with_place,
)
from blocktally.operators.grid import with_cell
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import group_quantiles, top_n_per_group


def place_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up hotspots, owners and lifetime rewards (total and exact median) by city, state, country and world."""
    ledger = open_ledger(spark, source)
    hotspots = with_earnings(
        with_place(ledger["gateway_inventory"], ledger["locations"]), ledger["rewards"]
    )
    hotspots_by_level = hotspots.selectExpr(
        """stack(4, 'city', country, state, city,
                    'state', country, state, NULL,
                    'country', country, NULL, NULL,
                    'world', NULL, NULL, NULL) AS (level, country, state, city)""",
        "owner",
        "amount",
    )
    return group_quantiles(
        hotspots_by_level.withColumn("earned", scale_units("amount")),
        ["level", *PLACE_LEVELS],
        "earned",
        F.count("*").alias("hotspots"),
        F.count_distinct("owner").alias("owners"),
        scale_units(F.sum("amount")).alias("hnt"),
        median_hnt=0.5,
    )


def top_hotspots_by_city(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the top-earning hotspots per city and month, breaking ties by ascending address."""
    ledger = open_ledger(spark, source)
    hotspots = with_place(ledger["gateway_inventory"], ledger["locations"]).filter(
        "city IS NOT NULL"
    )
    monthly = sum_rewards_by_gateway(
        ledger["rewards"], month_of(epoch_to_utc_date()).alias("month")
    ).join(hotspots, "address")
    top_hotspots = top_n_per_group(
        monthly, ["month", *PLACE_LEVELS], [F.desc("amount"), "address"], limit
    )
    return top_hotspots.select(
        "month",
        "address",
        *PLACE_LEVELS,
        "position",
        "name",
        scale_units("amount").alias("hnt"),
    )


def inferred_places(
    spark: SparkSession, source: Source, *, min_resolution: int = 5
) -> DataFrame:
    """Impute a city for each hotspot that has a valid location but no city, so reports by place can include it.

    Picks the most frequent place among geocoded cells in the hotspot's hex, falling back to the smallest parent
    cell that has any, down to ``min_resolution`` (5 is about 250 square kilometres). Ties are broken
    alphabetically. ``confidence`` is the selected place's share of the ``votes``, one per geocoded cell.
    """
    ledger = open_ledger(spark, source)
    geocoded = (
        ledger["locations"]
        .withColumnsRenamed(PLACE_COLUMNS)
        .filter(F.isnotnull("city"))
    )
    top_place_by_area = (
        _explode_parent_cells(with_cell(geocoded, "location"), min_resolution)
        .groupBy("area", *PLACE_LEVELS)
        .agg(F.count("*").alias("votes"))
        .groupBy("area")
        .agg(
            F.min(F.struct(-F.col("votes"), *PLACE_LEVELS)).alias("place"),
            F.sum("votes").alias("votes"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    missing_city = with_place(
        get_hotspots_with_valid_location(ledger["gateway_inventory"]),
        ledger["locations"],
    ).filter(F.isnull("city"))
    return (
        Lookup(top_place_by_area)
        .join(
            _explode_parent_cells(
                missing_city.select("address", "cell"), min_resolution
            ),
            ["area"],
        )
        .groupBy("address")
        .agg(
            F.max(F.struct("resolution", "place", "votes", "confidence")).alias(
                "finest"
            )
        )
        .select("address", "finest.*")
        .select(
            "address",
            *(f"place.{level}" for level in PLACE_LEVELS),
            "resolution",
            "votes",
            "confidence",
        )
    )


def _explode_parent_cells(df: DataFrame, min_resolution: int) -> DataFrame:
    """Emit one row per parent cell (``area``) of ``cell``, from ``min_resolution`` to ``HEX_RESOLUTION``."""
    return (
        df.withColumn(
            "resolution",
            F.explode(F.sequence(F.lit(min_resolution), F.lit(HEX_RESOLUTION))),
        )
        .filter(F.col("resolution") <= cell_resolution("cell"))
        .withColumn("area", cell_ancestor("cell", "resolution"))
    )
