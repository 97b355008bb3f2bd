"""Jobs that use H3 grid geometry. Only valid cells are used, and cell IDs are parsed case-insensitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.cells import (
    HEX_RESOLUTION,
    cell_ancestor,
    cell_resolution,
    cell_to_string,
)
from blocktally.functions.units import clamp_non_negative, scale_units
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.ledger.earnings import with_earnings
from blocktally.ledger.hotspots import (
    get_hotspots_with_valid_hex,
    get_hotspots_with_valid_location,
)
from blocktally.operators.grid import (
    with_cell,
    with_coordinates,
    with_neighbours,
    with_unit_vector,
)
from blocktally.operators.proximity import with_neighbour_counts
from blocktally.storage import checkpoint, checkpoint_with_metrics


def geocode_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolution and centre of each distinct cell ID in the ledger, or nulls if the ID is invalid."""
    ledger = open_ledger(spark, source)
    inventory_cells = ledger["gateway_inventory"].selectExpr(
        "explode(array(location, location_hex)) AS cell"
    )
    cells = (
        inventory_cells.union(ledger["locations"].select("location"))
        .dropna()
        .distinct()
    )
    return with_coordinates(with_cell(cells, "cell", "index"), "index").select(
        "cell",
        F.isnotnull("index").alias("valid"),
        cell_resolution("index").alias("resolution"),
        "lat",
        "lng",
    )


def hex_zoom_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up hotspot counts and lifetime rewards from hexes to every coarser H3 resolution."""
    return (
        _aggregate_occupied_hexes(open_ledger(spark, source))
        .selectExpr("*", f"explode(sequence(0, {HEX_RESOLUTION})) AS resolution")
        .groupBy("resolution", cell_ancestor("cell", "resolution").alias("cell"))
        .agg(
            F.sum("hotspots").alias("hotspots"),
            F.count("*").alias("hexes"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "resolution",
            cell_to_string("cell").alias("cell"),
            "hotspots",
            "hexes",
            scale_units("amount").alias("hnt"),
        )
    )


def hex_neighbourhood_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Smooth rewards over adjacent hexes to guide placement, including empty hexes that border occupied ones."""
    return (
        with_neighbours(
            _aggregate_occupied_hexes(open_ledger(spark, source)),
            "cell",
            include_self=True,
        )
        .groupBy(cell_to_string("neighbour").alias("hex"))
        .agg(
            F.expr("sum(if(neighbour = cell, hotspots, 0)) AS hotspots"),
            F.sum("hotspots").alias("nearby_hotspots"),
            scale_units(F.sum("amount")).alias("nearby_hnt"),
        )
        .selectExpr("*", "nearby_hnt / nearby_hotspots AS hnt_per_hotspot")
    )


def hex_earning_zones(
    spark: SparkSession, source: Source, *, z_threshold: float = 1.96
) -> DataFrame:
    """Detect statistically significant clusters of high or low earnings per hotspot (Ord and Getis, 1995).

    ``score`` is the Getis-Ord Gi* statistic of log earnings per hotspot, over a hex and its occupied neighbours.
    It is approximately standard normal under spatial randomness, and null if all hexes have the same value or the
    neighbourhood covers them all. ``zone`` is ``high`` or ``low`` where the score is at least ``z_threshold`` from 0.
    """
    hnt_per_hotspot = scale_units(clamp_non_negative("amount")) / F.col("hotspots")
    hex_earnings = _aggregate_occupied_hexes(open_ledger(spark, source)).select(
        "cell", hnt_per_hotspot.alias("per_hotspot")
    )
    log_hnt = F.log1p("per_hotspot")
    hexes, stats = checkpoint_with_metrics(
        hex_earnings,
        size=F.count("*"),
        mean=F.avg(log_hnt),
        deviation=F.stddev_pop(log_hnt),
    )
    nearby_count = F.count("*")
    sampling_factor = F.try_divide(
        nearby_count * (stats.size - nearby_count), F.lit(stats.size - 1)
    )
    standard_error = F.lit(stats.deviation) * F.sqrt(sampling_factor)
    score = F.col("score")
    return (
        with_neighbours(hexes, "cell", include_self=True)
        .groupBy(cell_to_string("neighbour").alias("hex"))
        .agg(
            F.max(
                F.when(F.col("neighbour") == F.col("cell"), F.col("per_hotspot"))
            ).alias("hnt_per_hotspot"),
            nearby_count.alias("nearby_hexes"),
            F.try_divide(F.sum(log_hnt - F.lit(stats.mean)), standard_error).alias(
                "score"
            ),
        )
        .filter(F.isnotnull("hnt_per_hotspot"))
        .withColumn(
            "zone",
            F.when(score >= z_threshold, "high").when(score <= -z_threshold, "low"),
        )
    )


def hotspot_spacing(
    spark: SparkSession, source: Source, *, radius_metres: float = 300.0
) -> DataFrame:
    """Return each hotspot's total and same-owner neighbour counts within ``radius_metres``, and the nearest distance.

    Each hotspot is positioned at its cell centre and exploded into two search scopes: global and per owner.
    """
    hotspots = get_hotspots_with_valid_location(
        open_ledger(spark, source)["gateway_inventory"]
    ).select("address", "owner", "cell")
    points = checkpoint(with_unit_vector(hotspots, "cell")).selectExpr(
        "address",
        "x",
        "y",
        "z",
        "explode(array('everyone', 'owner ' || owner)) AS scope",
    )
    return (
        with_neighbour_counts(points, radius_metres)
        .groupBy("address")
        .agg(
            F.expr("max(neighbours) FILTER (WHERE scope = 'everyone') AS neighbours"),
            F.expr(
                "max(neighbours) FILTER (WHERE scope <> 'everyone') AS own_neighbours"
            ),
            F.min("nearest_metres").alias("nearest_metres"),
        )
    )


def _aggregate_occupied_hexes(ledger: Ledger) -> DataFrame:
    hotspots = with_earnings(
        get_hotspots_with_valid_hex(ledger["gateway_inventory"]), ledger["rewards"]
    )
    return hotspots.groupBy("cell").agg(
        F.count("*").alias("hotspots"), F.sum("amount").alias("amount")
    )
