"""GeoJSON export of rewards by hex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.cells import HEX_RESOLUTION, cell_to_string
from blocktally.functions.outlines import (
    longitude_range,
    split_at_antimeridian,
    solid_angle,
    unwrap_longitudes,
)
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import with_earnings
from blocktally.ledger.hotspots import get_hotspots_with_valid_hex
from blocktally.operators.grid import with_corners
from blocktally.sinks.files import export_json
from blocktally.storage import checkpoint, job_folder

# Authalic radius: the radius of a sphere with the same surface area as the Earth.
EQUAL_AREA_RADIUS_KM = 6_371.007181


def hex_map_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export each occupied hex as a GeoJSON feature with its boundary, area, hotspot count and lifetime rewards.

    Hotspots without a valid hex are excluded. The output has one feature per line. A hex that crosses the
    antimeridian is split into a two-part MultiPolygon, and ``west`` then exceeds ``east`` in the returned bounds.
    """
    ledger = open_ledger(spark, source)
    hexes = (
        with_earnings(
            get_hotspots_with_valid_hex(ledger["gateway_inventory"]).select(
                "address", "cell"
            ),
            ledger["rewards"],
        )
        .groupBy("cell")
        .agg(F.count("*").alias("hotspots"), scale_units(F.sum("amount")).alias("hnt"))
    )
    geometries = checkpoint(
        with_corners(hexes, "cell", HEX_RESOLUTION)
        .groupBy(hexes.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(corner, x, y, z, lng, lat))) AS points"
            )
        )
        .select(
            cell_to_string("cell").alias("hex"),
            "hotspots",
            "hnt",
            F.size("points").alias("corners"),
            F.array_min("points.lat").alias("south"),
            F.array_max("points.lat").alias("north"),
            longitude_range(F.sort_array("points.lng")).alias("range"),
            (solid_angle(F.col("points")) * EQUAL_AREA_RADIUS_KM**2).alias("area_km2"),
            unwrap_longitudes(
                F.transform("points", lambda point: F.array(point["lng"], point["lat"]))
            ).alias("outline"),
        )
    )
    polygons = F.transform(
        split_at_antimeridian(F.col("outline")), lambda ring: F.array(ring)
    )
    features = geometries.select(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("MultiPolygon").alias("type"), polygons.alias("coordinates")
        ).alias("geometry"),
        F.struct("hex", "hotspots", "hnt", "area_km2").alias("properties"),
    )
    export_json(features, job_folder(spark, target, "hex_map_export") / "geojson")
    return geometries.select(
        "hex",
        "hotspots",
        "hnt",
        "corners",
        "south",
        "north",
        "range.west",
        "range.east",
        "area_km2",
    )
