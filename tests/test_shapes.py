"""Test that H3 cell boundaries match a published example and tile the globe."""

from __future__ import annotations

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from blocktally.functions.outlines import (
    longitude_range,
    split_at_antimeridian,
    solid_angle,
    unwrap_longitudes,
)
from blocktally.operators.grid import with_cell, with_corners
from blocktally.plans.maps import hex_map_export
from tests.ledgers import make_h3_index
from tests.support import create_df, read_json_documents, collect_tuples


def compute_cell_corners(spark, h3_indexes, resolution):
    valid_df = with_cell(
        create_df(spark, [(h3_index,) for h3_index in h3_indexes], "text string"),
        "text",
    ).filter("cell IS NOT NULL")
    points = F.expr(
        "sort_array(collect_list(struct(corner, x, y, z, lng, lat))) AS points"
    )
    return (
        with_corners(valid_df, "cell", resolution)
        .groupBy("cell")
        .agg(points)
        .checkpoint()
    )


def signed_planar_area(ring) -> float:
    """Return the shoelace area of a closed ring, positive if it is counter-clockwise."""
    assert ring[0] == ring[-1] and all(-180 <= lng <= 180 for lng, _ in ring)
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring)) / 2


def test_cell_corners_match_published_h3_example(spark):
    bound_exprs = (
        f"{func}(points.{axis})"
        for axis in ("lat", "lng")
        for func in ("array_min", "array_max")
    )
    (bounds,) = collect_tuples(
        compute_cell_corners(spark, ["85283473fffffff"], 5).selectExpr(*bound_exprs)
    )
    assert bounds == pytest.approx(
        (37.263197975, 37.428341186, -122.090428929, -121.862223289), abs=1e-8
    )


def test_cells_at_one_resolution_tile_sphere_and_lng_lat_plane(spark):
    cells_df = compute_cell_corners(
        spark,
        [
            make_h3_index(base, f"{a}{b}")
            for base in range(122)
            for a in range(7)
            for b in range(7)
        ],
        2,
    )
    outline = unwrap_longitudes(
        F.transform("points", lambda point: F.array(point["lng"], point["lat"]))
    )
    metric_cols = (
        F.size("points"),
        solid_angle(F.col("points")),
        longitude_range(F.sort_array("points.lng")),
    )
    rows = collect_tuples(
        cells_df.withColumn("outline", outline)
        .checkpoint()
        .select(*metric_cols, split_at_antimeridian(F.col("outline")))
    )
    assert [num_corners for num_corners, *_ in rows].count(5) == 12
    assert sum(angle for _, angle, _, _ in rows) == pytest.approx(4 * math.pi)
    areas = [signed_planar_area(ring) for *_, rings in rows for ring in rings]
    assert min(areas) > 0 and sum(areas) == pytest.approx(360 * 180)
    assert all(
        (lng_range["west"] > lng_range["east"]) == (len(rings) == 2)
        for _, _, lng_range, rings in rows
        if lng_range["gap"] > 180
    )


def test_hex_map_export_writes_one_feature_per_occupied_hex(spark, worked, tmp_path):
    rows = sorted(hex_map_export(spark, worked, str(tmp_path)).collect())
    assert [row[:4] for row in rows] == [
        ("8828308281fffff", 2, 5.7, 6),
        ("8828308283fffff", 1, 0.0, 6),
    ]
    features = {
        feature["properties"]["hex"]: feature
        for feature in read_json_documents(tmp_path / "hex_map_export/geojson")
    }
    for row in rows:
        assert features[row.hex]["properties"] == {
            name: row[name] for name in ("hex", "hotspots", "hnt", "area_km2")
        }
        ((ring,),) = features[row.hex]["geometry"]["coordinates"]
        longitudes, latitudes = zip(*ring)
        assert row[4:8] == (
            min(latitudes),
            max(latitudes),
            min(longitudes),
            max(longitudes),
        )
        assert row.area_km2 == pytest.approx(
            signed_planar_area(ring) * 111.195**2 * math.cos(math.radians(row.south)),
            rel=1e-3,
        )
