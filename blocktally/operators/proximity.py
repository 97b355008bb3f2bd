"""Exact fixed-radius neighbour counts on the globe, without enumerating neighbour pairs.

Space is partitioned into a hierarchy of boxes, each summarized by its bounding box and point count. For each site
(distinct location), a box entirely inside the radius is counted in one step and a box entirely outside is pruned.
Only boxes that cross the boundary or may contain the nearest neighbour are expanded at the next level. The work per
site therefore scales with the length of the boundary, roughly the square root of its neighbour count.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint, checkpoint_with_metrics

EARTH_RADIUS_METRES = 6_371_007.181

# Expanding a box splits each axis into this many parts. A power of two keeps the nesting exact.
SUBDIVISIONS_PER_AXIS = 4

_AXES = ("x", "y", "z")
_SITE_COLUMNS = ["scope", *_AXES]
_BOX_COLUMNS = [f"box_{axis}" for axis in _AXES]
_PARENT_COLUMNS = [f"parent_{axis}" for axis in _AXES]


def with_neighbour_counts(points_df: DataFrame, radius_metres: float) -> DataFrame:
    """For each unit vector (``x``, ``y``, ``z``), count the other points of the same ``scope`` within ``radius_metres``.

    Adds ``neighbours`` and ``nearest_metres``, which is null if there are no neighbours. Distances are great-circle
    distances. Co-located points are aggregated into one weighted site, so duplicates add no search cost.
    """
    chord = 2 * math.sin(radius_metres / EARTH_RADIUS_METRES / 2)
    sites_df = checkpoint(
        _with_nearest_distance_bound(
            points_df.groupBy(_SITE_COLUMNS).agg(F.count("*").alias("weight")), chord
        )
    )
    site_stats_df = (
        _find_boxes_within_radius(sites_df, chord)
        .groupBy(_SITE_COLUMNS)
        .agg(
            F.expr("sum(weight) - 1 AS neighbours"),
            F.expr(
                "min(if(sites = 1 AND (near > 0 OR weight > 1), near, NULL)) AS nearest"
            ),
        )
        .withColumn(
            "nearest_metres", 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt("nearest") / 2)
        )
    )
    return Lookup(site_stats_df.drop("nearest")).join(points_df, _SITE_COLUMNS)


def _with_nearest_distance_bound(sites_df: DataFrame, chord: float) -> DataFrame:
    """Add ``reach``, an upper bound on the squared distance to the nearest neighbour within the radius.

    The bound is the squared distance to the closer of the adjacent sites in box order, capped at ``chord**2``.
    """
    box_indices = [index for level in (1, 2, 3) for index in _box_indices(chord, level)]
    window = Window.partitionBy("scope", *box_indices[: len(_AXES)]).orderBy(
        *box_indices[len(_AXES) :], *_AXES
    )
    adjacent_sq_dists = (
        sum((F.lag(axis, offset).over(window) - F.col(axis)) ** 2 for axis in _AXES)
        for offset in (1, -1)
    )
    return sites_df.withColumn("reach", F.least(*adjacent_sq_dists, F.lit(chord**2)))


def _find_boxes_within_radius(sites_df: DataFrame, chord: float) -> DataFrame:
    """Pair each site with disjoint boxes that together contain exactly the sites within its radius."""
    # A top-level box is as wide as the search diameter, so each site starts with two boxes along each axis.
    probes_df = sites_df.drop("weight")
    for axis, parent_col in zip(_AXES, _PARENT_COLUMNS):
        first_index, last_index = (
            F.floor((F.col(axis) + offset) / (2 * chord)) for offset in (-chord, chord)
        )
        probes_df = probes_df.withColumn(
            parent_col, F.explode(F.sequence(first_index, last_index))
        )

    min_sq_dist_expr = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in _AXES
    )
    max_sq_dist_expr = " + ".join(
        f"pow(greatest({axis} - low_{axis}, high_{axis} - {axis}), 2)" for axis in _AXES
    )
    must_expand = (F.col("sites") > 1) & (
        (F.expr(max_sq_dist_expr) > chord**2) | F.expr("near <= reach")
    )
    resolved_dfs = []
    for level in count(1):
        candidates_df = Lookup(_aggregate_boxes(sites_df, chord, level)).join(
            probes_df, ["scope", *_PARENT_COLUMNS]
        )
        in_range_df = candidates_df.withColumn("near", F.expr(min_sq_dist_expr)).filter(
            F.col("near") <= chord**2
        )
        resolved_dfs.append(
            in_range_df.filter(~must_expand).select(
                *_SITE_COLUMNS, "sites", "weight", "near"
            )
        )
        next_probes_df = (
            in_range_df.filter(must_expand)
            .select(*_SITE_COLUMNS, "reach", *_BOX_COLUMNS)
            .toDF(*probes_df.columns)
        )
        probes_df, metrics = checkpoint_with_metrics(
            next_probes_df, remaining=F.count("*")
        )
        if not metrics.remaining:
            return reduce(DataFrame.unionByName, resolved_dfs)


def _aggregate_boxes(sites_df: DataFrame, chord: float, level: int) -> DataFrame:
    """Return the non-empty boxes at ``level``, each with its parent box, site count, total weight and bounds."""
    named_indices = zip(
        [*_PARENT_COLUMNS, *_BOX_COLUMNS],
        [*_box_indices(chord, level - 1), *_box_indices(chord, level)],
    )
    return sites_df.groupBy(
        "scope", *(index.alias(name) for name, index in named_indices)
    ).agg(
        F.count("*").alias("sites"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _box_indices(chord: float, level: int) -> list[Column]:
    return [
        F.floor(F.col(axis) / (2 * chord) * SUBDIVISIONS_PER_AXIS**level)
        for axis in _AXES
    ]
