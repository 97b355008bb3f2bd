"""Geocoding and adjacency for H3 cells, implemented as projections and broadcast joins to two static lookup tables.

These operators need no shuffle and run entirely in the JVM. The lookup tables have 182 and 720 rows regardless of
the input. The lattice repeats every second resolution at 1/7 scale, so digits are looked up in pairs.
"""

from __future__ import annotations

import cmath
import math
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.cells import (
    BASE_CELL_SHIFT,
    DIGITS_MASK,
    base_cell_sql,
    cell_edge_count,
    is_valid_cell,
    parse_cell_index,
    sector_sql,
)
from blocktally.functions.constants import array_literal_sql
from blocktally.functions.icosahedron import (
    CCW_DIGITS,
    charts,
    crossings,
    digit_offset,
    pentagons,
)

# Positions of the digit pairs in an H3 index, coarsest first. An unused sixteenth digit pads the last pair.
_DIGIT_PAIRS = range(8)

_LAT_LNG_EXPRESSIONS = (
    "degrees(atan2(z, sqrt(x * x + y * y))) AS lat",
    "degrees(atan2(y, x)) AS lng",
)


def with_cell(df: DataFrame, hex_col: str, output_col: str = "cell") -> DataFrame:
    """Add the H3 index parsed from ``hex_col``, or null unless it is the 15-digit hex string of a valid cell."""
    # Exploding a single-element array stops the optimizer from inlining the parse wherever the index is used.
    parsed_df = df.withColumn("_parsed", F.explode(F.array(parse_cell_index(hex_col))))
    return parsed_df.withColumn(
        output_col, F.when(is_valid_cell("_parsed"), F.col("_parsed"))
    ).drop("_parsed")


def with_unit_vector(df: DataFrame, index_col: str) -> DataFrame:
    """Add ``x``, ``y`` and ``z``: the centre of the cell in ``index_col`` on the unit sphere, or nulls."""
    return _with_sphere_point(
        df,
        index_col,
        sector_sql(index_col),
        _offset_sql(index_col, "real"),
        _offset_sql(index_col, "imag"),
    )


def with_corners(df: DataFrame, index_col: str, resolution: int) -> DataFrame:
    """Explode each row to one per cell ``corner``, counter-clockwise, with its unit vector, ``lat`` and ``lng``.

    All cells must have the given ``resolution``. Each corner of a pentagon lies in the sector of the preceding neighbour.
    """
    corner_offsets = [
        digit_offset(digit, resolution) * cmath.rect(3**-0.5, math.pi / 6)
        for digit in CCW_DIGITS
    ]
    x_offset_expr, y_offset_expr = (
        f"{_offset_sql(index_col, component)} + get({array_literal_sql([getattr(offset, component) for offset in corner_offsets], 'double')}, corner)"
        for component in ("real", "imag")
    )
    exploded_df = df.select(
        "*",
        cell_edge_count(index_col).alias("_sides"),
        F.expr(f"posexplode(array{CCW_DIGITS}) AS (corner, _digit)"),
    )
    sector_expr = f"if(_sides = 5, _digit, {sector_sql(index_col)})"
    corners_df = _with_sphere_point(
        exploded_df.filter("_sides = 6 OR _digit <> 1"),
        index_col,
        sector_expr,
        x_offset_expr,
        y_offset_expr,
    )
    return corners_df.selectExpr("* EXCEPT (_sides, _digit)", *_LAT_LNG_EXPRESSIONS)


def _with_sphere_point(
    df: DataFrame,
    index_col: str,
    sector_expr: str,
    x_offset_expr: str,
    y_offset_expr: str,
) -> DataFrame:
    """Add the unit vector ``x``, ``y``, ``z`` of a point, given its sector and planar offset from the base cell centre."""
    chart_records = [
        {
            "_base": base_cell,
            "_sector": sector,
            **{f"_c{i}": coefficient for i, coefficient in enumerate(chart.flat)},
        }
        for (base_cell, sector), chart in charts().items()
    ]
    # Nine coefficients per face vertex: three each for its weight, its position, and its position beyond the edge.
    vertex_starts = (0, 9, 18)
    weight_exprs = [
        f"_c{i} + _c{i + 1} * _across + _c{i + 2} * _up AS _w{i}" for i in vertex_starts
    ]
    point_exprs = [
        " + ".join(
            f"_w{i} * if(_w{i} >= 0, _c{i + 3 + dim}, _c{i + 6 + dim})"
            for i in vertex_starts
        )
        + f" AS _{axis}"
        for dim, axis in enumerate("xyz")
    ]
    return (
        df.selectExpr(
            "*", f"{base_cell_sql(index_col)} AS _base", f"{sector_expr} AS _sector"
        )
        .selectExpr("*", f"{x_offset_expr} AS _across", f"{y_offset_expr} AS _up")
        .join(_broadcast_lookup_table(df, chart_records), ["_base", "_sector"], "left")
        .selectExpr("*", *weight_exprs)
        .selectExpr("*", *point_exprs)
        .selectExpr(
            *df.columns,
            *(
                f"_{axis} / sqrt(_x * _x + _y * _y + _z * _z) AS {axis}"
                for axis in "xyz"
            ),
        )
    )


def with_coordinates(df: DataFrame, index_col: str) -> DataFrame:
    """Add ``lat`` and ``lng``: the centre of the cell in ``index_col`` in degrees, or nulls."""
    return with_unit_vector(df, index_col).selectExpr(
        *df.columns, *_LAT_LNG_EXPRESSIONS
    )


def geocode(df: DataFrame, hex_col: str) -> DataFrame:
    """Add ``lat`` and ``lng`` in degrees for the H3 string in ``hex_col``. Both are null if it is not a valid cell."""
    return with_coordinates(with_cell(df, hex_col, "_index"), "_index").drop("_index")


def with_neighbours(
    df: DataFrame, index_col: str, *, include_self: bool = False
) -> DataFrame:
    """Explode each row to one per cell that shares an edge with its cell, added as column ``neighbour``.

    Stepping to a neighbour is digit-wise addition with carry, finest digit first. A carry out of the coarsest
    digit crosses into an adjacent base cell, which may have a different orientation. A step into a pentagon's
    deleted sector continues in the sector on the other side of it, which requires one more digit rotation.
    """
    crossing_records = [
        {
            "_base": base_cell,
            "_exit": digit,
            "_entered": target_base_cell,
            "_back": reverse_direction,
            "_renamed": rotations,
        }
        for (base_cell, digit), (
            target_base_cell,
            reverse_direction,
            rotations,
        ) in crossings().items()
    ]
    is_pentagon = f"_base IN {pentagons()}"
    directions_df = (
        df.selectExpr(
            "*",
            f"{base_cell_sql(index_col)} AS _base",
            f"{sector_sql(index_col)} AS _sector",
        )
        .selectExpr(
            "*", f"explode(sequence({0 if include_self else 1}L, 6L)) AS _direction"
        )
        .filter(f"NOT ({is_pentagon} AND _sector = 0 AND _direction = 1)")
    )
    return (
        _step_in_direction(directions_df, index_col)
        .selectExpr(
            "*", f"if({is_pentagon} AND _carry = 1, if(_sector = 3, 1, -1), 0) AS _skip"
        )
        .selectExpr(
            "*", "CASE _skip WHEN 1 THEN 5 WHEN -1 THEN 3 ELSE _carry END AS _exit"
        )
        .join(_broadcast_lookup_table(df, crossing_records), ["_base", "_exit"], "left")
        .selectExpr(
            "*",
            f"_sum + shiftleft(coalesce(_entered - _base, 0), {BASE_CELL_SHIFT}) AS _moved",
        )
        .selectExpr(
            "*", f"{_rotate_sql('_moved', '_skip + coalesce(_renamed, 0)')} AS _landed"
        )
        .selectExpr(
            "*",
            f"if({sector_sql('_landed')} = 1, if(coalesce(_back, _sector) = 3, 1, -1), 0) AS _gap",
        )
        .selectExpr(
            *df.columns,
            f"explode(array({_rotate_sql('_landed', '_gap')})) AS neighbour",
        )
    )


def _broadcast_lookup_table(df: DataFrame, records: list[dict]) -> DataFrame:
    return F.broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(records)))


def _pair_shift(pair: int) -> int:
    return 6 * (_DIGIT_PAIRS[-1] - pair)


def _pair_sql(index_col: str, pair: int) -> str:
    """Return SQL that extracts two consecutive digits of an index as an integer from 0 to 63."""
    return f"(shiftright(shiftleft({index_col}, 3) | 7, {_pair_shift(pair)}) & 63)"


def _offset_sql(index_col: str, component: str) -> str:
    """Return SQL for one planar coordinate of a cell's centre, relative to the centre of its base cell."""
    offsets = (
        digit_offset(coarse, 1) + digit_offset(fine, 2)
        for coarse, fine in product(range(8), repeat=2)
    )
    offsets_array = array_literal_sql(
        [getattr(offset, component) for offset in offsets], "double"
    )
    return " + ".join(
        f"get({offsets_array}, {_pair_sql(index_col, pair)}) * {7.0**-pair:.17e}"
        for pair in _DIGIT_PAIRS
    )


def _step_in_direction(df: DataFrame, index_col: str) -> DataFrame:
    """Add ``_sum``, the index after one step in ``_direction``, and the ``_carry`` out of its coarsest digit."""
    addition_table = array_literal_sql(_build_addition_table(), "bigint")
    result_df = df
    carry_expr = "shiftleft(_direction, 6)"
    for pair in reversed(_DIGIT_PAIRS):
        result_df = result_df.selectExpr(
            "*",
            f"get({addition_table}, ({carry_expr} & ~63) | {_pair_sql(index_col, pair)}) AS _pair{pair}",
        )
        carry_expr = f"_pair{pair}"
    digits_expr = " | ".join(
        f"shiftleft(_pair{pair} & 63, {_pair_shift(pair)})" for pair in _DIGIT_PAIRS
    )
    return result_df.selectExpr(
        *df.columns,
        f"({index_col} & {~DIGITS_MASK}) | shiftright({digits_expr}, 3) AS _sum",
        "_pair0 div 64 AS _carry",
    )


@cache
def _build_addition_table() -> list[int]:
    """Build the lookup table of ``64 * carry + pair`` after one step, indexed by ``64 * direction + pair``."""
    table = []
    for direction, coarse, fine in product(range(7), range(8), range(8)):
        fine_carry, new_fine = _step_digit(fine, direction, resolution=2)
        carry, new_coarse = _step_digit(coarse, fine_carry, resolution=1)
        table.append(64 * carry + 8 * new_coarse + new_fine)
    return table


@cache
def _step_digit(digit: int, direction: int, resolution: int) -> tuple[int, int]:
    """Return the carry and new digit after one step. The unused digit 7 is unchanged and propagates the step as carry."""
    if digit == 7:
        return direction, digit
    target_offset = digit_offset(digit, resolution) + digit_offset(
        direction, resolution
    )
    distances = {
        (carry, child): abs(
            digit_offset(carry, resolution - 1)
            + digit_offset(child, resolution)
            - target_offset
        )
        for carry, child in product(range(7), repeat=2)
    }
    return min(distances, key=distances.get)


def _rotate_sql(index_col: str, rotations_expr: str) -> str:
    """Return SQL that rotates every digit of an index counter-clockwise by ``rotations_expr`` steps of 60 degrees."""
    ccw_digits = "".join(map(str, CCW_DIGITS))
    digits_expr = f"conv({index_col} & {DIGITS_MASK}, 10, 8)"
    rotated_expr = f"translate({digits_expr}, '{ccw_digits}', substr('{ccw_digits * 2}', cast(pmod({rotations_expr}, 6) AS int) + 1, 6))"
    return f"if({rotations_expr} = 0, {index_col}, ({index_col} & {~DIGITS_MASK}) | cast(conv({rotated_expr}, 8, 10) AS bigint))"
