"""Spark expressions to parse and validate H3 cell indexes and find their ancestors.

An index is a bigint. From the most significant bit it holds the mode, a 4-bit resolution, a 7-bit base
cell and fifteen octal digits, one per resolution. Digits beyond the cell's resolution are unused and set to 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blocktally.functions.icosahedron import pentagons

NUM_BASE_CELLS = 122
MAX_RESOLUTION = 15
HEX_RESOLUTION = 8
RESOLUTION_SHIFT = 52
BASE_CELL_SHIFT = 45
DIGITS_MASK = (1 << BASE_CELL_SHIFT) - 1

_DIGIT_LOW_BITS_MASK = DIGITS_MASK // 7


def parse_cell_index(hex_col: str) -> Column:
    """Parse a string column of 15 hex digits starting with 8 into a bigint; return null for any other value."""
    return F.expr(
        f"if({hex_col} RLIKE r'\\A8[0-9a-fA-F]{{14}}\\z', cast(conv({hex_col}, 16, 10) AS bigint), NULL)"
    )


def is_valid_cell(index: str) -> Column:
    """Check that a parsed index has a valid base cell and sector, and that only its unused digits are all 7."""
    digit_is_seven = f"({index} & shiftright({index}, 1) & shiftright({index}, 2))"
    return F.expr(f"""{base_cell_sql(index)} < {NUM_BASE_CELLS}
            AND (({digit_is_seven} ^ {_unused_bits_sql(resolution_sql(index))}) & {_DIGIT_LOW_BITS_MASK}) = 0
            AND {sector_sql(index)} <> 1""")


def cell_to_string(index: Column | str) -> Column:
    """Format an index as 15 lowercase hex digits."""
    return F.lower(F.hex(index))


def cell_resolution(index: str) -> Column:
    """Return the resolution of an index column, from 0 to 15."""
    return F.expr(resolution_sql(index))


def cell_edge_count(index: str) -> Column:
    """Return a cell's edge count: 5 for the twelve pentagons at each resolution, otherwise 6."""
    return F.expr(
        f"if({base_cell_sql(index)} IN {pentagons()} AND {sector_sql(index)} = 0, 5, 6)"
    )


def cell_ancestor(index: str, resolution: str | int) -> Column:
    """Return a cell's ancestor at ``resolution``, an integer or column name no finer than the cell's own."""
    return F.expr(f"""({index} & {~(15 << RESOLUTION_SHIFT)})
            | shiftleft(cast({resolution} AS bigint), {RESOLUTION_SHIFT})
            | {_unused_bits_sql(resolution)}""")


def resolution_sql(index: str) -> str:
    """Return SQL that extracts the resolution of an index."""
    return f"cast(shiftright({index}, {RESOLUTION_SHIFT}) & 15 AS int)"


def base_cell_sql(index: str) -> str:
    """Return SQL that extracts the base cell number of an index."""
    return f"(shiftright({index}, {BASE_CELL_SHIFT}) & 127)"


def sector_sql(index: str) -> str:
    """Return SQL for the leading non-zero digit of a pentagon's descendant; 0 for pentagons and all other cells."""
    first_digit = f"cast(left(conv({index} & {DIGITS_MASK}, 10, 8), 1) AS bigint) % 7"
    return f"if({base_cell_sql(index)} IN {pentagons()}, {first_digit}, 0)"


def _unused_bits_sql(resolution: str | int) -> str:
    return f"shiftright({DIGITS_MASK}, 3 * {resolution})"
