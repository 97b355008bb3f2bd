"""Amount arithmetic. Jobs compute with exact integers in base units and convert to tokens or dollars on output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_UNITS_PER_TOKEN = 100_000_000
EXACT_DECIMAL_TYPE = "decimal(38,0)"


def scale_units(amount: Column | str) -> Column:
    """Convert base units to tokens or dollars. Casts to double first because decimal division would lose precision."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(
        "double"
    ) / BASE_UNITS_PER_TOKEN


def usd_value(amount: Column | str, price: Column | str) -> Column:
    """Return the unrounded dollar value of an amount at a price, both in base units."""
    return scale_units(amount) * scale_units(price)


def exact_sum(amount_expr: str) -> Column:
    """Sum a bigint SQL expression as ``decimal(38,0)``, allowing the total to exceed 64 bits.

    Summing wide decimals row by row takes about four times as long as summing bigints. The value is
    therefore split into four 16-bit parts that are summed as bigints, which is safe for 2**47 rows per group.
    Decimal arithmetic only combines the partial sums, and only in groups where a bigint might overflow.
    """
    value = f"cast({amount_expr} AS bigint)"
    partial_sums = {48: f"sum(shiftright({value}, 48))"}
    partial_sums |= {
        shift: f"sum(shiftright({value}, {shift}) & 65535)" for shift in (32, 16, 0)
    }
    fits_bigint = " AND ".join(
        f"abs({part}) < {2 ** (61 - shift)}" for shift, part in partial_sums.items()
    )
    bigint_sum = " + ".join(
        f"shiftleft({part}, {shift})" for shift, part in partial_sums.items()
    )
    decimal_sum = " + ".join(
        f"{part} * {2**shift}BD" for shift, part in partial_sums.items()
    )
    return F.expr(
        f"if({fits_bigint}, cast({bigint_sum} AS {EXACT_DECIMAL_TYPE}), cast({decimal_sum} AS {EXACT_DECIMAL_TYPE}))"
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, leaving negative values unchanged."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def daily_average(amount: Column, days: Column) -> Column:
    """Return the average amount per day if ``abs(days)`` is greater than 1, otherwise null."""
    return F.when(F.abs(days) > 1, amount / F.abs(days))
