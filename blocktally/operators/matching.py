"""First-in, first-out (FIFO) matching using running totals instead of a queue or a per-key self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.units import (
    EXACT_DECIMAL_TYPE,
    clamp_non_negative,
    null_to_zero,
)
from blocktally.operators.ranking import with_positions
from blocktally.operators.running import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_running,
)
from blocktally.storage import checkpoint


def match_fifo(
    movements_df: DataFrame, keys: Sequence[str], order_col: str, delta_col: str
) -> DataFrame:
    """Allocate each withdrawal (negative ``delta_col``) to the oldest unconsumed additions with the same keys.

    Returns the keys, ``added_at`` and ``taken_at`` (the ``order_col`` values of the addition and the withdrawal)
    and the number of ``units`` matched between them. A key's running total must never be negative.

    Additions and withdrawals are summed cumulatively and separately per key, so each movement covers a range of
    unit numbers. The range boundaries split the units into segments, and each segment belongs to the first addition
    and the first withdrawal that end at or after it. There are never more segments than movements.
    """
    movements_df = checkpoint(
        movements_df.filter(F.col(delta_col) != 0).select(*keys, order_col, delta_col)
    )
    units = F.col(delta_col).cast(EXACT_DECIMAL_TYPE)
    is_addition = F.col(delta_col) > 0
    cumulative_df = with_running(
        movements_df,
        keys,
        order_col,
        added=running_sum(clamp_non_negative(units)),
        taken=running_sum(clamp_non_negative(-units)),
    )
    last_unit = F.when(is_addition, F.col("added")).otherwise(F.col("taken"))
    boundaries_df = cumulative_df.groupBy(*keys, last_unit.alias("last_unit")).agg(
        F.max(F.when(is_addition, F.col(order_col))).alias("addition"),
        F.max(F.when(~is_addition, F.col(order_col))).alias("withdrawal"),
    )
    segments_df = with_running(
        with_positions(boundaries_df, [], [*keys, "last_unit"]),
        keys,
        "position",
        added_at=next_non_null("addition", inclusive=True),
        taken_at=next_non_null("withdrawal", inclusive=True),
        units_before=previous_non_null("last_unit"),
    )
    segment_size = (F.col("last_unit") - null_to_zero("units_before")).cast("bigint")
    return segments_df.filter(F.isnotnull("taken_at")).select(
        *keys, "added_at", "taken_at", segment_size.alias("units")
    )
