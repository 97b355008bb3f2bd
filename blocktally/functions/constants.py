"""Short lists of numbers as constants in a plan, where a look-up needs neither a join nor a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest range of positions for which every single value is written into a plan.
MAX_LOOKUP_ARRAY_SIZE = 10_000


def array_literal_sql(numbers: Iterable[float | None], element_type: str) -> str:
    """SQL for a constant array. Written as one text, it costs the planner one node rather than one per value."""
    listed = ",".join("null" if number is None else repr(number) for number in numbers)
    texts = f"split('{listed}', ',')" if listed else "array()"
    return f"try_cast({texts} AS array<{element_type}>)"


def step_function(
    position: Column, starts: Sequence[int], value_at: Callable[[int], int | None]
) -> Column:
    """``value_at(position)`` for a function whose steps begin at the ascending ``starts``; null for null.

    The first step also covers all lower positions. Over a narrow range the value is picked by its offset. Over a
    wide one, such as a single stray date makes, the steps are searched instead, so that the plan stays small.
    """
    first, last = starts[0], starts[-1]
    clamped = F.least(F.greatest(position, F.lit(first)), F.lit(last))
    if last - first < MAX_LOOKUP_ARRAY_SIZE:
        listed = range(first, last + 1)
        index = clamped - first
    else:
        listed = starts
        index = (
            F.size(
                F.filter(
                    F.expr(array_literal_sql(starts, "int")),
                    lambda start: start <= clamped,
                )
            )
            - 1
        )
    return F.when(
        position.isNotNull(),
        F.get(F.expr(array_literal_sql(map(value_at, listed), "bigint")), index),
    )
