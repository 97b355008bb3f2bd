"""As-of and interval joins on an integer column that avoid nested loop joins and unpartitioned windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.operators.joins import Lookup
from blocktally.operators.running import (
    next_non_null,
    previous_non_null,
    running_sum,
    with_running,
)
from blocktally.settings import BROADCAST_BYTES
from blocktally.storage import checkpoint

MIN_POSITION = -(2**63)
MAX_POSITION = 2**63 - 1

# Each fact row is compared with every interval in its bucket, so this also bounds the comparisons per row.
MAX_BUCKET_WIDTH = 256

# Maximum number of disjoint range predicates pushed down to a scan.
MAX_SCAN_RANGES = 32


def asof_lookup(
    query_df: DataFrame,
    reference_df: DataFrame,
    position_col: str,
    *,
    keys: Sequence[str] = (),
    before: Sequence[str] = (),
    after: Sequence[str] = (),
    step: int = 1,
) -> DataFrame:
    """Return one row per distinct ``keys`` and position in ``query_df``, with as-of values from ``reference_df``.

    Within each key, columns in ``before`` take the nearest non-null value at or before the position (forward fill),
    and columns in ``after`` the nearest at or after it (backward fill). Reference rows with the same keys and position
    must be exact duplicates. Both inputs can be of any size. See ``with_running`` for ``step``.
    """
    merged_df = checkpoint(
        query_df.select(*keys, position_col, F.lit(True).alias("_wanted"))
        .unionByName(
            reference_df.select(*keys, position_col, *before, *after),
            allowMissingColumns=True,
        )
        .groupBy(*keys, position_col)
        .agg(
            *(F.max(name).alias(f"_own{name}") for name in ("_wanted", *before, *after))
        )
    )
    fill_exprs = {
        name: previous_non_null(f"_own{name}", inclusive=True) for name in before
    }
    fill_exprs |= {name: next_non_null(f"_own{name}", inclusive=True) for name in after}
    filled_df = with_running(merged_df, keys, position_col, step=step, **fill_exprs)
    return filled_df.filter("_own_wanted").select(*keys, position_col, *before, *after)


def to_validity_intervals(df: DataFrame, position_col: str) -> DataFrame:
    """Replace ``position_col`` with ``valid_from`` and ``valid_to``, making each row valid until the next one.

    Both bounds are inclusive and the last interval is open-ended. Rows must be unique by position.
    """
    value_cols = [name for name in df.columns if name != position_col]
    return with_running(
        df, [], position_col, _next=next_non_null(position_col)
    ).selectExpr(
        f"{position_col} AS valid_from",
        f"coalesce(_next - 1, {MAX_POSITION}) AS valid_to",
        *value_cols,
    )


class IntervalIndex:
    """Point-in-interval join of fact rows to the inclusive intervals from ``valid_from`` to ``valid_to``.

    Intervals must be disjoint or identical; identical intervals each produce an output row. If the intervals are
    small enough to broadcast after replication across buckets, the fact table is scanned once with no shuffle.
    Otherwise its distinct positions are resolved with ``asof_lookup`` and joined back.
    """

    def __init__(self, intervals_df: DataFrame):
        is_bounded = f"valid_from > {MIN_POSITION} AND valid_to < {MAX_POSITION}"
        self._intervals = Lookup(
            intervals_df,
            floor=F.expr("coalesce(min(valid_to), 0)"),
            ceiling=F.expr("coalesce(max(valid_from), 0)"),
            mean_length=F.expr(
                f"coalesce(avg(if({is_bounded}, cast(valid_to AS double) - valid_from, 0)), 0)"
            ),
        )
        self.rows = self._intervals.rows
        self.count = self._intervals.row_count
        metrics = self._intervals.figures
        bucket_width = min(max(int(metrics.mean_length), 1), MAX_BUCKET_WIDTH)
        self._buckets = _RangeBuckets(metrics.floor, metrics.ceiling, bucket_width)
        replicated_bytes = self._intervals.byte_count * (
            metrics.mean_length / bucket_width + 2
        )
        self.is_small = replicated_bytes <= BROADCAST_BYTES.of(
            intervals_df.sparkSession
        )

    def join(
        self, fact_df: DataFrame, position_col: str, how: str = "inner"
    ) -> DataFrame:
        """Add the matching interval's value columns to ``fact_df``. ``how`` must be inner or left."""
        if self.is_small:
            return self._buckets.join(fact_df, position_col, self.rows, how)
        starts_df = self.rows.selectExpr(f"valid_from AS {position_col}", "valid_from")
        asof_df = checkpoint(
            asof_lookup(fact_df, starts_df, position_col, before=["valid_from"])
        )
        matched_df = self._intervals.join(asof_df, ["valid_from"]).filter(
            f"{position_col} <= valid_to"
        )
        return Lookup(matched_df.drop("valid_from", "valid_to")).join(
            fact_df, [position_col], how
        )


def with_range_sums(
    ranges_df: DataFrame,
    low_col: str,
    high_col: str,
    values_df: DataFrame,
    position_col: str,
) -> DataFrame:
    """Add the sum of each value column of ``values_df`` over the inclusive range from ``low_col`` to ``high_col``.

    ``values_df`` must be unique by position. Each sum is the difference of two prefix sums, so this scales to many
    long, overlapping ranges. The sum is 0 if the lower bound exceeds the upper bound, and null if either is null.
    """
    value_cols = [name for name in values_df.columns if name != position_col]
    prefix_sums = {f"_upto_{name}": running_sum(name) for name in value_cols}
    prefix_sums_df = with_running(
        checkpoint(values_df), [], position_col, **prefix_sums
    ).drop(*value_cols)
    index = IntervalIndex(
        to_validity_intervals(checkpoint(prefix_sums_df), position_col)
    )
    lower_df = index.join(
        ranges_df.selectExpr("*", f"{low_col} - 1 AS _below"), "_below", "left"
    )
    bounds_df = index.join(
        lower_df.withColumnsRenamed(
            {f"_upto_{name}": f"_below_{name}" for name in value_cols}
        ),
        high_col,
        "left",
    )
    sum_exprs = (
        f"""CASE WHEN {low_col} <= {high_col} THEN coalesce(_upto_{name}, 0) - coalesce(_below_{name}, 0)
                 WHEN {low_col} > {high_col} THEN 0 END AS {name}"""
        for name in value_cols
    )
    return bounds_df.selectExpr(*ranges_df.columns, *sum_exprs)


def join_ranges(
    fact_df: DataFrame,
    position_col: str,
    ranges: Mapping[int, tuple[int, int]],
    key_col: str,
) -> DataFrame:
    """Join each fact row to every inclusive range that contains its position, adding the range's key as ``key_col``.

    Intended for a small set of ranges held on the driver, which may overlap or be empty. The ranges are broadcast,
    averaging at most ten rows each, and a pushed-down filter lets the fact scan skip the gaps between them.
    """
    non_empty_ranges = sorted(
        (low, high, key) for key, (low, high) in ranges.items() if low <= high
    )
    if not non_empty_ranges:
        return fact_df.limit(0).withColumn(key_col, F.lit(0))
    lows, highs, keys = zip(*non_empty_ranges)
    ranges_table = pa.table(
        {"valid_from": lows, "valid_to": highs, key_col: pa.array(keys, pa.int32())}
    )
    floor, ceiling = min(highs), max(lows)
    total_length = sum(
        max(min(high, ceiling) - max(low, floor), 0)
        for low, high, _ in non_empty_ranges
    )
    buckets = _RangeBuckets(
        floor, ceiling, width=max(total_length // (4 * len(non_empty_ranges)), 1)
    )
    scan_filter = " OR ".join(
        f"{position_col} >= {low}L AND {position_col} <= {high}L"
        for low, high in _coalesce_ranges(zip(lows, highs))
    )
    return buckets.join(
        fact_df.filter(scan_filter),
        position_col,
        fact_df.sparkSession.createDataFrame(ranges_table),
        "inner",
    )


def _coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``MAX_SCAN_RANGES`` covering ranges, preserving the widest gaps."""
    (start, max_high), *remaining_ranges = sorted(ranges)
    gaps = []
    for low, high in remaining_ranges:
        if low > max_high + 1:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SCAN_RANGES - 1]
    bounds = sorted([start, max_high, *(bound for gap in widest_gaps for bound in gap)])
    return list(zip(bounds[::2], bounds[1::2]))


@dataclass(frozen=True)
class _RangeBuckets:
    """Fixed-width buckets that turn a range join into a hash join by replicating intervals to the buckets they overlap.

    Positions are clamped first, so that the unbounded ends of the outermost intervals map to one bucket each.
    """

    floor: int
    ceiling: int
    width: int

    def join(
        self, fact_df: DataFrame, position_col: str, intervals_df: DataFrame, how: str
    ) -> DataFrame:
        bucket_expr = f"explode(sequence({self._of('valid_from')}, {self._of('valid_to')})) AS _bucket"
        join_condition = F.expr(
            f"{self._of(position_col)} = _bucket AND {position_col} >= valid_from AND {position_col} <= valid_to"
        )
        replicated_df = F.broadcast(intervals_df.selectExpr("*", bucket_expr))
        return fact_df.join(replicated_df, join_condition, how).drop(
            "valid_from", "valid_to", "_bucket"
        )

    def _of(self, position_col: str) -> str:
        return f"(least(greatest({position_col}, {self.floor}), {self.ceiling}) div {self.width})"
