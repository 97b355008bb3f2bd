"""Query many block ranges in a single scan.

The endpoints of all requested ranges split the block heights into disjoint segments. Every fact row falls in
exactly one segment and every range is a sequence of whole segments, so each row is labelled once, regardless
of how many requests there are or how they overlap.

Boundaries come from the calendar, at most two per ledger day. This bounds the number of segments, and
therefore the size of every list, broadcast and window here that has one entry per segment.
"""

from __future__ import annotations

from collections.abc import Container, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.functions.constants import array_literal_sql
from blocktally.operators.asof import MIN_POSITION, join_ranges
from blocktally.operators.joins import Lookup
from blocktally.settings import BROADCAST_BYTES

BLOCK_RANGE_COLUMNS = ["block_low", "block_high"]

# Size of one (block_low, block_high, segment) row in Spark's in-memory format.
_MEMBER_BYTES = 32


class Segments:
    """Disjoint block segments defined by a set of boundary heights.

    Segment ``k`` (1-based) covers the blocks from boundary ``k - 1`` (exclusive) to boundary ``k`` (inclusive).
    """

    def __init__(self, boundaries: Iterable[int | None]):
        self._cuts = sorted(set(boundaries) - {None})
        self.count = len(self._cuts)

    @classmethod
    def at(cls, cutoffs_df: DataFrame) -> Segments:
        """Create segments from the ``cutoff`` blocks of a DataFrame with at most one row per ledger day."""
        return cls(cutoff for (cutoff,) in cutoffs_df.select("cutoff").collect())

    def end_of(self, segment_col: str) -> Column:
        """Return the upper boundary of the segment in ``segment_col``."""
        return F.element_at(
            F.expr(array_literal_sql(self._cuts, "bigint")), F.col(segment_col)
        )

    def ending_at(self, boundary_sql: str) -> Column:
        """Return the number of the segment whose upper boundary equals the SQL expression ``boundary_sql``."""
        return F.expr(
            f"int(array_position({array_literal_sql(self._cuts, 'bigint')}, {boundary_sql}))"
        )

    def label(self, facts: DataFrame, *, skip: Container[int] = ()) -> DataFrame:
        """Add ``segment``. Rows above the last boundary or in the ``skip`` segments are filtered out at scan time."""
        starts = [MIN_POSITION, *(boundary + 1 for boundary in self._cuts)]
        ranges = {
            segment: bounds
            for segment, bounds in enumerate(zip(starts, self._cuts), start=1)
            if segment not in skip
        }
        return join_ranges(facts, "block", ranges, "segment")


class Spans:
    """Requests with an inclusive range from ``block_low`` to ``block_high``, prepared for joining to fact tables.

    A range is empty if either bound is null or ``block_low`` is greater than ``block_high``.
    """

    def __init__(self, requests: DataFrame):
        self._filled = requests.filter("block_low <= block_high").select(
            *BLOCK_RANGE_COLUMNS
        )
        endpoints = self._filled.selectExpr(
            "stack(2, block_low - 1, 1, block_high, -1) AS (cut, opened)"
        )
        boundary_deltas = sorted(
            endpoints.groupBy("cut").agg(F.sum("opened")).collect()
        )
        self.segments = Segments(boundary for boundary, _ in boundary_deltas)
        overlap_counts = list(
            accumulate((delta for _, delta in boundary_deltas), initial=0)
        )
        self._most_members = sum(overlap_counts)
        self._unwanted = {
            segment
            for segment, count in enumerate(overlap_counts, start=1)
            if not count
        }

    def label(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows that fall in at least one range, with their ``segment``."""
        return self.segments.label(facts, skip=self._unwanted)

    def locate(self, requests: DataFrame) -> DataFrame:
        """Add each range's segment bounds, ``segment_before`` (exclusive) and ``segment_last`` (inclusive).

        Both are 0 for an empty range.
        """
        is_non_empty = F.expr("block_low <= block_high")
        boundary_exprs = {
            "segment_before": "block_low - 1",
            "segment_last": "block_high",
        }
        return requests.withColumns(
            {
                name: F.when(is_non_empty, self.segments.ending_at(expr)).otherwise(0)
                for name, expr in boundary_exprs.items()
            }
        )

    def spread(self, labelled_df: DataFrame) -> DataFrame:
        """Replicate each row per distinct range containing its ``segment``, replacing that column with the bounds.

        The request counts per segment give an upper bound on the size of the range-to-segment mapping. The
        deduplicated mapping is materialized and measured only if that bound exceeds the broadcast threshold.
        """
        range_segments = self.locate(self._filled.distinct()).selectExpr(
            *BLOCK_RANGE_COLUMNS,
            "explode(sequence(segment_before + 1, segment_last)) AS segment",
        )
        if self._most_members * _MEMBER_BYTES <= BROADCAST_BYTES.of(
            labelled_df.sparkSession
        ):
            return labelled_df.join(F.broadcast(range_segments), "segment").drop(
                "segment"
            )
        return Lookup(range_segments).join(labelled_df, ["segment"]).drop("segment")
