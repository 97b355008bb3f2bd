"""Conversion between UTC time and block heights.

Facts are keyed by block, while requests use dates. A window's lower bound is the earliest block with a
timestamp at or after its start (ties: lowest height), and its upper bound is the latest block with a timestamp
at or before its end (ties: highest height). Both are looked up by timestamp across all blocks. As a result, a
block at exactly midnight belongs to both adjacent days, and an empty window's lower bound exceeds its upper bound.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.errors import require_empty
from blocktally.functions.constants import step_function
from blocktally.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    day_number,
    timestamp_to_utc_date,
)
from blocktally.operators.asof import (
    IntervalIndex,
    asof_lookup,
    join_ranges,
    to_validity_intervals,
)
from blocktally.operators.joins import Lookup
from blocktally.operators.running import chunk_index


class BlockCalendar:
    """Index of the blocks before and after each UTC midnight, built with one aggregation of the block table.

    It has one entry per day with blocks, so its size depends on the ledger's age rather than its volume: ten
    years take under 100 kB. It can therefore be inlined in query plans, which lets block bounds be pushed down to
    scans as literals. For the same reason, unpartitioned window functions are safe on data with one row per day.
    """

    def __init__(self, blocks: DataFrame):
        self._spark = blocks.sparkSession
        self._extremes = {
            row.day: row for row in _get_daily_block_bounds(blocks).collect()
        }
        self._busy_days = sorted(self._extremes)
        self._days = (
            range(self._busy_days[0], self._busy_days[-1] + 1)
            if self._busy_days
            else range(0)
        )
        # Step function breakpoints: one midnight before all blocks, plus each one where the nearest blocks can change.
        self._changes = sorted(
            {
                self._days.start - 1,
                *self._busy_days,
                *(day + 1 for day in self._busy_days),
            }
        )

    def days(self) -> DataFrame:
        """Return one row per ``day`` from the first block to the last, with its ``block_low`` and ``block_high``."""
        columns = {
            "day": pa.array(self._days, pa.date32()),
            "block_low": pa.array([self._after(day) for day in self._days], pa.int64()),
            "block_high": pa.array(
                [self._before(day + 1) for day in self._days], pa.int64()
            ),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def covers(self, day: date) -> bool:
        """Return whether ``day`` is between the dates of the first and last blocks, inclusive."""
        return day_number(day) in self._days

    def open_day(self) -> Column:
        """Return the date of the latest block, which is the first incomplete day, or null if there are no blocks."""
        return F.date_from_unix_date(
            F.lit(self._busy_days[-1] if self._busy_days else None).cast("int")
        )

    def age(self) -> int:
        """Return the number of days between the dates of the first and latest blocks."""
        return max(len(self._days) - 1, 0)

    def working_days(self) -> DataFrame:
        """Return each complete ``day`` that has blocks, with the number of such days after it as ``days_left``."""
        days = self._busy_days[:-1]
        columns = {
            "day": pa.array(days, pa.date32()),
            "days_left": pa.array(range(len(days))[::-1], pa.int32()),
        }
        return self._spark.createDataFrame(pa.table(columns))

    def closes(self, period_fn: Callable[[str], Column], period_col: str) -> DataFrame:
        """Return each week or month of the ledger as ``period_col``, with its period-end block as ``cutoff``."""
        days_df = self.days().selectExpr(
            "*",
            f"if(unix_date(day) < {self._days.stop - 1}, day + 1, NULL) AS next_day",
        )
        period_ends_df = days_df.filter(
            ~period_fn("day").eqNullSafe(period_fn("next_day"))
        )
        return period_ends_df.select(
            period_fn("day").alias(period_col), F.col("block_high").alias("cutoff")
        )

    def with_day(
        self,
        facts_df: DataFrame,
        *,
        only: Iterable[date] | None = None,
        open_start: bool = False,
    ) -> DataFrame:
        """Range-join facts to days, returning one row for each ``day`` whose block range contains the fact's block.

        If ``only`` is given, blocks of other days are not read. ``open_start`` excludes each range's first block.
        """
        days = self._days if only is None else set(map(day_number, only))
        bounds = {day: (self._after(day), self._before(day + 1)) for day in days}
        block_ranges = {
            day: (low + open_start, high)
            for day, (low, high) in bounds.items()
            if None not in (low, high)
        }
        return join_ranges(facts_df, "block", block_ranges, "day").withColumn(
            "day", F.date_from_unix_date("day")
        )

    def resolve(self, windows_df: DataFrame, *, strict: bool = False) -> DataFrame:
        """Add ``block_low`` and ``block_high`` for windows from 00:00 UTC on ``date_low`` to 00:00 on ``date_high``.

        A bound with no matching block is null, or raises ``LedgerError`` if ``strict`` is set.
        """
        resolved_df = windows_df.withColumns(
            {
                "block_low": self.block_after("date_low"),
                "block_high": self.block_before("date_high"),
            }
        )
        if strict:
            require_empty(
                resolved_df.filter("block_low IS NULL OR block_high IS NULL"),
                "a window lies outside the ledger",
            )
        return resolved_df

    def block_after(self, date_col: str) -> Column:
        """Return the earliest block at or after 00:00 UTC on the date in ``date_col``."""
        return step_function(F.unix_date(date_col), self._changes, self._after)

    def block_before(self, date_col: str) -> Column:
        """Return the latest block at or before 00:00 UTC on the date in ``date_col``."""
        return step_function(F.unix_date(date_col), self._changes, self._before)

    def _after(self, day: int) -> int | None:
        index = bisect_left(self._busy_days, day)
        return (
            self._extremes[self._busy_days[index]].opening
            if index < len(self._busy_days)
            else None
        )

    def _before(self, day: int) -> int | None:
        if day in self._extremes and self._extremes[day].last_at_midnight is not None:
            return self._extremes[day].last_at_midnight
        index = bisect_left(self._busy_days, day)
        return self._extremes[self._busy_days[index - 1]].closing if index else None


def _get_daily_block_bounds(blocks: DataFrame) -> DataFrame:
    is_midnight = f"unix_micros(timestamp) % {SECONDS_PER_DAY * MICROS_PER_SECOND} = 0"
    return blocks.groupBy(F.unix_date(timestamp_to_utc_date()).alias("day")).agg(
        F.expr("min_by(height, struct(timestamp, height)) AS opening"),
        F.expr("max_by(height, struct(timestamp, height)) AS closing"),
        F.expr(f"max(if({is_midnight}, height, NULL)) AS last_at_midnight"),
    )


def find_nearest_blocks(timestamps_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``block_before`` and ``block_after``, both inclusive, for each distinct timestamp in column ``instant``.

    Unlike ``BlockCalendar``, this supports any number of timestamps at any time of day.
    """
    block_times_df = blocks.groupBy(F.unix_micros("timestamp").alias("micros")).agg(
        F.max("height").alias("block_before"), F.min("height").alias("block_after")
    )
    keys_df = timestamps_df.select(F.unix_micros("instant").alias("micros"))
    nearest_df = asof_lookup(
        keys_df,
        block_times_df,
        "micros",
        before=["block_before"],
        after=["block_after"],
        step=MICROS_PER_SECOND,
    )
    return nearest_df.select(
        F.timestamp_micros("micros").alias("instant"), "block_before", "block_after"
    )


def resolve_block_ranges(windows_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_low`` and ``block_high`` for windows between the timestamps ``time_low`` and ``time_high``."""
    block_lookup = Lookup(
        find_nearest_blocks(
            windows_df.selectExpr("explode(array(time_low, time_high)) AS instant"),
            blocks,
        )
    )
    joined_df = block_lookup.select(
        "instant AS time_low", "block_after AS block_low"
    ).join(windows_df, ["time_low"], "left")
    joined_df = block_lookup.select(
        "instant AS time_high", "block_before AS block_high"
    ).join(joined_df, ["time_high"], "left")
    return joined_df.select(*windows_df.columns, "block_low", "block_high")


def build_block_day_index(blocks: DataFrame) -> IntervalIndex:
    """Build an index that maps any height to the UTC ``day`` of the highest block at or below it.

    Within each chunk of heights, only blocks that start a new day are kept, so the index is about as
    small as the calendar.
    """
    day_starts_df = (
        blocks.select(
            "height",
            timestamp_to_utc_date().alias("day"),
            chunk_index(blocks, "height").alias("chunk"),
        )
        .selectExpr(
            "height",
            "day",
            "lag(day) OVER (PARTITION BY chunk ORDER BY height) AS day_before",
        )
        .filter("NOT day <=> day_before")
    )
    return IntervalIndex(
        to_validity_intervals(day_starts_df.select("height", "day"), "height")
    )
