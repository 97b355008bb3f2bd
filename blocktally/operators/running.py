"""Skew-resistant window calculations per key (previous value, running sum, running maximum).

A plain window sends all rows of a key to one task. Here the order column is bucketed into fixed-width
chunks. Windows run within each (key, chunk), one summary row per chunk carries values across chunk
boundaries, and a co-partitioned join combines the two. Each window partition therefore holds at most one
chunk of rows, or one row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blocktally.settings import CHUNK_WIDTH
from blocktally.storage import checkpoint_with_metrics

# A chunk is skewed if its row count exceeds twice the chunk width, or this fraction of all rows.
SKEW_THRESHOLD = 0.1


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative aggregate over ordered rows. Create one with the factory functions below.

    ``fold`` is the window aggregate, ``summarize`` reduces a chunk's values and positions to a partial aggregate,
    and ``combine`` merges the result within a row's chunk with the one carried over from other chunks.
    """

    value: Column
    summarize: Callable[[Column, Column], Column]
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    descending: bool = False


RunningMeasures = Mapping[str, RunningMeasure]


def running_sum(value: Column | str, *, descending: bool = False) -> RunningMeasure:
    """Sum the current and all preceding rows (following rows if ``descending``); 0 if all are null."""
    return RunningMeasure(
        _to_column(value),
        lambda values, _: F.sum(values),
        F.sum,
        _null_safe_add,
        descending=descending,
    )


def running_max(value: Column | str, *, inclusive: bool = True) -> RunningMeasure:
    """Take the maximum of all preceding rows, including the current row if ``inclusive``."""
    return RunningMeasure(
        _to_column(value), lambda values, _: F.max(values), F.max, F.greatest, inclusive
    )


def previous_non_null(
    value: Column | str, *, inclusive: bool = False
) -> RunningMeasure:
    """Take the last non-null value of the preceding rows, including the current row if ``inclusive``."""
    return RunningMeasure(
        _to_column(value), _max_by_non_null, _last_non_null, F.coalesce, inclusive
    )


def next_non_null(value: Column | str, *, inclusive: bool = False) -> RunningMeasure:
    """Take the first non-null value of the following rows, including the current row if ``inclusive``."""
    return RunningMeasure(
        _to_column(value),
        _min_by_non_null,
        _last_non_null,
        F.coalesce,
        inclusive,
        descending=True,
    )


def chunk_index(df: DataFrame, order: str, step: int = 1) -> Column:
    """Return the chunk index for the integer column ``order``, whose values are at least ``step`` apart."""
    return F.expr(f"coalesce({order} div {CHUNK_WIDTH.of(df.sparkSession) * step}, 0)")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    step: int = 1,
    carry_from: DataFrame | None = None,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by the integer column ``order``.

    ``keys`` and ``order`` must be non-null and unique together, which bounds the chunk size. For a sparse order
    column, such as microseconds, set ``step`` to the typical minimum gap between rows to widen the chunks.

    The chunk summaries require a second pass over ``df``. ``carry_from`` is a cheaper DataFrame with the same keys
    and order values that yields the same summaries, typically the input before aggregation.
    """
    summary_input = _assign_chunks(
        df if carry_from is None else carry_from, keys, order, step
    )
    summaries = _summarize_chunks(summary_input, keys, order, measures)
    result_df = _fold_chunks(
        _assign_chunks(df, keys, order, step), summaries, keys, order, measures
    )
    return result_df.select(*df.columns, *measures)


def distinct_with_running(
    df: DataFrame, keys: Sequence[str], order: str, **measures: RunningMeasure
) -> DataFrame:
    """Compute ``with_running`` on ``df.distinct()``, usually with one fewer shuffle.

    Supports ``previous_non_null`` and ``running_max``. Rows with the same ``keys`` and ``order`` must be exact
    duplicates. The window sort makes them adjacent, so they are dropped there. A separate deduplication shuffle
    runs only if the summaries show a skewed chunk.
    """
    chunked_df = _assign_chunks(df, keys, order)
    summaries, chunk_sizes = checkpoint_with_metrics(
        _summarize_chunks(chunked_df, keys, order, measures),
        largest=F.max("_rows"),
        total=F.sum("_rows"),
    )
    if chunk_sizes.total and chunk_sizes.largest > min(
        2 * CHUNK_WIDTH.of(df.sparkSession), SKEW_THRESHOLD * chunk_sizes.total
    ):
        chunked_df = chunked_df.distinct()
    is_duplicate = (
        F.lag(order)
        .over(Window.partitionBy(*keys, "_chunk").orderBy(order))
        .eqNullSafe(F.col(order))
    )
    result_df = _fold_chunks(
        chunked_df.withColumn("_is_copy", is_duplicate),
        summaries,
        keys,
        order,
        measures,
    )
    return result_df.filter(~F.col("_is_copy")).select(*df.columns, *measures)


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order: str, step: int = 1
) -> DataFrame:
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in (*keys, order))
    return df.filter(not_null_filter).withColumn("_chunk", chunk_index(df, order, step))


def _summarize_chunks(
    chunked_df: DataFrame, keys: Sequence[str], order: str, measures: RunningMeasures
) -> DataFrame:
    summary_exprs = (
        measure.summarize(measure.value, F.col(order)).alias(f"_far_{name}")
        for name, measure in measures.items()
    )
    return chunked_df.groupBy(*keys, "_chunk").agg(
        F.count("*").alias("_rows"), *summary_exprs
    )


def _fold_chunks(
    chunked_df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: RunningMeasures,
) -> DataFrame:
    """Aggregate each measure within chunks (``_near_*``) and across chunk summaries (``_far_*``), then merge both."""
    local_exprs = {}
    carry_exprs = {}
    combined_exprs = {}
    for name, measure in measures.items():
        chunk_window = _running_window(
            [*keys, "_chunk"], order, measure.descending, measure.inclusive
        )
        summary_window = _running_window(
            keys, "_chunk", measure.descending, inclusive=False
        )
        local_col = f"_near_{name}"
        carry_col = f"_far_{name}"
        local_exprs[local_col] = measure.fold(measure.value).over(chunk_window)
        carry_exprs[carry_col] = measure.fold(F.col(carry_col)).over(summary_window)
        combined_exprs[name] = measure.combine(F.col(local_col), F.col(carry_col))
    carry_df = summaries.withColumns(carry_exprs).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in carry_exprs)
    )
    return (
        chunked_df.withColumns(local_exprs)
        .join(carry_df, [*keys, "_chunk"], "left")
        .withColumns(combined_exprs)
    )


def _running_window(
    keys: Sequence[str], order: str, descending: bool, inclusive: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(F.desc(order) if descending else order)
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far, F.lit(0))


def _last_non_null(values: Column) -> Column:
    return F.last(values, ignorenulls=True)


def _max_by_non_null(values: Column, order: Column) -> Column:
    return F.max_by(values, F.when(F.isnotnull(values), order))


def _min_by_non_null(values: Column, order: Column) -> Column:
    return F.min_by(values, F.when(F.isnotnull(values), order))
