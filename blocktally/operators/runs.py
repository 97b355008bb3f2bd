"""Collapse ordered rows into runs of equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.operators.running import chunk_index
from blocktally.storage import checkpoint


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    *,
    until: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows of a key with the same non-null ``value_col``.

    The output has the keys, ``run`` (1-based), the value, ``run_first`` and ``run_last`` (the run's bounds
    in the integer column ``order_col``) and the totals of the ``sums`` columns. ``keys`` and ``order_col`` must
    be unique together. If the input rows are intervals, ``until`` names the column holding their end.

    Runs are first detected within each chunk. One summary row per chunk then determines how many runs
    precede it and whether its first run continues the last run of the previous chunk.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    partial_runs = checkpoint(
        df.withColumn("_chunk", chunk_index(df, order_col))
        .withColumn(
            "_starts", ~F.lag(value_col).over(chunk_window).eqNullSafe(F.col(value_col))
        )
        .withColumn("_piece", F.count_if("_starts").over(chunk_window))
        .groupBy(*keys, "_chunk", "_piece", value_col)
        .agg(
            F.min(order_col).alias("run_first"),
            F.max(until or order_col).alias("run_last"),
            *sum_exprs,
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = (
        partial_runs.groupBy(*keys, "_chunk")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min_by(value_col, "_piece").alias("_opening"),
            F.max_by(value_col, "_piece").alias("_closing"),
        )
        .withColumn(
            "_continues",
            F.lag("_closing")
            .over(summary_window)
            .eqNullSafe(F.col("_opening"))
            .cast("int"),
        )
        .withColumn(
            "_runs_so_far", F.sum(F.expr("_pieces - _continues")).over(summary_window)
        )
        .selectExpr(*keys, "_chunk", "_runs_so_far - _pieces AS _offset")
    )
    return (
        partial_runs.join(offsets, [*keys, "_chunk"])
        .groupBy(*keys, F.expr("_offset + _piece AS run"), value_col)
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            *sum_exprs,
        )
    )
