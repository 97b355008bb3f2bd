"""Exact row positions, quantiles and top-N rows for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.units import EXACT_DECIMAL_TYPE, null_to_zero
from blocktally.operators.joins import Lookup
from blocktally.operators.spreading import with_unique_id
from blocktally.settings import CHUNK_WIDTH
from blocktally.storage import checkpoint, checkpoint_with_metrics


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    accumulate: str | None = None,
) -> DataFrame:
    """Add ``position`` (1-based, by ``order_by`` within ``group_cols``) and the group size ``group_rows``.

    If ``accumulate`` names an integer column, also add its exact ``running_total`` and ``group_total``.
    Ties in ``order_by`` get consecutive positions, and null is treated as a regular group value.

    The rows are range-partitioned and sorted, so a large group, even one of identical rows, is split into
    slices, one per partition. A row's position is its index in its slice plus the size of the preceding slices.
    Partition boundaries are sampled, so the checkpoint ensures that both terms use the same slices. Without
    ``group_cols`` and ``accumulate`` there is no further shuffle, so the output stays sorted.
    """
    sorted_df = checkpoint(
        with_unique_id(df, "_serial")
        .orderBy(*group_cols, *order_by, "_serial")
        .selectExpr(
            *df.columns,
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    ).withColumn("_group", F.struct(*group_cols) if group_cols else F.lit(0))
    weight = (F.col(accumulate) if accumulate else F.lit(0)).cast(EXACT_DECIMAL_TYPE)
    offsets = _compute_slice_offsets(sorted_df, weight)
    join_keys = ["_group", "_slice"]
    # A single group has one offset row per partition, which is safe to broadcast; multiple groups are unbounded.
    joined = (
        Lookup(offsets).join(sorted_df, join_keys)
        if group_cols
        else sorted_df.join(F.broadcast(offsets), join_keys)
    )
    new_cols = [(F.col("_row") + F.col("_shift")).alias("position"), "group_rows"]
    if accumulate:
        slice_window = (
            Window.partitionBy(*join_keys)
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        new_cols += [
            (F.col("_carried") + F.sum(weight).over(slice_window)).alias(
                "running_total"
            ),
            "group_total",
        ]
    return joined.select(*df.columns, *new_cols)


def _compute_slice_offsets(sorted_df: DataFrame, weight: Column) -> DataFrame:
    """Return, per group and slice, the offset from row ID to position and the total weight of the preceding slices."""
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sorted_df.groupBy("_group", "_slice")
        .agg(
            F.count("*").alias("size"),
            F.min("_row").alias("first_row"),
            F.sum(weight).alias("weight"),
        )
        .select(
            "_group",
            "_slice",
            (
                null_to_zero(F.sum("size").over(preceding_window))
                - F.col("first_row")
                + 1
            ).alias("_shift"),
            F.sum("size").over(group_window).alias("group_rows"),
            null_to_zero(F.sum("weight").over(preceding_window)).alias("_carried"),
            F.sum("weight").over(group_window).alias("group_total"),
        )
    )


def with_rank(
    df: DataFrame, value_col: str, output_col: str, *, average_ties: bool = False
) -> DataFrame:
    """Add the descending rank of the non-null ``value_col`` as ``output_col``: 1 plus the number of greater rows.

    With ``average_ties``, tied rows get the mean of their positions instead, as rank statistics require.
    """
    df = checkpoint(df)
    value_counts = df.groupBy(value_col).agg(F.count("*").alias("_ties"))
    last_position = F.col("running_total").cast("bigint")
    first_position = last_position - F.col("_ties") + 1
    rank = (first_position + last_position) / 2 if average_ties else first_position
    ranks = with_positions(
        value_counts, [], [F.desc(value_col)], accumulate="_ties"
    ).select(value_col, rank.alias(output_col))
    return Lookup(ranks).join(df, [value_col]).select(*df.columns, output_col)


def quantile(value_col: str, fraction: float) -> Column:
    """Return the exact, linearly interpolated quantile aggregate for ``with_positions`` rows ordered by ``value_col``."""
    position_sql = f"({fraction} * (group_rows - 1) + 1)"
    lower_sql = (
        f"max(if(position = floor({position_sql}), cast({value_col} AS double), NULL))"
    )
    upper_sql = (
        f"max(if(position = ceil({position_sql}), cast({value_col} AS double), NULL))"
    )
    return F.expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * ({fraction} * (max(group_rows) - 1) % 1)"
    )


def group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *aggregates: Column,
    **fractions: float,
) -> DataFrame:
    """Compute ``aggregates`` and exact, linearly interpolated quantiles of the non-null ``value_col`` per group.

    Spark's ``percentile`` buffers a group's values in one task, so it is only used when the row count is small.
    Otherwise the quantiles are computed from a range-partitioned sort. Pass only the required columns.
    """
    df, metrics = checkpoint_with_metrics(df, size=F.count("*"))
    if metrics.size <= CHUNK_WIDTH.of(df.sparkSession):
        quantiles = (
            F.percentile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    else:
        df = with_positions(df, group_cols, [value_col])
        quantiles = (
            quantile(value_col, fraction).alias(name)
            for name, fraction in fractions.items()
        )
    return df.groupBy(*group_cols).agg(*aggregates, *quantiles)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, with an int ``position`` column.

    Spark optimizes a small limit on ``row_number`` into a partial top-k before the shuffle, so each task emits
    at most ``limit`` rows per group. Above the optimizer's threshold, fall back to a range-partitioned sort.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_positions(df, group_cols, order_by)
    else:
        ranked = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    return ranked.filter(f"position <= {limit}").selectExpr(
        *df.columns, "cast(position AS int) AS position"
    )
