"""Distribute rows evenly across partitions, even when they are exact duplicates."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.settings import ROWS_PER_TASK

# Minimum number of rows that justifies using another core.
_ROWS_PER_CORE = 25_000

# Types that Spark can neither hash nor sort. They are cast to string instead.
_UNORDERABLE_TYPE_PATTERN = r"\bmap<|\bvariant\b"


def with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID that is safe to use as a shuffle key.

    A retried task may read its rows in a different order. Sorting within partitions before assigning IDs keeps
    them deterministic, so a retry sends each row to the same partition as the first attempt.
    """
    sort_cols = [
        (
            F.col(name).cast("string")
            if re.search(_UNORDERABLE_TYPE_PATTERN, dtype)
            else name
        )
        for name, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(F.xxhash64(*sort_cols), *sort_cols)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if there are fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return enough shuffle partitions to respect ``spark.blocktally.rowsPerTask`` and use the available cores.

    Spark sizes partitions by compressed bytes, a poor estimate of memory use for rows with repeated addresses.
    """
    num_cores = min(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_CORE)
    return max(math.ceil(row_count / ROWS_PER_TASK.of(spark)), num_cores, 1)
