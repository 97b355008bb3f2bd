"""Skew-tolerant equi-joins that choose between a broadcast join and a salted join based on measured size."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from blocktally.operators.spreading import with_unique_id
from blocktally.settings import BROADCAST_BYTES, ROWS_PER_KEY
from blocktally.storage import checkpoint_with_metrics

# A key outside the top 1,000 accounts for at most 0.1% of the work, so it does not need salting.
MAX_SALTED_KEYS = 1_000
MAX_SALTS = 10_000

# Fact rows sampled per task's worth of rows to detect hot keys. Affects only salt counts, never the join result.
PROBES_PER_TASK = 20_000

# Maximum number of keys pushed down to a scan as individual equality predicates.
MAX_PUSHDOWN_KEYS = 200

_HASH_ROW_BYTES = 16


class Lookup:
    """The dimension side of a join, materialized once along with its size statistics.

    Up to ``spark.blocktally.broadcastBytes`` it is broadcast, so the fact table is not shuffled.
    Above that threshold both sides are shuffled by ``salted_join``.

    Set ``stored`` if ``df`` is a plain scan that needs no checkpoint. Additional aggregates passed as
    keyword arguments are computed in the same pass as the size statistics and exposed in ``figures``.
    """

    def __init__(self, df: DataFrame, *, stored: bool = False, **extra_metrics: Column):
        metric_exprs = {
            "row_count": F.count("*"),
            "byte_count": F.sum(_estimate_row_bytes(df)),
            **extra_metrics,
        }
        if stored:
            self.rows = df
            self.figures = df.agg(
                *(column.alias(name) for name, column in metric_exprs.items())
            ).first()
        else:
            self.rows, self.figures = checkpoint_with_metrics(df, **metric_exprs)
        self.row_count: int = self.figures.row_count
        self.byte_count: int = self.figures.byte_count or 0
        self.is_small = self.byte_count <= BROADCAST_BYTES.of(df.sparkSession)

    def select(self, *columns: str) -> Lookup:
        """Project the given columns, optionally aliased with ``AS``, without recomputing the statistics."""
        projected = copy.copy(self)
        projected.rows = self.rows.selectExpr(*columns)
        return projected

    def join(
        self, fact_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``fact_df`` on ``join_keys``. ``how`` must be inner or left."""
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), list(join_keys), how)
        return salted_join(
            self.prefilter(fact_df, join_keys) if how == "inner" else fact_df,
            self.rows,
            join_keys,
            how,
        )

    def prefilter(self, fact_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Drop unmatched fact rows if possible without a shuffle. This is only an optimization: some may remain.

        Only the key hashes are broadcast, so this works even when the full rows are several times over the threshold.
        """
        can_broadcast = self.row_count * _HASH_ROW_BYTES <= BROADCAST_BYTES.of(
            fact_df.sparkSession
        )
        key_types_match = all(
            fact_df.schema[key].dataType == self.rows.schema[key].dataType
            for key in join_keys
        )
        if not (can_broadcast and key_types_match):
            return fact_df
        hashes_df = self.rows.select(F.xxhash64(*join_keys).alias("_hash"))
        return fact_df.join(
            F.broadcast(hashes_df),
            F.xxhash64(*join_keys) == F.col("_hash"),
            "left_semi",
        )

    def narrow(self, fact_df: DataFrame, key: str) -> DataFrame:
        """Like ``prefilter``, but push down a small key set so that files sorted by ``key`` read only matching pages."""
        if self.row_count > MAX_PUSHDOWN_KEYS:
            return self.prefilter(fact_df, [key])
        key_values = {value for (value,) in self.rows.select(key).collect()}
        return fact_df.filter(
            _balanced_or(
                [F.col(key) == value for value in key_values] or [F.lit(False)]
            )
        )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine ``conditions`` into a balanced OR tree.

    Parquet checks each OR term against a page, but only the min/max range of an IN list.
    """
    middle = len(conditions) // 2
    return (
        _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
        if middle
        else conditions[0]
    )


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffled inner or left join, salting each hot key across as many tasks as its output size requires.

    Fact rows of a hot key are assigned a salt by row hash, and the key's rows in ``dim_df`` are replicated for each
    salt. If a key's fact rows are mostly exact duplicates, which share a hash, they are salted by unique id instead.
    Without hot keys this is a plain sort-merge join.
    """
    join_keys = list(join_keys)
    hot_keys_df, metrics = checkpoint_with_metrics(
        _find_hot_keys(fact_df, dim_df, join_keys),
        keys=F.count("*"),
        copied=F.count_if("_copied"),
    )
    if not metrics.keys:
        return fact_df.join(dim_df.hint("merge"), join_keys, how)
    hashed_df = _with_salts(fact_df, hot_keys_df, join_keys).withColumn(
        "_lot", _stable_row_hash(fact_df)
    )
    if metrics.copied:
        numbered_df = with_unique_id(hashed_df.filter("_copied").drop("_lot"), "_lot")
        hashed_df = hashed_df.filter("_copied IS NOT TRUE").unionByName(numbered_df)
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = hashed_df.select(
        *fact_df.columns, F.pmod(F.xxhash64("_lot"), salt_count).alias("_salt")
    )
    replicated_df = _with_salts(dim_df, hot_keys_df, join_keys).select(
        *dim_df.columns, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _with_salts(
    df: DataFrame, hot_keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add each hot key's salt count. Null keys never match, but a left join keeps them, so they are salted too."""
    renamed_df = hot_keys_df.withColumnsRenamed(
        {key: f"_hot_{key}" for key in join_keys}
    )
    return df.join(
        F.broadcast(renamed_df),
        [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in join_keys],
        "left",
    )


def _stable_row_hash(df: DataFrame) -> Column:
    """Hash a row's atomic columns and partition id. The hash is stable across task retries, regardless of row order."""
    atomic_cols = (
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return F.xxhash64(F.spark_partition_id(), *atomic_cols)


def _find_hot_keys(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` keys whose estimated join output is too large for one task, with salt counts."""
    rows_per_key = ROWS_PER_KEY.of(fact_df.sparkSession)
    sample_fraction = min(PROBES_PER_TASK / rows_per_key, 1.0)
    sample_df = fact_df.select(
        *join_keys, _stable_row_hash(fact_df).alias("_lot")
    ).sample(sample_fraction, seed=0)
    estimated_rows = (
        F.count("_lot")
        / sample_fraction
        * F.expr("greatest(count_if(_lot IS NULL), 1)")
    )
    is_mostly_duplicates = 4 * F.approx_count_distinct("_lot", rsd=0.2) < F.count(
        "_lot"
    )
    return (
        sample_df.unionByName(dim_df.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            (estimated_rows / rows_per_key).alias("_tasks"),
            is_mostly_duplicates.alias("_copied"),
        )
        .filter("_tasks > 1")
        .orderBy(F.desc("_tasks"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            *join_keys, f"ceil(least(_tasks, {MAX_SALTS})) AS _salts", "_copied"
        )
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in Spark's in-memory format: an 8-byte word per field plus any variable-length data."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(4 * octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))
