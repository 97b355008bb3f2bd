"""Reproducible stratified sampling for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import reward_type
from blocktally.functions.times import epoch_to_utc_date
from blocktally.ledger import Source, open_ledger
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import top_n_per_group

_STRATUM_COLUMNS = ["day", "reward_type"]


def reward_audit_sample(
    spark: SparkSession, source: Source, *, size: int = 25, seed: int = 0
) -> DataFrame:
    """Randomly sample ``size`` distinct reward entries per UTC day and reward type.

    Selects the rows with the lowest seeded content hash (``lot``). Every distinct row is equally likely,
    regardless of duplicates, and the sample does not depend on the table's physical layout.
    """
    rewards = open_ledger(spark, source)["rewards"]
    sampling_cols = {
        "day": epoch_to_utc_date(),
        "reward_type": reward_type(),
        "lot": F.xxhash64(F.lit(seed), *rewards.columns),
    }
    strata_stats = Lookup(
        _compute_strata_stats(rewards.distinct().withColumns(sampling_cols), size)
    )
    candidates = strata_stats.join(
        rewards.withColumns(sampling_cols), _STRATUM_COLUMNS
    ).filter("last_lot IS NULL OR lot <= last_lot")
    sample_df = top_n_per_group(
        candidates.distinct(), _STRATUM_COLUMNS, ["lot", *rewards.columns], size
    )
    return sample_df.selectExpr(
        *_STRATUM_COLUMNS, "position AS draw", "stratum_rows", *rewards.columns
    )


def _compute_strata_stats(entries: DataFrame, size: int) -> DataFrame:
    """Return each stratum's row count and ``last_lot``, an upper bound on sampled hashes for pruning before the sort.

    The hashes are split into ``size`` buckets. If no bucket is empty, at least ``size`` hashes are less than or
    equal to the largest per-bucket minimum.
    """
    return (
        entries.groupBy(*_STRATUM_COLUMNS, F.pmod("lot", F.lit(size)))
        .agg(F.count("*").alias("pile_rows"), F.min("lot").alias("lowest"))
        .groupBy(_STRATUM_COLUMNS)
        .agg(
            F.sum("pile_rows").alias("stratum_rows"),
            F.expr(f"if(count(*) = {size}, max(lowest), NULL) AS last_lot"),
        )
    )
