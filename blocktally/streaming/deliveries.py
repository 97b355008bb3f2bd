"""Streaming jobs that write priced or deduplicated rewards to append-only tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import SECONDS_PER_DAY, epoch_to_utc_date
from blocktally.functions.units import EXACT_DECIMAL_TYPE, exact_sum
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.prices import reported_prices, statement_lines
from blocktally.operators.joins import Lookup
from blocktally.sinks.tables import BatchTable
from blocktally.sources.schemas import SCHEMAS
from blocktally.storage import checkpoint
from blocktally.streaming.job import BLOCKS_PER_PARTITION, LiveJob

_METRIC_COLUMNS = ("delivered", "kept", "kept_amount", "surplus_amount")


class PricedRewards(LiveJob):
    """Classify and price each incoming reward. Late-arriving rewards are priced as of their own block.

    ``oracle_prices`` is either a static DataFrame or, if prices are updated while the job runs, a callable that
    reloads the table for each batch. Rows that have already been written are not repriced.
    """

    name = "stream_priced_rewards"
    reads = {"rewards": ["block", "time", "account", "gateway", "amount"]}

    def __init__(
        self,
        spark: SparkSession,
        oracle_prices: DataFrame | Callable[[], DataFrame],
        target: str | None = None,
    ):
        super().__init__(spark, target)
        self._oracle_prices = oracle_prices
        self._fixed_prices = (
            reported_prices(oracle_prices)
            if isinstance(oracle_prices, DataFrame)
            else None
        )
        self.statement = BatchTable(
            self.folder / "statement",
            """account string, block bigint, timestamp timestamp, reward_type string, validator string,
               hnt double, usd_oracle_price double, usd_amount double""",
            f"block div {BLOCKS_PER_PARTITION}",
        )

    def apply(self, batch: str, rows: DataFrame) -> None:
        prices_df = self._fixed_prices or reported_prices(self._oracle_prices())
        self.statement.append(batch, statement_lines(rows, prices_df), gather=False)

    def result(self) -> DataFrame:
        return self.statement.read()


class DistinctRewards(LiveJob):
    """Deduplicate rewards and track how much the duplicates inflate each UTC day's total.

    Duplicates share a timestamp, so a batch is only compared with the day partitions it touches. Row hashes are
    compared first, and only rows with a repeated hash are shuffled for a full comparison. All other rows are new and
    are written without a shuffle. Their metrics are computed from the amounts checkpointed alongside the hashes.
    """

    name = "stream_distinct_rewards"
    reads = {"rewards": SCHEMAS["rewards"].names}

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        partition_expr = f"time div {SECONDS_PER_DAY}"
        self.rewards = BatchTable(
            self.folder / "rewards", SCHEMAS["rewards"].toDDL(), partition_expr
        )
        schema = f"day date, delivered bigint, kept bigint, kept_amount {EXACT_DECIMAL_TYPE}, surplus_amount {EXACT_DECIMAL_TYPE}"
        self.tallies = BatchTable(self.folder / "tallies", schema, "year(day)")

    def apply(self, batch: str, rows: DataFrame) -> None:
        if self.rewards.has_applied(batch):
            return
        fingerprint = F.xxhash64(*rows.columns).alias("fingerprint")
        batch_lookup = Lookup(
            rows.select("time", "amount", fingerprint),
            days=self.rewards.partition_set(),
        )
        duplicate_lookup, existing_df = _find_duplicate_candidates(
            self.rewards.read(batch_lookup.figures.days).select("*", fingerprint),
            batch_lookup,
        )
        unique_df, candidates_df = _split_duplicate_candidates(
            rows.select("*", fingerprint), duplicate_lookup
        )
        candidate_counts_df = checkpoint(
            _union_with_arrival_flag(existing_df, candidates_df)
            .groupBy(rows.columns)
            .agg(
                F.count_if("arrived").alias("copies"),
                F.bool_and("arrived").alias("is_new"),
            )
            .filter("copies > 0")
        )
        unique_amounts_df, _ = _split_duplicate_candidates(
            batch_lookup.rows, duplicate_lookup
        )
        delivery_counts_df = unique_amounts_df.selectExpr(
            "time", "amount", "1L AS copies", "true AS is_new"
        ).unionByName(candidate_counts_df.select("time", "amount", "copies", "is_new"))
        metrics_df = delivery_counts_df.groupBy(epoch_to_utc_date().alias("day")).agg(
            F.sum("copies").alias("delivered"),
            F.count_if("is_new").alias("kept"),
            exact_sum("if(is_new, amount, 0)").alias("kept_amount"),
            F.expr(
                f"sum(cast(amount AS {EXACT_DECIMAL_TYPE}) * (copies - int(is_new))) AS surplus_amount"
            ),
        )
        # Write the metrics first: once the rewards are committed, a replay can no longer tell which rows were new.
        self.tallies.append(batch, metrics_df, compact=_sum_daily_metrics, gather=False)
        deduplicated_df = (
            candidate_counts_df.filter("is_new")
            .select(rows.columns)
            .repartitionByRange("time", "account")
        )
        self.rewards.append(
            batch,
            unique_df.select(rows.columns).unionByName(deduplicated_df),
            gather=False,
        )

    def result(self) -> DataFrame:
        return _sum_daily_metrics(self.tallies.read())


def _union_with_arrival_flag(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return existing_df.withColumn("arrived", F.lit(False)).unionByName(
        incoming_df.withColumn("arrived", F.lit(True))
    )


def _find_duplicate_candidates(
    existing_df: DataFrame, batch_lookup: Lookup
) -> tuple[Lookup, DataFrame]:
    """Return the batch's duplicate fingerprints and the existing rows that may match them."""
    candidates_df = batch_lookup.prefilter(existing_df, ["fingerprint"])
    if batch_lookup.is_small:
        # The prefilter leaves roughly as many rows as were redelivered. Materialize them to avoid a second scan.
        materialized_df = Lookup(candidates_df).rows
        return (
            Lookup(_find_duplicate_fingerprints(materialized_df, batch_lookup.rows)),
            materialized_df,
        )
    duplicate_lookup = Lookup(
        _find_duplicate_fingerprints(candidates_df, batch_lookup.rows)
    )
    return duplicate_lookup, duplicate_lookup.prefilter(existing_df, ["fingerprint"])


def _find_duplicate_fingerprints(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the fingerprints in ``incoming_df`` that occur more than once across both inputs."""
    return (
        _union_with_arrival_flag(
            existing_df.select("fingerprint"), incoming_df.select("fingerprint")
        )
        .groupBy("fingerprint")
        .agg(F.expr("count(*) > 1 AND bool_or(arrived) AS is_shared"))
        .filter("is_shared")
        .select("fingerprint")
    )


def _split_duplicate_candidates(
    df: DataFrame, duplicate_lookup: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Split into unique rows and duplicate candidates. All rows are candidates if the lookup is too big to broadcast."""
    if not duplicate_lookup.is_small:
        return df.limit(0), df
    fingerprints_df = F.broadcast(duplicate_lookup.rows)
    return df.join(fingerprints_df, "fingerprint", "left_anti"), df.join(
        fingerprints_df, "fingerprint", "left_semi"
    )


def _sum_daily_metrics(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def stream_priced_rewards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards into a priced statement table."""
    ledger = open_ledger(spark, source)
    return PricedRewards(spark, ledger["oracle_prices"], target).backfill(ledger)


def stream_distinct_rewards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards into a deduplicated table and return daily duplicate metrics."""
    return DistinctRewards(spark, target).backfill(source)
