"""Streaming jobs that maintain each wallet's latest state and the supply metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.units import (
    EXACT_DECIMAL_TYPE,
    exact_sum,
    null_to_zero,
    scale_units,
)
from blocktally.ledger import Source, open_ledger
from blocktally.operators.joins import Lookup
from blocktally.sinks.tables import BatchTable
from blocktally.sources.schemas import SCHEMAS
from blocktally.streaming.buckets import MIN_BUCKETS, bucket_count, wallet_table
from blocktally.streaming.job import LiveJob

_BALANCE_COLUMNS = [
    name for name in SCHEMAS["accounts"].names if name.endswith("balance")
]


class WalletStates(LiveJob):
    """Maintain one row per wallet with its latest state, ``first_block`` and ``peak_balance``.

    A late-arriving state never overwrites a newer one, but can lower the first block or raise the peak. Each batch
    appends one row per wallet it contains, without reading existing rows. Rows are merged on read or during compaction.
    """

    name = "account_state_upsert"
    reads = {"accounts": SCHEMAS["accounts"].names}

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        *,
        buckets: int = MIN_BUCKETS,
    ):
        super().__init__(spark, target)
        numeric_columns_ddl = ", ".join(
            f"{name} bigint"
            for name in ("block", *_BALANCE_COLUMNS, "first_block", "peak_balance")
        )
        self.wallets = wallet_table(
            self.folder / "wallets", f"address string, {numeric_columns_ddl}", buckets
        )

    def apply(self, batch: str, rows: DataFrame) -> None:
        states_df = rows.selectExpr(
            "*", "block AS first_block", "greatest(balance, 0) AS peak_balance"
        )
        self.wallets.append(
            batch, _get_latest_states(states_df), compact=_get_latest_states
        )

    def result(self) -> DataFrame:
        return _get_latest_states(self.wallets.read())


class LiveSupply(LiveJob):
    """Maintain exact peak-based and circulating supply totals after each batch.

    Totals are updated incrementally from the wallets in the batch. The balance table is append-only and compacted
    periodically, so a batch never has to rewrite or re-aggregate the other wallets. It is hash-partitioned into
    ``buckets`` with files sorted by address, so a small batch reads only the Parquet pages that may hold its wallets.
    """

    name = "stream_supply"
    reads = {"accounts": ["address", "block", "balance"]}

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        *,
        buckets: int = MIN_BUCKETS,
    ):
        super().__init__(spark, target)
        balance_schema = "address string, block bigint, balance bigint, peak bigint"
        self.standings = wallet_table(
            self.folder / "standings", balance_schema, buckets, order=["address"]
        )
        metrics_schema = f"block bigint, wallets bigint, peak_total {EXACT_DECIMAL_TYPE}, holders bigint, held_total {EXACT_DECIMAL_TYPE}"
        self.figures = BatchTable(self.folder / "figures", metrics_schema, "0")

    def apply(self, batch: str, rows: DataFrame) -> None:
        states_df = rows.selectExpr(
            "address",
            "block",
            "greatest(balance, 0) AS balance",
            "greatest(balance, 0) AS peak",
        )
        batch_lookup = Lookup(
            _get_latest_and_peak_balances(states_df),
            buckets=self.standings.partition_set(),
        )
        affected_buckets = batch_lookup.figures.buckets
        existing_df = batch_lookup.narrow(
            self.standings.read(affected_buckets), "address"
        )
        metrics_df = _sum_supply_metrics(
            self.figures.read().unionByName(
                _compute_supply_delta(existing_df, batch_lookup.rows)
            )
        )
        # Write the metrics first: once the balances are committed, a replay can no longer compute the delta.
        self.figures.write(
            batch, metrics_df, replacing=self.figures.partitions, gather=False
        )
        self.standings.append(
            batch,
            batch_lookup.rows,
            compact=_get_latest_and_peak_balances,
            gather=len(affected_buckets) > MIN_BUCKETS,
        )

    def result(self) -> DataFrame:
        return _sum_supply_metrics(self.figures.read()).select(
            "block",
            "wallets",
            scale_units("peak_total").alias("hnt"),
            "holders",
            scale_units("held_total").alias("circulating_hnt"),
        )


def _get_latest_and_peak_balances(states: DataFrame) -> DataFrame:
    return states.groupBy("address").agg(
        F.max("block").alias("block"),
        F.max_by("balance", "block").alias("balance"),
        F.max("peak").alias("peak"),
    )


def _compute_supply_delta(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return a single row with the change in each supply metric caused by the incoming balances."""
    return (
        existing_df.withColumn("is_known", F.lit(True))
        .unionByName(incoming_df.withColumn("is_known", F.lit(False)))
        .groupBy("address")
        .agg(
            F.max("block").alias("block"),
            F.max("peak").alias("peak"),
            F.max_by("balance", "block").alias("balance"),
            F.expr("coalesce(max(peak) FILTER (WHERE is_known), 0) AS peak_before"),
            F.expr(
                "coalesce(max_by(balance, block) FILTER (WHERE is_known), 0) AS balance_before"
            ),
        )
        .agg(
            F.max("block").alias("block"),
            F.expr("count_if(peak > 0) - count_if(peak_before > 0) AS wallets"),
            exact_sum("peak - peak_before").alias("peak_total"),
            F.expr("count_if(balance > 0) - count_if(balance_before > 0) AS holders"),
            exact_sum("balance - balance_before").alias("held_total"),
        )
    )


def _sum_supply_metrics(metrics_df: DataFrame) -> DataFrame:
    sum_aggs = (
        null_to_zero(F.sum(name)).alias(name)
        for name in metrics_df.columns
        if name != "block"
    )
    return metrics_df.agg(F.max("block").alias("block"), *sum_aggs)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("address").agg(
        F.max("block").alias("block"),
        *(F.expr(f"max_by({name}, block) AS {name}") for name in _BALANCE_COLUMNS),
        F.min("first_block").alias("first_block"),
        F.max("peak_balance").alias("peak_balance"),
    )


def account_state_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally upsert all wallet states into a table of latest states and peak balances."""
    ledger = open_ledger(spark, source)
    return WalletStates(spark, target, buckets=bucket_count(ledger)).backfill(ledger)


def stream_supply(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all wallet states and return the final peak-based and circulating supply."""
    ledger = open_ledger(spark, source)
    return LiveSupply(spark, target, buckets=bucket_count(ledger)).backfill(ledger)
