"""Alerts for wallets that lose half of their balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.units import BASE_UNITS_PER_TOKEN
from blocktally.ledger import Source, open_ledger
from blocktally.operators.joins import Lookup
from blocktally.operators.running import previous_non_null, with_running
from blocktally.sinks.tables import BatchTable
from blocktally.storage import checkpoint, checkpoint_with_metrics
from blocktally.streaming.buckets import MIN_BUCKETS, bucket_count, wallet_table
from blocktally.streaming.job import BLOCKS_PER_PARTITION, LiveJob

_STATE_SCHEMA = "address string, block bigint, balance bigint"
_TRANSITION_SCHEMA = f"{_STATE_SCHEMA}, previous_block bigint, previous_balance bigint"


class BalanceDrops(LiveJob):
    """Detect drops of at least 50% between consecutive states of a wallet that held ten tokens or more.

    States are ordered by block, so a late-arriving state can add, update or retract an alert, but only for itself
    and its successor. Its adjacent states are either in the same block-range partition of ``states`` or in
    ``landmarks``, which stores each wallet's first and last state per block range. Each batch reads both tables,
    filtered to its own wallets, and writes are append-only. If ``alerts`` contains multiple transitions for a state,
    the one with the nearest predecessor takes precedence.
    """

    name = "stream_balance_drops"
    reads = {"accounts": ["address", "block", "balance"]}

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        *,
        stretch_blocks: int = BLOCKS_PER_PARTITION,
        buckets: int = MIN_BUCKETS,
    ):
        super().__init__(spark, target)
        self._stretch = f"block div {stretch_blocks}"
        self.states = BatchTable(
            self.folder / "states", _STATE_SCHEMA, self._stretch, order=["address"]
        )
        self.landmarks = wallet_table(
            self.folder / "landmarks", _STATE_SCHEMA, buckets, order=["address"]
        )
        self.alerts = BatchTable(
            self.folder / "alerts", _TRANSITION_SCHEMA, self._stretch
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        incoming_df, affected_partitions = checkpoint_with_metrics(
            batch_df.select(self.reads["accounts"]).filter("balance >= 0").distinct(),
            stretches=self.states.partition_set(),
            buckets=self.landmarks.partition_set(),
        )
        boundary_lookup = Lookup(self._edges(incoming_df))
        stored_df = self.states.read(affected_partitions.stretches).unionByName(
            self.landmarks.read(affected_partitions.buckets)
        )
        # Write alerts first: once the states are persisted, a replay cannot tell which transitions they superseded.
        self.alerts.append(
            batch_id,
            _find_new_transitions(
                boundary_lookup.narrow(stored_df, "address"), incoming_df
            ),
            compact=_keep_nearest_predecessor,
        )
        self.landmarks.append(
            batch_id,
            boundary_lookup.rows,
            compact=self._edges,
            gather=len(affected_partitions.buckets) > MIN_BUCKETS,
        )
        self.states.append(
            batch_id, incoming_df, compact=DataFrame.distinct, gather=False
        )

    def result(self) -> DataFrame:
        return _keep_nearest_predecessor(self.alerts.read()).filter(
            _drop_predicate("previous_balance")
        )

    def _edges(self, states_df: DataFrame) -> DataFrame:
        boundaries_expr = "array(struct(min(block), min_by(balance, block)), struct(max(block), max_by(balance, block)))"
        boundaries_df = states_df.groupBy("address", F.expr(self._stretch)).agg(
            F.expr(f"array_distinct({boundaries_expr}) AS ends")
        )
        return boundaries_df.selectExpr("address", "inline(ends) AS (block, balance)")


def _find_new_transitions(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return transitions to or from new states in ``incoming_df`` that are balance drops or supersede one."""
    states_df = checkpoint(
        stored_df.withColumn("is_new", F.lit(False))
        .unionByName(incoming_df.withColumn("is_new", F.lit(True)))
        .groupBy("address", "block", "balance")
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    lag_columns = {
        f"previous_{name}": previous_non_null(name)
        for name in ("block", "balance", "is_new")
    }
    transitions_df = with_running(
        states_df,
        ["address"],
        "block",
        displaced=previous_non_null("if(is_new, NULL, balance)"),
        **lag_columns,
    )
    alert_predicate = f"{_drop_predicate('previous_balance')} OR NOT is_new AND {_drop_predicate('displaced')}"
    return transitions_df.filter("is_new OR previous_is_new").filter(alert_predicate)


def _keep_nearest_predecessor(steps: DataFrame) -> DataFrame:
    return steps.groupBy("address", "block", "balance").agg(
        F.max("previous_block").alias("previous_block"),
        F.max_by("previous_balance", "previous_block").alias("previous_balance"),
    )


def _drop_predicate(previous_balance_col: str) -> str:
    return f"({previous_balance_col} >= {10 * BASE_UNITS_PER_TOKEN} AND {previous_balance_col} - balance >= balance)"


def stream_balance_drops(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all wallet states and return the alerts still active after the final batch."""
    ledger = open_ledger(spark, source)
    return BalanceDrops(spark, target, buckets=bucket_count(ledger)).backfill(ledger)
