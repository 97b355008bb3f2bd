"""Join the reward stream with the wallet state stream to find when each payment settles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.units import EXACT_DECIMAL_TYPE
from blocktally.ledger import Source
from blocktally.operators.joins import Lookup
from blocktally.operators.spreading import estimate_partition_count
from blocktally.sinks.tables import BatchTable
from blocktally.streaming.job import BLOCKS_PER_PARTITION, LiveJob

# Maximum number of blocks between a payment and the wallet state that settles it.
SETTLEMENT_BLOCKS = 100


class RewardSettlement(LiveJob):
    """Match each payment, keyed by wallet and block, to the wallet's first state within ``SETTLEMENT_BLOCKS`` of it.

    Only states at or after the payment's block qualify. Payments and states share one table, so they may arrive in
    either order. The table is partitioned into ranges of ``stretch_blocks`` blocks. States near the start of a range
    are replicated into the previous one, so each partition can be settled independently.

    A batch reads only the wallets and partitions it touches. It appends its events, plus a correction row for each
    existing payment that one of its states settles earlier. A payment's rows are merged on read or during compaction.

    Each batch is shuffled once. Events are sorted by wallet beforehand so repeated addresses compress well.
    """

    name = "stream_reward_settlement"
    reads = {
        "rewards": ["account", "block", "amount"],
        "accounts": ["address", "block"],
    }

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        *,
        stretch_blocks: int = BLOCKS_PER_PARTITION,
    ):
        super().__init__(spark, target)
        self._width = stretch_blocks
        self.timeline = BatchTable(
            self.folder / "timeline",
            f"""stretch_start bigint, account string, block bigint, entries bigint, amount {EXACT_DECIMAL_TYPE},
                has_state boolean, settled_block bigint""",
            f"stretch_start div {stretch_blocks}",
            order=["account"],
        )

    def prepare(self, rewards_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        payments_df = rewards_df.selectExpr(
            "account", "block", "amount", "false AS is_state"
        )
        states_df = accounts_df.selectExpr(
            "address AS account", "block", "true AS is_state"
        )
        return payments_df.unionByName(states_df, allowMissingColumns=True)

    def apply(self, batch: str, rows: DataFrame) -> None:
        min_block_expr = f"(block - if(is_state, {SETTLEMENT_BLOCKS}, 0))"
        partitions_expr = (
            f"sequence({min_block_expr} div {self._width}, block div {self._width})"
        )
        events_df = rows.selectExpr(
            "*", f"explode({partitions_expr}) AS stretch"
        ).selectExpr(
            f"stretch * {self._width} AS stretch_start",
            "account",
            "block",
            "bigint(amount IS NOT NULL) AS entries",
            f"cast(amount AS {EXACT_DECIMAL_TYPE}) AS amount",
            "is_state AS has_state",
        )
        batch_lookup = Lookup(
            events_df, stored=True, stretches=self.timeline.partition_set()
        )
        existing_df = batch_lookup.narrow(
            self.timeline.read(batch_lookup.figures.stretches), "account"
        )
        changes_df = _changes(
            existing_df,
            events_df.sortWithinPartitions("account"),
            existing_df.count() + batch_lookup.row_count,
        )
        self.timeline.append(
            batch, changes_df, compact=_merge_settlement_events, gather=False
        )

    def result(self) -> DataFrame:
        events_df = self.timeline.read()
        return (
            _merge_settlement_events(
                _repartition_by_wallet(events_df, events_df.count())
            )
            .filter("entries > 0")
            .drop("stretch_start", "has_state")
        )


def _repartition_by_wallet(events: DataFrame, row_count: int) -> DataFrame:
    return events.repartition(
        estimate_partition_count(events.sparkSession, row_count),
        "stretch_start",
        "account",
    )


def _changes(
    existing_df: DataFrame, incoming_df: DataFrame, row_count: int
) -> DataFrame:
    """Return the rows to append: incoming events with their settlement block, plus corrections.

    A correction is a row with null ``entries`` and ``amount`` for an existing payment whose settlement block changed.
    """
    existing_events_df = existing_df.selectExpr(
        "* EXCEPT (entries, amount)", "entries > 0 AS is_payment"
    )
    combined_df = _repartition_by_wallet(
        existing_events_df.unionByName(incoming_df, allowMissingColumns=True), row_count
    )
    block_desc_window = Window.partitionBy("stretch_start", "account").orderBy(
        F.desc("block")
    )
    return (
        _merge_settlement_events(
            combined_df, F.bool_or("is_payment").alias("is_payment")
        )
        .withColumn(
            "next_state",
            F.min(F.when(F.col("has_state"), F.col("block"))).over(block_desc_window),
        )
        .withColumn(
            "settled",
            F.expr(f"if(next_state - block <= {SETTLEMENT_BLOCKS}, next_state, NULL)"),
        )
        .filter("entries IS NOT NULL OR is_payment AND NOT settled <=> settled_block")
        .withColumn("settled_block", F.col("settled"))
    )


def _merge_settlement_events(events: DataFrame, *more: Column) -> DataFrame:
    """Merge events per partition, wallet and block.

    New states can only settle a payment earlier, so the minimum ``settled_block`` is the current value.
    """
    return events.groupBy("stretch_start", "account", "block").agg(
        F.sum("entries").alias("entries"),
        F.sum("amount").alias("amount"),
        F.bool_or("has_state").alias("has_state"),
        F.min("settled_block").alias("settled_block"),
        *more,
    )


def stream_reward_settlement(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards and wallet states, and return each payment with the block at which it settled."""
    return RewardSettlement(spark, target).backfill(source)
