"""Sessionize each gateway's rewards, so that outages appear as gaps between sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.functions.times import SECONDS_PER_DAY
from blocktally.functions.units import EXACT_DECIMAL_TYPE, exact_sum, scale_units
from blocktally.ledger import Source
from blocktally.sinks.tables import BatchTable
from blocktally.storage import checkpoint_with_metrics
from blocktally.streaming.job import LiveJob


class EarningSessions(LiveJob):
    """Group each device's positive rewards into sessions in which consecutive rewards are at most ``gap_seconds`` apart.

    Time is bucketed into slots of ``gap_seconds``. A gateway's rewards in one slot always belong to the same session,
    so each batch is pre-aggregated by gateway and slot before the window functions run. Sessions are partitioned by
    their end slot: a late reward can extend or merge sessions, but not those that ended two or more slots earlier.
    """

    name = "stream_earning_sessions"
    reads = {"rewards": ["time", "gateway", "amount"]}

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        *,
        gap_seconds: int = 3 * SECONDS_PER_DAY,
    ):
        super().__init__(spark, target)
        self._gap = gap_seconds
        schema = f"gateway string, first_time bigint, last_time bigint, entries bigint, amount {EXACT_DECIMAL_TYPE}"
        self.sessions = BatchTable(
            self.folder / "sessions", schema, f"floor(last_time / {gap_seconds})"
        )

    def apply(self, batch: str, rows: DataFrame) -> None:
        partial_sessions_df, metrics = checkpoint_with_metrics(
            rows.filter(is_device() & (F.col("amount") > 0))
            .groupBy("gateway", F.expr(f"floor(time / {self._gap}) AS slot"))
            .agg(
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
                F.count("*").alias("entries"),
                exact_sum("amount").alias("amount"),
            )
            .drop("slot"),
            slots=self.sessions.partition_set(),
        )
        affected_partitions = [
            slot
            for slot in self.sessions.partitions
            if metrics.slots and slot >= metrics.slots[0] - 1
        ]
        merged_df = self._join_up(
            self.sessions.read(affected_partitions).unionByName(partial_sessions_df)
        )
        self.sessions.write(batch, merged_df, replacing=affected_partitions)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "gateway",
            F.timestamp_seconds("first_time").alias("session_start"),
            F.timestamp_seconds("last_time").alias("session_end"),
            "entries",
            scale_units("amount").alias("hnt"),
        )

    def _join_up(self, sessions_df: DataFrame) -> DataFrame:
        gateway_window = Window.partitionBy("gateway").orderBy("first_time")
        previous_max_end = F.max("last_time").over(
            gateway_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "after_gap", F.col("first_time") - previous_max_end > self._gap
            )
            .withColumn("session", F.count_if("after_gap").over(gateway_window))
            .groupBy("gateway", "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("entries").alias("entries"),
                F.sum("amount").alias("amount"),
            )
        )


def stream_earning_sessions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards into a table of earning sessions, including sessions that are still open."""
    return EarningSessions(spark, target).backfill(source)
