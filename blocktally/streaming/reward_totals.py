"""Streaming reward totals by gateway, period and hex. Late rewards update their event day, with no lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import SECONDS_PER_HOUR, epoch_to_utc_date
from blocktally.functions.units import (
    EXACT_DECIMAL_TYPE,
    exact_sum,
    null_to_zero,
    scale_units,
)
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import get_hotspots_with_hex
from blocktally.sinks.tables import BatchTable
from blocktally.streaming.job import LiveJob

PERIOD_SECONDS = 6 * SECONDS_PER_HOUR
PERIODS_PER_PARTITION = 28
WINDOW_DAYS = 7


def _aggregate_by_gateway_day(rewards_df: DataFrame) -> DataFrame:
    return (
        rewards_df.filter("gateway IS NOT NULL")
        .groupBy("gateway", epoch_to_utc_date().alias("day"))
        .agg(F.count("*").alias("entries"), exact_sum("amount").alias("amount"))
    )


def _merge_totals(rows: DataFrame, keys: list[str], *extra_aggs: str) -> DataFrame:
    return rows.groupBy(keys).agg(
        *map(F.expr, ("sum(entries) AS entries", "sum(amount) AS amount", *extra_aggs))
    )


class GatewayDays(LiveJob):
    """Maintain the entry count, exact amount and last block per gateway and UTC day, partitioned by day.

    A single range shuffle on day and gateway aggregates the batch, merges it with the existing partitions and
    clusters the output files.
    """

    name = "gateway_daily_refresh"
    reads = {"rewards": ["block", "time", "gateway", "amount"]}

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        schema = f"gateway string, day date, entries bigint, amount {EXACT_DECIMAL_TYPE}, last_block bigint"
        self.days = BatchTable(self.folder / "days", schema, "unix_date(day)")

    def apply(self, batch: str, rows: DataFrame) -> None:
        incoming_df = rows.filter("gateway IS NOT NULL").select(
            "gateway",
            epoch_to_utc_date().alias("day"),
            F.lit(1).cast("bigint").alias("entries"),
            F.col("amount").cast(EXACT_DECIMAL_TYPE).alias("amount"),
            F.col("block").alias("last_block"),
        )
        self.days.merge(
            batch, incoming_df, _merge_daily_totals, gather=False, is_scan=True
        )

    def result(self) -> DataFrame:
        return self.days.read()


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    """Merge totals per gateway and day, sorting by gateway first so repeated addresses compress well in the shuffle.

    Uses ``max_by`` instead of ``max`` because the optimizer eliminates a sort followed only by ``sum`` and ``max``.
    """
    partitioned_df = rows.sortWithinPartitions("gateway").repartitionByRange(
        "day", "gateway"
    )
    return _merge_totals(
        partitioned_df,
        ["gateway", "day"],
        "max_by(last_block, last_block) AS last_block",
    )


class HexWindows(LiveJob):
    """Aggregate rewards per hex over seven-day windows that slide by one UTC day.

    Each batch is pre-aggregated by gateway and day, then by hex and day, before it is exploded into the seven windows.
    """

    name = "stream_hex_rewards"
    reads = {"rewards": ["time", "gateway", "amount"]}

    def __init__(
        self, spark: SparkSession, inventory_df: DataFrame, target: str | None = None
    ):
        super().__init__(spark, target)
        self._hexes = get_hotspots_with_hex(inventory_df).selectExpr(
            "address AS gateway", "hex"
        )
        schema = f"window_start date, hex string, entries bigint, amount {EXACT_DECIMAL_TYPE}"
        self.windows = BatchTable(
            self.folder / "windows",
            schema,
            f"unix_date(window_start) div {WINDOW_DAYS}",
        )

    def apply(self, batch: str, rows: DataFrame) -> None:
        hex_daily_df = _merge_totals(
            _aggregate_by_gateway_day(rows).join(self._hexes, "gateway"), ["hex", "day"]
        )
        windowed_df = hex_daily_df.selectExpr(
            "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS age"
        ).selectExpr("date_sub(day, age) AS window_start", "hex", "entries", "amount")
        self.windows.merge(
            batch, windowed_df, lambda df: _merge_totals(df, ["window_start", "hex"])
        )

    def result(self) -> DataFrame:
        scaled_df = self.windows.read().withColumn("amount", scale_units("amount"))
        return scaled_df.selectExpr("*", f"amount / {WINDOW_DAYS} AS avg")


class PayoutStats(LiveJob):
    """Maintain payout statistics for each six-hour UTC period.

    Payout totals are held in streaming state, one small row per reward timestamp, so a payout split across batches
    counts once. Changed totals are upserted, and statistics are recomputed for the affected partitions.
    """

    name = "stream_payout_stats"
    reads = {"rewards": ["time", "amount"]}

    def __init__(self, spark: SparkSession, target: str | None = None):
        super().__init__(spark, target)
        partition_expr = (
            f"unix_seconds(period_start) div {PERIOD_SECONDS * PERIODS_PER_PARTITION}"
        )
        payout_schema = f"period_start timestamp, time bigint, entries bigint, amount {EXACT_DECIMAL_TYPE}"
        self.payouts = BatchTable(
            self.folder / "payouts", payout_schema, partition_expr
        )
        self.periods = BatchTable(
            self.folder / "periods",
            """period_start timestamp, entries bigint, payouts bigint,
               rewards_min double, rewards_max double, rewards_total double, rewards_stddev double""",
            partition_expr,
        )

    def prepare(self, rewards_df: DataFrame) -> DataFrame:
        return rewards_df.groupBy("time").agg(
            F.expr(
                f"timestamp_seconds(time - pmod(time, {PERIOD_SECONDS})) AS period_start"
            ),
            F.count("*").alias("entries"),
            exact_sum("amount").alias("amount"),
        )

    def apply(self, batch: str, rows: DataFrame) -> None:
        latest_aggs = (
            F.expr(f"max_by({name}, is_change) AS {name}")
            for name in ("entries", "amount")
        )
        affected_partitions = self.payouts.merge(
            batch, rows, lambda df: df.groupBy("period_start", "time").agg(*latest_aggs)
        )
        stats_df = (
            self.payouts.read(affected_partitions)
            .groupBy("period_start")
            .agg(
                F.sum("entries").alias("entries"),
                F.count("*").alias("payouts"),
                scale_units(F.min("amount")).alias("rewards_min"),
                scale_units(F.max("amount")).alias("rewards_max"),
                scale_units(F.sum("amount")).alias("rewards_total"),
                scale_units(null_to_zero(F.stddev_samp("amount"))).alias(
                    "rewards_stddev"
                ),
            )
        )
        self.periods.write(batch, stats_df, replacing=affected_partitions)

    def result(self) -> DataFrame:
        return self.periods.read()


def gateway_daily_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally merge all rewards into a table of daily gateway totals."""
    return GatewayDays(spark, target).backfill(source)


def stream_hex_rewards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards into a table of per-hex totals over sliding seven-day windows."""
    ledger = open_ledger(spark, source)
    return HexWindows(spark, ledger["gateway_inventory"], target).backfill(ledger)


def stream_payout_stats(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stream all rewards into a table of payout statistics per six-hour period."""
    return PayoutStats(spark, target).backfill(source)
