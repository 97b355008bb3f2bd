"""Dormant token supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.times import week_of
from blocktally.functions.units import exact_sum, safe_divide, scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import build_block_day_index
from blocktally.ledger.states import get_balance_changes, forward_fill
from blocktally.operators.segments import Segments


def dormant_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Break down end-of-week holdings by the number of weeks since each wallet's last outflow.

    ``idle_weeks`` is 0 if the balance decreased during that week, and null if it has never decreased.
    """
    ledger = open_ledger(spark, source)
    week_cutoffs = ledger.calendar.closes(week_of, "week")
    segments = Segments.at(week_cutoffs)
    changes = build_block_day_index(ledger["blocks"]).join(
        get_balance_changes(ledger["accounts"]), "block", "left"
    )
    wallet_states = (
        segments.label(changes)
        .groupBy("address", "segment")
        .agg(
            F.max_by("balance", "block").alias("balance"),
            F.expr("max(if(change < 0, day, NULL)) AS spent_on"),
        )
        .withColumn(
            "spent_on",
            F.max("spent_on").over(Window.partitionBy("address").orderBy("segment")),
        )
    )
    idle_weeks = F.expr(
        "if(spent_on > week, 0, int(ceil(datediff(week, spent_on) / 7))) AS idle_weeks"
    )
    return (
        forward_fill(wallet_states, segments, week_cutoffs)
        .filter("balance > 0")
        .groupBy("week", idle_weeks)
        .agg(F.count("*").alias("holders"), exact_sum("balance").alias("held"))
        .withColumn(
            "share",
            safe_divide(F.col("held"), F.sum("held").over(Window.partitionBy("week"))),
        )
        .select(
            "week", "idle_weeks", "holders", scale_units("held").alias("hnt"), "share"
        )
    )
