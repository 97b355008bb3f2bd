"""Bridge analysis of week-over-week changes in device rewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.gateways import is_device
from blocktally.functions.times import epoch_to_utc_date, week_of
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import sum_rewards_by_gateway


def weekly_reward_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the week-over-week change in positive device rewards by cause, separating churn from yield.

    A device is ``started`` in its first earning week, ``resumed`` after a week without rewards, and ``stopped``
    in the first such week. Otherwise the cause is ``grew``, ``shrank`` or ``level``. A week's ``hnt_change`` values
    sum to its total minus the previous week's. The output ends at the last week in which any device earned.

    A week is ``complete`` once the chain has a block at or after the midnight that ends it. Until then a device can
    still earn more, so it is classified as ``pending`` instead of ``stopped`` or ``shrank``.
    """
    ledger = open_ledger(spark, source)
    device_rewards = ledger["rewards"].filter(is_device() & (F.col("amount") > 0))
    week = F.col("week")
    device_window = Window.partitionBy("address").orderBy("week")
    weekly_totals = sum_rewards_by_gateway(
        device_rewards, week_of(epoch_to_utc_date()).alias("week")
    ).withColumns(
        {
            "is_first": F.isnull(F.lag(week).over(device_window)),
            "before": F.when(
                F.lag(week).over(device_window) == F.date_sub(week, 7),
                F.lag("amount").over(device_window),
            ),
            "goes_on": F.lead(week).over(device_window).eqNullSafe(F.date_add(week, 7)),
        }
    )
    amount = F.col("amount")
    prev_amount = F.col("before")
    cause = (
        F.when(F.col("is_first"), "started")
        .when(prev_amount.isNull(), "resumed")
        .when(amount > prev_amount, "grew")
        .when(amount < prev_amount, "shrank")
        .otherwise("level")
    )
    current_change = _change_struct(
        week, cause, F.coalesce(amount - prev_amount, amount)
    )
    churn_change = F.when(
        ~F.col("goes_on"),
        _change_struct(F.date_add(week, 7), F.lit("stopped"), -amount),
    )
    is_complete = F.coalesce(
        F.date_add(week, 7) <= ledger.calendar.open_day(), F.lit(False)
    )
    is_pending = ~is_complete & F.col("cause").isin("stopped", "shrank")
    # The unpartitioned window is safe because the aggregation leaves at most six rows per week.
    last_week = F.max(F.when(F.col("has_earners"), week)).over(Window.partitionBy())
    return (
        weekly_totals.select(F.inline(F.array(current_change, churn_change)))
        .filter(week.isNotNull())
        .groupBy(
            "week",
            F.when(is_pending, "pending").otherwise(F.col("cause")).alias("cause"),
        )
        .agg(
            F.count("*").alias("gateways"),
            scale_units(F.sum("change")).alias("hnt_change"),
            F.bool_or(F.col("cause") != "stopped").alias("has_earners"),
        )
        .withColumn("last_week", last_week)
        .filter(week <= F.col("last_week"))
        .select(
            "week", "cause", "gateways", "hnt_change", is_complete.alias("complete")
        )
    )


def _change_struct(week: Column, cause: Column, change: Column) -> Column:
    return F.struct(week.alias("week"), cause.alias("cause"), change.alias("change"))
