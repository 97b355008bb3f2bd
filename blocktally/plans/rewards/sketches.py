"""Approximate aggregations using fixed-size sketches. Each job scans the rewards once and shuffles only sketches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.gateways import device_gateway, is_device, reward_type
from blocktally.functions.times import epoch_to_utc_date, week_of
from blocktally.ledger import Source, open_ledger
from blocktally.storage import checkpoint

# Distinct counts from 2**14 buckets have a standard error of about 0.8%.
DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# A frequent-items sketch with this many counters has an error below 0.03% of the row count.
TRACKED_WALLETS = 10_000

# Each scan task emits one partial sketch per group, so merging a group's sketches is salted across this many tasks.
MERGE_FANOUT = 128

TRAILING_DAYS = 30


class Sketch(NamedTuple):
    """An aggregate that builds a sketch from rows, and a SQL template that merges the sketches in column ``{}``."""

    build: Column
    merge: str


def approx_active_earners(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct wallets and devices that earned rewards per day and over a trailing 30-day window.

    The trailing counts are unions of the daily HyperLogLog sketches.
    """
    rewards_df = open_ledger(spark, source)["rewards"].filter("amount > 0")
    daily_df = _aggregate_sketches(
        rewards_df,
        {"earned_on": epoch_to_utc_date()},
        wallets=_distinct_count_sketch(F.col("account")),
        gateways=_distinct_count_sketch(device_gateway()),
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg({name}) FILTER (WHERE age < {days})) AS {name}{suffix}"
        )
        for days, suffix in ((1, ""), (TRAILING_DAYS, f"_{TRAILING_DAYS}d"))
        for name in ("wallets", "gateways")
    ]
    return (
        daily_df.selectExpr("*", f"explode(sequence(0, {TRAILING_DAYS - 1})) AS age")
        .groupBy(F.expr("date_add(earned_on, age) AS day"))
        .agg(F.expr("max(if(age = 0, entries, NULL)) AS entries"), *estimates)
        .filter("entries IS NOT NULL")
    )


def approx_reward_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of individual reward amounts per day and reward type.

    The sketch stores bigints, so every estimate is an amount that occurs in the data.
    """
    amount_sketch = Sketch(
        F.kll_sketch_agg_bigint("amount", QUANTILE_SKETCH_SIZE),
        f"kll_merge_agg_bigint({{}}, {QUANTILE_SKETCH_SIZE})",
    )
    group_cols = {"day": epoch_to_utc_date(), "reward_type": reward_type()}
    return _aggregate_sketches(
        open_ledger(spark, source)["rewards"], group_cols, amounts=amount_sketch
    ).selectExpr(
        *group_cols,
        "entries",
        *(
            f"kll_sketch_get_quantile_bigint(amounts, {percentile / 100}D) AS p{percentile}"
            for percentile in (50, 90, 99)
        ),
    )


def approx_heavy_wallets(spark: SparkSession, source: Source) -> DataFrame:
    """Find the heavy-hitter wallets in each week's reward entries, with estimated counts.

    Every wallet with at least 0.2% of the entries is included and none with under 0.1%: the threshold is the
    midpoint, and its margin to either bound exceeds the sketch's error. Fewer than 1,000 wallets can pass it.
    """
    wallet_sketch = Sketch(
        F.expr(f"approx_top_k_accumulate(account, {TRACKED_WALLETS})"),
        f"approx_top_k_combine({{}}, {TRACKED_WALLETS})",
    )
    return (
        _aggregate_sketches(
            open_ledger(spark, source)["rewards"],
            {"week": week_of(epoch_to_utc_date())},
            wallets=wallet_sketch,
        )
        .withColumnRenamed("entries", "week_entries")
        .selectExpr(
            "week",
            "inline(approx_top_k_estimate(wallets, 1000)) AS (account, entries)",
            "week_entries",
        )
        .filter("entries * 2000 >= week_entries * 3")
    )


def approx_earner_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the union and intersection of earning devices for every pair of weeks, to measure churn.

    Avoids a device-level self-join: each week is reduced to one theta sketch, which is joined to all later weeks.
    """
    rewards_df = open_ledger(spark, source)["rewards"].filter(
        is_device() & (F.col("amount") > 0)
    )
    earner_sketch = Sketch(
        F.theta_sketch_agg(F.xxhash64("gateway"), DISTINCT_PRECISION),
        f"theta_union_agg({{}}, {DISTINCT_PRECISION})",
    )
    weekly_df = checkpoint(
        _aggregate_sketches(
            rewards_df, {"week": week_of(epoch_to_utc_date())}, earners=earner_sketch
        ).drop("entries")
    )
    # The unpartitioned window is safe because there is only one row per week.
    earlier_weeks_df = weekly_df.selectExpr(
        "*", "datediff(max(week) OVER (), week) AS days_left"
    ).filter("days_left > 0")
    return (
        earlier_weeks_df.selectExpr(
            "week AS week_a",
            "earners AS a",
            "explode(sequence(7, days_left, 7)) AS days",
        )
        .withColumn("week_b", F.date_add("week_a", "days"))
        .join(weekly_df.toDF("week_b", "b").hint("merge"), "week_b")
        .selectExpr(
            "*",
            f"theta_sketch_estimate(theta_union(a, b, {DISTINCT_PRECISION})) AS in_either",
        )
        .selectExpr(
            "week_a",
            "week_b",
            "in_either",
            "least(theta_sketch_estimate(theta_intersection(a, b)), in_either) AS in_both",
        )
    )


def _aggregate_sketches(
    df: DataFrame, group_cols: dict[str, Column], **sketches: Sketch
) -> DataFrame:
    """Compute each group's exact row count (``entries``) and sketches with a two-stage salted aggregation."""
    sketches = {"entries": Sketch(F.count("*"), "sum({})"), **sketches}
    return (
        df.withColumns({**group_cols, "lane": F.spark_partition_id() % MERGE_FANOUT})
        .groupBy(*group_cols, "lane")
        .agg(*(sketch.build.alias(name) for name, sketch in sketches.items()))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(sketch.merge.format(name)).alias(name)
                for name, sketch in sketches.items()
            )
        )
    )


def _distinct_count_sketch(column: Column) -> Sketch:
    """Build a HyperLogLog sketch of a string column. Values are hashed first because the sketch skips empty strings."""
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return Sketch(F.hll_sketch_agg(hashed, DISTINCT_PRECISION), "hll_union_agg({})")
