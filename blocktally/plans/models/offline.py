"""Classifier that predicts whether a hotspot is offline from its reward history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.times import SECONDS_PER_DAY
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import count_statuses
from blocktally.plans.models.learning import (
    HOLDOUT_PREDICATE,
    MODE_FEATURES,
    with_feature_vector,
)
from blocktally.storage import checkpoint

_FEATURES = (
    "entries IS NULL",
    "log(entries)",
    "log1p(silent_days)",
    # Expected number of rewards during the current inactive period, at the hotspot's historical rate.
    "log1p(silent_days * entries / (active_days + 1))",
    "location IS NULL",
    *MODE_FEATURES,
)


def offline_hotspot_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each hotspot is offline, including those with a missing or conflicting status.

    A logistic regression is trained on hotspots whose statuses all agree (``label`` is 1 for offline) and that
    are not ``held_out``. Status is never used as a feature.
    """
    ledger = open_ledger(spark, source)
    labels = count_statuses(ledger["gateway_status"]).selectExpr(
        "address", "CASE statuses WHEN offline THEN 1 WHEN online THEN 0 END AS label"
    )
    hotspots = (
        ledger["gateway_inventory"]
        .join(_compute_activity_features(ledger["rewards"]), "address", "left")
        .join(labels, "address", "left")
    )
    samples = checkpoint(
        with_feature_vector(hotspots, _FEATURES).selectExpr(
            "address", "label", f"{HOLDOUT_PREDICATE} AS held_out", "features"
        )
    )
    train_df = samples.filter("label IS NOT NULL AND NOT held_out")
    ((offline_count, train_count),) = train_df.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).collect()
    if 0 < offline_count < train_count:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(train_df)
        predictions = model.transform(samples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        predictions = samples.withColumn(
            "score", F.lit((offline_count + 1) / (train_count + 2))
        )
    return predictions.select("address", "label", "held_out", "score")


def _compute_activity_features(rewards: DataFrame) -> DataFrame:
    """Return each gateway's positive reward count, active span in days, and days inactive as of the latest reward."""
    latest_time = rewards.agg(F.max("time")).scalar()
    return (
        rewards.filter("amount > 0")
        .groupBy(F.col("gateway").alias("address"))
        .agg(
            F.count("*").alias("entries"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
        .withColumn("active_days", F.expr(f"(last - first) / {SECONDS_PER_DAY}"))
        .withColumn("silent_days", (latest_time - F.col("last")) / SECONDS_PER_DAY)
    )
