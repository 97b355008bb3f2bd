"""Model evaluation on held-out data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.concurrency import run_concurrently
from blocktally.ledger import Ledger, Source, open_ledger
from blocktally.operators.ranking import group_quantiles, with_rank
from blocktally.plans.models.forecast import hotspot_earnings_forecast
from blocktally.plans.models.offline import offline_hotspot_model
from blocktally.plans.models.sites import site_earnings_model


def model_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Train the three predictive models and evaluate each on its held-out samples.

    ``baseline`` is the ``value`` that a no-skill model would achieve. The value is null if the samples have too
    little variation to define the metric. Models with no held-out samples are omitted.
    """
    ledger = open_ledger(spark, source)
    metric_dfs = run_concurrently(
        spark,
        [
            partial(evaluate, ledger)
            for evaluate in (_forecast_error, _offline_auc, _site_correlation)
        ],
    )
    return reduce(DataFrame.unionByName, metric_dfs).filter(F.col("cases") > 0)


def _forecast_error(ledger: Ledger) -> DataFrame:
    """Compute the mean absolute error relative to that of the best constant forecast (the median)."""
    predictions = hotspot_earnings_forecast(ledger.spark, ledger)
    median = group_quantiles(
        predictions.select("actual_hnt"), [], "actual_hnt", median=0.5
    ).scalar()
    model_error, baseline_error = (
        F.sum(F.abs(F.col("actual_hnt") - F.col(col_name)))
        for col_name in ("predicted_hnt", "median")
    )
    relative_error = F.try_divide(model_error, baseline_error)
    return _build_metric_row(
        predictions.withColumn("median", median),
        "hotspot_earnings_forecast",
        "relative_error",
        relative_error,
        baseline=1.0,
    )


def _offline_auc(ledger: Ledger) -> DataFrame:
    """Compute the offline classifier's ROC AUC from rank sums (Mann-Whitney U), avoiding pairwise comparisons."""
    predictions = offline_hotspot_model(ledger.spark, ledger).filter(
        F.col("held_out") & F.isnotnull("label")
    )
    ranked = with_rank(
        predictions.select("label", "score"), "score", "rank", average_ties=True
    )
    is_online = F.col("label") == 0
    avg_offline_above = (
        F.avg(F.when(is_online, F.col("rank"))) - (F.count_if(is_online) + 1) / 2
    )
    auc = F.try_divide(avg_offline_above, F.count_if(~is_online))
    return _build_metric_row(
        ranked, "offline_hotspot_model", "area_under_roc", auc, baseline=0.5
    )


def _site_correlation(ledger: Ledger) -> DataFrame:
    """Compute the Spearman correlation between expected and actual hotspot earnings."""
    predictions = (
        site_earnings_model(ledger.spark, ledger)
        .filter("held_out")
        .select("actual_hnt", "expected_hnt")
    )
    for name in ("actual", "expected"):
        predictions = with_rank(predictions, f"{name}_hnt", name, average_ties=True)
    correlation = F.try_divide(
        F.covar_pop("actual", "expected"),
        F.stddev_pop("actual") * F.stddev_pop("expected"),
    )
    return _build_metric_row(
        predictions,
        "site_earnings_model",
        "rank_correlation",
        correlation,
        baseline=0.0,
    )


def _build_metric_row(
    predictions: DataFrame,
    model_name: str,
    metric_name: str,
    value: Column,
    baseline: float,
) -> DataFrame:
    return predictions.agg(
        F.lit(model_name).alias("model"),
        F.lit(metric_name).alias("measure"),
        F.count("*").alias("cases"),
        value.alias("value"),
        F.lit(baseline).alias("baseline"),
    )
