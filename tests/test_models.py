"""Test the models for accuracy on held-out data and for data leakage."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blocktally import open_ledger
from blocktally.plans.models import (
    hotspot_earnings_forecast,
    model_scorecard,
    offline_hotspot_model,
    site_earnings_model,
)
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

CUTOFF_EPOCH_SECONDS = int(datetime(2024, 3, 18, tzinfo=timezone.utc).timestamp())


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large(request, data_dir) -> str:
    return str(data_dir / request.param)


def test_forecast_beats_median_baseline(spark, large):
    result = hotspot_earnings_forecast(spark, large)
    actuals_query = f"""
        SELECT address, coalesce(sum(amount) FILTER (time >= {CUTOFF_EPOCH_SECONDS} AND time < {CUTOFF_EPOCH_SECONDS} + 14 * 86400), 0) / 1e8
        FROM gateway_inventory JOIN rewards ON gateway = address GROUP BY address HAVING min(time) < {CUTOFF_EPOCH_SECONDS}"""
    assert_same_rows(
        collect_tuples(result.drop("predicted_hnt")),
        connect_duckdb(large).execute(actuals_query).fetchall(),
    )
    result_pdf = result.toPandas()
    assert result_pdf.predicted_hnt.between(0, 1e9).all()
    mae = (result_pdf.predicted_hnt - result_pdf.actual_hnt).abs().mean()
    assert (
        mae
        < 0.6 * (result_pdf.actual_hnt - result_pdf.actual_hnt.median()).abs().mean()
    )


def test_forecast_ignores_rewards_after_cutoff(spark, generated):
    ledger = open_ledger(spark, generated)
    truncated_ledger = ledger.with_tables(
        rewards=ledger["rewards"].where(f"time < {CUTOFF_EPOCH_SECONDS}")
    )
    assert_same_rows(
        *(
            collect_tuples(hotspot_earnings_forecast(spark, source).drop("actual_hnt"))
            for source in (ledger, truncated_ledger)
        )
    )


def test_forecast_trains_on_full_history(spark, generated):
    ledger = open_ledger(spark, generated)
    perturbed_amount = F.expr(
        f"if(time < {CUTOFF_EPOCH_SECONDS} - 63 * 86400, amount div 9, amount)"
    )
    perturbed_ledger = ledger.with_tables(
        rewards=ledger["rewards"].withColumn("amount", perturbed_amount)
    )
    totals = [
        hotspot_earnings_forecast(spark, source).agg(F.sum("predicted_hnt")).first()[0]
        for source in (ledger, perturbed_ledger)
    ]
    assert totals[0] != pytest.approx(totals[1])


def test_offline_scores_rank_held_out_hotspots(spark, large):
    result = offline_hotspot_model(spark, large)
    labels_query = """
        SELECT address, CASE WHEN bool_and(online IS NOT DISTINCT FROM 'offline') THEN 1
                             WHEN bool_and(online IS NOT DISTINCT FROM 'online') THEN 0 END,
            address[-1] BETWEEN '0' AND '9'
        FROM gateway_inventory LEFT JOIN gateway_status USING (address) GROUP BY address"""
    assert_same_rows(
        collect_tuples(result.drop("score")),
        connect_duckdb(large).execute(labels_query).fetchall(),
    )
    result_pdf = result.toPandas()
    assert result_pdf.score.between(0, 1).all()
    offline_scores, online_scores = (
        result_pdf.score[result_pdf.held_out & (result_pdf.label == label)].to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(offline_scores[:, None] - online_scores) / 2 + 0.5).mean() > 0.8


def test_offline_scores_ignore_held_out_statuses(spark, generated):
    ledger = open_ledger(spark, generated)
    train_ledger = ledger.with_tables(
        gateway_status=ledger["gateway_status"].where(~F.col("address").rlike("[0-9]$"))
    )
    assert_same_rows(
        *(
            collect_tuples(offline_hotspot_model(spark, source).drop("label"))
            for source in (ledger, train_ledger)
        )
    )


def test_site_estimates_rank_held_out_hotspots(spark, large):
    result = site_earnings_model(spark, large)
    actuals_query = """
        SELECT address, address[-1] BETWEEN '0' AND '9', coalesce(sum(amount), 0) / 1e8
        FROM gateway_inventory LEFT JOIN rewards ON gateway = address GROUP BY address"""
    assert_same_rows(
        collect_tuples(result.drop("expected_hnt")),
        connect_duckdb(large).execute(actuals_query).fetchall(),
    )
    result_pdf = result.toPandas()
    assert result_pdf.expected_hnt.between(0, 1e9).all()
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert held_out_pdf.expected_hnt.rank().corr(held_out_pdf.actual_hnt.rank()) > 0.4


def test_site_estimates_ignore_held_out_rewards(spark, generated):
    ledger = open_ledger(spark, generated)
    train_ledger = ledger.with_tables(
        rewards=ledger["rewards"].where(~F.col("gateway").rlike("[0-9]$"))
    )
    assert_same_rows(
        *(
            collect_tuples(site_earnings_model(spark, source).drop("actual_hnt"))
            for source in (ledger, train_ledger)
        )
    )


def test_scorecard_matches_pandas_metrics(spark, generated):
    forecast_pdf = hotspot_earnings_forecast(spark, generated).toPandas()
    actual = forecast_pdf.actual_hnt
    relative_error = (forecast_pdf.predicted_hnt - actual).abs().sum() / (
        actual - actual.median()
    ).abs().sum()
    scores_pdf = offline_hotspot_model(spark, generated).where("held_out").toPandas()
    offline_scores, online_scores = (
        scores_pdf.score[scores_pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(offline_scores[:, None] - online_scores) / 2 + 0.5).mean()
    sites_pdf = site_earnings_model(spark, generated).where("held_out").toPandas()
    correlation = sites_pdf.expected_hnt.rank().corr(sites_pdf.actual_hnt.rank())
    assert_same_rows(
        collect_tuples(model_scorecard(spark, generated)),
        [
            (
                "hotspot_earnings_forecast",
                "relative_error",
                len(forecast_pdf),
                relative_error,
                1.0,
            ),
            (
                "offline_hotspot_model",
                "area_under_roc",
                len(offline_scores) + len(online_scores),
                auc,
                0.5,
            ),
            (
                "site_earnings_model",
                "rank_correlation",
                len(sites_pdf),
                correlation,
                0.0,
            ),
        ],
    )


@pytest.mark.parametrize(
    "model", [hotspot_earnings_forecast, offline_hotspot_model, site_earnings_model]
)
@pytest.mark.parametrize("small", ["awkward", "worked"])
def test_estimates_are_finite_and_non_negative_on_small_or_extreme_data(
    spark, request, model, small
):
    estimates = np.array(
        [
            row[-1]
            for row in collect_tuples(model(spark, request.getfixturevalue(small)))
        ],
        dtype=float,
    )
    assert len(estimates) and np.isfinite(estimates).all() and (estimates >= 0).all()
