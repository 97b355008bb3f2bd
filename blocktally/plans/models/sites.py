"""Regression model of a hotspot's expected earnings given its site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.earnings import with_earnings
from blocktally.ledger.hotspots import PLACE_LEVELS, with_place
from blocktally.operators.joins import Lookup
from blocktally.plans.models.learning import (
    HOLDOUT_PREDICATE,
    MODE_FEATURES,
    fit_predict_ridge,
    with_feature_vector,
)
from blocktally.storage import checkpoint

# Shrinkage prior: a city's mean residual nears full weight once it has far more training hotspots than this.
CITY_PRIOR_HOTSPOTS = 10


def site_earnings_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each hotspot's lifetime earnings using only its place, hex density, mode and age.

    ``actual_hnt`` far below the estimate indicates an underperformer. Log earnings are regressed on the site
    features, then adjusted by each city's mean residual, shrunk towards 0. Rewards of ``held_out`` hotspots
    are excluded from both steps.
    """
    ledger = open_ledger(spark, source)
    inventory = ledger["gateway_inventory"]
    hex_density = Lookup(
        inventory.groupBy("location_hex").agg(F.count("*").alias("crowding"))
    )
    sites = hex_density.join(
        with_place(inventory, ledger["locations"]), ["location_hex"], "left"
    )
    hotspots = with_earnings(sites, ledger["rewards"]).withColumns(
        {
            "actual_hnt": scale_units("amount"),
            "age": inventory.agg(F.max("first_block")).scalar()
            - F.col("first_block").cast("double"),
        }
    )
    feature_exprs = (
        "log(crowding)",
        "1 / crowding",
        "crowding IS NULL",
        "age",
        "sqrt(age)",
        "age IS NULL",
        *MODE_FEATURES,
    )
    samples = checkpoint(
        with_feature_vector(hotspots, feature_exprs).selectExpr(
            "address",
            f"{HOLDOUT_PREDICATE} AS held_out",
            "actual_hnt",
            f"struct({', '.join(PLACE_LEVELS)}) AS place",
            "features",
            f"if({HOLDOUT_PREDICATE}, NULL, log1p(greatest(actual_hnt, 0))) AS label",
            "1D AS weight",
        )
    )
    predictions = fit_predict_ridge(samples.filter("NOT held_out"), samples)
    city_effects = Lookup(
        predictions.groupBy("place").agg(
            F.expr(
                f"coalesce(sum(label - prediction), 0) / (count(label) + {CITY_PRIOR_HOTSPOTS}) AS city_effect"
            ),
            F.max("label").alias("best"),
        ),
        best=F.max("best"),
    )
    # Clip the estimate so that unusual sites are not extrapolated far beyond the training labels.
    estimate_sql = f"least(greatest(prediction + city_effect, 0), {(city_effects.figures.best or 0) + 1:.17e})"
    return city_effects.join(predictions, ["place"]).selectExpr(
        "address", "held_out", "actual_hnt", f"expm1({estimate_sql}) AS expected_hnt"
    )
