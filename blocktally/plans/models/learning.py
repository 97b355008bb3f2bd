"""Shared model utilities: the holdout split, feature vectors and a ridge regression that handles small datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.gateways import MODES

# Hotspots whose address ends in a digit (about one in six) are held out of training and used for evaluation.
HOLDOUT_PREDICATE = r"address RLIKE r'[0-9]\z'"

MODE_FEATURES = tuple(f"mode = '{mode}'" for mode in MODES)


def with_feature_vector(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from SQL expressions, replacing nulls with 0."""
    values_sql = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values_sql})")))


def fit_predict_ridge(
    train_df: DataFrame, df: DataFrame, *, intercept: bool = True
) -> DataFrame:
    """Fit a ridge regression on ``features``, ``label`` and ``weight``, and add ``prediction`` to ``df``.

    The normal equation solver needs one pass and does not depend on row order. If the training label is
    constant, fitting is skipped and that label is predicted. If there are no training rows, the prediction is 0.
    """
    ((min_label, max_label),) = train_df.agg(F.min("label"), F.max("label")).collect()
    if min_label == max_label:
        return df.withColumn("prediction", F.lit(float(min_label or 0)))
    estimator = LinearRegression(
        solver="normal", regParam=1e-3, fitIntercept=intercept, weightCol="weight"
    )
    return estimator.fit(train_df).transform(df)
