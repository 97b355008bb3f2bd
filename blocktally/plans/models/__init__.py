"""Prediction and scoring jobs. Features are built with Spark aggregations and models are trained with Spark ML."""

from blocktally.plans.models.forecast import hotspot_earnings_forecast
from blocktally.plans.models.gaming import reward_gaming_detection
from blocktally.plans.models.offline import offline_hotspot_model
from blocktally.plans.models.scorecard import model_scorecard
from blocktally.plans.models.sites import site_earnings_model

__all__ = [
    "hotspot_earnings_forecast",
    "model_scorecard",
    "offline_hotspot_model",
    "reward_gaming_detection",
    "site_earnings_model",
]
