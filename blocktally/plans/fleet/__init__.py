"""Hotspot fleet metrics: ownership, health, growth and retention."""

from blocktally.plans.fleet.arrivals import hotspot_arrival_impact
from blocktally.plans.fleet.growth import hotspot_cohort_retention, hotspot_growth
from blocktally.plans.fleet.health import idle_online_hotspots, owner_fleet_summary
from blocktally.plans.fleet.reliability import (
    hotspot_survival,
    hotspot_uptime,
    regional_outages,
)

__all__ = [
    "hotspot_arrival_impact",
    "hotspot_cohort_retention",
    "hotspot_growth",
    "hotspot_survival",
    "hotspot_uptime",
    "idle_online_hotspots",
    "owner_fleet_summary",
    "regional_outages",
]
