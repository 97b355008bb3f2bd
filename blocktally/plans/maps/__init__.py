"""Geospatial reward aggregations by cell, hex, neighbourhood and place."""

from blocktally.plans.maps.geometry import (
    geocode_cells,
    hex_earning_zones,
    hex_neighbourhood_rewards,
    hex_zoom_levels,
    hotspot_spacing,
)
from blocktally.plans.maps.hexes import (
    daily_hex_rewards,
    hex_crowding_yield,
    hex_reward_trends,
)
from blocktally.plans.maps.places import (
    inferred_places,
    place_rewards,
    top_hotspots_by_city,
)
from blocktally.plans.maps.shapes import hex_map_export

__all__ = [
    "daily_hex_rewards",
    "geocode_cells",
    "hex_crowding_yield",
    "hex_earning_zones",
    "hex_map_export",
    "hex_neighbourhood_rewards",
    "hex_reward_trends",
    "hex_zoom_levels",
    "hotspot_spacing",
    "inferred_places",
    "place_rewards",
    "top_hotspots_by_city",
]
