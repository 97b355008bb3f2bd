"""Hotspot inventory queries: locations, statuses and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.cells import HEX_RESOLUTION
from blocktally.functions.gateways import MODES, STATUSES
from blocktally.operators.grid import with_cell
from blocktally.operators.joins import Lookup

ADDRESS_PARTS = ("short_street", "short_city", "short_state", "short_country")
PLACE_LEVELS = ("country", "state", "city")
PLACE_COLUMNS = {f"short_{level}": level for level in PLACE_LEVELS}


def get_hotspots_with_hex(inventory: DataFrame) -> DataFrame:
    """Return hotspots with a non-null ``location_hex``, renamed to ``hex``. The value is not validated."""
    return inventory.filter("location_hex IS NOT NULL").withColumnRenamed(
        "location_hex", "hex"
    )


def get_hotspots_with_valid_hex(inventory: DataFrame) -> DataFrame:
    """Return hotspots whose ``location_hex`` is a valid resolution-8 H3 cell, adding its index as ``cell``."""
    at_resolution = inventory.filter(f"startswith(location_hex, '8{HEX_RESOLUTION:x}')")
    return with_cell(at_resolution, "location_hex").filter("cell IS NOT NULL")


def get_hotspots_with_valid_location(inventory: DataFrame) -> DataFrame:
    """Return hotspots whose ``location`` is a valid H3 cell at any resolution, adding its index as ``cell``."""
    return with_cell(inventory, "location").filter("cell IS NOT NULL")


def with_postal_address(
    hotspots: DataFrame, locations: DataFrame, parts: Sequence[str] = ADDRESS_PARTS
) -> DataFrame:
    """Left join the address columns of ``locations`` on the exact ``location`` string. Unmatched rows get nulls."""
    return Lookup(locations.select("location", *parts), stored=True).join(
        hotspots, ["location"], "left"
    )


def with_place(hotspots: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``country``, ``state`` and ``city``."""
    return with_postal_address(
        hotspots, locations, list(PLACE_COLUMNS)
    ).withColumnsRenamed(PLACE_COLUMNS)


def get_online_addresses(gateway_status: DataFrame) -> DataFrame:
    """Return the distinct addresses with at least one status equal to ``online``."""
    return gateway_status.filter("online = 'online'").select("address").distinct()


def count_statuses(gateway_status: DataFrame) -> DataFrame:
    """Count status rows per ``address``: the total as ``statuses``, and exact matches of ``online`` and ``offline``."""
    return gateway_status.groupBy("address").agg(
        F.count("*").alias("statuses"),
        *(F.expr(f"count_if(online = '{status}') AS {status}") for status in STATUSES),
    )


def find_invalid_hotspots(inventory: DataFrame, gateway_status: DataFrame) -> DataFrame:
    """Return the inventory rows that a strict directory export rejects, with a ``reasons`` array of failed checks."""
    checks = {
        "missing_name": F.expr("name IS NULL"),
        "bad_mode": F.expr(f"mode IS NULL OR mode NOT IN {MODES}"),
        "missing_status": F.expr("statuses IS NULL"),
        "bad_status": F.expr("statuses > online + offline"),
        "bad_location": F.expr("location IS NOT NULL AND cell IS NULL"),
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, reason) for reason, condition in checks.items()))
    )
    enriched = with_cell(inventory, "location").join(
        count_statuses(gateway_status), "address", "left"
    )
    return enriched.select(*inventory.columns, reasons.alias("reasons")).filter(
        "size(reasons) > 0"
    )
