"""The hotspots report: a geocoded directory of all hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.errors import require_empty
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import (
    ADDRESS_PARTS,
    find_invalid_hotspots,
    with_postal_address,
)
from blocktally.operators.grid import geocode
from blocktally.operators.joins import Lookup
from blocktally.operators.ranking import with_positions
from blocktally.sinks.files import export_json
from blocktally.storage import job_folder

_OUTPUT_COLUMNS = [
    "position",
    "address",
    "mode",
    "owner",
    "location",
    "name",
    "online",
    "lat",
    "lng",
    *ADDRESS_PARTS,
]


def hotspots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Export every hotspot as JSON, newest first, with its status, postal address and coordinates.

    A hotspot appears once per status row, or once with a null status if it has none. Unknown values pass
    through and invalid cells get null coordinates. If ``strict``, either case raises an error instead.
    """
    ledger = open_ledger(spark, source)
    inventory = ledger["gateway_inventory"]
    status = ledger["gateway_status"]
    if strict:
        require_empty(
            find_invalid_hotspots(inventory, status).select("address", "reasons"),
            "a hotspot is invalid",
        )
    sort_order = [F.desc_nulls_first("first_block"), "address", "online"]
    numbered = with_positions(
        enrich_hotspots(inventory, status, ledger["locations"]), [], sort_order
    )
    geocoded = geocode(numbered, "location").select(_OUTPUT_COLUMNS)
    output_dir = job_folder(spark, target, "hotspots")
    return export_json(geocoded, output_dir / "json", omit_if_null=ADDRESS_PARTS)


def enrich_hotspots(
    inventory: DataFrame, status: DataFrame, locations: DataFrame
) -> DataFrame:
    """Left-join the inventory to its status rows and postal addresses.

    A hotspot can have any number of status rows, so statuses are the fact side of the join. Hotspots with
    no status are unioned in separately.
    """
    with_status = Lookup(inventory, stored=True).join(status, ["address"])
    without_status = inventory.join(
        status.select("address").distinct(), "address", "left_anti"
    )
    return with_postal_address(
        with_status.unionByName(without_status, allowMissingColumns=True), locations
    )
