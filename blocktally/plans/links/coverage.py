"""Contiguous coverage areas and the gaps within and between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.functions.cells import cell_edge_count, cell_to_string
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.hotspots import get_hotspots_with_valid_hex
from blocktally.operators.graph import with_connected_components
from blocktally.operators.grid import with_neighbours
from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint


def coverage_islands(spark: SparkSession, source: Source) -> DataFrame:
    """Group adjacent occupied hexes into connected components (islands) and count their hexes and hotspots.

    Each island is identified by its smallest hex index.
    """
    return _find_cell_components(
        open_ledger(spark, source)["gateway_inventory"]
    ).select(
        cell_to_string("cell").alias("hex"),
        cell_to_string("island").alias("island"),
        "island_hexes",
        "island_hotspots",
    )


def coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find empty hexes where a single hotspot would connect multiple islands or fill a hole in one.

    ``joined_hexes`` and ``joined_hotspots`` are totals over the islands adjacent to the hex.
    """
    occupied_cells = _find_cell_components(
        open_ledger(spark, source)["gateway_inventory"]
    )
    empty_neighbours = (
        with_neighbours(occupied_cells, "cell")
        .groupBy(
            F.col("neighbour").alias("cell"),
            "island",
            "island_hexes",
            "island_hotspots",
        )
        .agg(F.count("*").alias("sides"))
        .join(occupied_cells.select("cell"), "cell", "left_anti")
    )
    return (
        empty_neighbours.groupBy("cell")
        .agg(
            cell_to_string("cell").alias("hex"),
            F.sum("sides").alias("occupied_neighbours"),
            F.count("*").alias("islands"),
            F.sum("island_hexes").alias("joined_hexes"),
            F.sum("island_hotspots").alias("joined_hotspots"),
        )
        .withColumn("is_hole", F.col("occupied_neighbours") == cell_edge_count("cell"))
        .filter((F.col("islands") > 1) | F.col("is_hole"))
        .drop("cell")
    )


def _find_cell_components(inventory: DataFrame) -> DataFrame:
    """Return each occupied ``cell`` with its ``island`` (the smallest cell in its component) and the island's size."""
    occupied_cells = checkpoint(
        get_hotspots_with_valid_hex(inventory)
        .groupBy("cell")
        .agg(F.count("*").alias("hotspots"))
    )
    candidate_edges = with_neighbours(occupied_cells.select("cell"), "cell").filter(
        "cell < neighbour"
    )
    edges = candidate_edges.join(
        occupied_cells.selectExpr("cell AS neighbour"), "neighbour", "left_semi"
    )
    cell_components = checkpoint(
        with_connected_components(occupied_cells, "cell", edges)
    )
    component_stats = cell_components.groupBy("component").agg(
        F.min("cell").alias("island"),
        F.count("*").alias("island_hexes"),
        F.sum("hotspots").alias("island_hotspots"),
    )
    return (
        Lookup(component_stats)
        .join(cell_components, ["component"])
        .drop("component", "hotspots")
    )
