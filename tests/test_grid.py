"""Test cell geometry against published H3 examples and the grid's geometric invariants."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from blocktally.functions.cells import cell_ancestor, cell_to_string
from blocktally.functions.icosahedron import pentagons
from blocktally.operators.grid import (
    geocode,
    with_cell,
    with_neighbours,
    with_unit_vector,
)
from tests.ledgers import make_h3_index
from tests.support import create_df, collect_tuples

# Cell centres from the examples in the H3 documentation.
PUBLISHED_CENTRES = {
    "8928308280fffff": (37.77670234943567, -122.41845932318311),
    "85283473fffffff": (37.34579337536848, -121.97637597255124),
    "87283472bffffff": (37.35171820183272, -122.05032565263946),
    "8a2a1072b59ffff": (40.68942184369929, -74.04443139990863),
}

# Cities and the resolution 4 cells that contain them. These verify base cell orientation, including pentagons.
CITIES = {
    "Auckland": ("84bb501ffffffff", -36.85, 174.76),
    "Beijing": ("8431aa5ffffffff", 39.9, 116.4),
    "Bogota": ("8466e43ffffffff", 4.65, -74.08),
    "Buenos Aires": ("84c2e31ffffffff", -34.6, -58.4),
    "Cairo": ("843e629ffffffff", 30.04, 31.24),
    "Cape Town": ("84ad361ffffffff", -33.92, 18.42),
    "Chicago": ("842664dffffffff", 41.88, -87.63),
    "Delhi": ("843da11ffffffff", 28.6, 77.2),
    "Dubai": ("8443a13ffffffff", 25.2, 55.27),
    "Hong Kong": ("84411c9ffffffff", 22.3, 114.17),
    "Honolulu": ("84464b9ffffffff", 21.3, -157.86),
    "Jakarta": ("848c107ffffffff", -6.2, 106.85),
    "Johannesburg": ("84bcc35ffffffff", -26.2, 28.05),
    "Lagos": ("84589c9ffffffff", 6.5, 3.4),
    "Lima": ("848e62dffffffff", -12.05, -77.04),
    "London": ("84194adffffffff", 51.5, -0.1),
    "Madrid": ("84390cbffffffff", 40.42, -3.7),
    "Manila": ("84694edffffffff", 14.6, 121.0),
    "Mexico City": ("844995bffffffff", 19.43, -99.13),
    "Miami": ("8444a11ffffffff", 25.77, -80.2),
    "Moscow": ("8411aa7ffffffff", 55.75, 37.62),
    "Mumbai": ("84608b1ffffffff", 19.07, 72.88),
    "Nairobi": ("847a6e5ffffffff", -1.29, 36.82),
    "Oslo": ("8409993ffffffff", 59.91, 10.75),
    "Paris": ("841fb47ffffffff", 48.86, 2.35),
    "Santiago": ("84b2c55ffffffff", -33.45, -70.67),
    "Sao Paulo": ("84a8101ffffffff", -23.55, -46.63),
    "Seoul": ("8430e1dffffffff", 37.57, 126.98),
    "Shanghai": ("8430995ffffffff", 31.23, 121.47),
    "Singapore": ("846520dffffffff", 1.3, 103.85),
    "Stockholm": ("8408867ffffffff", 59.33, 18.07),
    "Sydney": ("84be0e3ffffffff", -33.87, 151.2),
    "Taipei": ("844ba0bffffffff", 25.04, 121.55),
    "Tokyo": ("842f5a3ffffffff", 35.68, 139.76),
}


def all_cells(resolution: int) -> list[str]:
    paths = ["".join(digits) for digits in product("0123456", repeat=resolution)]
    return [
        make_h3_index(base, path)
        for base in range(122)
        for path in paths
        if not (base in pentagons() and path.lstrip("0").startswith("1"))
    ]


def create_cells_df(spark, cells):
    df = create_df(spark, [(cell,) for cell in cells], "text string")
    return with_cell(df.repartition(4), "text")


def collect_centres(spark, cells) -> dict[str, np.ndarray]:
    vectors_df = with_unit_vector(create_cells_df(spark, cells), "cell").select(
        "text", "x", "y", "z"
    )
    return {cell: np.array(vector) for cell, *vector in collect_tuples(vectors_df)}


def collect_neighbours(spark, cells) -> dict[str, list[str]]:
    neighbours = defaultdict(list)
    for cell, neighbour in collect_tuples(
        with_neighbours(create_cells_df(spark, cells), "cell").select(
            "text", cell_to_string("neighbour")
        )
    ):
        neighbours[cell].append(neighbour)
    return neighbours


def test_pentagon_base_cells_match_published_values():
    assert pentagons() == (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)


def test_centres_match_published_values(spark):
    cells = [*PUBLISHED_CENTRES, *map(str.upper, PUBLISHED_CENTRES)]
    for cell, _, *centre in collect_tuples(
        geocode(create_cells_df(spark, cells), "text")
    ):
        assert centre == pytest.approx(PUBLISHED_CENTRES[cell.lower()], abs=1e-11)


def test_city_cells_geocode_near_city_coordinates(spark):
    geocoded_df = geocode(
        create_df(
            spark,
            list(CITIES.values()),
            "text string, city_lat double, city_lng double",
        ),
        "text",
    )
    for _, city_lat, city_lng, lat, lng in collect_tuples(geocoded_df):
        assert (lat, lng) == pytest.approx((city_lat, city_lng), abs=0.35)


def test_neighbours_and_parent_match_published_values(spark):
    suffixes = ["03", "07", "0b", "3b", "73", "77"]
    assert sorted(
        collect_neighbours(spark, ["8928308280fffff"])["8928308280fffff"]
    ) == [f"892830828{suffix}ffff" for suffix in suffixes]
    parent_df = create_cells_df(spark, ["8928308280fffff"]).select(
        cell_to_string(cell_ancestor("cell", 8))
    )
    assert collect_tuples(parent_df) == [("8828308281fffff",)]


def test_invalid_cells_get_null_coordinates(spark):
    # Synthetic cell strings, deliberately corrupted for this test.
    malformed = [
        None,
        "",
        "pending",
        "8928308280ffff",
        "08928308280fffff",
        " 8928308280fffff",
        "8928308280fffff\n",
    ]
    invalid_indexes = [
        "9928308280fffff",
        "7928308280fffff",
        "8828308280fffff",
        "8a28308280fffff",
        "8928308280ffffe",
    ]
    invalid_indexes += [
        "f" * 15,
        make_h3_index(122, "0"),
        make_h3_index(20, "172"),
        make_h3_index(4, "1"),
        make_h3_index(117, "0" * 14 + "1"),
    ]
    geocoded_df = geocode(
        create_cells_df(spark, malformed + invalid_indexes), "text"
    ).drop("text")
    assert set(collect_tuples(geocoded_df)) == {(None, None, None)}


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_neighbours_are_nearest_centres_for_all_cells(spark, resolution):
    cells = all_cells(resolution)
    assert len(cells) == 2 + 120 * 7**resolution
    vectors = collect_centres(spark, cells)
    neighbours = collect_neighbours(spark, cells)
    points = np.array([vectors[cell] for cell in cells])
    for cell in cells:
        nearest = np.argsort(-points @ vectors[cell])[1 : len(neighbours[cell]) + 1]
        assert sorted(neighbours[cell]) == sorted(cells[index] for index in nearest)
    assert sorted(map(len, neighbours.values())) == [5] * 12 + [6] * (len(cells) - 12)


@pytest.mark.parametrize("resolution", [7, 8, 15])
def test_high_resolution_cells_are_evenly_spaced_across_boundaries(spark, resolution):
    """Paths built from two digits follow base cell boundaries; leading zeros target the pentagon seams."""
    rng = random.Random(resolution)
    paths = [
        (base, ("0" * zeros + "".join(rng.choices(pair, k=resolution)))[:resolution])
        for base in range(122)
        for pair in (
            "46",
            "62",
            "23",
            "31",
            "15",
            "54",
            "44",
            "66",
            "22",
            "33",
            "11",
            "55",
        )
        for zeros in (
            (0, 0, 0, 1, 2, resolution - 2, resolution - 1, resolution)
            if base in pentagons()
            else (0, 0)
        )
    ]
    cells = {
        make_h3_index(base, path)
        for base, path in paths
        if not (base in pentagons() and path.lstrip("0")[:1] == "1")
    }
    neighbours = collect_neighbours(spark, cells)
    adjacent_cells = {
        neighbour
        for cell_neighbours in neighbours.values()
        for neighbour in cell_neighbours
    }
    vectors = collect_centres(spark, cells | adjacent_cells)
    reverse_neighbours = collect_neighbours(spark, adjacent_cells)
    assert any(
        int(cell, 16) >> 45 != int(neighbour, 16) >> 45
        for cell in cells
        for neighbour in neighbours[cell]
    )
    for cell in cells:
        assert len(set(neighbours[cell])) == len(neighbours[cell]) >= 5
        for neighbour in neighbours[cell]:
            assert cell in reverse_neighbours[neighbour]
            assert (
                0.23
                < np.linalg.norm(vectors[cell] - vectors[neighbour])
                * 7 ** (resolution / 2)
                < 0.39
            )
