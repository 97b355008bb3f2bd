"""Test the geospatial jobs against brute-force pairwise reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from blocktally import open_ledger
from blocktally.functions.icosahedron import pentagons
from blocktally.operators.grid import geocode
from blocktally.plans.links import coverage_gaps, coverage_islands
from blocktally.plans.maps import (
    geocode_cells,
    hex_earning_zones,
    hex_neighbourhood_rewards,
    hotspot_spacing,
    inferred_places,
)
from blocktally.plans.reports import hotspots
from tests.ledgers import make_h3_index, write_ledger
from tests.support import assert_same_rows, components, connect_duckdb, collect_tuples

# Anywhere on the globe, adjacent hex centres are closer than this and second-ring neighbours are further apart.
ADJACENT_CELL_METRES = 1_060


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = (map(math.radians, point) for point in (a, b))
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_a - lng_b) / 2) ** 2
    )
    return 2 * 6_371_007.181 * math.asin(math.sqrt(hav))


def collect_hotspot_locations(spark, ledger_dir, column) -> list[tuple]:
    geocoded_df = geocode(
        open_ledger(spark, ledger_dir)["gateway_inventory"], column
    ).filter("lat IS NOT NULL")
    rows = collect_tuples(geocoded_df.select("address", "owner", column, "lat", "lng"))
    return [
        (address, owner, cell.lower(), (lat, lng))
        for address, owner, cell, lat, lng in rows
    ]


def assert_spacing(spark, ledger_dir):
    sites = collect_hotspot_locations(spark, ledger_dir, "location")
    result = {
        address: metrics
        for address, *metrics in collect_tuples(hotspot_spacing(spark, ledger_dir))
    }
    assert len(result) == len(sites)
    for address, owner, _, point in sites:
        others = [
            (haversine_metres(point, other_point), other_owner)
            for other, other_owner, _, other_point in sites
            if other != address
        ]
        neighbours = [
            (distance, other_owner)
            for distance, other_owner in others
            if distance <= 300
        ]
        nearest = pytest.approx(min(neighbours)[0], abs=1e-6) if neighbours else None
        assert result[address] == [
            len(neighbours),
            sum(other_owner == owner for _, other_owner in neighbours),
            nearest,
        ]
    return sites


def test_spacing_matches_brute_force(spark, ledger):
    assert_spacing(spark, ledger)


def test_spacing_in_dense_cluster(any_strategy, tmp_path):
    rng = random.Random(3)
    digit_paths = [
        "".join(rng.choices("0123456", k=rng.choice([4, 6, 7, 7, 8]))).rjust(15, "2")
        for _ in range(700)
    ]
    inventory = [
        (f"g{n}", "full", rng.choice("AAABC"), make_h3_index(20, digits), None, "", 1)
        for n, digits in enumerate(digit_paths)
    ]
    assert_spacing(any_strategy, write_ledger(tmp_path, gateway_inventory=inventory))


def test_neighbourhood_rewards_match_brute_force(spark, ledger, tmp_path):
    sites = [
        site
        for site in collect_hotspot_locations(spark, ledger, "location_hex")
        if site[2].startswith("88")
    ]
    totals = connect_duckdb(ledger).execute(
        "SELECT gateway, sum(amount) FROM rewards GROUP BY 1"
    )
    rewards_by_gateway = defaultdict(int, totals.fetchall())
    result = collect_tuples(hex_neighbourhood_rewards(spark, ledger))
    cells_ledger = write_ledger(
        tmp_path, locations=[(row[0], None, None, None, None) for row in result]
    )
    expected = []
    for cell, _, _, *centre in collect_tuples(geocode_cells(spark, cells_ledger)):
        neighbours = [
            (address, site_cell)
            for address, _, site_cell, point in sites
            if haversine_metres(centre, point) < ADJACENT_CELL_METRES
        ]
        hnt = sum(rewards_by_gateway[address] for address, _ in neighbours) / 1e8
        expected.append(
            (
                cell,
                sum(site_cell == cell for _, site_cell in neighbours),
                len(neighbours),
                hnt,
                hnt / len(neighbours),
            )
        )
    assert_same_rows(result, expected)
    pentagon_site_count = sum(
        site_cell in {make_h3_index(base, "0" * 8) for base in pentagons()}
        for _, _, site_cell, _ in sites
    )
    assert sum(row[2] for row in result) == 7 * len(sites) - pentagon_site_count


def test_coverage_islands_match_connected_components(spark, ledger):
    sites = [
        site
        for site in collect_hotspot_locations(spark, ledger, "location_hex")
        if site[2].startswith("88")
    ]
    points = {cell: point for _, _, cell, point in sites}
    hotspot_counts = Counter(site[2] for site in sites)
    edges = [
        (a, b)
        for a in points
        for b in points
        if haversine_metres(points[a], points[b]) < ADJACENT_CELL_METRES
    ]
    expected = [
        (
            cell,
            min(island),
            len(island),
            sum(hotspot_counts[member] for member in island),
        )
        for island in components(edges)
        for cell in island
    ]
    assert_same_rows(collect_tuples(coverage_islands(spark, ledger)), expected)


def assert_gaps(spark, ledger_dir, tmp_dir):
    sites = [
        site
        for site in collect_hotspot_locations(spark, ledger_dir, "location_hex")
        if site[2].startswith("88")
    ]
    points = {site_cell: point for _, _, site_cell, point in sites}
    islands = {
        cell: tuple(island)
        for cell, *island in collect_tuples(coverage_islands(spark, ledger_dir))
    }
    empty_cells = [
        (row[0], None, None, None, None)
        for row in collect_tuples(hex_neighbourhood_rewards(spark, ledger_dir))
        if not row[1]
    ]
    expected = []
    for cell, _, _, *centre in collect_tuples(
        geocode_cells(spark, write_ledger(tmp_dir, locations=empty_cells))
    ):
        adjacent_islands = [
            islands[site_cell]
            for site_cell, point in points.items()
            if haversine_metres(centre, point) < ADJACENT_CELL_METRES
        ]
        is_hole = len(adjacent_islands) == (
            5 if cell in {make_h3_index(base, "0" * 8) for base in pentagons()} else 6
        )
        island_ids, hex_counts, hotspot_counts = zip(*set(adjacent_islands))
        if is_hole or len(island_ids) > 1:
            expected.append(
                (
                    cell,
                    len(adjacent_islands),
                    len(island_ids),
                    sum(hex_counts),
                    sum(hotspot_counts),
                    is_hole,
                )
            )
    assert_same_rows(collect_tuples(coverage_gaps(spark, ledger_dir)), expected)
    return expected


def test_coverage_gaps_match_brute_force(spark, generated, tmp_path):
    assert assert_gaps(spark, generated, tmp_path)


def test_coverage_gaps_detect_pentagon_and_hexagon_holes(spark, tmp_path):
    rings = [
        make_h3_index(base, f"0000000{digit}")
        for base in (14, 20)
        for digit in range(1, 7)
    ]
    inventory = [
        (f"g{n}", "full", "A", None, cell, "", 1)
        for n, cell in enumerate([*rings, rings[3].upper(), None])
    ]
    gaps = collect_tuples(
        coverage_gaps(spark, write_ledger(tmp_path, gateway_inventory=inventory))
    )
    assert sorted(gaps) == [
        (make_h3_index(14, "0" * 8), 5, 1, 5, 6, True),
        (make_h3_index(20, "0" * 8), 6, 1, 6, 6, True),
    ]


def test_earning_zones_match_brute_force(spark, ledger):
    totals = dict(
        connect_duckdb(ledger)
        .execute("SELECT gateway, sum(amount) FROM rewards GROUP BY 1")
        .fetchall()
    )
    points, earnings = {}, defaultdict(list)
    for address, _, cell, point in collect_hotspot_locations(
        spark, ledger, "location_hex"
    ):
        if cell.startswith("88"):
            points[cell] = point
            earnings[cell].append(totals.get(address, 0))
    log_earnings = {
        cell: math.log1p(max(sum(amounts), 0) / 1e8 / len(amounts))
        for cell, amounts in earnings.items()
    }
    mean = statistics.fmean(log_earnings.values())
    stddev = statistics.pstdev(log_earnings.values())
    cell_count = len(log_earnings)
    expected = []
    for cell, log_hnt in log_earnings.items():
        neighbours = [
            log_earnings[other]
            for other in log_earnings
            if haversine_metres(points[cell], points[other]) < ADJACENT_CELL_METRES
        ]
        z_score = (
            (sum(neighbours) - mean * len(neighbours))
            / stddev
            / math.sqrt(
                len(neighbours) * (cell_count - len(neighbours)) / (cell_count - 1)
            )
        )
        zone = "high" if z_score >= 1.96 else "low" if z_score <= -1.96 else None
        expected.append((cell, math.expm1(log_hnt), len(neighbours), z_score, zone))
    assert_same_rows(collect_tuples(hex_earning_zones(spark, ledger)), expected)


def test_missing_city_is_inferred_by_nearest_cell_majority_vote(any_strategy, tmp_path):
    # Synthetic locations: one in the first hotspot's hex, two in its parent cell, and two excluded from the vote.
    cities = {
        "222222221": "Near",
        "222222231": "Far",
        "222222241": "Far",
        "222222223": None,
        "22222227": "Invalid",
    }
    locations = [
        (make_h3_index(20, digits), None, city, None, "XX")
        for digits, city in cities.items()
    ]
    hotspot_digits = {
        "in hex": "222222223",
        "beside": "222222255",
        "named": "222222221",
        "remote": "333333333",
        "coarse": "22",
    }
    inventory = [
        (address, "full", "A", make_h3_index(20, digits), None, "", 1)
        for address, digits in hotspot_digits.items()
    ]
    inventory += [
        ("cut", "full", "A", "8c", None, "", 1),
        ("nowhere", "full", "A", None, None, "", 1),
    ]
    ledger_dir = write_ledger(
        tmp_path, locations=locations, gateway_inventory=inventory
    )
    expected = [
        ("in hex", "XX", None, "Near", 8, 1, 1.0),
        ("beside", "XX", None, "Far", 7, 3, 2 / 3),
    ]
    assert_same_rows(
        collect_tuples(inferred_places(any_strategy, ledger_dir)), expected
    )


def test_inferred_places_recover_held_out_cities(spark, generated):
    ledger = open_ledger(spark, generated)
    query = "SELECT address, short_city FROM gateway_inventory JOIN locations USING (location) WHERE short_city > ''"
    true_cities = dict(connect_duckdb(generated).execute(query).fetchall())
    sampled_ledger = ledger.with_tables(
        locations=ledger["locations"].filter("pmod(xxhash64(location), 5) > 0")
    )
    predictions = collect_tuples(
        inferred_places(spark, sampled_ledger).select("address", "city")
    )
    matches = [
        city == true_cities[address]
        for address, city in predictions
        if address in true_cities
    ]
    assert len(matches) > len(true_cities) / 10 and statistics.fmean(matches) > 0.8


def test_every_referenced_cell_is_geocoded_once(spark, ledger):
    query = "SELECT unnest([location, location_hex]) FROM gateway_inventory UNION SELECT location FROM locations"
    result = collect_tuples(geocode_cells(spark, ledger))
    cells = {cell for (cell,) in connect_duckdb(ledger).execute(query).fetchall()} - {
        None
    }
    assert sorted(row[0] for row in result) == sorted(cells)
    assert {row[1] for row in result} == {True, False}
    for cell, is_valid, resolution, lat, lng in result:
        if is_valid:
            assert resolution == int(cell[1], 16) and abs(lat) <= 90 and abs(lng) <= 180
        else:
            assert resolution is lat is lng is None


def test_hotspots_report_matches_sql(split, ledger):
    points = {
        address: point
        for address, _, _, point in collect_hotspot_locations(split, ledger, "location")
    }
    query = """
        SELECT row_number() OVER (ORDER BY first_block DESC NULLS FIRST, address, online NULLS FIRST),
            address, mode, owner, location, name, online, short_street, short_city, short_state, short_country
        FROM gateway_inventory LEFT JOIN gateway_status USING (address) LEFT JOIN locations USING (location)"""
    rows = connect_duckdb(ledger).execute(query).fetchall()
    expected = [(*row[:7], *points.get(row[1], (None, None)), *row[7:]) for row in rows]
    assert_same_rows(collect_tuples(hotspots(split, ledger)), expected)
