"""Tests of neighbour search, connected regions and rain systems against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import pairwise, product

import pytest

from skyledger.analytics.geography import rain_systems
from skyledger.functions.times import HOUR
from skyledger.operators.components import connected_components
from skyledger.operators.proximity import (
    link_places,
    find_nearest_places,
    find_sites_within,
    with_site,
)
from tests.comparing import fetch_sql_rows
from tests.helpers import row_multiset, create_df


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    """Generate coordinates covering the antimeridian, the pole, a dense cluster and exact duplicates."""
    rng = random.Random(6)
    points = [(rng.uniform(-4, 4), rng.uniform(-4, 4) % 360 - 180) for _ in range(70)]
    points += [(rng.uniform(87, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(rng.gauss(48, 0.01), rng.gauss(11, 0.01)) for _ in range(60)]
    points += [(48.0, 11.0)] * 20 + [(-60.0, 0.0)]
    return {f"p{i:03}": point for i, point in enumerate(points)}


@pytest.fixture(scope="module")
def places(spark, positions):
    rows = [(name, *point) for name, point in positions.items()]
    return create_df(spark, rows, "name string, latitude double, longitude double")


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def flood_fill_components(
    nodes: Iterable, get_neighbours: Callable[[object], Iterable]
) -> set[frozenset]:
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.add(frozenset(component))
    return components


def test_nearest_places(positions, places):
    expected = set()
    for name, point in positions.items():
        ranked = sorted(
            (haversine_km(point, positions[other]), other) for other in positions
        )
        neighbours = [other for km, other in ranked if other != name and km <= 150]
        expected |= {
            (name, rank, other) for rank, other in enumerate(neighbours[:3], 1)
        }
    assert row_multiset(
        find_nearest_places(places, "name", 3, 150).drop("distance_km")
    ) == Counter(expected)


def test_sites_within_radius(positions, places):
    pairs = product(set(positions.values()), repeat=2)
    actual_df = find_sites_within(
        with_site(places).select("site").distinct(), 100
    ).drop("distance_km")
    assert row_multiset(actual_df) == Counter(
        pair for pair in pairs if haversine_km(*pair) <= 100
    )


def test_link_counts_and_connected_components(positions, places):
    def get_neighbours(name: str) -> list[str]:
        origin = positions[name]
        return [
            other
            for other, point in positions.items()
            if haversine_km(origin, point) <= 100
        ]

    members = defaultdict(set)
    for row in link_places(places, 100).collect():
        assert row.links == len(get_neighbours(row.name)) - 1
        members[row.component].add(row.name)
    assert set(map(frozenset, members.values())) == flood_fill_components(
        positions, get_neighbours
    )


def test_connected_components_of_long_chains_across_tiles(spark):
    nodes = random.Random(7).sample(range(10_000), 1500)
    chains = [nodes[:1000], nodes[1000:]]
    edges = [
        (a, b, i // 5) for chain in chains for i, (a, b) in enumerate(pairwise(chain))
    ]
    actual_df = connected_components(
        create_df(spark, edges, "a long, b long, tile long")
    )
    assert row_multiset(actual_df) == Counter(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_rain_systems(spark, data_dir):
    rain_cells_sql = """
        SELECT date_trunc('hour', loaded_time), floor(latitude)::INT,
            (floor(longitude)::INT + 180) % 360 - 180, list(city)
        FROM weather_history
        WHERE loaded_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND weather_description ILIKE '%rain%'
        GROUP BY ALL
    """
    cities_by_cell = {
        row[:3]: row[3] for row in fetch_sql_rows(rain_cells_sql, data_dir)
    }

    def get_adjacent_cells(cell: tuple) -> Iterable[tuple]:
        for hour_offset, lat_offset, lon_offset in product((-1, 0, 1), repeat=3):
            yield cell[0] + hour_offset * HOUR, cell[1] + lat_offset, (
                cell[2] + lon_offset + 180
            ) % 360 - 180

    expected = Counter()
    for system in flood_fill_components(cities_by_cell, get_adjacent_cells):
        cities = [city for cell in system for city in cities_by_cell[cell]]
        counts = len(system), len(cities), len(set(cities) - {None})
        expected[*min(system), max(system)[0], *counts] += 1
    assert row_multiset(rain_systems(spark, data_dir)) == expected
