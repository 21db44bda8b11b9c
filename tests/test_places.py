"""Check nearest cities, connected components and rain systems against brute-force searches."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.nearby import find_nearest_cities
from skyledger.reports.systems import rain_systems
from skyledger.schemas import LOCATION, LONG, build_schema
from skyledger.sources.tables import create_local_df
from tests.builders import time_at, make_raw_df
from tests.comparison import assert_same_rows, query_reference_rows

EDGE_SCHEMA = build_schema(source=LONG, target=LONG)


def haversine_m(start, end):
    (lat1, lon1), (lat2, lon2) = map(math.radians, start), map(math.radians, end)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def find_connected_components(nodes, is_adjacent):
    """Return the connected components of ``nodes`` using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        components.append(sorted(component))
    return sorted(components)


def expected_systems(wet_hours, locations):
    coords_by_city = {city: coords for city, *coords in locations}

    def is_adjacent(a, b):
        within_one_hour = abs(a[0] - b[0]) <= timedelta(hours=1)
        return (
            within_one_hour
            and haversine_m(coords_by_city[a[1]], coords_by_city[b[1]]) <= 25_000
        )

    return [
        (*system[0], system[-1][0], len({city for _, city in system}), len(system))
        for system in find_connected_components(
            [row for row in wet_hours if row[1] in coords_by_city], is_adjacent
        )
    ]


@pytest.fixture(scope="module")
def locations():
    """Return clusters from metres to degrees wide, on grid lines, a pole and the antimeridian."""
    rng, points = random.Random(5), [(45.0, 7.0)] * 12
    for latitude, longitude in [(45.0, 7.0), (0.0, 0.0), (-20.0, 180.0), (89.9, 0.0)]:
        for stddev in (1e-5, 1e-3, 0.1, 0.6):
            for _ in range(12):
                point_lat = min(90.0, latitude + rng.gauss(0, stddev))
                point_lon = longitude + rng.gauss(0, stddev) / math.cos(
                    math.radians(latitude)
                )
                points.append((point_lat, (point_lon + 180) % 360 - 180))
    rng.shuffle(points)
    return [(f"city {index}", *coords) for index, coords in enumerate(points)]


def test_nearest_cities(spark, locations, at_either_size):
    expected = []
    for site in {(latitude, longitude) for _, latitude, longitude in locations}:
        nearest = sorted(
            (haversine_m(site, coords), city) for city, *coords in locations
        )[:6]
        expected += [
            (*site, city, rank)
            for rank, (distance, city) in enumerate(nearest, start=1)
            if distance <= 50_000
        ]
    assert_same_rows(
        find_nearest_cities(create_local_df(spark, locations, LOCATION), 6, 50_000),
        expected,
    )


def test_connected_components_of_distributed_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**60), 2**60), 300)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (0, leaf) for leaf in range(200)
    ]
    edges += [(rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(180)]
    edge_set = set(edges)

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), 100
    ).collect():
        nodes_by_component[component].append(node)
    nodes = {node for edge in edges for node in edge}
    expected = find_connected_components(
        nodes, lambda a, b: (a, b) in edge_set or (b, a) in edge_set
    )
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_local_df(spark, [], EDGE_SCHEMA)).isEmpty()


def test_rain_systems_in_dense_city_clusters(spark, locations):
    rng = random.Random(8)
    wet_hours = {(rng.randrange(150), rng.choice(locations)[0]) for _ in range(900)}
    raw_df = make_raw_df(
        spark, *[(city, hour + 0.5, None, 0, 61) for hour, city in wet_hours]
    )
    expected = expected_systems(
        [(time_at(hour), city) for hour, city in wet_hours], locations
    )
    assert_same_rows(
        rain_systems(raw_df, create_local_df(spark, locations, LOCATION)), expected
    )


def test_rain_systems_on_edge_case_rows(odd, as_if_huge):
    query = """
        SELECT DISTINCT date_trunc('hour', observed_at), city FROM it
        WHERE weather_code BETWEEN 51 AND 99
    """
    wet_hours = query_reference_rows(odd.folder, "readings", query)
    expected = expected_systems(wet_hours, odd.locations().collect())
    assert_same_rows(rain_systems(odd.raw(), odd.locations()), expected)
