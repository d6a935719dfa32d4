"""Test spatiotemporal proximity operators against a brute-force pairwise comparison."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations
from typing import NamedTuple

import pytest

from roadledger.operators.components import connected_components
from roadledger.operators.proximity import ProximityThreshold
from roadledger.operators.spatial import (
    find_accident_chains,
    find_hotspot_regions,
    find_secondary_accidents,
)
from tests.builders import clean, report, rows, sorted_rows

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


class Accident(NamedTuple):
    start: datetime
    id: str
    lat: float
    lng: float


def metres(a: Accident, b: Accident) -> float:
    dlat = math.radians(a.lat - b.lat)
    dlng = math.radians(a.lng - b.lng)
    cos_lat_product = math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat))
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlng / 2) ** 2
            )
        )
    )


def are_near(a: Accident, b: Accident) -> bool:
    return abs(a.start - b.start) <= timedelta(minutes=30) and metres(a, b) <= 500


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def accidents() -> list[Accident]:
    """Generate accidents around the Unix epoch: co-located, densely clustered, and near the antimeridian and pole."""
    rng = random.Random(3)
    points = [
        *[(40.0, -90.0)] * 40,
        *[
            (40 + rng.uniform(-0.006, 0.006), -90 + rng.uniform(-0.006, 0.006))
            for _ in range(80)
        ],
        *[(10.0, rng.choice([-1, 1]) * rng.uniform(179.995, 180)) for _ in range(15)],
        *[(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(15)],
    ]
    start_times = [
        datetime(1969, 12, 31, 23) + timedelta(minutes=5 * rng.randrange(24))
        for _ in points
    ]
    return [
        Accident(start, f"R-{i}", *point)
        for i, (start, point) in enumerate(zip(start_times, points))
    ]


@pytest.fixture(scope="module")
def reports(spark, accidents):
    data = [
        report(id=a.id, start_time=str(a.start), start_lat=a.lat, start_lng=a.lng)
        for a in accidents
    ]
    return clean(spark, data + data[:10])


def test_secondary_accidents_match_brute_force(accidents, reports, task_size):
    expected = {}
    for accident in accidents:
        if earlier := [
            other
            for other in accidents
            if other.start < accident.start and are_near(accident, other)
        ]:
            previous = min(
                earlier, key=lambda other: (accident.start - other.start, other.id)
            )
            gap_seconds = (accident.start - previous.start).total_seconds()
            distance = pytest.approx(metres(accident, previous), abs=1e-6)
            expected[accident.id] = (len(earlier), previous.id, gap_seconds, distance)
    assert {
        row[0]: row[1:] for row in rows(find_secondary_accidents(reports))
    } == expected


def test_accident_chains_match_brute_force(accidents, reports, task_size):
    chains = find_connected_components(
        pair for pair in combinations(accidents, 2) if are_near(*pair)
    )
    expected = [
        (member.id, min(chain).id, len(chain), min(chain).start, max(chain).start)
        for chain in chains
        for member in chain
    ]
    assert sorted_rows(find_accident_chains(reports)) == sorted(expected)


def test_secondary_accidents_respect_time_and_distance_thresholds(spark):
    cases = {
        "in": ("08:30:00", 499.99),
        "late": ("08:30:00.000001", 0),
        "far": ("08:10:00", 500.01),
    }
    data = []
    for lng, (name, (time_of_day, offset_metres)) in enumerate(cases.items()):
        data.append(
            report(
                id=f"before {name}",
                start_time="2021-01-01 08:00:00",
                start_lat=1.0,
                start_lng=lng,
            )
        )
        lat = 1 + offset_metres / METRES_PER_DEGREE
        data.append(
            report(
                id=name,
                start_time=f"2021-01-01 {time_of_day}",
                start_lat=lat,
                start_lng=lng,
            )
        )
    assert rows(find_secondary_accidents(clean(spark, data)), "id", "previous_id") == [
        ("in", "before in")
    ]


def test_proximity_threshold_rejects_distance_too_small_for_grid():
    with pytest.raises(ValueError):
        ProximityThreshold(metres=1)


def test_connected_components_handle_long_path_star_and_small_components(
    spark, task_size
):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 900), (902, 901)] * 2
    )
    nodes_by_component = {}
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_hotspot_cells_merge_diagonally_but_not_across_antimeridian(spark):
    dense = [(-0.005, -0.005), (0.005, 0.005), (10.005, 179.995), (10.005, -179.995)]
    sparse = [(20.0 + i, 20.0) for i in range(10)]
    reports = clean(
        spark, [report(start_lat=lat, start_lng=lng) for lat, lng in dense * 9 + sparse]
    )
    assert sorted_rows(find_hotspot_regions(reports)) == [
        (-1, -1, 9, -1, -1, 2, 18),
        (0, 0, 9, -1, -1, 2, 18),
        (1000, -18000, 9, 1000, -18000, 1, 9),
        (1000, 17999, 9, 1000, 17999, 1, 9),
    ]
