"""Tests that grid-based spatial searches match a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from rainledger.operators.components import connected_components
from rainledger.operators.nearest import find_nearest_station
from rainledger.operators.sites import find_colocated_stations
from rainledger.schemas import LIVE_LOCATIONS, LONG, struct_of
from tests.support import make_df

BOUNDARY_COORDINATES = [
    (90.0, 0.0),
    (90.0, 120.0),
    (89.999, -60.0),
    (-90.0, 5.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.001, -179.999),
]


def make_locations_df(spark, positions):
    records = [
        {
            "station_name": f"P{index:05d}",
            "latitude": latitude,
            "longitude": longitude,
            "state": f"S{index}",
        }
        for index, (latitude, longitude) in enumerate(positions)
    ]
    return make_df(spark, records, LIVE_LOCATIONS)


def generate_nearby_points(rng, centre, spread, count):
    return [
        tuple(coordinate + rng.uniform(-spread, spread) for coordinate in centre)
        for _ in range(count)
    ]


def compute_haversine_matrix(points_a, points_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(points_a).T[:, :, None],
        np.radians(points_b).T,
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.clip(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term, 0, 1)))
    )


def label_connected_components(adjacency):
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(adjacency, labels, len(adjacency)).min(axis=1),
            labels,
        )
    return labels


def test_colocated_stations_match_brute_force(spark):
    rng = random.Random(3)
    positions = (
        BOUNDARY_COORDINATES
        + [(5.0, 5.0)] * 200
        + generate_nearby_points(rng, (12, 77), 0.06, 900)
    )
    positions += [(30 + 0.004 * step, 70.0) for step in range(60)]
    # Two pairs of clusters: one just beyond the distance threshold, and one connected only by its closest points.
    for latitude, gap in ((20, 0.0055), (21, 0.0054)):
        positions += generate_nearby_points(
            rng, (latitude, 80), 0.0005, 150
        ) + generate_nearby_points(rng, (latitude + gap, 80), 0.0005, 150)
    rng.shuffle(positions)
    labels = label_connected_components(
        compute_haversine_matrix(positions, positions) <= 0.5
    )

    actual = find_colocated_stations(
        make_locations_df(spark, [*positions, (91.0, 0.0), (None, 0.0)])
    ).collect()

    sizes = np.bincount(labels)
    assert sorted(actual) == [
        (f"P{index:05d}", f"P{label:05d}", sizes[label])
        for index, label in enumerate(labels)
    ]


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(4)
    stations = BOUNDARY_COORDINATES + [(5.0, 5.0)] * 100 + [(40.0, 10.25), (40.0, 9.75)]
    stations += generate_nearby_points(
        rng, (20, 80), 10, 1200
    ) + generate_nearby_points(rng, (12, 77), 0.01, 700)
    locations = [*BOUNDARY_COORDINATES, (5.0, 5.0), (40.0, 10.0), (-20.0, -100.0)]
    locations += (
        generate_nearby_points(rng, (0, 0), 89, 150)
        + generate_nearby_points(rng, (20, 80), 12, 200)
        + generate_nearby_points(rng, (12, 77), 0.03, 200)
    )
    distances = compute_haversine_matrix(locations, stations)

    actual = sorted(
        find_nearest_station(
            make_locations_df(spark, locations), make_locations_df(spark, stations)
        ).collect()
    )

    nearest = distances.round(9).argmin(axis=1)
    assert [(row.nearest_name, row.nearest_state) for row in actual] == [
        (f"P{n:05d}", f"S{n}") for n in nearest
    ]
    assert [row.distance_km for row in actual] == pytest.approx(
        distances.min(axis=1), abs=1e-7
    )


def test_nearest_station_is_null_without_coordinates_or_candidates(spark):
    no_coordinates_df = find_nearest_station(
        make_locations_df(spark, [(float("nan"), 1.0)]),
        make_locations_df(spark, [(1.0, 1.0)]),
    )
    no_candidates_df = find_nearest_station(
        make_locations_df(spark, [(1.0, 1.0)]), make_locations_df(spark, [])
    )
    assert (
        no_coordinates_df.collect()
        == no_candidates_df.collect()
        == [("P00000", None, None, None, None)]
    )


def test_connected_components_of_long_shuffled_path_and_star_graph(spark):
    path_nodes = random.Random(5).sample(range(1000), 1000)
    edges = (
        list(zip(path_nodes, path_nodes[1:], strict=False))
        + [(2500, node) for node in range(2000, 3000)] * 2
    )
    edges_df = make_df(
        spark,
        [{"one": src, "other": dst} for src, dst in edges],
        struct_of(one=LONG, other=LONG),
    )
    roots = dict(connected_components(edges_df).collect())
    assert roots == dict.fromkeys(range(1, 1000), 0) | dict.fromkeys(
        range(2001, 3000), 2000
    )
