"""Tests comparing the spatial index and graph operators with brute-force implementations."""

import random

import numpy as np
import pytest

from epitally.analytics.maps import hotspot_clusters
from epitally.operators.graphs import (
    connected_components,
    find_cycle_minima,
    find_roots,
)
from epitally.operators.proximity import PointIndex
from epitally.schema import POINT_COLUMNS
from tests.compare import assert_same_rows, sorted_rows
from tests.feeds import table

RADIUS_METRES = 25_000


def make_clustered_points():
    """Generate point clusters of widely varying density: inland, on the antimeridian and around a pole."""
    rng = random.Random(5)
    clusters = [
        (10, 20, 0.00005),
        (10, 20.2, 0.02),
        (10.5, 20, 0.5),
        (-40, 180, 0.3),
        (89.9, 0, 0.1),
    ]
    positions = {
        (
            min(90.0, lat + rng.uniform(-spread, spread)),
            (long_ + rng.uniform(-1, 1) * (180 if lat > 89 else spread) + 180) % 360
            - 180,
        )
        for lat, long_, spread in [*clusters, (0, 100, 1.5)]
        for _ in range(90)
    }
    return [
        (*position, rng.randint(1, 50), rng.randint(1, 9))
        for position in sorted(positions)
    ]


POINTS = make_clustered_points()


def pairwise_distances():
    lat, long_ = np.radians([point[:2] for point in POINTS]).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.outer(np.cos(lat), np.cos(lat)) * np.sin((long_[:, None] - long_) / 2) ** 2
    )
    return np.floor(2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) + 0.5).astype(int)


DISTANCES_METRES = pairwise_distances()


def reference_nearest_neighbours(is_candidate):
    for i, point in enumerate(POINTS):
        candidates = [
            (DISTANCES_METRES[i, j], *POINTS[j][:2])
            for j in np.flatnonzero(DISTANCES_METRES[i] <= RADIUS_METRES)
            if is_candidate(i, j)
        ]
        if candidates:
            yield (*point[:2], *min(candidates))


def reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def points(spark):
    return table(spark, POINTS, "lat double, long_ double, cases long, onset int")


@pytest.fixture(scope="module")
def index(points):
    return PointIndex(points, RADIUS_METRES, weight="cases")


def test_radius_totals_in_dense_areas(index, points):
    cases = np.array([point[2] for point in POINTS])
    within_radius = DISTANCES_METRES <= RADIUS_METRES
    expected = [
        (*point[:2], mask.sum(), cases[mask].sum())
        for point, mask in zip(POINTS, within_radius)
    ]
    assert_same_rows(index.totals(points, POINT_COLUMNS), expected)


def test_nearest_neighbour_excludes_self_and_breaks_ties(index, points):
    nearest_df = index.nearest(points, POINT_COLUMNS, elsewhere=True)
    expected = reference_nearest_neighbours(lambda i, j: i != j)
    assert_same_rows(
        nearest_df.select(*POINT_COLUMNS, "metres", "point.lat", "point.long_"),
        expected,
    )


def test_nearest_neighbour_of_lower_rank(points):
    nearest_df = PointIndex(
        points, RADIUS_METRES, rank="onset", leaf_points=100
    ).nearest(points, POINT_COLUMNS)
    expected = reference_nearest_neighbours(lambda i, j: POINTS[j][3] < POINTS[i][3])
    assert_same_rows(
        nearest_df.select(*POINT_COLUMNS, "metres", "point.lat", "point.long_"),
        expected,
    )


def test_hotspot_clusters_in_dense_areas(points):
    labels = np.array(
        reference_components(
            len(POINTS), np.argwhere(DISTANCES_METRES <= RADIUS_METRES)
        )
    )
    expected = []
    for point, label in zip(POINTS, labels):
        members = [POINTS[i] for i in np.flatnonzero(labels == label)]
        peak = min(members, key=lambda member: (-member[2], member[:2]))
        expected.append(
            (*point[:3], *peak[:2], len(members), sum(member[2] for member in members))
        )
    assert_same_rows(hotspot_clusters(points.drop("onset"), min_cases=1), expected)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 300)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)),
    ]
    labels = reference_components(400, edges)
    expected = [(node, label) for node, label in enumerate(labels) if node != label]
    assert (
        sorted_rows(connected_components(table(spark, edges, "a int, b int")))
        == expected
    )


def test_find_roots_resolves_all_nodes_in_deep_forest(spark):
    edges = [(0, None), (-1, None), *((node, node - 1) for node in range(1, 129))]
    roots_df = find_roots(table(spark, edges, "node int, parent int"))
    assert sorted_rows(roots_df) == [
        (-1, -1, 0),
        *((node, 0, node) for node in range(129)),
    ]


def test_find_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        find_roots(table(spark, [(1, 2), (2, 1)], "node int, parent int"))


def test_find_cycle_minima_ignores_nodes_outside_cycles(spark):
    edges = [(1, 2), (2, 9), (9, 7), (7, 8), (8, 9), (3, 3), (4, 5), (5, 6)]
    assert sorted_rows(
        find_cycle_minima(table(spark, edges, "node int, parent int"))
    ) == [(3,), (7,)]


def test_find_cycle_minima_detects_all_cycles_in_random_graph(spark):
    rng = random.Random(3)
    parents = dict(zip(range(200), rng.sample(range(200), 200)))
    parents |= {node: rng.randrange(-210, 200) for node in range(-200, 0)}

    def is_cycle_minimum(node):
        walk = [parents[node]]
        while walk[-1] in parents and len(walk) < len(parents):
            walk.append(parents[walk[-1]])
        return min(walk) == node

    minima_df = find_cycle_minima(
        table(spark, list(parents.items()), "node int, parent int")
    )
    assert sorted_rows(minima_df) == [
        (node,) for node in sorted(parents) if is_cycle_minimum(node)
    ]
