"""Check nearest neighbours, districts and territories against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from lauter.maps import territories
from lauter.maps.districts import find_districts
from lauter.maps.neighbours import nearest_neighbours
from lauter.operators.proximity import PAIR_BUDGET, CellPairs, distinct_points
from tests.support import find_connected_components, values


def generate_clustered_points(seed: int) -> np.ndarray:
    """Generate dense and sparse clusters covering the antimeridian, a pole, duplicates and ties."""
    rng = np.random.default_rng(seed)
    clusters = [
        ((50, 10), 0.01, 400),
        ((50, 10.04), 0.0003, 100),
        ((50, 10), 0.06, 250),
        ((-40, 180), 0.02, 120),
        ((20, 20), 0.5, 60),
        ((50.001, 10), 0, 40),
        ((50.001, 10), 1e-8, 10),
        *(((30, 40 + 0.035 * n), 0.004, 14) for n in range(10)),
    ]
    points = np.vstack(
        [rng.normal(centre, stddev, (n, 2)) for centre, stddev, n in clusters]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    polar = np.column_stack(
        [90 - rng.exponential(0.02, 30), rng.uniform(-180, 180, 30)]
    )
    edge_cases = [
        (90, 0),
        (90, 70),
        (10, 180),
        (10, -180),
        (0, 30),
        (0, 30.01),
        (0, 29.99),
    ]
    return rng.permutation(np.vstack([points, polar, edge_cases]))


def create_points_df(spark, points):
    rows = [(f"{n:05d}", *map(float, point)) for n, point in enumerate(points)]
    return spark.createDataFrame(rows, "id string, latitude double, longitude double")


def to_unit_vectors(points) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    ).T


def compute_haversine_distances(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T[:, :, None]
    lon_term = np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat - lat.T) / 2) ** 2 + lon_term))


@pytest.mark.parametrize(("seed", "budget"), [(1, PAIR_BUDGET), (2, 150)])
def test_nearest_neighbours_match_brute_force(spark, seed, budget):
    points = generate_clustered_points(seed)
    distances = compute_haversine_distances(points)
    np.fill_diagonal(distances, np.inf)
    actual = values(nearest_neighbours(create_points_df(spark, points), budget=budget))
    assert len(actual) == len(points)
    for (_, nearest_id, distance, neighbour_count), point_distances in zip(
        actual, distances
    ):
        assert neighbour_count == (point_distances <= 1).sum()
        if point_distances.min() > 10:
            assert (nearest_id, distance) == (None, None)
        else:
            assert int(nearest_id) == np.argmax(
                point_distances <= point_distances.min() + 1e-6
            )
            assert distance == pytest.approx(point_distances[int(nearest_id)], abs=1e-9)


@pytest.mark.parametrize(
    ("seed", "least_rows", "budget"), [(3, 4, PAIR_BUDGET), (4, 4, 12), (5, 9, 50)]
)
def test_districts_match_brute_force_dbscan(spark, seed, least_rows, budget):
    points = generate_clustered_points(seed)
    adjacency = compute_haversine_distances(points) <= 1
    is_core = adjacency.sum(axis=1) >= least_rows
    edges = np.argwhere(adjacency & is_core & is_core[:, None]).tolist()
    core_labels = {
        node: f"{min(group):05d}"
        for group in find_connected_components(edges)
        for node in group
    }
    labels = [
        min(map(core_labels.get, np.flatnonzero(row & is_core)), default=None)
        for row in adjacency
    ]
    sizes = Counter(filter(None, labels))
    expected = [
        (f"{n:05d}", is_core[n], label, sizes.get(label))
        for n, label in enumerate(labels)
    ]
    assert len(sizes) > 3
    assert (
        values(find_districts(create_points_df(spark, points), 1.0, least_rows, budget))
        == expected
    )


def test_dense_cluster_within_radius_skips_pairwise_comparison(spark):
    dense_cluster = np.random.default_rng(6).normal((50, 10), 0.0005, (5000, 2))
    assert (
        CellPairs(distinct_points(create_points_df(spark, dense_cluster)), 1.0)
        .near_points()
        .isEmpty()
    )


def assert_valid_territories(points, assignments: list[tuple], k: int) -> None:
    labels = np.array([row[1] for row in assignments])
    centroids = to_unit_vectors(
        [row[1:] for row in sorted({row[1:] for row in assignments})]
    )
    assert set(labels) == set(range(1, k + 1)) and len(centroids) == k

    vectors = to_unit_vectors(points)
    sq_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels - 1]
    assert np.all(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-15)

    means = np.array([vectors[labels == label + 1].sum(axis=0) for label in range(k)])
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    assert (
        np.square(vectors - means[labels - 1]).sum()
        >= 0.99 * assigned_sq_distances.sum()
    )


def test_territories_converge_and_are_deterministic(spark):
    uniform_points = np.random.default_rng(7).uniform((-80, -180), (80, 180), (9000, 2))
    points = np.vstack([uniform_points, generate_clustered_points(7)])
    df = create_points_df(spark, points)
    assignments = values(territories.divide_into_territories(df))
    assert_valid_territories(points, assignments, 20)
    assert values(territories.divide_into_territories(df.repartition(3))) == assignments


def test_outliers_get_own_territories_in_large_dataset(spark):
    dense_cluster = np.random.default_rng(3).normal((50, 10), 1e-4, (30_000, 2))
    points = np.vstack([[(-40, 170), (0, -100)], dense_cluster])
    assignments = values(
        territories.divide_into_territories(create_points_df(spark, points), k=3)
    )
    assert np.allclose([row[2:] for row in assignments[:2]], points[:2])


def test_one_territory_per_distinct_point_when_fewer_than_k(spark):
    points = [(1, 2), (1, 2), (90, 5), (90, 6), (3, 180), (3, -180)]
    assignments = values(
        territories.divide_into_territories(create_points_df(spark, points))
    )
    assert [row[2:] for row in assignments] == [
        (1, 2),
        (1, 2),
        (90, 0),
        (90, 0),
        (3, 180),
        (3, 180),
    ]
    assert {row[1] for row in assignments} == {1, 2, 3}


def test_territories_are_valid_at_centimetre_scale(spark):
    points = np.random.default_rng(8).normal((50, 10), 1e-7, (60, 2))
    assignments = values(
        territories.divide_into_territories(create_points_df(spark, points), k=5)
    )
    assert_valid_territories(points, assignments, 5)


def test_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(
        territories, "_first_centres", lambda *_: np.eye(3)[[0, 0, 0, 0]]
    )
    points = generate_clustered_points(9)
    assignments = values(
        territories.divide_into_territories(create_points_df(spark, points), k=4)
    )
    assert_valid_territories(points, assignments, 4)
