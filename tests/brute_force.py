"""Brute-force reference implementations of the library's distributed algorithms."""

import numpy as np
import pytest


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def least_squares_fit(rows: list[tuple]) -> np.ndarray:
    """Return fitted values for ``(*levels, weight, target)`` rows using the full design matrix."""
    terms = list({term for row in rows for term in enumerate(row[:-2])})
    design = np.array(
        [[row[i] == level for i, level in terms] for row in rows], dtype=float
    )
    sqrt_weights = np.sqrt([row[-2] for row in rows])
    targets = np.array([row[-1] for row in rows])
    return (
        design
        @ np.linalg.lstsq(
            design * sqrt_weights[:, None], targets * sqrt_weights, rcond=1e-10
        )[0]
    )


def assert_clusters_converged(points, labels, distances, expected_count):
    points, labels = np.array(points), np.array(labels)
    assert sorted(set(labels)) == list(range(expected_count))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(expected_count)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances - centroid_distances.min(axis=1)).max() <= 0.002
    assert len({(*p, label) for p, label in zip(points, labels)}) == len(
        {(*p,) for p in points}
    )
