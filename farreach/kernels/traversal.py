"""Farthest-first traversal of one block of points."""

from collections.abc import Sequence

import numpy as np

from farreach.kernels.geometry import distances, aggregate_by_group

Route = Sequence[tuple[np.ndarray, float]]


def farthest_first_traversal(
    features: np.ndarray, size: int, route: Route = ()
) -> tuple[np.ndarray, ...]:
    """Pick up to ``size`` points, each the farthest from all earlier picks. Ties go to the first row.

    If a ``route`` of (position, expected gap) pairs is given, its positions are used as picks until it is exhausted.
    A point that exceeds an expected gap invalidates the route and is also visited, so that later steps can detect
    other such points.

    Returns:
        The farthest row at each step and its distance at that step; and for every row its nearest pick (the earlier
        on ties) and the distance to it.
    """
    min_distances = np.full(len(features), np.inf)
    labels = np.zeros(len(features), dtype=np.int32)
    pick_rows, gaps = [], []
    for step in range(size):
        row = min_distances.argmax()
        if min_distances[row] == 0:
            break
        pick_rows.append(row)
        gaps.append(min_distances[row])
        pick, expected_gap = (
            route[step] if step < len(route) else (features[row], gaps[-1])
        )
        for position in [pick, features[row]] if gaps[-1] > expected_gap else [pick]:
            pick_distances = distances(features, position)
            np.putmask(labels, pick_distances < min_distances, step)
            np.minimum(min_distances, pick_distances, out=min_distances)
    return np.array(pick_rows), np.array(gaps), labels, min_distances


def weighted_picks(block: dict, size: int, route: Route = ()) -> dict:
    """Return a block's farthest-first picks, each with the total weight and maximum distance of its assigned points."""
    pick_rows, gaps, labels, min_distances = farthest_first_traversal(
        block["features"], size, route
    )
    n_picks = len(pick_rows)
    weight = (
        aggregate_by_group(labels, block["weight"], n_picks)
        if "weight" in block
        else np.bincount(labels, minlength=n_picks)
    )
    return {
        "pick": np.arange(n_picks),
        "point_id": block["point_id"][pick_rows],
        "features": block["features"][pick_rows],
        "gap": gaps,
        "weight": weight,
        "reach": aggregate_by_group(
            labels, min_distances + block.get("reach", 0.0), n_picks, np.maximum
        ),
    }
