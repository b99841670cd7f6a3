"""A fixed-size summary of an unbounded stream, based on Charikar, Chekuri, Feder and Motwani (1997).

A summary is a set of cells. The row whose ``point_id`` equals its ``cell`` is the cell's representative and holds
its ``weight`` and ``reach``; the other rows are a few actual members, retained to distinguish a dense cluster from
a few outliers. Representatives stay more than ``scale`` apart, and the scale doubles when there are too many.
Because it only doubles, errors do not accumulate: a cell's reach is at most twice the scale, and the scale stays
below four times the optimal radius for the allowed number of centers.
"""

from collections.abc import Iterable

import numpy as np

from farreach.kernels.fit import (
    MIN_SUMMARY_SIZE,
    fit_summary,
    farthest_first_lower_bound,
)
from farreach.kernels.geometry import (
    distance_matrix,
    least_positive,
    select_separated_points,
    aggregate_by_group,
)
from farreach.kernels.traversal import farthest_first_traversal, weighted_picks

APPROXIMATION_FACTOR = 24

# Sentinel scale for rows that have not been merged into a running summary yet.
UNMERGED = -1.0


def serialize_summary(summary: dict) -> bytes:
    """Serialize a summary for a binary column or the state store. Concatenating results concatenates their rows."""
    records = np.empty(len(summary["cell"]), _record(summary["features"].shape[1]))
    for name in records.dtype.names:
        records[name] = summary[name]
    return records.tobytes()


def deserialize_summaries(payloads: Iterable[bytes], dimension: int) -> dict:
    """Deserialize several summaries and concatenate their rows in order."""
    records = np.frombuffer(b"".join(payloads), _record(dimension))
    return {name: np.asfortranarray(records[name]) for name in records.dtype.names}


def summarize_chunk(chunk: dict, size: int, members: int) -> dict:
    """Summarize raw points into at most ``size`` cells of at most ``members`` rows each."""
    pick_rows, _, labels, min_distances = farthest_first_traversal(
        chunk["features"], size
    )
    weighted_chunk = chunk | {"weight": np.ones(len(labels), dtype=np.int64)}
    return _regroup_cells(
        weighted_chunk, pick_rows[labels], min_distances, members, UNMERGED
    )


def merge_summaries(summary: dict, size: int, members: int) -> dict:
    """Merge a running summary, whose rows must come first, with any number of chunk summaries."""
    representatives = np.flatnonzero(summary["weight"])
    features = np.asfortranarray(summary["features"][representatives])
    scale = max(
        summary["scale"].max(),
        _ceil_power_of_two(
            summary["reach"].max(where=summary["scale"] == UNMERGED, initial=0.0)
        ),
    )
    while len(selected := select_separated_points(features, scale, size + 1)) > size:
        scale = 2 * scale or _ceil_power_of_two(
            least_positive(distance_matrix(features[selected], features[selected]))
        )
    matrix = distance_matrix(features, features[selected])
    return _merged(
        summary,
        representatives,
        representatives[selected][matrix.argmin(axis=1)],
        matrix.min(axis=1),
        members,
        scale,
    )


def select_summary_centers(summary: dict, k: int, z: int) -> dict:
    """Select centers within 24 times the optimum for all summarized points, given cells that keep ``z + 1`` members.

    Usually the bounds of a fit to the representatives already prove this factor. Otherwise the members are fitted:
    they are actual points, so they can be covered within four times the optimum, and a cell that has dropped members
    cannot consist entirely of outliers and has a diameter below twenty times the optimum.
    """
    representatives = np.flatnonzero(summary["weight"])
    cell_columns = ("point_id", "features", "weight", "reach")
    fit_input = weighted_picks(
        {name: summary[name][representatives] for name in cell_columns},
        max(MIN_SUMMARY_SIZE, k + z + 1),
    )
    fit = fit_summary(
        fit_input["features"], fit_input["weight"], k, z, fit_input["reach"].max()
    )
    if fit.upper_bound > APPROXIMATION_FACTOR * max(
        fit.lower_bound, farthest_first_lower_bound(summary["features"], k, z)
    ):
        pick_rows, _, labels, min_distances = farthest_first_traversal(
            summary["features"][representatives], k + z
        )
        fit_input = _merged(
            summary,
            representatives,
            representatives[pick_rows][labels],
            min_distances,
            z + 1,
            UNMERGED,
        )
        fit = fit_summary(
            fit_input["features"], np.ones_like(fit_input["weight"]), k, z, reach=0.0
        )
    centers = {
        "center_id": fit_input["point_id"][fit.centers],
        "features": fit_input["features"][fit.centers],
    }
    return centers | {"n_points": summary["weight"].sum()}


def _record(dimension: int) -> np.dtype:
    integer_fields = [(name, "<i8") for name in ("point_id", "cell", "weight")]
    return np.dtype(
        [
            *integer_fields,
            ("reach", "<f8"),
            ("scale", "<f8"),
            ("features", "<f8", (dimension,)),
        ]
    )


def _ceil_power_of_two(value: float) -> float:
    return float(np.exp2(np.ceil(np.log2(value)))) if value else 0.0


def _merged(
    summary: dict,
    representatives: np.ndarray,
    targets: np.ndarray,
    target_distances: np.ndarray,
    members: int,
    scale: float,
) -> dict:
    """Merge each representative's cell into that of its row in ``targets``, which is ``target_distances`` away."""
    id_order = np.argsort(summary["point_id"][representatives])
    cell_index = id_order[
        np.searchsorted(
            summary["point_id"][representatives], summary["cell"], sorter=id_order
        )
    ]
    # For three collinear points, the sum of two distances can round to just below the third.
    reach = (summary["reach"] + target_distances[cell_index]) * np.where(
        target_distances[cell_index] > 0, 1 + 1e-12, 1.0
    )
    return _regroup_cells(summary, targets[cell_index], reach, members, scale)


def _regroup_cells(
    summary: dict, head: np.ndarray, reach: np.ndarray, members: int, scale: float
) -> dict:
    index = np.arange(len(head))
    cell_order = np.lexsort((index != head, head))
    rank_in_cell = index - np.searchsorted(head[cell_order], head[cell_order])
    retained_rows = cell_order[rank_in_cell < members]
    return {
        "point_id": summary["point_id"][retained_rows],
        "features": summary["features"][retained_rows],
        "cell": summary["point_id"][head[retained_rows]],
        "weight": aggregate_by_group(head, summary["weight"], len(head))[retained_rows],
        "reach": aggregate_by_group(head, reach, len(head), np.maximum)[retained_rows],
        "scale": np.full(len(retained_rows), scale),
    }
