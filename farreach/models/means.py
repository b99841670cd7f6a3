"""Trimmed k-means (Chawla and Gionis, 2013): Lloyd's algorithm with the farthest points excluded as outliers."""

from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.kernels.kdtree import CenterTree
from farreach.limits import require_integer
from farreach.lineage import checkpoint, iter_loop_checkpointers
from farreach.operators.blocks import (
    apply_per_block,
    rows_per_block,
    pack_within_partitions,
)
from farreach.operators.grouped import apply_per_chunk
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import is_outlier
from farreach.operators.small_centers import collect_if_small, build_center_tree

_PARTIAL_SUMS_SCHEMA = "center_id long, point_id long, distance double, n_members long, total array<double>"

# Sentinel distance that distinguishes partial-sum rows from individual outlier candidates.
_SUM_ROW_SENTINEL = -1.0


def trimmed_kmeans(
    points: DataFrame, centers: DataFrame, z: int, iterations: int, dimension: int
) -> DataFrame:
    """Move each center to the mean of its points ``iterations`` times, excluding the ``z`` farthest points overall.

    Each iteration scans the points once: every block pre-aggregates all but its farthest points, and the global
    outliers are selected from those candidates. Centers with no assigned points are left unchanged.

    Returns ``center_id``, ``features`` and the ``n_members`` of the last iteration.
    """
    require_integer("z", z, 0)
    require_integer("iterations", iterations, 1)
    points = points.select("point_id", "features")
    centers = centers.selectExpr(
        "CAST(center_id AS long)", "features", "0L AS n_members"
    )
    local_centers = collect_if_small(centers, dimension)
    if local_centers is None:
        sum_chunk = partial(_compute_partial_sums, z=z)
        chunk_rows = rows_per_block(points, dimension)
        for checkpointer in islice(iter_loop_checkpointers(), iterations):
            partial_sums = apply_per_chunk(
                nearest_center(points, centers, dimension),
                (),
                sum_chunk,
                _PARTIAL_SUMS_SCHEMA,
                chunk_rows,
            )
            centers = checkpointer(_update_centers(centers, partial_sums, z, dimension))
    elif len(local_centers):
        blocks = pack_within_partitions(points, dimension)
        for _ in range(iterations):
            partial_sums = apply_per_block(
                blocks,
                (),
                partial(_assign_and_sum, tree=build_center_tree(local_centers), z=z),
                _PARTIAL_SUMS_SCHEMA,
            )
            previous_centers = local_centers
            local_centers = (
                _update_centers(centers, partial_sums, z, dimension)
                .toArrow()
                .sort_by("center_id")
            )
            centers = points.sparkSession.createDataFrame(local_centers)
            if local_centers.equals(previous_centers):
                break
    return centers


def _update_centers(
    centers: DataFrame, partial_sums: DataFrame, z: int, dimension: int
) -> DataFrame:
    partial_sums = checkpoint(partial_sums)
    is_candidate = F.col("distance") != _SUM_ROW_SENTINEL
    inliers = partial_sums.filter(
        ~(is_candidate & is_outlier(partial_sums.filter(is_candidate), z))
    )
    mean_sql = ", ".join(
        f"sum(get(total, {axis})) / sum(n_members)" for axis in range(dimension)
    )
    return (
        inliers.unionByName(
            centers.withColumn("n_members", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("center_id")
        .agg(
            F.expr(
                f"if(sum(n_members) > 0, array({mean_sql}), max(features)) AS features"
            ),
            F.sum("n_members").alias("n_members"),
        )
    )


def _assign_and_sum(block: dict, tree: CenterTree, z: int) -> dict:
    center_id, distance = tree.nearest(block["features"])
    return _compute_partial_sums(
        block | {"center_id": center_id, "distance": distance}, z
    )


def _compute_partial_sums(block: dict, z: int) -> dict:
    """Return a row for each of the ``z + 1`` farthest points, plus one partial sum per center for the remaining points."""
    candidate_idx, inlier_idx = np.split(
        np.lexsort((block["point_id"], -block["distance"])), [z + 1]
    )
    center_ids, center_idx, counts = np.unique(
        block["center_id"][inlier_idx], return_inverse=True, return_counts=True
    )
    totals = np.column_stack(
        [np.bincount(center_idx, values[inlier_idx]) for values in block["features"].T]
    )
    return {
        "center_id": np.concatenate([block["center_id"][candidate_idx], center_ids]),
        "point_id": np.concatenate(
            [block["point_id"][candidate_idx], np.zeros_like(center_ids)]
        ),
        "distance": np.concatenate(
            [
                block["distance"][candidate_idx],
                np.full(len(center_ids), _SUM_ROW_SENTINEL),
            ]
        ),
        "n_members": np.concatenate([np.ones_like(candidate_idx), counts]),
        "total": np.concatenate([block["features"][candidate_idx], totals]),
    }
