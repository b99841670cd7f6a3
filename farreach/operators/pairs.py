"""Pairwise, minimum and maximum distances between the points of a group."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.vectors import distance
from farreach.kernels.cover import initial_radius_guess
from farreach.kernels.geometry import (
    distance_matrix,
    convex_hull,
    least_positive,
    planar_diameter,
)
from farreach.limits import Limits, require_valid_budget
from farreach.lineage import checkpoint, measure
from farreach.operators.grid import radius_self_join
from farreach.operators.grouped import apply_per_chunk, apply_per_group
from farreach.operators.points import (
    drop_null_keys,
    deduplicate_positions,
    split_by_size,
)
from farreach.operators.ranking import top_n
from farreach.operators.skew import (
    salt_join_keys,
    lookup_join,
    split_skewed_groups,
    salted_join,
)


def pairwise_distances(
    points: DataFrame, dimension: int, keys: Sequence[str], mirror: bool = False
) -> DataFrame:
    """Return each group's distance matrix as rows with ``left_id`` <= ``right_id``, or in both orders with ``mirror``.

    The output is inherently quadratic in the group size; large groups are tiled across the cluster by a salted join.
    No other operator depends on this one.
    """
    if not keys:
        raise ValueError("pairwise_distances needs the columns that name a point set")
    left, right = (
        drop_null_keys(points, keys).select(
            *keys,
            F.col("point_id").alias(f"{side}_id"),
            F.col("features").alias(f"_{side}"),
        )
        for side in ("left", "right")
    )
    pairs = salted_join(
        left, right, keys, None if mirror else F.col("left_id") <= F.col("right_id")
    )
    return pairs.select(
        *keys,
        "left_id",
        "right_id",
        distance("_left", "_right", dimension).alias("distance"),
    )


def min_positive_distance(
    points: DataFrame, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum positive ``distance`` for each group with at least two distinct positions.

    Runs in expected linear time: the closest pair within random shards gives an upper bound tight enough that a
    radius self-join at that distance produces few pairs.
    """
    positions = checkpoint(
        deduplicate_positions(points.drop("weight"), dimension, keys).drop("weight")
    )
    shard_rows = max(2, Limits.of(points).tile_rows // 8)
    regular, skewed = split_skewed_groups(positions, keys, shard_rows, shard_rows)
    sharded = regular.withColumn("shard", F.lit(0))
    if skewed is not None:
        sharded = sharded.unionByName(skewed)
    shard_minimums = apply_per_group(
        sharded.drop("point_id"),
        [*keys, "shard"],
        _shard_min_distance,
        "_radius double",
    )
    upper_bounds = (
        shard_minimums.filter(F.col("_radius") < math.inf)
        .groupBy(*keys)
        .agg(F.min("_radius").alias("_radius"))
    )
    close_pairs = radius_self_join(
        lookup_join(positions, upper_bounds.dropna(subset="_radius"), keys),
        "_radius",
        dimension,
        keys,
    )
    min_distances = (
        close_pairs.filter(F.col("distance") > 0)
        .groupBy(*keys)
        .agg(F.min("distance").alias("distance"))
    )
    return min_distances.dropna(subset="distance")


def initial_radius(
    points: DataFrame, k: int, z: int, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the starting radius for each group's radius search.

    Two of any ``k + z + 1`` points must share a center, so half the minimum distance among the first ``k + z + 1``
    is a lower bound: ``first_radius``. Duplicate positions make it 0, which doubling cannot increase; the search then
    continues from ``fallback_radius``, half the minimum positive distance in the group (null if there is none).
    """
    require_valid_budget(k, z)
    solver_rows = Limits.of(points).solver_rows
    head = k + z + 1
    points = points.select(*keys, "point_id", "features")

    def compute_group_radii(df: DataFrame) -> DataFrame:
        output_schema = "first_radius double, fallback_radius double"
        return apply_per_group(
            df,
            keys,
            partial(_group_initial_radii, head=head),
            output_schema,
            ["point_id"],
        )

    regular, skewed = split_by_size(points, dimension, keys, solver_rows)
    radii = compute_group_radii(regular).withColumn(
        "fallback_radius", F.nullif("fallback_radius", F.lit(math.inf))
    )
    if skewed is None:
        return radii

    def compute_half_min_distance(df: DataFrame, output_col: str) -> DataFrame:
        return min_positive_distance(df, dimension, keys).select(
            *keys, (F.col("distance") / 2).alias(output_col)
        )

    skewed = checkpoint(skewed)
    head_points = top_n(skewed, ["point_id"], head, keys).drop("rank")
    if head <= solver_rows:
        first_radii = compute_group_radii(head_points).drop("fallback_radius")
    else:
        duplicate_counts = (
            deduplicate_positions(head_points, dimension, keys)
            .groupBy(*keys)
            .agg(F.max("weight").alias("_repeats"))
        )
        first_radii = lookup_join(
            duplicate_counts,
            compute_half_min_distance(head_points, "_half"),
            keys,
            "left",
        )
        first_radii = first_radii.select(
            *keys, F.expr("if(_repeats > 1, 0D, _half) AS first_radius")
        )
    return radii.unionByName(
        lookup_join(
            first_radii,
            compute_half_min_distance(skewed, "fallback_radius"),
            keys,
            "left",
        )
    )


def diameter(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_points`` and the exact maximum pairwise distance for each group of 2D points.

    The farthest pair lies on the convex hull, so a large group is first reduced to the hull vertices of its chunks.
    If those still do not fit in one task, they are split into tiles and every pair of tiles is compared.
    """
    task_rows = Limits.of(points).task_rows
    points = points.select(*keys, "point_id", "features")
    output_schema = "n_points long, diameter double"
    regular, skewed = split_by_size(points, dimension=2, keys=keys, limit=task_rows)
    result = apply_per_group(
        regular.drop("point_id"), keys, _size_and_diameter, output_schema
    )
    if skewed is None:
        return result

    hull_vertices = apply_per_chunk(
        skewed.select(*keys, "features"),
        keys,
        _chunk_hull_vertices,
        "features array<double>",
        task_rows,
    )
    hull_vertices = checkpoint(hull_vertices.distinct())
    left, right, salted_keys = salt_join_keys(
        hull_vertices, hull_vertices, keys, task_rows
    )
    tile_diameters = apply_per_group(
        left.unionByName(right), salted_keys, _size_and_diameter, output_schema
    )
    diameters = measure(
        tile_diameters.groupBy(*keys).agg(F.max("diameter").alias("diameter"))
    )
    return result.unionByName(
        lookup_join(
            skewed.groupBy(*keys).agg(F.count("*").alias("n_points")), diameters, keys
        )
    )


def _shard_min_distance(shard: dict) -> dict:
    return {
        "_radius": [
            least_positive(distance_matrix(shard["features"], shard["features"]))
        ]
    }


def _group_initial_radii(group: dict, head: int) -> dict:
    matrix = distance_matrix(group["features"], group["features"])
    return {
        "first_radius": [initial_radius_guess(matrix[:head, :head])],
        "fallback_radius": least_positive(matrix) / 2,
    }


def _chunk_hull_vertices(chunk: dict) -> dict[str, np.ndarray]:
    return {"features": convex_hull(chunk["features"])}


def _size_and_diameter(group: dict) -> dict:
    return {
        "n_points": [len(group["features"])],
        "diameter": planar_diameter(group["features"]),
    }
