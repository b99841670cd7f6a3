"""Exact nearest-center assignment for any number of centers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.functions.vectors import (
    non_null_coordinates_sql,
    coordinates_sql,
    distance,
    distance_sql,
    literals_sql,
)
from farreach.kernels.kdtree import CenterTree
from farreach.limits import Limits
from farreach.lineage import checkpoint, measure
from farreach.operators.grouped import to_numpy
from farreach.operators.points import drop_null_keys
from farreach.operators.regions import nearest_by_region
from farreach.operators.skew import lookup_join, salted_join
from farreach.operators.small_centers import (
    collect_if_small,
    iter_group_indices,
    build_center_tree,
    build_trees_by_group,
)

# With more groups than this, a batch has too few points per group for a map-side k-d tree search to be efficient.
_MAX_BROADCAST_TREES = 128


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    dimension: int,
    keys: Sequence[str] = (),
    excluding: str | None = None,
) -> DataFrame:
    """Add the ``center_id`` (bigint; the lowest on ties) and ``distance`` of each point's nearest center.

    With ``keys``, a point is matched only against the centers in its own group. ``excluding`` names a column
    holding a center id to exclude for that point. Points with no eligible center are dropped.

    Very small center sets are compared in generated code, and sets small enough to broadcast are searched
    map-side, so the points are not shuffled. Larger sets are partitioned into spatial regions and joined.
    """
    points = drop_null_keys(points, keys)
    centers = drop_null_keys(centers, keys).selectExpr(
        *keys, "CAST(center_id AS long)", "features"
    )
    if keys:
        return _nearest_within_groups(points, centers, dimension, keys, excluding)

    local_centers = collect_if_small(centers, dimension)
    if local_centers is None:
        return nearest_by_region(
            points, checkpoint(centers), dimension, keys, excluding
        )
    if not len(local_centers):
        return points.selectExpr("*", "0L AS center_id", "0D AS distance").filter(
            "false"
        )
    tree = build_center_tree(local_centers)
    if len(tree.ids) * dimension > Limits.of(points).inline_terms:
        return _nearest_by_broadcast_trees(points, {(): tree}, keys, excluding)
    center_exprs = [
        (f"{center_id}L", literals_sql(coords))
        for center_id, coords in zip(tree.ids, tree.features)
    ]
    return _nearest_by_expression(points, center_exprs, dimension, excluding)


def center_distances(
    points: DataFrame, centers: DataFrame, dimension: int
) -> DataFrame:
    """Return one row per point and center, with its ``center_id`` and ``distance``.

    The output is the Cartesian product of both tables; prefer ``nearest_center`` or a radius join where possible.
    """
    tile_rows = Limits.of(points).tile_rows
    measured = measure(centers.select("center_id", F.col("features").alias("_center")))
    if measured.rows <= tile_rows and measured.fits_broadcast:
        pairs = lookup_join(
            points,
            measured.frame.agg(F.collect_list(F.struct("*")).alias("_centers")),
            (),
            "left",
        )
        pairs = pairs.select("*", F.inline("_centers"))
    else:
        n_buckets = measured.rows // tile_rows + 1
        pairs = salted_join(
            points.withColumn(
                "_strip", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
            ),
            measured.frame.withColumn(
                "_strip", F.pmod(F.hash("center_id"), F.lit(n_buckets))
            ),
            ["_strip"],
        )
    return pairs.select(
        *points.columns,
        "center_id",
        distance("features", "_center", dimension).alias("distance"),
    )


def _nearest_within_groups(
    points: DataFrame,
    centers: DataFrame,
    dimension: int,
    keys: Sequence[str],
    excluding: str | None,
) -> DataFrame:
    measured = measure(centers)
    n_groups, max_centers = (
        measured.frame.groupBy(*keys)
        .count()
        .selectExpr("count(*)", "coalesce(max(count), 1)")
        .first()
    )
    if max_centers * dimension <= Limits.of(points).inline_terms:
        centers_array = F.sort_array(
            F.collect_list(F.struct("center_id", "features"))
        ).alias("_centers")
        joined = lookup_join(
            points,
            measured.derived(measured.frame.groupBy(*keys).agg(centers_array)),
            keys,
        )
        elements = [f"get(_centers, {index})" for index in range(max_centers)]
        center_exprs = [
            (f"{element}.center_id", coordinates_sql(f"{element}.features", dimension))
            for element in elements
        ]
        return _nearest_by_expression(joined, center_exprs, dimension, excluding).drop(
            "_centers"
        )
    local_centers = (
        collect_if_small(measured.frame, dimension)
        if n_groups <= _MAX_BROADCAST_TREES
        else None
    )
    if local_centers is None:
        return nearest_by_region(points, measured.frame, dimension, keys, excluding)
    return _nearest_by_broadcast_trees(
        points, build_trees_by_group(local_centers, keys), keys, excluding
    )


def _nearest_by_expression(
    points: DataFrame,
    center_exprs: list[tuple[str, list[str]]],
    dimension: int,
    excluding: str | None,
) -> DataFrame:
    """Assign each point to the nearest of ``center_exprs``: (id, coordinates) SQL expressions in ascending id order."""
    coord_cols = [f"_own{axis}" for axis in range(dimension)]
    distance_exprs = [distance_sql(coord_cols, coords) for _, coords in center_exprs]
    if excluding:
        distance_exprs = [
            f"if({excluding} = {center_id}, NULL, {expr})"
            for (center_id, _), expr in zip(center_exprs, distance_exprs)
        ]
    ids_sql = ", ".join(center_id for center_id, _ in center_exprs)
    coord_exprs = [
        f"{expr} AS {name}"
        for expr, name in zip(
            non_null_coordinates_sql("features", dimension), coord_cols
        )
    ]
    assigned = (
        points.selectExpr("*", *coord_exprs)
        .withColumn(
            "_distances",
            as_generated_column(F.expr(f"array({', '.join(distance_exprs)})")),
        )
        .select(
            *points.columns,
            F.expr(
                f"get(array({ids_sql}), int(array_position(_distances, array_min(_distances))) - 1) AS center_id"
            ),
            F.expr("array_min(_distances) AS distance"),
        )
    )
    return assigned.dropna(subset="center_id") if excluding else assigned


def _nearest_by_broadcast_trees(
    points: DataFrame,
    trees: dict[tuple, CenterTree],
    keys: Sequence[str],
    excluding: str | None,
) -> DataFrame:
    @F.arrow_udf("center_id long, distance double")
    def find_nearest(
        features: pa.Array, excluded: pa.Array, *group_columns: pa.Array
    ) -> pa.Array:
        positions = to_numpy(features)
        center_ids = np.zeros(len(positions), dtype=np.int64)
        distances = np.full(len(positions), np.nan)
        for group_key, indices in iter_group_indices(group_columns, len(positions)):
            if group_key in trees:
                excluded_ids = to_numpy(excluded)[indices] if excluding else None
                center_ids[indices], distances[indices] = trees[group_key].nearest(
                    positions[indices], excluded_ids
                )
        return pa.StructArray.from_arrays(
            [center_ids, distances], ["center_id", "distance"]
        )

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF a second time.
    nearest = find_nearest.asNondeterministic()(
        "features", excluding or F.lit(0), *keys
    )
    assigned = points.withColumn("_found", nearest).select(*points.columns, "_found.*")
    return assigned.filter("NOT isnan(distance)") if keys or excluding else assigned
