"""Connected components of points that are linked when within a given radius."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farreach.kernels.geometry import union_components, aggregate_by_group
from farreach.kernels.neighbours import label_connected_components
from farreach.limits import Limits
from farreach.lineage import checkpoint, iter_loop_checkpointers, measure
from farreach.operators.districts import SpatialTiles, score_points
from farreach.operators.grouped import apply_per_chunk
from farreach.operators.skew import lookup_join

_ROOTS_SCHEMA = "node long, root long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def radius_components(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Return the ``component_id`` (lowest member ID) and ``component_size`` of each ``point_id``'s connected component.

    Two points are connected if they are within ``radius``. Each tile computes its components locally, so the
    distributed step only has to merge the few that touch a tile boundary.
    """
    label_fn = partial(_label_components, radius=radius)
    labelled = score_points(
        points.select("point_id", "features"), radius, dimension, (), label_fn
    )
    return labelled.select("point_id", "component_id", "component_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``source_id``, ``target_id``) to a ``root`` shared by its whole component.

    While the graph is too large for a single task, each task contracts its own edges. Nodes that appear in several
    tasks link their local roots, which produces a smaller graph for the next iteration.
    """
    task_rows = Limits.of(edges).task_rows
    checkpointers = iter_loop_checkpointers()
    remaining = measure(edges.select("source_id", "target_id").distinct())
    levels = []
    while remaining.rows > task_rows:
        partitioned = remaining.frame.repartitionByRange(
            remaining.rows // task_rows + 1, "target_id", "source_id"
        )
        sorted_edges = partitioned.sortWithinPartitions("target_id")
        local_roots = checkpoint(
            apply_per_chunk(sorted_edges, (), _local_roots, _ROOTS_SCHEMA, task_rows)
        )
        levels.append(
            measure(local_roots.groupBy("node").agg(F.min("root").alias("parent")))
        )
        conflicts = lookup_join(local_roots, levels[-1], ["node"]).filter(
            F.col("root") != F.col("parent")
        )
        remaining = measure(
            conflicts.selectExpr("root AS source_id", "parent AS target_id").distinct(),
            next(checkpointers),
        )

    roots = apply_per_chunk(
        remaining.frame.coalesce(1), (), _local_roots, _ROOTS_SCHEMA, task_rows
    )
    for level in reversed(levels):
        resolved = lookup_join(
            level.frame, roots.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        roots = resolved.select("node", F.coalesce("root", "parent").alias("root"))
    return roots


def _label_components(districts: SpatialTiles, radius: float) -> DataFrame:
    label_tile = partial(_tile_components, radius=radius)
    tile_labels = checkpoint(
        districts.extend(
            ["point_id", "features", "weight", "scored"],
            label_tile,
            "node long, size long",
        )
    )
    min_node_per_point = F.min("node").over(Window.partitionBy("point_id"))
    edges = tile_labels.filter("shared").select(
        F.col("node").alias("source_id"), min_node_per_point.alias("target_id")
    )
    roots = measure(connected_components(edges))

    points = (
        tile_labels.filter("scored").dropDuplicates(["point_id"])
        if districts.is_cut
        else tile_labels.filter("scored")
    )
    boundary_components = lookup_join(points, roots, ["node"]).groupBy("root")
    boundary_components = boundary_components.agg(
        F.min("node").alias("component_id"), F.sum("weight").alias("component_size")
    )
    global_labels = lookup_join(
        roots.frame, roots.derived(boundary_components, 2 * roots.size), ["root"]
    )
    return lookup_join(
        points, roots.derived(global_labels, 2 * roots.size), ["node"], "left"
    ).select(
        "point_id",
        "features",
        F.coalesce("component_id", "node").alias("component_id"),
        F.coalesce("component_size", "size").alias("component_size"),
    )


def _tile_components(rows: dict, radius: float) -> dict:
    """Return, for each row, the lowest ID and the total scored weight of its component within the tile."""
    labels = label_connected_components(rows["features"], radius)
    ids = rows["point_id"]
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, labels, ids)
    return {
        "node": min_ids[labels],
        "size": aggregate_by_group(labels, rows["weight"] * rows["scored"], len(ids))[
            labels
        ],
    }


def _local_roots(edges: dict) -> dict:
    nodes, endpoints = np.unique(
        np.concatenate([edges["source_id"], edges["target_id"]]), return_inverse=True
    )
    # Choose roots in hash order; in ID order, a chain of increasing IDs would shrink by only one node per pass.
    hashes = nodes.astype(np.uint64) * _HASH_MULTIPLIER
    hash_order = np.argsort((hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER)
    sources, targets = np.argsort(hash_order)[endpoints].reshape(2, -1)
    nodes = nodes[hash_order]
    return {
        "node": nodes,
        "root": nodes[union_components(np.arange(len(nodes)), sources, targets)],
    }
