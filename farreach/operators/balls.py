"""Total weight within a radius of each point, computed without materializing pairs."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farreach.functions.vectors import distance
from farreach.kernels.geometry import total_weight
from farreach.kernels.neighbours import sum_weights_within_radius
from farreach.limits import require_non_negative, require_integer
from farreach.lineage import checkpoint
from farreach.operators.districts import SpatialTiles, score_points, score_positions
from farreach.operators.grid import (
    LOW_DIMENSION,
    Grid,
    Radius,
    radius_columns,
    small_cell,
)
from farreach.operators.points import (
    deduplicate_positions,
    join_positions_to_points,
    with_unit_weights,
)
from farreach.operators.ranking import top_n
from farreach.operators.skew import lookup_join

_CANDIDATE_CELL_RADII = 3.0


def ball_weights(
    points: DataFrame, radius: float, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``ball_weight``: the exact total weight of the group's points within ``radius``, including the point itself.

    Rows with weight 0, such as points that are already covered, are scored but do not contribute to any ball.
    """
    return score_points(
        points, radius, dimension, keys, partial(weigh_balls, radius=radius)
    )


def heaviest_ball(
    points: DataFrame, radius: float, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``point_id`` (lowest on ties) and ``ball_weight`` of the heaviest ball per group with positive weight."""
    scored = ball_weights(points, radius, dimension, keys).select(
        *keys, "point_id", "ball_weight"
    )
    return top_n(
        scored.filter(F.col("ball_weight") > 0),
        [F.desc("ball_weight"), "point_id"],
        1,
        keys,
    ).drop("rank")


def approximate_ball_weights(
    points: DataFrame, radius: float, dimension: int, tolerance: float = 0.2
) -> DataFrame:
    """Return a ``ball_weight_estimate`` per ``point_id``, bounded by the exact weights at ``radius * (1 +/- tolerance)``.

    Points are snapped to a lattice whose cell diagonal equals the allowed error, so a ball contains a fixed number
    of lattice positions regardless of data density.
    """
    require_non_negative("tolerance", tolerance)
    snapped = points.withColumn(
        "features", F.array(*small_cell(radius * tolerance, dimension).values())
    )
    lattice = deduplicate_positions(snapped, dimension)
    scored = score_positions(
        lattice, radius, dimension, (), partial(weigh_balls, radius=radius)
    )
    estimates = scored.select(
        "features", F.col("ball_weight").alias("ball_weight_estimate")
    )
    return join_positions_to_points(snapped, estimates, dimension).select(
        "point_id", "ball_weight_estimate"
    )


def isolated_points(
    points: DataFrame, radius: float, min_neighbors: int, dimension: int
) -> DataFrame:
    """Return the points with fewer than ``min_neighbors`` other rows within ``radius``, with their ``n_neighbors``.

    A small sample from each grid cell rules out most points: those in a dense cell, and those with enough neighbors
    in the sample. Only the remaining candidates are joined with the full table.
    """
    require_integer("min_neighbors", min_neighbors, 1)
    if dimension > LOW_DIMENSION:
        isolated = ball_weights(with_unit_weights(points), radius, dimension).filter(
            F.col("ball_weight") <= min_neighbors
        )
    else:
        cell_columns = small_cell(radius, dimension)
        sample = top_n(
            points.withColumns(cell_columns),
            ["point_id"],
            min_neighbors + 1,
            list(cell_columns),
        )
        is_dense = F.count("*").over(Window.partitionBy(*cell_columns)) > min_neighbors
        sample = checkpoint(sample.select(*points.columns, is_dense.alias("_is_full")))
        candidates = _filter_sparse_candidates(
            sample.filter("NOT _is_full"), sample, radius, min_neighbors, dimension
        )
        isolated = _filter_sparse_candidates(
            checkpoint(candidates.drop("ball_weight")),
            points,
            radius,
            min_neighbors,
            dimension,
        )
    return isolated.selectExpr(*points.columns, "int(ball_weight - 1) AS n_neighbors")


def weigh_balls(districts: SpatialTiles, radius: Radius) -> DataFrame:
    """Return the ``scored`` rows with ``ball_weight``, the total weight of the ``counted`` rows within ``radius``."""
    input_columns = ["features", "weight", "scored", "counted", *radius_columns(radius)]
    tile_weights = districts.extend(
        input_columns, partial(_tile_ball_weights, radius=radius), "ball_weight long"
    )
    tile_weights = tile_weights.filter("scored").drop("scored", "shared")
    if not districts.is_cut:
        return tile_weights
    return tile_weights.groupBy(*tile_weights.drop("ball_weight").columns).agg(
        F.sum("ball_weight").alias("ball_weight")
    )


def _filter_sparse_candidates(
    candidates: DataFrame,
    points: DataFrame,
    radius: float,
    max_count: int,
    dimension: int,
) -> DataFrame:
    """Keep candidates with at most ``max_count`` points within ``radius``. They must be a sparse subset of ``points``."""
    grid = Grid(radius, _CANDIDATE_CELL_RADII, dimension)
    point_cells = points.select(
        F.col("features").alias("_other"), grid.home_cell().alias("_cell")
    )
    candidate_cells = grid.to_touched_cells(
        candidates.select("point_id", "features"), "_cell"
    )
    neighbors = lookup_join(
        point_cells,
        candidate_cells,
        ["_cell"],
        condition=distance("features", "_other", dimension) <= radius,
    )
    sparse_counts = (
        neighbors.groupBy("point_id")
        .agg(F.count("*").alias("ball_weight"))
        .filter(F.col("ball_weight") <= max_count)
    )
    return candidates.join(sparse_counts, "point_id")


def _tile_ball_weights(rows: dict, radius: Radius) -> dict:
    features = rows["features"]
    is_scored = rows["scored"]
    is_counted = rows["counted"] & (rows["weight"] > 0)
    sums = np.zeros(len(features), dtype=np.int64)
    weights = rows["weight"][is_counted]
    if is_scored.any() and total_weight(weights):
        radius_value = rows[radius][0] if isinstance(radius, str) else radius
        sums[is_scored] = sum_weights_within_radius(
            features[is_scored], features[is_counted], weights, radius_value
        )
    return {"ball_weight": sums}
