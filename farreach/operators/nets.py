"""Center selection for a fixed radius rather than a fixed number of centers."""

import math
from functools import reduce
from itertools import cycle, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.vectors import distance
from farreach.limits import Limits, require_integer
from farreach.lineage import checkpoint, iter_loop_checkpointers, measure
from farreach.operators.cover import uncovered_points
from farreach.operators.grid import (
    LOW_DIMENSION,
    Grid,
    radius_self_join,
    small_cell_side,
)
from farreach.operators.points import deduplicate_positions
from farreach.operators.skew import lookup_join

# The sampling fraction grows for the next pass if candidates averaged at most this many neighbors.
_TARGET_NEIGHBORS = 16
_CANDIDATE_GROWTH_FACTOR = 8


def radius_net(points: DataFrame, radius: float, dimension: int) -> DataFrame:
    """Select centers (``center_id``, ``features``) more than ``radius`` apart that cover all points within ``radius``."""
    require_integer("dimension", dimension, 1)
    return (
        _net_by_grid_coloring if dimension <= LOW_DIMENSION else _net_by_random_priority
    )(points, radius, dimension)


def _net_by_random_priority(
    points: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Sample uncovered points by hash and select those with the lowest hash within ``radius`` (Luby, 1986).

    The sampling fraction grows across passes, so dense regions are covered before they produce large self-joins.
    """
    uncovered = measure(
        deduplicate_positions(points.select("point_id", "features"), dimension).drop(
            "weight"
        )
    )
    sample_fraction = Limits.of(points).tile_rows / max(uncovered.rows, 1)
    center_dfs = []
    rejected_id = F.when(
        F.xxhash64("left_id") > F.xxhash64("right_id"), F.col("left_id")
    ).otherwise(F.col("right_id"))
    for checkpointer in iter_loop_checkpointers():
        candidates = measure(
            uncovered.frame.filter(
                F.xxhash64("point_id") / 2.0**64 + 0.5 <= sample_fraction
            )
        )
        rejected = (
            radius_self_join(candidates.frame, radius, dimension)
            .groupBy(rejected_id.alias("point_id"))
            .count()
        )
        rejected = measure(rejected, pairs=F.zeroifnull(F.sum("count")))
        selected = lookup_join(candidates.frame, rejected, ["point_id"], "anti")
        center_dfs.append(
            checkpoint(
                selected.select(F.col("point_id").alias("center_id"), "features")
            )
        )
        uncovered = measure(
            uncovered_points(uncovered.frame, center_dfs[-1], radius, dimension),
            checkpointer,
        )
        if not uncovered.rows:
            break
        if 2 * rejected.figures["pairs"] <= _TARGET_NEIGHBORS * candidates.rows:
            sample_fraction = min(sample_fraction * _CANDIDATE_GROWTH_FACTOR, 1.0)
    return reduce(DataFrame.unionByName, center_dfs)


def _net_by_grid_coloring(
    points: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Select each grid cell's lowest-id uncovered point as a center, one color per pass (nine passes in 2D).

    Cells are small enough that any point covers its cell, and cells of the same color are more than ``radius`` apart.
    """
    grid = Grid(radius, 2.0, dimension)
    cell_side = small_cell_side(radius, dimension)
    period = math.isqrt(dimension) + 2
    coords = [F.get("features", axis) for axis in range(dimension)]
    # Where the cell index is too large to represent exactly, each distinct coordinate value gets its own cell.
    cell_key = [
        F.when(
            F.abs(coord / cell_side) < 2.0**53, F.floor(coord / cell_side) * cell_side
        ).otherwise(coord)
        for coord in coords
    ]
    cell_color = F.array(
        *[F.pmod(F.floor(coord / cell_side), F.lit(period)) for coord in coords]
    )
    first_position = F.array(*[F.min_by(coord, "point_id") for coord in coords])
    is_covered = distance("features", "_center", dimension) <= radius

    uncovered = points.select("point_id", "features", grid.home_cell().alias("_cell"))
    center_dfs = []
    for color, checkpointer in zip(
        cycle(product(range(period), repeat=dimension)), iter_loop_checkpointers()
    ):
        centers = measure(
            uncovered.filter(cell_color == F.lit(list(color)).cast("array<long>"))
            .groupBy(*cell_key)
            .agg(F.min("point_id").alias("center_id"), first_position.alias("_center"))
            .select("center_id", "_center")
        )
        center_dfs.append(centers.frame.withColumnRenamed("_center", "features"))
        center_cells = grid.to_touched_cells(
            centers.frame.drop("center_id"), "_cell", "_center"
        )
        center_cells = centers.derived(center_cells, centers.size * 3**dimension)
        remaining = measure(
            lookup_join(uncovered, center_cells, ["_cell"], "anti", is_covered),
            checkpointer,
        )
        if not remaining.rows:
            break
        uncovered = remaining.frame
    return reduce(DataFrame.unionByName, center_dfs)
