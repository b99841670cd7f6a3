"""Spatial partitioning that co-locates each point with its neighbours without shuffling point pairs.

Space is partitioned into tiles that are many radii wide. A point is ``scored`` in the tile that contains it and
``counted`` in every tile within the radius, so the task that scores a point sees its whole ball, and only points
near a border are replicated. Oversized tiles are handled by reducing the tile width and deduplicating positions.
As a last resort they are salted into sub-tiles, each pairing a block of scored rows with a block of counted rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.limits import Limits
from farreach.lineage import checkpoint
from farreach.operators.grid import LOW_DIMENSION, Grid, Radius
from farreach.operators.grouped import Step, extend_per_group
from farreach.operators.points import (
    drop_null_keys,
    deduplicate_positions,
    join_positions_to_points,
    with_valid_weights,
)
from farreach.operators.skew import salt_join_keys, max_group_size

_TILE_WIDTHS_IN_RADII = (48.0, 12.0, 3.0)
_TILES_PER_TASK = 4
_MAX_REPLICATION_FACTOR = 1.5


class SpatialTiles(NamedTuple):
    """Rows partitioned into spatial tiles of bounded size.

    Attributes:
        rows: the points with the flags ``scored``, ``counted`` and ``shared`` (whether the point is replicated).
        keys: the grouping key columns.
        place: the additional columns that identify a tile within a group.
        is_cut: whether salting was applied, so a point may be scored in several sub-tiles that each hold part of
            its ball.
    """

    rows: DataFrame
    keys: list[str]
    place: list[str]
    is_cut: bool = False

    def extend(
        self, input_cols: Sequence[str], func: Step, added_ddl: str
    ) -> DataFrame:
        """Apply ``func`` to the ``input_cols`` of each tile and append its output columns to the rows."""
        return extend_per_group(
            self.rows, [*self.keys, *self.place], input_cols, func, added_ddl
        ).drop(*self.place, "counted")


def spatial_tile_capacity(df: DataFrame, dimension: int) -> int:
    """Return the maximum number of points per tile when computing ball weights."""
    return max(2, Limits.of(df).task_points(dimension) // _TILES_PER_TASK)


def partition_into_spatial_tiles(
    positions: DataFrame, radius: Radius, dimension: int, keys: Sequence[str] = ()
) -> SpatialTiles:
    """Partition rows that have ``scored`` and ``counted`` flags into tiles. The input is read more than once."""
    capacity = spatial_tile_capacity(positions, dimension)
    for width in _TILE_WIDTHS_IN_RADII:
        tiles = _assign_spatial_tiles(positions, radius, dimension, keys, width)
        max_tile_size, replication_factor = _measure_skew(tiles, capacity // 2)
        if max_tile_size <= capacity:
            return tiles
        if replication_factor <= _MAX_REPLICATION_FACTOR:
            break
    tiled = tiles.rows.withColumn("shared", F.lit(True))
    scored, counted, salted_keys = salt_join_keys(
        tiled.filter("scored").withColumn("counted", F.lit(False)),
        tiled.filter("counted").withColumn("scored", F.lit(False)),
        [*keys, *tiles.place],
        capacity // 2,
    )
    return SpatialTiles(
        scored.unionByName(counted), list(keys), salted_keys[len(keys) :], is_cut=True
    )


def score_positions(
    positions: DataFrame,
    radius: Radius,
    dimension: int,
    keys: Sequence[str],
    score_func: Callable[[SpatialTiles], DataFrame],
) -> DataFrame:
    """Tile deduplicated positions, marking each as both scored and counted, and apply ``score_func``."""
    return score_func(
        partition_into_spatial_tiles(
            _mark_scored_and_counted(checkpoint(positions)), radius, dimension, keys
        )
    )


def score_points(
    points: DataFrame,
    radius: Radius,
    dimension: int,
    keys: Sequence[str],
    score_func: Callable[[SpatialTiles], DataFrame],
) -> DataFrame:
    """Add ``weight`` and the columns from ``score_func`` to each point. Scores must depend only on its position.

    Positions are deduplicated, and the scores joined back to the points, only if a tile would otherwise be oversized.
    """
    points = with_valid_weights(drop_null_keys(points, keys))
    capacity = spatial_tile_capacity(points, dimension)
    for width in _TILE_WIDTHS_IN_RADII[:-1]:
        tiles = _assign_spatial_tiles(
            _mark_scored_and_counted(points), radius, dimension, keys, width
        )
        if max_group_size(tiles.rows, [*keys, *tiles.place]) <= capacity:
            return score_func(tiles)
    scores = score_positions(
        deduplicate_positions(points, dimension, keys),
        radius,
        dimension,
        keys,
        score_func,
    )
    return join_positions_to_points(
        points, scores.drop("point_id", "weight"), dimension, keys
    )


def _mark_scored_and_counted(points: DataFrame) -> DataFrame:
    return points.selectExpr("*", "true AS scored", "true AS counted")


def _measure_skew(tiles: SpatialTiles, block_rows: int) -> tuple[int, float]:
    """Return the row count of the largest tile and the overall replication factor that salting would cause."""
    n_scored = F.count_if("scored")
    n_counted = F.count_if("counted")
    n_salted = n_scored.cast("double") * F.ceil(
        n_counted / block_rows
    ) + n_counted.cast("double") * F.ceil(n_scored / block_rows)
    tile_sizes = tiles.rows.groupBy(*tiles.keys, *tiles.place).agg(
        F.count("*").alias("n"), n_salted.alias("cut")
    )
    max_tile_size, replication_factor = tile_sizes.agg(
        F.max("n"), F.sum("cut") / F.sum("n")
    ).first()
    return max_tile_size or 0, replication_factor or 1.0


def _assign_spatial_tiles(
    df: DataFrame, radius: Radius, dimension: int, keys: Sequence[str], width: float
) -> SpatialTiles:
    grid = Grid(radius, width, min(dimension, LOW_DIMENSION))
    tiled = grid.to_touched_cells(
        df.withColumn("shared", grid.is_near_border()), "_district"
    )
    tiled = tiled.withColumn(
        "scored", F.col("scored") & (F.col("_district") == grid.home_cell())
    )
    return SpatialTiles(tiled.filter("scored OR counted"), list(keys), ["_district"])
