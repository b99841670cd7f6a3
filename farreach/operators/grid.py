"""Distance joins implemented as equi-joins on grid cells.

One side is assigned to its containing cell and the other is replicated to every cell that its ball intersects, so
each pair in range matches exactly once. A radius is a number, or the name of a column that is constant within a group.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.functions.vectors import non_null_coordinates_sql, distance
from farreach.limits import require_non_negative
from farreach.operators.points import drop_null_keys
from farreach.operators.skew import salted_join

Radius = float | str

# Maximum dimension for cell-level operators, which need the number of neighbouring cells to stay small.
LOW_DIMENSION = 3

_MAX_GRID_AXES = 8
_COMPARISONS_PER_SHUFFLED_ROW = 80


class Grid(NamedTuple):
    """A grid of cubic cells over the first ``axes`` coordinates, each ``width`` radii wide.

    A cell ID packs the low bits of the cell's index on each axis into one bigint, which is fastest to shuffle and
    sort. Cells with colliding IDs are hundreds of cells apart, so they only add pairs that fail the distance filter.
    """

    radius: Radius
    width: float
    axes: int

    def home_cell(self, vector_col: str = "features") -> Column:
        """Return the ID of the cell that contains the vector."""
        return self._name(
            [
                self._index(coord)
                for coord in non_null_coordinates_sql(vector_col, self.axes)
            ]
        )

    def to_touched_cells(
        self, df: DataFrame, cell_col: str, vector_col: str = "features"
    ) -> DataFrame:
        """Explode each row into one row per cell within the radius of its vector, with the cell ID in ``cell_col``."""
        index_cols = [f"_index{axis}" for axis in range(self.axes)]
        for index_col, (first, last) in zip(index_cols, self._touched(vector_col)):
            df = df.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS {index_col}"
            )
        return df.withColumn(cell_col, self._name(index_cols)).drop(*index_cols)

    def is_near_border(self, vector_col: str = "features") -> Column:
        """Return whether more than one cell is within the radius of the vector."""
        return F.expr(
            " OR ".join(
                f"{first} < {last}" for first, last in self._touched(vector_col)
            )
        )

    def _index(self, coord: str) -> str:
        # Any small cell size works when the radius is zero.
        radius = radius_sql(self.radius)
        return f"floor(({coord}) * if({radius} > 1E-140D, {1 / self.width!r}D / {radius}, 1E9D))"

    def _touched(self, vector_col: str) -> list[tuple[str, str]]:
        # Pad the radius slightly so that floating-point error cannot drop a pair.
        padded_radius = f"({radius_sql(self.radius)} * 1.000000001D + 1E-150D)"
        coords = non_null_coordinates_sql(vector_col, self.axes)
        return [
            (
                self._index(f"{coord} - {padded_radius}"),
                self._index(f"{coord} + {padded_radius}"),
            )
            for coord in coords
        ]

    def _name(self, indices: list[str]) -> Column:
        bits = min(63, 64 // self.axes)
        bit_fields = [
            f"shiftleft({index} & {2**bits - 1}L, {axis * bits})"
            for axis, index in enumerate(indices)
        ]
        # Make the cell ID non-nullable; otherwise a join evaluates it a second time for the null check.
        return F.expr(f"coalesce({' | '.join(bit_fields)}, 0L)")


def radius_sql(radius: Radius) -> str:
    """Return the SQL expression for a radius."""
    if isinstance(radius, str):
        return radius
    require_non_negative("radius", radius)
    return f"{float(radius)!r}D"


def radius_columns(radius: Radius) -> list[str]:
    """Return a list with the radius column name, or an empty list if the radius is a number."""
    return [radius] if isinstance(radius, str) else []


def small_cell_side(diameter: float, dimension: int) -> float:
    """Return a cell side length that keeps any two points in a cell within ``diameter`` of each other."""
    require_non_negative("radius", diameter)
    return max(diameter * 0.999 / math.sqrt(dimension), 1e-200)


def small_cell(diameter: float, dimension: int) -> dict[str, Column]:
    """Return columns for the lower corner of the cell of size ``small_cell_side`` that contains ``features``.

    Coordinates that are too large to round are left unchanged.
    """
    side = f"{small_cell_side(diameter, dimension)!r}D"
    return {
        f"_corner{axis}": F.expr(
            f"if(abs({coord} / {side}) < {2**40}D, floor({coord} / {side}) * {side}, {coord})"
        )
        for axis, coord in enumerate(non_null_coordinates_sql("features", dimension))
    }


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius: Radius,
    dimension: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join left and right rows in the same group whose ``features`` are within ``radius``, inclusive.

    Returns the keys, the other columns of both sides, whose names must differ, and ``distance``. Left rows are
    replicated across cells, so pass the smaller table as ``left``.
    """
    left = drop_null_keys(left, keys)
    right = drop_null_keys(right, keys)
    grid = _choose_grid(right, radius, dimension, keys)
    probes = grid.to_touched_cells(left, "_cell")
    indexed = right.withColumn("_cell", grid.home_cell())
    return _join_within_radius(probes, indexed, radius, dimension, keys).drop("_cell")


def radius_self_join(
    points: DataFrame, radius: Radius, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of distinct points within ``radius`` once, as ``left_id`` < ``right_id`` with ``distance``."""
    points = drop_null_keys(points, keys).select(
        *keys, "point_id", "features", *radius_columns(radius)
    )
    grid = _choose_grid(points, radius, dimension, keys)
    points = points.withColumn("_home", grid.home_cell())
    # The join is symmetric, so each pair of neighbouring cells only needs to be probed in one direction.
    probes = (
        grid.to_touched_cells(points, "_cell")
        .filter("_cell >= _home")
        .withColumnRenamed("point_id", "_visitor")
    )
    pairs = _join_within_radius(
        probes, points.withColumnRenamed("_home", "_cell"), radius, dimension, keys
    )
    return pairs.filter("_cell > _home OR _visitor < point_id").selectExpr(
        *keys,
        "least(_visitor, point_id) AS left_id",
        "greatest(_visitor, point_id) AS right_id",
        "distance",
    )


def _join_within_radius(
    probes: DataFrame,
    indexed: DataFrame,
    radius: Radius,
    dimension: int,
    keys: Sequence[str],
) -> DataFrame:
    probes = probes.drop(*radius_columns(radius)).withColumnRenamed(
        "features", "_probe"
    )
    pair_distance = distance("_probe", "features", dimension)
    pairs = salted_join(
        probes, indexed, ["_cell", *keys], pair_distance <= F.expr(radius_sql(radius))
    )
    return pairs.withColumn("distance", pair_distance).drop("_probe", "features")


def _choose_grid(
    points: DataFrame, radius: Radius, dimension: int, keys: Sequence[str]
) -> Grid:
    """Choose a cell width: fixed in low dimensions, otherwise by estimating the join cost from cell occupancy.

    Wider cells reduce probe replication but increase the number of pairs to compare.
    """
    axes = min(dimension, _MAX_GRID_AXES)
    if axes <= LOW_DIMENSION:
        return Grid(radius, 2.0, axes)
    trial_grid = Grid(radius, 3.0 * axes, axes)
    cell_count = F.col("count").cast("double")
    cells = points.groupBy(*keys, trial_grid.home_cell()).count()
    avg_cell_neighbours = (
        cells.agg(F.sum(cell_count * cell_count) / F.sum(cell_count)).first()[0] or 1.0
    ) - 1.0

    def estimate_cost(width: int) -> float:
        return (1 + 2 / width) ** axes * (
            _COMPARISONS_PER_SHUFFLED_ROW
            + avg_cell_neighbours * (width / trial_grid.width) ** axes
        )

    return Grid(radius, float(min(range(2, 8 * axes), key=estimate_cost)), axes)
