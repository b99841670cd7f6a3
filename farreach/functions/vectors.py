"""Expressions on points held as ``array<double>``.

A distance is always the square root of the squared differences added in coordinate order. The task-side
helpers add in the same order, so ties and inclusive radii are decided alike wherever they are computed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance expressions are unrolled up to this dimension, which keeps them eligible for codegen.
MAX_UNROLLED_DIMENSIONS = 32


def is_finite_vector(vector_col: str = "features") -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite values. Never returns null."""
    return F.expr(f"coalesce({_is_finite_sql(vector_col)}, false)")


def is_valid_point(dimension: int, vector_col: str = "features") -> Column:
    """Check that a vector contains exactly ``dimension`` finite numbers. Never returns null."""
    return F.expr(
        f"coalesce(array_size({vector_col}) = {dimension} AND {_is_finite_sql(vector_col)}, false)"
    )


def coordinates_sql(vector_col: str, dimension: int) -> list[str]:
    """Return a SQL expression for each coordinate of a vector column."""
    return [f"get({vector_col}, {axis})" for axis in range(dimension)]


def non_null_coordinates_sql(vector_col: str, dimension: int) -> list[str]:
    """Return non-nullable SQL for each coordinate of a valid point, so Spark can skip the null check on every use."""
    return [
        f"coalesce({coordinate}, 0D)"
        for coordinate in coordinates_sql(vector_col, dimension)
    ]


def literals_sql(point: Iterable[float]) -> list[str]:
    """Return a full-precision SQL double literal for each coordinate of a fixed point."""
    return [f"{float(coordinate)!r}D" for coordinate in point]


def norm_sql(diffs: Iterable[str]) -> str:
    """Return SQL for the Euclidean norm of the given coordinate differences."""
    return "sqrt(" + " + ".join(f"({diff}) * ({diff})" for diff in diffs) + ")"


def distance_sql(left: Iterable[str], right: Iterable[str]) -> str:
    """Return SQL for the Euclidean distance between two points given as per-coordinate expressions."""
    return norm_sql(f"{a} - {b}" for a, b in zip(left, right, strict=True))


def vector_distance_sql(left: str, right: str, dimension: int | None = None) -> str:
    """Return SQL for the Euclidean distance between two vectors."""
    if dimension is not None and dimension <= MAX_UNROLLED_DIMENSIONS:
        return distance_sql(
            coordinates_sql(left, dimension), coordinates_sql(right, dimension)
        )
    squared_diffs = f"zip_with({left}, {right}, (_a, _b) -> (_a - _b) * (_a - _b))"
    return (
        f"sqrt(aggregate({squared_diffs}, 0D, (_total, _square) -> _total + _square))"
    )


def distance(left: str, right: str, dimension: int | None = None) -> Column:
    """Compute the Euclidean distance between two vector columns. Passing ``dimension`` is several times faster."""
    return F.expr(vector_distance_sql(left, right, dimension))


def distance_to(point: list[float], vector_col: str = "features") -> Column:
    """Compute the Euclidean distance from a vector column to a fixed point."""
    return distance(vector_col, f"array({', '.join(literals_sql(point))})", len(point))


def _is_finite_sql(vector_col: str) -> str:
    # array_contains returns null, rather than false, when the array contains a null.
    no_nan_or_null = f"NOT array_contains({vector_col}, double('NaN'))"
    return f"{no_nan_or_null} AND array_min({vector_col}) > double('-inf') AND array_max({vector_col}) < double('inf')"
