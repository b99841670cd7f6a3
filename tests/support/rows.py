"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from farreach.lineage import create_local_dataframe

# Floating-point sums and means depend on summation order, so they get a tolerance. All other values must match exactly.
SUMMED_COLUMNS = {
    "mean_distance",
    "mean_old_distance",
    "mean_new_distance",
    "added_distance",
    "coordinate",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = _sort_rows(expected)
    columns = actual_df.columns
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, actual_value, expected_value in zip(
            columns, actual_row, expected_row, strict=True
        ):
            if (
                name in SUMMED_COLUMNS
                and actual_value is not None
                and expected_value is not None
            ):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def make_points_df(
    spark: SparkSession, positions: Iterable, weights: Iterable[int] | None = None
) -> DataFrame:
    """Create a DataFrame of points with ids starting at 0. A scalar position becomes a one-dimensional point."""
    rows = [(index, _to_features(position)) for index, position in enumerate(positions)]
    if weights is None:
        return create_local_dataframe(
            spark, rows, "point_id long, features array<double>"
        )
    weighted_rows = [
        (*row, int(weight)) for row, weight in zip(rows, weights, strict=True)
    ]
    return create_local_dataframe(
        spark, weighted_rows, "point_id long, features array<double>, weight long"
    )


def make_centers_df(spark: SparkSession, positions: Iterable) -> DataFrame:
    """Create a DataFrame of centers with ids starting at 0."""
    return make_points_df(spark, positions).withColumnRenamed("point_id", "center_id")


def make_dated_points_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of 1-D points from (id, ISO date, position) tuples. The date and position may be None."""
    points = [
        (
            point_id,
            iso_date and datetime.fromisoformat(iso_date),
            None if position is None else _to_features(position),
        )
        for point_id, iso_date, position in rows
    ]
    return create_local_dataframe(
        spark, points, "point_id long, seen_at timestamp_ntz, features array<double>"
    )


def generate_clustered_positions(size: int, dimension: int) -> np.ndarray:
    """Generate positions in three clusters, one at the origin, rounded to integers so that ties are common."""
    rng = np.random.default_rng(size)
    return np.round(
        96 * rng.integers(-1, 2, (size, 1)) + rng.normal(0, 4, (size, dimension))
    )


def _to_features(position: object) -> list[float]:
    return (
        [float(value) for value in position]
        if isinstance(position, Iterable)
        else [float(position)]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
