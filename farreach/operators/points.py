"""Point table preparation: validation, weighting, bucketing and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.functions.vectors import MAX_UNROLLED_DIMENSIONS, distance, is_valid_point
from farreach.limits import require_integer
from farreach.operators.skew import lookup_join, split_skewed_groups


def valid_points(df: DataFrame, dimension: int) -> DataFrame:
    """Keep the rows whose ``features`` are exactly ``dimension`` finite numbers, and cast the values to double."""
    require_integer("dimension", dimension, 1)
    return df.filter(is_valid_point(dimension)).withColumn(
        "features", F.expr("CAST(features AS array<double>)")
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the grouping keys."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def with_unit_weights(points: DataFrame) -> DataFrame:
    """Set ``weight`` to 1 for every point."""
    return points.withColumn("weight", F.lit(1).cast("long"))


def with_valid_weights(points: DataFrame) -> DataFrame:
    """Keep the points with a non-negative ``weight``, or add unit weights if the column is missing."""
    if "weight" not in points.columns:
        return with_unit_weights(points)
    return points.filter(F.col("weight") >= 0).withColumn(
        "weight", F.col("weight").cast("long")
    )


def split_by_size(
    df: DataFrame,
    dimension: int,
    keys: Sequence[str],
    limit: int,
    shard_rows: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split unvalidated rows with ``skew.split_skewed_groups`` and keep the valid points of each part.

    Group sizes are computed before validation so that this extra pass reads only the key columns.
    """
    regular, skewed = split_skewed_groups(
        drop_null_keys(df, keys), keys, limit, shard_rows
    )
    return valid_points(regular, dimension), (
        None if skewed is None else valid_points(skewed, dimension)
    )


def with_distance(
    df: DataFrame, left: str, right: str, dimension: int | None = None
) -> DataFrame:
    """Add the Euclidean ``distance`` between two vector columns."""
    return df.withColumn("distance", distance(left, right, dimension))


def bucketize(df: DataFrame, n_buckets: int, hashed: Sequence[str] = ()) -> DataFrame:
    """Add a ``bucket`` from 0 to ``n_buckets - 1`` that is independent of file layout and cluster size.

    The bucket is ``point_id`` modulo ``n_buckets``. For tables whose ids are strided or missing, pass ``hashed``
    to use a hash of those columns instead.
    """
    require_integer("n_buckets", n_buckets, 1)
    bucket_key = F.xxhash64(*hashed) if hashed else F.col("point_id")
    return df.withColumn("bucket", F.pmod(bucket_key, F.lit(n_buckets)).cast("int"))


def deduplicate_positions(
    points: DataFrame, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct position in each group, with its lowest ``point_id`` and total ``weight``."""
    position_cols = _position_key(dimension)
    first_values = [F.min_by(column, "point_id") for column in position_cols.values()]
    deduplicated = (
        with_valid_weights(drop_null_keys(points, keys))
        .groupBy(*keys, *[column.alias(name) for name, column in position_cols.items()])
        .agg(
            F.min("point_id").alias("point_id"),
            (
                F.array(*first_values)
                if dimension <= MAX_UNROLLED_DIMENSIONS
                else first_values[0]
            ).alias("features"),
            F.sum("weight").alias("weight"),
        )
    )
    return deduplicated.select(*keys, "point_id", "features", "weight")


def join_positions_to_points(
    points: DataFrame, positions: DataFrame, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Join the remaining columns of ``positions`` onto ``points``, matching on ``keys`` and ``features``."""
    position_cols = _position_key(dimension)
    lookup_df = positions.withColumns(position_cols).drop("features")
    return lookup_join(
        points.withColumns(position_cols), lookup_df, [*keys, *position_cols]
    ).drop(*position_cols)


def _position_key(dimension: int) -> dict[str, Column]:
    """Return the key columns that identify a position; scalar doubles hash and sort much faster than an array."""
    if dimension > MAX_UNROLLED_DIMENSIONS:
        return {"_position": F.col("features")}
    return {f"_position{axis}": F.get("features", axis) for axis in range(dimension)}
