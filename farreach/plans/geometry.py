"""Plans for distances, distance joins and neighborhood queries on the point tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.jobs.loading import write_bucketed_points
from farreach.lineage import new_scratch_path
from farreach.operators import balls, components, cover, grid, nets, pairs, points
from farreach.operators.nearest import center_distances, nearest_center
from farreach.operators.skew import lookup_join
from farreach.plans import inputs
from farreach.plans.inputs import (
    AREA_KEY,
    PLANAR_DIMENSION,
    MEASUREMENT_DIMENSION,
    SET_KEY,
)
from farreach.sources.tables import read_table

# Approximate length of a city block, in degrees.
CITY_BLOCK_DEGREES = 0.00105


def with_unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups as a weighted point set with a weight of 1 per row."""
    return points.with_unit_weights(_pickup_positions(spark, data_dir))


def distance_from_first_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each weighted point to the point with the lowest ID in its set."""
    weighted_points = inputs.weighted_sets(spark, data_dir)
    origins = weighted_points.groupBy(*SET_KEY).agg(
        F.min_by("features", "point_id").alias("origin")
    )
    distances = points.with_distance(
        lookup_join(weighted_points, origins, SET_KEY),
        "features",
        "origin",
        PLANAR_DIMENSION,
    )
    return distances.select("set_id", "point_id", "distance")


def bucketize_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the measurements to 16 buckets with unit weights and return the stored rows."""
    output = output or new_scratch_path(spark, "buckets")
    return write_bucketed_points(
        inputs.measurements(spark, data_dir), output, n_buckets=16
    )


def merge_repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pickups by position, weighting each position by its pickup count."""
    return points.deduplicate_positions(
        inputs.pickups(spark, data_dir), PLANAR_DIMENSION
    )


def point_center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every measurement to every current profile."""
    profiles = inputs.center_plan(
        spark, data_dir, "profiles_now", MEASUREMENT_DIMENSION
    )
    distances = center_distances(
        inputs.measurements(spark, data_dir), profiles, MEASUREMENT_DIMENSION
    )
    return distances.select("point_id", "center_id", "distance")


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper triangle of each point set's distance matrix, ignoring weights."""
    weighted_points = points.valid_points(
        read_table(spark, data_dir, "weighted_points"), PLANAR_DIMENSION
    )
    return pairs.pairwise_distances(weighted_points, PLANAR_DIMENSION, SET_KEY)


def assign_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each measurement to its nearest current profile."""
    profiles = inputs.center_plan(
        spark, data_dir, "profiles_now", MEASUREMENT_DIMENSION
    )
    assigned = nearest_center(
        inputs.measurements(spark, data_dir), profiles, MEASUREMENT_DIMENSION
    )
    return assigned.select("point_id", "center_id", "distance")


def assign_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest site, regardless of area and with no distance limit."""
    sites = inputs.sites(spark, data_dir).withColumnRenamed("site_id", "center_id")
    assigned = nearest_center(
        _pickup_positions(spark, data_dir), sites, PLANAR_DIMENSION
    )
    return assigned.select("point_id", F.col("center_id").alias("site_id"), "distance")


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site to all pickups within 0.00255 degrees."""
    sites = inputs.sites(spark, data_dir).select("site_id", "features")
    return grid.radius_join(
        sites, _pickup_positions(spark, data_dir), 0.00255, PLANAR_DIMENSION
    )


def radius_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and near-duplicate measurements: pairs within a distance of 0.1."""
    return grid.radius_self_join(
        inputs.measurements(spark, data_dir), 0.1, MEASUREMENT_DIMENSION
    )


def uncovered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups more than 0.33 degrees from every current depot."""
    depots = inputs.center_plan(spark, data_dir, "depots_now", PLANAR_DIMENSION)
    return cover.uncovered_points(
        inputs.pickups(spark, data_dir), depots, 0.33, PLANAR_DIMENSION
    ).select("point_id", "area_id")


def area_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum distance between two pickups in each area."""
    return pairs.diameter(read_table(spark, data_dir, "pickups"), AREA_KEY)


def initial_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial search radius per point set for 4 centers and a total outlier weight of 10."""
    weighted_points = points.with_valid_weights(
        read_table(spark, data_dir, "weighted_points")
    )
    return pairs.initial_radius(
        weighted_points, k=4, z=10, dimension=PLANAR_DIMENSION, keys=SET_KEY
    )


def ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup, count the uncovered pickups within one city block.

    A pickup is uncovered if it is more than three blocks from every current depot.
    """
    depots = inputs.center_plan(spark, data_dir, "depots_now", PLANAR_DIMENSION)
    depot_distances = cover.with_center_distance(
        _pickup_positions(spark, data_dir), depots, PLANAR_DIMENSION
    )
    weighted_pickups = depot_distances.select(
        "point_id",
        "features",
        (F.col("distance") > 3 * CITY_BLOCK_DEGREES).cast("long").alias("weight"),
    )
    return balls.ball_weights(
        weighted_pickups, CITY_BLOCK_DEGREES, PLANAR_DIMENSION
    ).select("point_id", "ball_weight")


def heaviest_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each weighted set, return the point with the largest total weight within a radius of 5."""
    return balls.heaviest_ball(
        inputs.weighted_sets(spark, data_dir), 5.0, PLANAR_DIMENSION, SET_KEY
    )


def approx_ball_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pickups within 0.05 degrees of each pickup."""
    return balls.approximate_ball_weights(
        _pickup_positions(spark, data_dir), 0.05, PLANAR_DIMENSION, tolerance=0.2
    )


def isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups with fewer than 3 neighbors within 0.01005 degrees."""
    pickups = inputs.pickups(spark, data_dir).select("point_id", "area_id", "features")
    return balls.isolated_points(
        pickups, 0.01005, min_neighbors=3, dimension=PLANAR_DIMENSION
    ).drop("features")


def radius_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph that links pickups at most one city block apart."""
    return components.radius_components(
        _pickup_positions(spark, data_dir), CITY_BLOCK_DEGREES, PLANAR_DIMENSION
    )


def radius_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to its nearest center in an r-net of the pickups, with r = 0.02005 degrees.

    Centers are more than r apart, and every pickup is within r of a center.
    """
    pickups = _pickup_positions(spark, data_dir)
    assigned = nearest_center(
        pickups, nets.radius_net(pickups, 0.02005, PLANAR_DIMENSION), PLANAR_DIMENSION
    )
    return assigned.select(
        "point_id", F.col("center_id").alias("center_point_id"), "distance"
    )


def _pickup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.pickups(spark, data_dir).select("point_id", "features")
