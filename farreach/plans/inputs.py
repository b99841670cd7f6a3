"""Validated input tables shared by the plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.operators.points import valid_points, with_valid_weights
from farreach.operators.purchases import filter_purchases
from farreach.sources.tables import read_table

# Number of coordinates in planar points (pickups, sites, weighted points), point files and measurements, respectively.
PLANAR_DIMENSION = 2
SPATIAL_DIMENSION = 3
MEASUREMENT_DIMENSION = 8

AREA_KEY = ["area_id"]
SET_KEY = ["set_id"]


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines and filter them to purchases."""
    return filter_purchases(read_table(spark, data_dir, "invoice_lines"))


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ride pickups with valid coordinates. Degrees are treated as planar coordinates."""
    return valid_points(read_table(spark, data_dir, "pickups"), PLANAR_DIMENSION)


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate center sites with valid coordinates."""
    return valid_points(read_table(spark, data_dir, "sites"), PLANAR_DIMENSION)


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements with valid 8-dimensional feature vectors."""
    return valid_points(
        read_table(spark, data_dir, "feature_points"), MEASUREMENT_DIMENSION
    )


def weighted_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weighted point sets, keeping points with valid coordinates and weights."""
    return with_valid_weights(
        valid_points(read_table(spark, data_dir, "weighted_points"), PLANAR_DIMENSION)
    )


def center_plan(
    spark: SparkSession, data_dir: str, plan_name: str, dimension: int
) -> DataFrame:
    """Read the valid centers of a manually defined center plan."""
    plans = read_table(spark, data_dir, "center_plans")
    return valid_points(
        plans.filter(F.col("plan_name") == plan_name), dimension
    ).select("center_id", "features")
