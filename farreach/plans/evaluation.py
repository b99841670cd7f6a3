"""Plans that evaluate manually defined center plans against the point tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.operators import cover, objective, planning
from farreach.operators.nearest import nearest_center
from farreach.operators.points import drop_null_keys, valid_points
from farreach.plans import inputs
from farreach.plans.geometry import assign_nearest_center
from farreach.plans.inputs import (
    AREA_KEY,
    PLANAR_DIMENSION,
    MEASUREMENT_DIMENSION,
    SET_KEY,
)
from farreach.sources.tables import read_table

# Depot planning allows one outlier per this many pickups.
PICKUPS_PER_OUTLIER = 200
OUTLIER_BUDGETS = (0, 1, 2, 5, 10, 20, 50, 100, 1000, 10_000, 100_000, 1_000_000)


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups nearest to each current depot."""
    return planning.center_weights(
        inputs.pickups(spark, data_dir),
        _current_depots(spark, data_dir),
        PLANAR_DIMENSION,
    )


def uncovered_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weight not covered by the current hubs with an outlier budget of 1000 at 8 doubling radii."""
    hubs = inputs.center_plan(spark, data_dir, "hubs_now", PLANAR_DIMENSION)
    radii = [10.0 * 2**exponent for exponent in range(8)]
    return cover.uncovered_weight(
        inputs.weighted_sets(spark, data_dir),
        hubs,
        radii,
        z=1000,
        dimension=PLANAR_DIMENSION,
    )


def farthest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each area, return the pickup farthest from its nearest site in that area."""
    sites = inputs.sites(spark, data_dir).withColumnRenamed("site_id", "center_id")
    assigned = nearest_center(
        inputs.pickups(spark, data_dir).drop("seen_at"),
        sites,
        PLANAR_DIMENSION,
        AREA_KEY,
    )
    return objective.farthest_point(
        assigned.select("area_id", "point_id", "distance"), AREA_KEY
    )


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 measurements farthest from the current profiles."""
    ranked = objective.top_outliers(assign_nearest_center(spark, data_dir), z=50)
    return ranked.select(F.col("rank").cast("int"), "point_id", "center_id", "distance")


def kcenter_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the objective with 50 outliers for every center plan that matches the measurement dimension."""
    plans = valid_points(
        read_table(spark, data_dir, "center_plans"), MEASUREMENT_DIMENSION
    )
    return objective.compare_plans(
        inputs.measurements(spark, data_dir),
        plans,
        z=50,
        dimension=MEASUREMENT_DIMENSION,
    )


def kcenter_objective_drop_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current depots' objective per area, excluding the 5 largest distances and any ties with them."""
    assigned = nearest_center(
        drop_null_keys(inputs.pickups(spark, data_dir), AREA_KEY),
        _current_depots(spark, data_dir),
        PLANAR_DIMENSION,
    )
    return objective.objective(assigned, z=5, keys=AREA_KEY, drop_ties=True)


def objective_by_outlier_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current profiles' objective for each budget in ``OUTLIER_BUDGETS``."""
    return objective.objective_by_budget(
        assign_nearest_center(spark, data_dir), OUTLIER_BUDGETS
    )


def approx_kcenter_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current depots' objective with 0.1%, 1%, 5% and 10% of pickups treated as outliers."""
    assigned = nearest_center(
        inputs.pickups(spark, data_dir),
        _current_depots(spark, data_dir),
        PLANAR_DIMENSION,
    )
    return objective.approximate_objective(assigned, permilles=[1, 10, 50, 100])


def weighted_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current hubs' objective per weighted set, allowing a total outlier weight of 10."""
    weighted_points = inputs.weighted_sets(spark, data_dir)
    hubs = inputs.center_plan(spark, data_dir, "hubs_now", PLANAR_DIMENSION)
    scores = objective.weighted_objective(
        nearest_center(weighted_points, hubs, PLANAR_DIMENSION), z=10, keys=SET_KEY
    )
    return (
        weighted_points.groupBy(*SET_KEY)
        .agg(F.sum("weight").alias("total_weight"))
        .join(scores, SET_KEY, "left")
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, radius, and mean and median distance of each current profile's cluster, excluding 50 outliers."""
    profiles = inputs.center_plan(
        spark, data_dir, "profiles_now", MEASUREMENT_DIMENSION
    )
    return planning.cluster_profiles(
        inputs.measurements(spark, data_dir),
        profiles,
        z=50,
        dimension=MEASUREMENT_DIMENSION,
    )


def plan_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how pickups are reassigned between depots when the next plan replaces the current one."""
    next_depots = inputs.center_plan(spark, data_dir, "depots_next", PLANAR_DIMENSION)
    return planning.reassignment(
        inputs.pickups(spark, data_dir),
        _current_depots(spark, data_dir),
        next_depots,
        PLANAR_DIMENSION,
    )


def center_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of removing each depot from the next plan."""
    pickups = inputs.pickups(spark, data_dir)
    next_depots = inputs.center_plan(spark, data_dir, "depots_next", PLANAR_DIMENSION)
    return planning.removal_impact(
        pickups, next_depots, pickups.count() // PICKUPS_PER_OUTLIER, PLANAR_DIMENSION
    )


def extend_center_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily add 5 depots to the current plan, each at the farthest non-outlier pickup."""
    pickups = inputs.pickups(spark, data_dir)
    z = pickups.count() // PICKUPS_PER_OUTLIER
    return planning.extend_plan(
        pickups,
        _current_depots(spark, data_dir),
        steps=5,
        z=z,
        dimension=PLANAR_DIMENSION,
    )


def _current_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.center_plan(spark, data_dir, "depots_now", PLANAR_DIMENSION)
