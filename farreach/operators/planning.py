"""Profiling, comparing and extending a given set of centers."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farreach.functions.vectors import distance_to
from farreach.limits import require_integer
from farreach.lineage import checkpoint, create_local_dataframe, measure
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import is_outlier
from farreach.operators.points import with_valid_weights
from farreach.operators.ranking import rows_at_ranks, top_n_threshold, with_position
from farreach.operators.skew import lookup_join

_TAIL_PER_OUTLIER = 16


def center_weights(points: DataFrame, centers: DataFrame, dimension: int) -> DataFrame:
    """Return the count (or total ``weight``) of the points assigned to each center; 0 for an unused center."""
    assigned_weights = nearest_center(
        with_valid_weights(points), centers, dimension
    ).select("center_id", "weight")
    zero_weights = centers.select("center_id", F.lit(0).alias("weight"))
    return (
        assigned_weights.unionByName(zero_weights)
        .groupBy("center_id")
        .agg(F.sum("weight").alias("weight"))
    )


def cluster_profiles(
    points: DataFrame, centers: DataFrame, z: int, dimension: int
) -> DataFrame:
    """Return each center's member and outlier counts, and the max, mean and exact lower median member distance.

    The outliers are the ``z`` points of the whole table that are farthest from their centers.
    """
    assigned = checkpoint(
        nearest_center(points, centers, dimension).select(
            "point_id", "center_id", "distance"
        )
    )
    outlier_condition = is_outlier(assigned, z)
    member_distance = F.when(~outlier_condition, F.col("distance"))
    stats = assigned.groupBy("center_id").agg(
        F.count(member_distance).alias("n_members"),
        F.count_if(outlier_condition).alias("n_outliers"),
        F.max(member_distance).alias("radius"),
        F.avg(member_distance).alias("mean_distance"),
    )
    members = assigned.filter(~outlier_condition).select(
        "center_id", F.col("distance").alias("median_distance")
    )
    medians = rows_at_ranks(
        members,
        "median_distance",
        lambda size: F.shiftright(size, 1) + 1,
        ["center_id"],
    )
    profiles = centers.select("center_id").join(stats, "center_id", "left")
    return profiles.join(medians.drop("rank"), "center_id", "left").fillna(
        0, ["n_members", "n_outliers"]
    )


def reassignment(
    points: DataFrame, old_centers: DataFrame, new_centers: DataFrame, dimension: int
) -> DataFrame:
    """Return the point count, number of points that get closer, and mean distances per (old, new) center pair."""
    for prefix, centers in (("old", old_centers), ("new", new_centers)):
        column_mapping = {
            "center_id": f"{prefix}_center_id",
            "distance": f"{prefix}_distance",
        }
        points = nearest_center(points, centers, dimension).withColumnsRenamed(
            column_mapping
        )
    return points.groupBy("old_center_id", "new_center_id").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("new_distance") < F.col("old_distance")).alias("n_closer"),
        F.avg("old_distance").alias("mean_old_distance"),
        F.avg("new_distance").alias("mean_new_distance"),
    )


def removal_impact(
    points: DataFrame, centers: DataFrame, z: int, dimension: int
) -> DataFrame:
    """Return the cost of removing each center alone: ``n_moved``, ``added_distance`` and exact ``objective_without``.

    A removed center's points are reassigned to their second-nearest center. That cannot lower the objective, so only
    distances above the current objective are ranked: those of the reassigned points, plus an equal number of the
    closest current outliers.
    """
    require_integer("z", z, 0)
    assigned = nearest_center(points.select("point_id", "features"), centers, dimension)
    assigned = assigned.withColumnsRenamed({"center_id": "_own", "distance": "present"})
    two_nearest = nearest_center(assigned, centers, dimension, excluding="_own")
    two_nearest = checkpoint(
        two_nearest.select(
            F.col("_own").alias("center_id"),
            "present",
            F.col("distance").alias("detour"),
        )
    )
    center_ids = measure(centers.select("center_id"))
    baseline_row = rows_at_ranks(
        two_nearest.select("present"), "present", [z + 1]
    ).first()
    baseline = F.lit(baseline_row and baseline_row.present).cast("double")
    new_objectives = _objectives_after_removal(
        two_nearest.filter(F.col("detour") > baseline), baseline, z
    )

    costs = two_nearest.groupBy("center_id").agg(
        F.count("*").alias("n_moved"),
        F.sum(F.col("detour") - F.col("present")).alias("added_distance"),
    )
    impact = center_ids.frame.filter(F.lit(center_ids.rows > 1)).join(
        costs, "center_id", "left"
    )
    return impact.join(new_objectives, "center_id", "left").select(
        "center_id",
        F.coalesce("n_moved", F.lit(0)).alias("n_moved"),
        F.coalesce("added_distance", F.lit(0.0)).alias("added_distance"),
        F.coalesce("raised", baseline).alias("objective_without"),
    )


def extend_plan(
    points: DataFrame, centers: DataFrame, steps: int, z: int, dimension: int
) -> DataFrame:
    """Add up to ``steps`` centers, each at the point farthest from its center after excluding the ``z`` outliers.

    Returns ``step`` (1-based), ``point_id`` and ``objective_before``.
    """
    require_integer("steps", steps, 0)
    require_integer("z", z, 0)
    assigned = nearest_center(
        points.select("point_id", "features"), centers, dimension
    ).drop("center_id")
    new_centers = [
        (step, *farthest)
        for step, farthest in zip(
            range(1, steps + 1), _iter_farthest_inliers(assigned, z)
        )
    ]
    return create_local_dataframe(
        points.sparkSession,
        new_centers,
        "step int, point_id long, objective_before double",
    )


def _objectives_after_removal(
    reassigned: DataFrame, baseline: Column, z: int
) -> DataFrame:
    """Return the new objective (``raised``) for each center whose removal puts over ``z`` distances above ``baseline``.

    If ``z + excess`` distances exceed the baseline, the objective is the ``excess``-th smallest of them. Each
    reassigned point is therefore joined to just one of the closest outliers, so no center needs the full outlier set.
    """
    is_current_outlier = F.col("present") > baseline
    reassigned = with_position(reassigned, ["detour"], ["center_id"])
    outliers = reassigned.filter(is_current_outlier).selectExpr(
        "center_id AS home", "present AS raised"
    )
    outliers = measure(with_position(outliers, ["raised", "home"]))
    unaffected_outliers = (
        lookup_join(reassigned, outliers, ["position"])
        .filter("home != center_id")
        .select("center_id", "raised")
    )
    excess = reassigned.groupBy("center_id").agg(
        (F.count_if(~is_current_outlier) + outliers.rows - z).alias("excess")
    )
    candidates = lookup_join(
        reassigned.selectExpr("center_id", "detour AS raised").union(
            unaffected_outliers
        ),
        excess,
        ["center_id"],
    )
    ranked = rows_at_ranks(
        candidates,
        "raised",
        lambda size: size - F.col("excess") + 1,
        ["center_id", "excess"],
    )
    return ranked.select("center_id", "raised")


def _iter_farthest_inliers(assigned: DataFrame, z: int) -> Iterator[tuple[int, float]]:
    """Repeatedly yield the id and distance of the farthest inlier, adding it as a center before the next iteration.

    Distances never increase, so only the upper tail is ranked. The tail is recomputed when its farthest inlier drops
    below the threshold used to select it.
    """

    def find_farthest_inlier(df: DataFrame) -> Row | None:
        return rows_at_ranks(df, "distance", [z + 1], ties=["point_id"]).first()

    farthest, threshold = None, 0.0
    while True:
        if farthest is None or farthest.distance < threshold:
            threshold = top_n_threshold(
                assigned, "distance", _TAIL_PER_OUTLIER * (z + 1)
            )
            tail = checkpoint(assigned.filter(F.col("distance") >= threshold))
            farthest = find_farthest_inlier(tail)
        if farthest is None or farthest.distance == 0:
            return
        yield farthest.point_id, farthest.distance
        updated_distance = F.least("distance", distance_to(farthest.features))
        assigned = assigned.withColumn("distance", updated_distance)
        tail = tail.withColumn("distance", updated_distance)
        farthest = find_farthest_inlier(tail)
