"""Outliers and the k-center objective. ``assigned`` is the output of ``nearest.nearest_center``."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farreach.kernels.kdtree import CenterTree
from farreach.limits import Limits, require_integer
from farreach.lineage import measure
from farreach.operators.grouped import apply_per_chunk
from farreach.operators.nearest import nearest_center
from farreach.operators.points import drop_null_keys
from farreach.operators.ranking import (
    rows_at_ranks,
    top_n,
    with_position,
    with_running_total,
)
from farreach.operators.skew import lookup_join
from farreach.operators.small_centers import collect_if_small, build_trees_by_group

_CHUNK_ROWS = 32_768


def top_outliers(assigned: DataFrame, z: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``z`` points per group farthest from their center, with ``rank``; ties are broken by lowest id."""
    require_integer("z", z, 0)
    return top_n(assigned, [F.desc("distance"), "point_id"], z, keys)


def farthest_point(assigned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the point per group farthest from its center, which farthest-first traversal would select next."""
    return top_outliers(assigned, 1, keys).drop("rank")


def is_outlier(assigned: DataFrame, z: int) -> Column:
    """Build a predicate matching exactly the ``z`` points returned by ``top_outliers``. Scans ``assigned`` once."""
    require_integer("z", z, 0)
    ranked = rows_at_ranks(
        assigned.select("point_id", "distance"), "distance", [z + 1], ties=["point_id"]
    )
    farthest_inlier = ranked.first()
    if farthest_inlier is None:
        return F.lit(True)
    is_tied_outlier = (F.col("distance") == farthest_inlier.distance) & (
        F.col("point_id") < farthest_inlier.point_id
    )
    return (F.col("distance") > farthest_inlier.distance) | is_tied_outlier


def objective(
    assigned: DataFrame, z: int, keys: Sequence[str] = (), drop_ties: bool = False
) -> DataFrame:
    """Return the maximum distance per group after dropping the ``z`` largest, or null if none remains.

    With ``drop_ties``, distances equal to a dropped one are also dropped, and ``n_dropped`` counts the dropped rows.
    """
    require_integer("z", z, 0)
    if drop_ties:
        distance_counts = _top_distinct_distances(assigned, F.count("*"), z, keys)
        return distance_counts.groupBy(*keys).agg(
            F.coalesce(
                F.sum(F.when(F.col("_above") < z, F.col("_held"))), F.lit(0)
            ).alias("n_dropped"),
            F.max(F.when(F.col("_above") >= z, F.col("distance"))).alias("objective"),
        )
    ranked = rows_at_ranks(
        assigned.select(*keys, "distance"), "distance", [1, z + 1], keys
    )
    return ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("rank") == z + 1, F.col("distance"))).alias("objective")
    )


def weighted_objective(
    assigned: DataFrame, z: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the objective counting each point ``weight`` times; null if a group's total weight is at most ``z``."""
    require_integer("z", z, 0)
    distance_weights = _top_distinct_distances(
        assigned.filter(F.col("weight") > 0), F.sum("weight"), z, keys
    )
    exceeds_budget = F.col("_above") + F.col("_held") > z
    return distance_weights.groupBy(*keys).agg(
        F.max(F.when(exceeds_budget, F.col("distance"))).alias("objective")
    )


def objective_by_budget(assigned: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Compute the exact ``objective`` for each outlier budget ``z``. Budgets may be arbitrarily large."""
    ranked = rows_at_ranks(
        assigned.select("distance"), "distance", [z + 1 for z in budgets]
    )
    entries = [
        F.struct(
            F.lit(z).alias("z"),
            F.max(F.when(F.col("rank") == z + 1, F.col("distance"))).alias("objective"),
        )
        for z in budgets
    ]
    return ranked.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def approximate_objective(
    assigned: DataFrame, permilles: Sequence[int], accuracy: int = 20_000
) -> DataFrame:
    """Estimate the objective for budgets given in thousandths of the points, using one mergeable quantile sketch.

    Each ``objective_estimate`` is an actual distance with a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "distance", [1 - permille / 1000 for permille in permilles], accuracy
    )
    summary = assigned.agg(
        F.count("*").alias("n"), quantiles.alias("objective_estimate")
    ).filter(F.col("n") > 0)
    summary = summary.withColumn("outlier_permille", F.lit(list(permilles)))
    return summary.select(
        "n", F.inline(F.arrays_zip("outlier_permille", "objective_estimate"))
    ).select(
        "outlier_permille",
        F.expr("n * outlier_permille div 1000 AS z"),
        "objective_estimate",
    )


def compare_plans(
    points: DataFrame,
    centers: DataFrame,
    z: int,
    dimension: int,
    plan_col: str = "plan_name",
) -> DataFrame:
    """Return ``n_centers`` and the ``objective`` over all points for each plan (distinct value of ``plan_col``)."""
    require_integer("z", z, 0)
    center_counts = (
        drop_null_keys(centers, [plan_col])
        .groupBy(plan_col)
        .agg(F.count("*").cast("int").alias("n_centers"))
    )
    return center_counts.join(
        objective(
            largest_distances(points, centers, z + 1, dimension, plan_col),
            z,
            [plan_col],
        ),
        plan_col,
        "left",
    )


def largest_distances(
    points: DataFrame, centers: DataFrame, count: int, dimension: int, plan_col: str
) -> DataFrame:
    """Return (``plan_col``, ``distance``) rows that include each plan's ``count`` largest nearest-center distances.

    The points are scanned once. If the plans together are too large to broadcast, each point is replicated per plan
    and shuffled to its spatial region in that plan.
    """
    centers = drop_null_keys(centers, [plan_col]).selectExpr(
        plan_col, "CAST(center_id AS long)", "features"
    )
    local_centers = collect_if_small(centers, dimension)
    if local_centers is None:
        plans = measure(
            with_position(
                centers.select(plan_col).distinct(), [plan_col], name="_number"
            )
        )
        plan_number = F.explode(
            F.sequence(F.lit(1), F.lit(plans.rows).cast("long"))
        ).alias("_number")
        numbered_centers = lookup_join(centers, plans, [plan_col])
        assigned = nearest_center(
            points.select("point_id", "features", plan_number),
            numbered_centers,
            dimension,
            ["_number"],
        )
        return lookup_join(
            top_outliers(assigned, count, ["_number"]), plans, ["_number"]
        ).select(plan_col, "distance")
    if not len(local_centers):
        return centers.selectExpr(plan_col, "0D AS distance")
    chunk_func = partial(
        _largest_in_chunk,
        trees=build_trees_by_group(local_centers, [plan_col]),
        count=count,
    )
    output_schema = (
        f"_plan {centers.schema[plan_col].dataType.simpleString()}, distance double"
    )
    return apply_per_chunk(
        points.select("features"), (), chunk_func, output_schema, _CHUNK_ROWS
    ).withColumnRenamed("_plan", plan_col)


def _largest_in_chunk(chunk: dict, trees: dict[tuple, CenterTree], count: int) -> dict:
    count = min(count, len(chunk["features"]))
    top_distances = [
        np.partition(tree.nearest(chunk["features"])[1], -count)[-count:]
        for tree in trees.values()
    ]
    plan_names = np.array([name for (name,) in trees], dtype=object)
    return {
        "_plan": plan_names.repeat(count),
        "distance": np.concatenate(top_distances),
    }


def _top_distinct_distances(
    assigned: DataFrame, weight_agg: Column, z: int, keys: Sequence[str]
) -> DataFrame:
    """Return distinct distances per group, including at least the ``z + 1`` largest.

    ``_held`` is the total weight at each distance and ``_above`` is the total weight at larger distances.
    """
    distance_weights = assigned.groupBy(*keys, "distance").agg(
        weight_agg.alias("_held")
    )
    order = [F.desc("distance")]
    if z < Limits.of(assigned).top_rows:
        running_total = F.sum("_held").over(Window.partitionBy(*keys).orderBy(*order))
        distance_weights = top_n(distance_weights, order, z + 1, keys).withColumn(
            "_through", running_total
        )
    else:
        distance_weights = with_running_total(
            distance_weights, "_held", order, keys, "_through"
        )
    return distance_weights.withColumn("_above", F.col("_through") - F.col("_held"))
