"""Approximate k-center with outliers, for cases where solution quality matters more than reproducing a specific result.

Centers are chosen from the input points, and each ``center_id`` is that point's ``point_id``.
"""

import logging
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import period_start
from farreach.kernels.fit import MIN_SUMMARY_SIZE, fit_summary, find_natural_groups
from farreach.limits import (
    Limits,
    require_valid_budget,
    require_non_negative,
    require_integer,
)
from farreach.lineage import as_table, checkpoint, measure
from farreach.operators.cover import greedy_cover
from farreach.operators.grouped import apply_per_group
from farreach.operators.kcenter import CORESET_ALPHA, kcenter_outliers_by_group
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import objective
from farreach.operators.planning import cluster_profiles
from farreach.operators.ranking import top_n
from farreach.operators.skew import lookup_join
from farreach.operators.traversal import select_representatives

CERTIFIED_FACTOR = 4

_FITTED_CENTERS_SCHEMA = (
    "center_id long, features array<double>, n_points long, lower_bound double"
)
_GROUPS_SCHEMA = (
    "center_id long, features array<double>, is_heavy boolean, is_clear boolean"
)
_SUMMARY_GROWTH_FACTOR = 4

_log = logging.getLogger(__name__)


class CertifiedCenters(NamedTuple):
    """Centers with their exact objective and a lower bound on the optimum. Both are None for ``z`` or fewer points."""

    centers: DataFrame
    n_points: int
    objective: float | None
    lower_bound: float | None


def fit_centers(
    points: DataFrame, k: int, z: int, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit up to ``k`` centers per group in a single pass. The result is a 24-approximation and usually near optimal.

    Returns the keys, ``center_id`` and ``features``, with the group's ``n_points`` and ``lower_bound``. If ``k + z``
    reaches ``solver_rows``, the summary is solved by doubling without a distance matrix, across tasks if necessary;
    the approximation factor is then 44.
    """
    require_valid_budget(k, z)
    size = max(MIN_SUMMARY_SIZE, k + z + 1)
    summary = select_representatives(points, size, dimension, keys)
    if size <= max(MIN_SUMMARY_SIZE, Limits.of(points).solver_rows):
        return checkpoint(
            apply_per_group(
                summary,
                keys,
                partial(_fit_summary_centers, k=k, z=z),
                _FITTED_CENTERS_SCHEMA,
                ["pick"],
            )
        )
    summary = checkpoint(summary)
    half_last_gap = F.max(
        F.when(F.col("pick") == k + z, F.col("gap") * (0.5 - 1e-9)).otherwise(0.0)
    )
    group_stats = summary.groupBy(*keys).agg(
        F.sum("weight").alias("n_points"), half_last_gap.alias("lower_bound")
    )
    centers = kcenter_outliers_by_group(summary, k, z, dimension, keys, CORESET_ALPHA)
    return checkpoint(
        lookup_join(
            centers.select(*keys, F.col("point_id").alias("center_id"), "features"),
            group_stats,
            keys,
        )
    )


def fit_certified_centers(
    points: DataFrame, k: int, z: int, dimension: int
) -> CertifiedCenters:
    """Fit centers whose objective is at most four times a proven lower bound on the optimum.

    The single-pass fit almost always meets this bound. Otherwise, the exact greedy cover is run with a radius of a
    quarter of the objective, which either finds better centers or proves that the optimum exceeds that radius.
    """
    points = points.select("point_id", "features")
    fitted = fit_centers(points, k, z, dimension)
    centers = fitted.select("center_id", "features")
    first_row = fitted.first()
    if first_row is None or first_row.n_points <= z:
        return CertifiedCenters(
            centers, first_row.n_points if first_row else 0, None, None
        )

    while True:
        objective_value = (
            objective(nearest_center(points, centers, dimension), z).first().objective
        )
        if objective_value <= CERTIFIED_FACTOR * first_row.lower_bound or math.isinf(
            objective_value
        ):
            return CertifiedCenters(
                centers, first_row.n_points, objective_value, first_row.lower_bound
            )
        radius = objective_value / CERTIFIED_FACTOR
        cover = measure(
            greedy_cover(points, k, radius, dimension),
            left_out=F.min("uncovered_after"),
        )
        if cover.figures["left_out"] > z:
            return CertifiedCenters(
                centers, first_row.n_points, objective_value, radius
            )
        centers = cover.frame.select(F.col("point_id").alias("center_id"), "features")


def uniform_sample(points: DataFrame, size: int, n_points: int) -> DataFrame:
    """Deterministically sample ``size`` of the ``n_points`` points by hashing their ids."""
    unit_hash = F.xxhash64("point_id") / 2.0**64 + 0.5
    # Prefilter with a generous margin so that only these candidates need to be ranked.
    candidates = points.filter(
        unit_hash <= (size + 10 * math.sqrt(size) + 100) / max(n_points, 1)
    )
    return top_n(candidates, [unit_hash, "point_id"], size).drop("rank")


def fit_centers_on_sample(
    points: DataFrame,
    n_points: int,
    k: int,
    z: int,
    dimension: int,
    sample_size: int = 20_000,
) -> DataFrame:
    """Fit centers on a uniform sample, for outlier budgets that scale with ``n_points`` and are too large to enumerate.

    The sample's outlier budget is three quarters of its proportional share of ``z``. With high probability, this exceeds
    the number sampled from any given ``z / 2`` points, and corresponds to fewer than ``z`` points in the full table.
    """
    require_valid_budget(k, z)
    require_integer("sample_size", sample_size, 1)
    points = points.select("point_id", "features")
    if n_points > sample_size:
        points = uniform_sample(points, sample_size, n_points)
        z = 3 * z * sample_size // (4 * n_points)
    # Repartition and sort so that the fit does not depend on the input partitioning.
    sample = checkpoint(
        points.repartition(sample_size // 5000 + 1, "point_id").sortWithinPartitions(
            "point_id"
        )
    )
    return fit_certified_centers(sample, k, z, dimension).centers


def collect_center_ids(centers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect each group's center ids into a sorted ``center_point_ids`` array, omitting groups without centers."""
    ids_by_group = centers.groupBy(*keys).agg(
        F.sort_array(F.collect_list("center_id")).alias("center_point_ids")
    )
    return ids_by_group.filter(F.size("center_point_ids") > 0)


def compute_monthly_drift(
    points: DataFrame, k: int, z: int, dimension: int, time_col: str = "seen_at"
) -> DataFrame:
    """Cluster each month separately; ``drift`` is the largest distance from a center to its nearest prior-month center."""
    month_keys = ["month_start"]
    points = points.select(
        period_start(time_col, "month").alias("month_start"), "point_id", "features"
    )
    centers = fit_centers(points, k, z, dimension, month_keys)
    objectives = objective(
        nearest_center(points, centers, dimension, month_keys), z, month_keys
    )
    previous_centers = centers.withColumn("month_start", F.add_months("month_start", 1))
    distances = nearest_center(
        centers.withColumnRenamed("center_id", "point_id"),
        previous_centers,
        dimension,
        month_keys,
    )
    drift = distances.groupBy(*month_keys).agg(F.max("distance").alias("drift"))
    return (
        collect_center_ids(centers, [*month_keys, "n_points"])
        .join(objectives, month_keys)
        .join(drift, month_keys, "left")
    )


def auto_cluster(
    points: DataFrame, dimension: int, max_outlier_share: float = 0.1
) -> DataFrame:
    """Cluster the points, inferring ``k`` and ``z`` from the separation and sizes of their natural groups.

    Centers are fitted to the points in heavy (non-outlier) groups, and ``z`` counts the points outside the resulting
    radius. Returns one row per cluster: ``k``, ``z``, ``center_point_id`` and the ``cluster_profiles`` statistics.
    """
    require_non_negative("max_outlier_share", max_outlier_share)
    points = points.select("point_id", "features")
    inliers, k = _filter_heavy_groups(
        points, dimension, max_outlier_share * points.count()
    )
    centers = fit_centers(inliers, max(k, 1), 0, dimension)
    radius = objective(nearest_center(inliers, centers, dimension), 0).first().objective
    z = (
        nearest_center(points, centers, dimension)
        .filter(F.col("distance") > F.lit(radius))
        .count()
    )
    profiles = cluster_profiles(points, centers, z, dimension).withColumnRenamed(
        "center_id", "center_point_id"
    )
    return profiles.selectExpr(f"{k} AS k", f"{z}L AS z", "*")


def _filter_heavy_groups(
    points: DataFrame, dimension: int, spare: float
) -> tuple[DataFrame, int]:
    """Drop outlier groups totalling at most ``spare`` points, and return the remaining points and their group count.

    Farthest-first traversal selects outliers first, so they can fill the summary. Outlier groups are therefore removed
    and the rest is summarized again until only heavy groups remain. While no groups are clearly separated, the summary
    grows, up to the ``solver_rows`` limit of a single task.
    """
    size = MIN_SUMMARY_SIZE
    max_size = Limits.of(points).solver_rows
    while True:
        find_groups = partial(_find_summary_groups, spare=spare)
        groups_df = apply_per_group(
            select_representatives(points, size, dimension),
            (),
            find_groups,
            _GROUPS_SCHEMA,
            ["pick"],
        )
        groups = measure(
            groups_df,
            heavy=F.count_if("is_heavy"),
            unclear=F.count_if(~F.col("is_clear")),
        )
        if groups.figures["heavy"] < groups.rows:
            assigned = lookup_join(
                nearest_center(points, groups.frame, dimension), groups, ["center_id"]
            )
            outliers = measure(
                assigned.filter(~F.col("is_heavy")).select("point_id"), as_table
            )
            points = lookup_join(points, outliers, ["point_id"], "anti")
            spare = max(spare - outliers.rows, 0)
        elif groups.figures["unclear"] and size < max_size:
            size = min(_SUMMARY_GROWTH_FACTOR * size, max_size)
        else:
            if groups.figures["unclear"]:
                _log.warning(
                    "no groups stand out among %d picks, so k is a guess; raise solver_rows for more",
                    size,
                )
            return points, groups.figures["heavy"]


def _find_summary_groups(summary: dict, spare: float) -> dict:
    indices, is_heavy, is_clear = find_natural_groups(
        summary["features"], summary["weight"], spare, not summary["reach"].any()
    )
    centers = {
        "center_id": summary["point_id"][indices],
        "features": summary["features"][indices],
    }
    return centers | {"is_heavy": is_heavy, "is_clear": is_clear}


def _fit_summary_centers(summary: dict, k: int, z: int) -> dict:
    indices, _, lower_bound = fit_summary(
        summary["features"], summary["weight"], k, z, summary["reach"].max()
    )
    centers = {
        "center_id": summary["point_id"][indices],
        "features": summary["features"][indices],
    }
    return centers | {"n_points": summary["weight"].sum(), "lower_bound": lower_bound}
