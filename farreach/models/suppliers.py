"""k-center with outliers where centers are restricted to candidate sites (the k-supplier problem).

At any radius at or above the optimum, the greedy cover leaves at most ``z`` points uncovered (Charikar et al., 2001).
A radius at which it fails is therefore a lower bound, one at which it succeeds yields a plan, and bisection narrows the
gap. Each trial runs on a grid that is fine relative to its radius, so a ball contains a bounded number of cells.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.functions.vectors import distance_to
from farreach.kernels.cover import cover_by_tree
from farreach.limits import Limits, require_valid_budget
from farreach.lineage import Measured, checkpoint, create_local_dataframe, measure
from farreach.operators.grid import radius_join
from farreach.operators.grouped import apply_per_group
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import objective
from farreach.operators.points import deduplicate_positions

APPROXIMATION_FACTOR = 4

# Snapping moves a point by at most this fraction of the radius, and a site by twice as much. A successful trial then
# covers all non-outliers within 3 + 10 * _GRID_ERROR radii, which must stay below APPROXIMATION_FACTOR.
_GRID_ERROR = 0.05
_MAX_RADIUS = 1e150
_MAX_SHRINK_FACTOR = 16
_CHOSEN_SITES_SCHEMA = "center_id long, features array<double>, left_out long"


class SitePlan(NamedTuple):
    """The chosen sites (``center_id``, ``features``), their exact objective, and a lower bound on the optimum."""

    centers: DataFrame
    objective: float | None
    lower_bound: float


def choose_sites(
    points: DataFrame, sites: DataFrame, k: int, z: int, dimension: int
) -> SitePlan:
    """Choose up to ``k`` of the ``sites`` (``site_id``, ``features``) with an objective at most four times the optimum.

    If there are no sites, there are no centers. The objective is None in that case, or with at most ``z`` points.
    """
    require_valid_budget(k, z)
    points = points.select("point_id", "features")
    sites = checkpoint(sites.select(F.col("site_id").alias("center_id"), "features"))
    positions = checkpoint(deduplicate_positions(points, dimension))

    def evaluate_plan(centers: DataFrame, lower_bound: float) -> SitePlan:
        objective_value = (
            objective(nearest_center(points, centers, dimension), z).first().objective
        )
        return SitePlan(centers, objective_value, lower_bound)

    # Opening every site gives the initial lower bound, since no plan can do better.
    plan = evaluate_plan(
        checkpoint(sites.orderBy("center_id").limit(1)),
        evaluate_plan(sites, 0.0).objective or 0.0,
    )
    while (
        target_bound := min(plan.objective or 0.0, _MAX_RADIUS) / APPROXIMATION_FACTOR
    ) > plan.lower_bound:
        midpoint = max(
            math.sqrt(plan.lower_bound * target_bound),
            target_bound / _MAX_SHRINK_FACTOR,
        )
        radius = target_bound if target_bound < 2 * midpoint else midpoint
        cover = _cover_on_grid(positions, sites, k, radius, dimension)
        if cover.rows and cover.figures["left_out"] <= z:
            plan = evaluate_plan(cover.frame.drop("left_out"), plan.lower_bound)
        else:
            plan = plan._replace(lower_bound=radius)
    return plan


def _cover_on_grid(
    positions: DataFrame, sites: DataFrame, k: int, radius: float, dimension: int
) -> Measured:
    """Run the greedy cover on weighted grid cells with one site per cell, widening balls by the snapping error."""
    cell = _snap_to_grid(1.99 * _GRID_ERROR * radius / math.sqrt(dimension), dimension)
    demand = positions.groupBy(cell.alias("features")).agg(
        F.sum("weight").alias("weight")
    )
    supply = (
        sites.groupBy(cell)
        .agg(F.min(F.struct("center_id", "features")).alias("site"))
        .select("site.*")
    )
    cells = measure(
        demand.unionByName(supply, allowMissingColumns=True).fillna(0),
        total=F.sum("weight"),
    )
    ball_radius = (1 + 3 * _GRID_ERROR) * radius
    if cells.rows <= Limits.of(sites).task_points(dimension):
        chosen = apply_per_group(
            cells.frame,
            (),
            partial(_cover_in_task, k=k, ball=ball_radius),
            _CHOSEN_SITES_SCHEMA,
            ["center_id"],
        )
    else:
        chosen = _cover_by_joins(cells, k, ball_radius, dimension)
    return measure(chosen, left_out=F.min("left_out"))


def _snap_to_grid(cell_size: float, dimension: int) -> Column:
    """Round to the nearest grid point, leaving coordinates unchanged where doubles are coarser than the grid."""
    coordinates = [F.get("features", axis) for axis in range(dimension)]
    snapped = [
        F.when(
            F.abs(x) < cell_size * 2.0**40, F.rint(x / cell_size) * cell_size
        ).otherwise(x)
        for x in coordinates
    ]
    return F.array(*snapped)


def _cover_in_task(cells: dict, k: int, ball: float) -> dict:
    is_site = cells["weight"] == 0
    features = cells["features"]
    cover = cover_by_tree(
        features[~is_site],
        cells["weight"][~is_site],
        k,
        ball,
        3 * ball,
        features[is_site],
    )
    center_indices = np.flatnonzero(is_site)[cover.centers]
    uncovered_weight = cells["weight"].sum() - np.cumsum(cover.covered)
    adds_coverage = np.array(cover.covered) > 0
    chosen = {
        "center_id": cells["center_id"][center_indices],
        "features": features[center_indices],
        "left_out": uncovered_weight,
    }
    return {name: values[adds_coverage] for name, values in chosen.items()}


def _cover_by_joins(cells: Measured, k: int, ball: float, dimension: int) -> DataFrame:
    sites = cells.frame.filter("weight = 0").drop("weight")
    uncovered = cells.frame.filter("weight > 0").drop("center_id")
    chosen = []
    uncovered_weight = cells.figures["total"]
    join_sides = sites.selectExpr("*", "features AS site"), uncovered.selectExpr(
        "*", "features AS cell"
    )
    neighbors = radius_join(*join_sides, ball, dimension)
    neighbors = checkpoint(
        neighbors.select("center_id", "site", F.col("cell").alias("features"), "weight")
    )
    while len(chosen) < k:
        site_weights = neighbors.groupBy("center_id", "site").agg(
            F.sum("weight").alias("weight")
        )
        if (
            best := site_weights.orderBy(F.desc("weight"), "center_id").first()
        ) is None:
            break
        is_uncovered = distance_to(best.site) > 3 * ball
        uncovered_weight -= (
            uncovered.filter(~is_uncovered).agg(F.sum("weight")).first()[0]
        )
        chosen.append((best.center_id, best.site, uncovered_weight))
        neighbors = neighbors.filter(is_uncovered)
        uncovered = uncovered.filter(is_uncovered)
    return create_local_dataframe(
        cells.frame.sparkSession, chosen, _CHOSEN_SITES_SCHEMA
    )
