"""Weighted k-center with outliers, solved directly per group or in two stages over coresets.

The goal is to select at most ``k`` input points as centers that minimize the maximum distance from a point to its
nearest center, after excluding outliers with a total weight of at most ``z``.
"""

import math
from collections.abc import Collection, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farreach.kernels.cover import cover_by_doubling, radius_factors
from farreach.kernels.fit import MIN_SUMMARY_SIZE, fit_summary
from farreach.kernels.geometry import distance_matrix
from farreach.limits import Limits, require_valid_budget, require_non_negative
from farreach.lineage import checkpoint, iter_loop_checkpointers, measure
from farreach.operators.cover import greedy_cover_by_group
from farreach.operators.grouped import apply_per_group, to_numpy
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import largest_distances, objective
from farreach.operators.pairs import initial_radius
from farreach.operators.points import (
    bucketize,
    drop_null_keys,
    deduplicate_positions,
    split_by_size,
    valid_points,
    with_valid_weights,
)
from farreach.operators.skew import lookup_join, repartition_for_compute
from farreach.operators.traversal import (
    select_representatives,
    farthest_first_by_size,
    weighted_coreset,
)

# Slack that compensates for the coreset approximation error: gives a ball radius of 5r and a cover radius of 11r.
CORESET_ALPHA = 2.0

_CENTERS_SCHEMA = (
    "center_id int, point_id long, features array<double>, covered_weight long, "
    "first_radius double, final_radius double, guesses int, uncovered_weight long"
)
_GUESSES_PER_PASS = 4


def kcenter_outliers_by_group(
    points: DataFrame,
    k: int,
    z: int,
    dimension: int,
    keys: Sequence[str] = (),
    alpha: float = 0.0,
) -> DataFrame:
    """Solve each group directly by doubling a radius guess until the greedy cover's uncovered weight is at most ``z``.

    Each small group is solved within a single task. Larger groups use distributed joins, which give exactly the same
    result but take superlinear time, so prefer ``kcenter_outliers`` when its approximation is sufficient.

    Returns:
        One row per center: the keys, ``center_id`` (selection order), ``point_id``, ``features``, ``covered_weight``,
        and its group's ``first_radius``, ``final_radius``, number of ``guesses`` and ``uncovered_weight``.
    """
    require_valid_budget(k, z)
    require_non_negative("alpha", alpha)
    points = with_valid_weights(points).select(*keys, "point_id", "features", "weight")
    limits = Limits.of(points)
    regular, skewed = split_by_size(points, dimension, keys, limits.tree_rows)
    solver = partial(
        cover_by_doubling, k=k, z=z, alpha=alpha, matrix_rows=limits.solver_rows
    )
    centers = apply_per_group(regular, keys, solver, _CENTERS_SCHEMA, ["point_id"])
    if skewed is None:
        return centers
    skewed = checkpoint(skewed.withColumn("_crowded", F.lit(True)))
    skewed_centers = _solve_by_joins(
        skewed, k, z, dimension, [*keys, "_crowded"], alpha
    )
    return centers.unionByName(skewed_centers.select(*centers.columns))


def solve_and_evaluate(
    points: DataFrame, group_stats: DataFrame, k: int, z: int, key: str
) -> DataFrame:
    """Run ``kcenter_outliers_by_group`` on groups of differing dimensions and add the ``objective``, dropping ties.

    ``points`` must be valid, and ``group_stats`` must hold the ``dimension`` and ``n_points`` of each ``key``. A group
    is solved and evaluated in the same task, so all but the largest groups are read only once.
    """
    require_valid_budget(k, z)
    points, limits = points.select(key, "point_id", "features"), Limits.of(points)
    skewed_groups = measure(
        group_stats.where(F.col("n_points") > limits.tree_rows),
        dimensions=F.collect_set("dimension"),
    )
    schema = StructType(
        [
            points.schema[key],
            *StructType.fromDDL(f"{_CENTERS_SCHEMA}, objective double"),
        ]
    )
    solver = partial(
        _solve_group,
        key=key,
        k=k,
        z=z,
        matrix_rows=limits.solver_rows,
        schema=to_arrow_schema(schema),
    )
    regular = (
        lookup_join(points, skewed_groups, [key], "anti")
        if skewed_groups.rows
        else points
    )
    solutions = (
        repartition_for_compute(regular, [key])
        .groupBy(key)
        .applyInArrow(lambda group: solver(group), schema)
    )
    for dimension in skewed_groups.figures["dimensions"]:
        skewed = lookup_join(
            points,
            skewed_groups.derived(
                skewed_groups.frame.where(F.col("dimension") == dimension)
            ),
            [key],
            "semi",
        )
        centers = checkpoint(kcenter_outliers_by_group(skewed, k, z, dimension, [key]))
        objectives = objective(
            nearest_center(skewed, centers, dimension, [key]), z, [key], drop_ties=True
        )
        solutions = solutions.unionByName(
            centers.join(objectives.drop("n_dropped"), key)
        )
    return solutions


def kcenter_outliers(
    points: DataFrame,
    k: int,
    z: int,
    n_buckets: int,
    dimension: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Solve each group in two stages: reduce every bucket to ``k + z + 1`` weighted points, then solve their union.

    ``n_buckets`` is an algorithm parameter, not an execution setting, so the result is the same on any cluster.
    Returns the same columns as ``kcenter_outliers_by_group``.
    """
    require_valid_budget(k, z)
    coreset = weighted_coreset(points, k + z + 1, n_buckets, dimension, keys)
    return solve_coreset(coreset, k, z, n_buckets, dimension, keys)


def solve_coreset(
    coreset: DataFrame,
    k: int,
    z: int,
    n_buckets: int,
    dimension: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run the second stage of ``kcenter_outliers``, with coreset points ordered by ``bucket`` and then ``pick``."""
    coreset_size = k + z + 1
    limits = Limits.of(coreset)
    coreset = coreset.select(*keys, "bucket", "pick", "point_id", "features", "weight")
    if n_buckets * coreset_size <= limits.tree_rows:
        solver = partial(
            cover_by_doubling,
            k=k,
            z=z,
            alpha=CORESET_ALPHA,
            matrix_rows=limits.solver_rows,
        )
        return apply_per_group(
            coreset, keys, solver, _CENTERS_SCHEMA, ["bucket", "pick"]
        )

    surrogate_id = F.col("bucket").cast("long") * coreset_size + F.col("pick")
    renumbered = checkpoint(
        coreset.withColumns({"_original": F.col("point_id"), "point_id": surrogate_id})
    )
    centers = kcenter_outliers_by_group(
        renumbered, k, z, dimension, keys, CORESET_ALPHA
    )
    with_original_ids = centers.join(
        renumbered.select(*keys, "point_id", "_original"), [*keys, "point_id"]
    )
    return with_original_ids.withColumn("point_id", F.col("_original")).select(
        *centers.columns
    )


def kcenter_summary(
    points: DataFrame,
    centers: DataFrame,
    z: int,
    dimension: int,
    keys: Sequence[str] = (),
    drop_ties: bool = False,
) -> DataFrame:
    """Summarize each solved group: ``n_points``, ``n_centers``, radius search stats and ``objective`` over all points.

    ``centers`` is the output of one of the solvers. It is read twice, so persist or checkpoint it first.
    """
    search_stats = _radius_search_stats(centers, keys)
    points = drop_null_keys(points, keys).select(*keys, "point_id", "features")
    objectives = objective(
        nearest_center(points, centers, dimension, keys), z, keys, drop_ties
    )
    group_sizes = points.groupBy(*keys).agg(F.count("*").alias("n_points"))
    if keys:
        summary = search_stats.join(group_sizes, list(keys)).join(
            objectives, list(keys), "left"
        )
    else:
        summary = lookup_join(
            lookup_join(search_stats, group_sizes, keys, "left"),
            objectives,
            keys,
            "left",
        )
    return summary.select(
        *keys,
        "n_points",
        "n_centers",
        "first_radius",
        "final_radius",
        "guesses",
        "objective",
    )


def solve_budgets(
    df: DataFrame, budgets: Collection[tuple[int, int]], n_buckets: int, dimension: int
) -> DataFrame:
    """Return the ``n_centers``, radius search stats and ``objective`` of ``kcenter_outliers`` for each ``(k, z)``.

    All budgets share one shuffle for their coresets and one pass for their objectives.
    """
    budgets_by_id = dict(enumerate(budgets))
    coreset_sizes = list({k + z + 1 for k, z in budgets})
    coresets = checkpoint(
        farthest_first_by_size(
            bucketize(df, n_buckets), coreset_sizes, dimension, ["bucket"]
        )
    )

    def solve_budget(budget_id: int, k: int, z: int) -> DataFrame:
        coreset = coresets.where(F.col("size") == k + z + 1)
        return solve_coreset(coreset, k, z, n_buckets, dimension).withColumn(
            "plan", F.lit(budget_id)
        )

    centers = checkpoint(
        reduce(
            DataFrame.unionByName,
            [
                solve_budget(budget_id, *budget)
                for budget_id, budget in budgets_by_id.items()
            ],
        )
    )
    n_largest = max(z for _, z in budgets) + 1
    top_distances = checkpoint(
        largest_distances(
            valid_points(df, dimension), centers, n_largest, dimension, "plan"
        )
    )

    def summarize_budget(budget_id: int, k: int, z: int) -> DataFrame:
        budget_filter = F.col("plan") == budget_id
        metrics = lookup_join(
            _radius_search_stats(centers.where(budget_filter), ()),
            objective(top_distances.where(budget_filter), z),
            (),
            "left",
        )
        return metrics.withColumns({"k": F.lit(k), "z": F.lit(z)})

    return reduce(
        DataFrame.unionByName,
        [
            summarize_budget(budget_id, *budget)
            for budget_id, budget in budgets_by_id.items()
        ],
    )


def _solve_group(
    group: pa.Table, key: str, k: int, z: int, matrix_rows: int, schema: pa.Schema
) -> pa.Table:
    group = group.sort_by("point_id")
    points = {name: to_numpy(group[name]) for name in ("point_id", "features")}
    with np.errstate(over="ignore"):
        solution = cover_by_doubling(
            points | {"weight": np.ones(len(group), np.int64)}, k, z, 0.0, matrix_rows
        )
        sorted_distances = np.sort(
            distance_matrix(points["features"], solution["features"]).min(axis=1)
        )
    inlier_distances = (
        sorted_distances[sorted_distances < sorted_distances[-z:][0]]
        if z
        else sorted_distances
    )
    columns = solution | {
        key: group[key][0].as_py(),
        "objective": inlier_distances[-1] if len(inlier_distances) else None,
    }
    n_centers = len(solution["center_id"])
    column_lists = {
        name: value.tolist() if np.ndim(value) else [value] * n_centers
        for name, value in columns.items()
    }
    return pa.table(column_lists, schema)


def _radius_search_stats(centers: DataFrame, keys: Sequence[str]) -> DataFrame:
    return centers.groupBy(*keys, "first_radius", "final_radius", "guesses").agg(
        F.expr("int(count(*)) AS n_centers")
    )


def _solve_by_joins(
    points: DataFrame, k: int, z: int, dimension: int, keys: list[str], alpha: float
) -> DataFrame:
    """Solve large groups by evaluating several independent radius guesses per pass, keeping the first feasible one."""
    positions = checkpoint(deduplicate_positions(points, dimension, keys))
    checkpointers = iter_loop_checkpointers()
    pending = measure(
        _init_radius_search(points, positions, k, z, dimension, keys, alpha)
    )
    solutions = []
    while pending.rows:
        doublings = F.explode(
            F.sequence("_next", F.col("_next") + (_GUESSES_PER_PASS - 1))
        )
        guesses = pending.frame.withColumn("_doublings", doublings).select(
            *keys,
            "first_radius",
            F.expr(
                "if(_doublings < 0, 0D, _base * pow(2, _doublings)) AS final_radius"
            ),
            F.expr("int(_doublings + if(first_radius > 0, 1, 2)) AS guesses"),
        )
        guess_keys = [*keys, "guesses"]
        covers = greedy_cover_by_group(
            lookup_join(positions, guesses, keys),
            k,
            "final_radius",
            dimension,
            alpha,
            guess_keys,
        )
        feasible = (
            covers.withColumn(
                "uncovered_weight",
                F.min("uncovered_after").over(Window.partitionBy(*guess_keys)),
            )
            .where(F.col("uncovered_weight") <= z)
            .withColumn("_earliest", F.min("guesses").over(Window.partitionBy(*keys)))
        )
        accepted = feasible.where(F.col("guesses") == F.col("_earliest")).join(
            guesses, guess_keys
        )
        solutions.append(
            checkpoint(accepted.withColumnRenamed("newly_covered", "covered_weight"))
        )
        remaining = pending.frame.dropna(subset="_bound").join(
            solutions[-1], keys, "anti"
        )
        pending = measure(
            remaining.withColumn("_next", F.col("_next") + _GUESSES_PER_PASS),
            next(checkpointers),
        )
    return reduce(DataFrame.unionByName, solutions)


def _init_radius_search(
    points: DataFrame,
    positions: DataFrame,
    k: int,
    z: int,
    dimension: int,
    keys: list[str],
    alpha: float,
) -> DataFrame:
    """Return each group's first positive radius guess (``_base``) and the next number of doublings (``_next``).

    A ``_next`` of -1 means a radius of 0. A guess whose cover radius is below the lower ``_bound`` on the optimum is
    infeasible, so it is counted but not evaluated. The bound is null for a group with zero total weight.
    """
    search_state = initial_radius(points, k, z, dimension, keys).withColumns(
        {
            "_base": F.expr(
                "if(first_radius > 0, first_radius, coalesce(fallback_radius, 0D))"
            ),
            "_next": F.expr("if(first_radius > 0, 0L, -1L)"),
        }
    )
    summary_size = min(MIN_SUMMARY_SIZE, Limits.of(points).solver_rows)
    summary = select_representatives(
        positions.where(F.col("weight") > 0), summary_size, dimension, keys
    )
    bounds = apply_per_group(
        summary,
        keys,
        partial(_objective_lower_bound, k=k, z=z),
        "_bound double",
        ["pick"],
    )
    # The bound assumes positive-weight centers; a zero-weight center between them may need only half the radius.
    cover_diameter = 2.000001 * radius_factors(alpha)[1] * F.col("_base")
    min_doublings = F.ceil(
        F.log2(F.try_divide(F.nullif("_bound", F.lit(math.inf)), cover_diameter))
    )
    return search_state.join(bounds, keys, "left").withColumn(
        "_next", F.greatest("_next", min_doublings)
    )


def _objective_lower_bound(summary: dict, k: int, z: int) -> dict:
    return {
        "_bound": [
            fit_summary(
                summary["features"], summary["weight"], k, z, summary["reach"].max()
            ).lower_bound
        ]
    }
