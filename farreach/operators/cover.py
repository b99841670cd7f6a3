"""Ball cover operators: coverage checks for given centers, and greedy center selection at a fixed radius."""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.functions.vectors import vector_distance_sql
from farreach.kernels.cover import cover_by_tree, radius_factors
from farreach.kernels.geometry import distances, select_separated_points, total_weight
from farreach.limits import Limits, require_non_negative, require_integer
from farreach.lineage import Measured, checkpoint, iter_loop_checkpointers, measure
from farreach.operators.balls import weigh_balls
from farreach.operators.districts import (
    spatial_tile_capacity,
    partition_into_spatial_tiles,
)
from farreach.operators.grid import (
    LOW_DIMENSION,
    Grid,
    Radius,
    radius_sql,
    small_cell,
    small_cell_side,
)
from farreach.operators.grouped import apply_per_group, to_numpy
from farreach.operators.nearest import nearest_center
from farreach.operators.points import deduplicate_positions, with_valid_weights
from farreach.operators.ranking import top_n
from farreach.operators.skew import lookup_join, split_skewed_groups

# Relative tolerance for floating-point error in bounds derived from the triangle inequality.
_ROUNDING_TOLERANCE = 1e-9

_CHOSEN_CENTERS_SCHEMA = (
    "center_id int, point_id long, features array<double>, ball_weight long"
)


def with_center_distance(
    points: DataFrame, centers: DataFrame, dimension: int
) -> DataFrame:
    """Add the ``distance`` to the nearest center, which is infinite if there are no centers."""
    if centers.isEmpty():
        return points.withColumn("distance", F.lit(np.inf))
    return nearest_center(points, centers, dimension).drop("center_id")


def uncovered_points(
    points: DataFrame, centers: DataFrame, radius: float, dimension: int
) -> DataFrame:
    """Return the points that are more than ``radius`` away from every center."""
    require_non_negative("radius", radius)
    return (
        with_center_distance(points, centers, dimension)
        .filter(F.col("distance") > radius)
        .drop("distance")
    )


def uncovered_weight(
    points: DataFrame,
    centers: DataFrame,
    radii: Sequence[float],
    z: int,
    dimension: int,
    alpha: float = 0.0,
) -> DataFrame:
    """Compute, in one pass, the uncovered weight for each radius guess and whether it is at most ``z``.

    Returns ``guess`` (1-based), ``radius``, ``n_uncovered``, ``uncovered_weight`` and ``feasible``.
    """
    _, cover_factor = radius_factors(alpha)
    guesses = []
    for guess, radius in enumerate(radii, start=1):
        is_uncovered = F.col("distance") > cover_factor * radius
        guesses.append(
            F.struct(
                F.lit(guess).alias("guess"),
                F.lit(float(radius)).alias("radius"),
                F.count_if(is_uncovered).alias("n_uncovered"),
                F.coalesce(
                    F.sum(F.when(is_uncovered, F.col("weight"))), F.lit(0)
                ).alias("uncovered_weight"),
            )
        )
    totals = with_center_distance(with_valid_weights(points), centers, dimension).agg(
        F.array(*guesses).alias("guesses")
    )
    return totals.select(F.inline("guesses")).withColumn(
        "feasible", F.col("uncovered_weight") <= z
    )


def greedy_cover(
    points: DataFrame, k: int, radius: float, dimension: int, alpha: float = 0.0
) -> DataFrame:
    """Select up to ``k`` centers by repeatedly taking the ball with the most uncovered weight and covering around it.

    Balls have radius ``(1 + 2 * alpha) * radius`` and a center covers ``(3 + 4 * alpha) * radius``. Covered
    points remain candidates, and ties are broken by lowest ``point_id``. Regions whose weight is provably too low to
    affect the selection are pruned and only count toward the totals; the rest is passed to ``greedy_cover_by_group``.

    Returns:
        ``center_id`` (selection order), ``point_id``, ``features``, ``ball_weight`` at selection time,
        ``newly_covered`` and ``uncovered_after``.
    """
    require_integer("k", k, 1)
    require_non_negative("alpha", alpha)
    points = with_valid_weights(points).select("point_id", "features", "weight")
    if dimension > LOW_DIMENSION:
        return greedy_cover_by_group(points, k, radius, dimension, alpha)
    ball_radius, cover_radius = (factor * radius for factor in radius_factors(alpha))
    cell_cols = small_cell(ball_radius, dimension)
    cells = (
        points.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.sum("weight").alias("weight"))
    )
    cells = measure(
        cells.select(F.array(*cell_cols).alias("features"), "weight"),
        total=F.sum("weight"),
    )
    candidates = _prune_by_cell_weights(
        points, cells.frame, k, ball_radius, cover_radius, dimension
    )
    centers = greedy_cover_by_group(candidates, k, radius, dimension, alpha)
    cumulative_covered = F.sum("newly_covered").over(Window.orderBy("center_id"))
    return centers.withColumn(
        "uncovered_after", (cells.figures["total"] or 0) - cumulative_covered
    )


def greedy_cover_by_group(
    points: DataFrame,
    k: int,
    radius: Radius,
    dimension: int,
    alpha: float = 0.0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the keys and the ``greedy_cover`` result for each group. The radius may differ between groups."""
    require_integer("k", k, 1)
    require_non_negative("alpha", alpha)
    positions = deduplicate_positions(
        points.withColumn("_guess", F.expr(radius_sql(radius))),
        dimension,
        [*keys, "_guess"],
    )
    regular, skewed = split_skewed_groups(
        checkpoint(positions), keys, spatial_tile_capacity(points, dimension)
    )
    output_ddl = f"{_CHOSEN_CENTERS_SCHEMA}, newly_covered long, uncovered_after long"
    centers = apply_per_group(
        regular, keys, partial(_cover_group, k=k, alpha=alpha), output_ddl, ["point_id"]
    )
    if skewed is None:
        return centers
    return centers.unionByName(_cover_in_passes(skewed, k, dimension, alpha, keys))


def _prune_by_cell_weights(
    points: DataFrame,
    cells: DataFrame,
    k: int,
    ball: float,
    cover_radius: float,
    dimension: int,
) -> DataFrame:
    """Keep only the points that could fall within a selected center's ``ball`` radius or ``cover_radius``.

    Pruning uses the weights of ``cells``, each of which fits inside a ball. Given ``k`` cells so far apart that no
    center reaches two, at least one is fully uncovered at every selection, so their minimum weight is a lower bound
    on the weight of each selected ball. Cells below the weight threshold contribute at most half of that bound.
    """
    top_cells = (
        cells.orderBy(F.desc("weight")).limit(Limits.of(points).top_rows).toArrow()
    )
    separated_indices = (
        select_separated_points(
            to_numpy(top_cells["features"]), 2 * (cover_radius + ball), k
        )
        if len(top_cells)
        else []
    )
    if len(separated_indices) < k:
        return points
    half_bound = top_cells["weight"][separated_indices[-1]].as_py() // 2
    cells_per_ball = (
        math.ceil(2 * ball / small_cell_side(ball, dimension)) + 1
    ) ** dimension
    heavy_cells = cells.filter(F.col("weight") >= half_bound // cells_per_ball)

    # A ball only intersects cells whose corner is within two radii. One such corner represents each candidate region.
    cells_by_region = (
        Grid(2 * ball, 1.0, dimension)
        .to_touched_cells(heavy_cells, "_place")
        .groupBy("_place")
    )
    regions = cells_by_region.agg(
        F.sum("weight").alias("weight"), F.min("features").alias("features")
    )
    grid = Grid(cover_radius + 4 * ball, 0.5, dimension)
    nearby_cells = (
        grid.to_touched_cells(regions.filter(F.col("weight") >= half_bound), "_cell")
        .select("_cell")
        .distinct()
    )
    return lookup_join(
        points.withColumn("_cell", grid.home_cell()), nearby_cells, ["_cell"], "semi"
    ).drop("_cell")


def _cover_group(group: dict, k: int, alpha: float) -> dict:
    total = total_weight(group["weight"])
    radii = [factor * group["_guess"][0] for factor in radius_factors(alpha)]
    center_indices, ball_weights, newly_covered = np.array(
        cover_by_tree(group["features"], group["weight"], k, *radii), np.int64
    )
    return {
        "center_id": np.arange(len(center_indices)),
        "point_id": group["point_id"][center_indices],
        "features": group["features"][center_indices],
        "ball_weight": ball_weights,
        "newly_covered": newly_covered,
        "uncovered_after": total - newly_covered.cumsum(),
    }


def _cover_in_passes(
    positions: DataFrame, k: int, dimension: int, alpha: float, keys: Sequence[str]
) -> DataFrame:
    """Run the greedy cover iteratively on groups that are too large for a single task.

    A center only affects nearby balls, so each pass selects a batch of mutually independent centers from the
    top-weighted balls and then recomputes only the affected ball weights. The state of each position holds its
    ``ball_weight`` (null while stale), the ``center_id`` that covers it, the number of centers selected so far in
    its group (``_chosen``), and whether it is near a stale ball (``_nearby``).
    """
    initial_state = positions.withColumns(
        {
            "_ball": F.col("_guess") * radius_factors(alpha)[0],
            "ball_weight": F.lit(None).cast("long"),
            "center_id": F.lit(None).cast("int"),
            "_chosen": F.lit(0),
            "_nearby": F.lit(True),
        }
    )
    is_active = F.col("_chosen") < k
    is_stale = is_active & F.col("ball_weight").isNull()
    is_pending = is_active & F.col("center_id").isNull() & (F.col("weight") > 0)
    metrics = {"stale": F.count_if(is_stale), "waiting": F.count_if(is_pending)}

    state = measure(initial_state, **metrics)
    center_batches = []
    checkpointers = iter_loop_checkpointers()
    while not center_batches or state.figures["waiting"]:
        scored = state.frame
        if state.figures["stale"]:
            flagged = scored.withColumns(
                {"scored": is_stale, "counted": is_pending & F.col("_nearby")}
            ).drop("ball_weight")
            rescored = weigh_balls(
                partition_into_spatial_tiles(flagged, "_ball", dimension, keys), "_ball"
            )
            scored = (
                checkpoint(rescored).unionByName(scored.filter(~is_stale))
                if center_batches
                else checkpoint(rescored)
            )
        center_batches.append(
            measure(_select_next_centers(scored.filter(is_active), k, alpha, keys))
        )
        state = measure(
            _update_coverage(scored, center_batches[-1], dimension, alpha, keys),
            next(checkpointers),
            **metrics,
        )

    centers = reduce(DataFrame.unionByName, [batch.frame for batch in center_batches])
    coverage = state.frame.groupBy(*keys, "center_id").agg(
        F.sum("weight").alias("newly_covered")
    )
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("center_id"))
    coverage = coverage.withColumn(
        "uncovered_after",
        F.sum("newly_covered").over(reverse_window) - F.col("newly_covered"),
    )
    return centers.join(coverage, [*keys, "center_id"])


def _select_next_centers(
    scored: DataFrame, k: int, alpha: float, keys: Sequence[str]
) -> DataFrame:
    candidates = scored.select(
        *keys, "_guess", "_chosen", "point_id", "features", "ball_weight"
    )
    order_by = [F.desc("ball_weight"), "point_id"]
    shortlist = top_n(
        candidates.filter(F.col("ball_weight") > 0),
        order_by,
        Limits.of(scored).top_rows,
        keys,
    )
    return apply_per_group(
        shortlist,
        keys,
        partial(_select_independent_centers, k=k, alpha=alpha),
        _CHOSEN_CENTERS_SCHEMA,
        ["rank"],
    )


def _select_independent_centers(shortlist: dict, k: int, alpha: float) -> dict:
    """Select balls by descending weight, skipping fully covered ones and stopping at the first possibly stale one."""
    ball_factor, cover_factor = radius_factors(alpha)
    features = shortlist["features"]
    radius = shortlist["_guess"][0]
    n_chosen = shortlist["_chosen"][0]
    indices = [0]
    min_distances = distances(features, features[0])
    while n_chosen + len(indices) < k:
        index = np.argmax(
            min_distances
            > (cover_factor - ball_factor) * (1 - _ROUNDING_TOLERANCE) * radius
        )
        if (
            min_distances[index]
            <= (cover_factor + ball_factor) * (1 + _ROUNDING_TOLERANCE) * radius
        ):
            break
        indices.append(index)
        np.minimum(
            min_distances, distances(features, features[index]), out=min_distances
        )
    selected = {
        name: shortlist[name][indices]
        for name in ("point_id", "features", "ball_weight")
    }
    return selected | {"center_id": n_chosen + np.arange(len(indices))}


def _update_coverage(
    state: DataFrame,
    centers: Measured,
    dimension: int,
    alpha: float,
    keys: Sequence[str],
) -> DataFrame:
    """Assign each uncovered position to the first new center that covers it, and invalidate affected ball weights."""
    ball_factor, cover_factor = radius_factors(alpha)
    centers_by_group = centers.frame.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("center_id", "features"))).alias(
            "_centers"
        )
    )
    center_distances = F.expr(
        f"transform(_centers, center -> {vector_distance_sql('features', 'center.features', dimension)})"
    )
    state = lookup_join(
        state, centers.derived(centers_by_group), keys, "left"
    ).withColumn("_apart", as_generated_column(center_distances))

    radius = F.col("_guess")
    min_distance = F.array_min("_apart")
    first_covering = F.array_position(
        F.transform("_apart", lambda dist: dist <= cover_factor * radius), True
    )
    return state.withColumns(
        {
            "center_id": F.coalesce(
                "center_id",
                (F.col("_chosen") + F.nullifzero(first_covering) - 1).cast("int"),
            ),
            "ball_weight": F.when(
                min_distance
                <= (cover_factor - ball_factor) * (1 - _ROUNDING_TOLERANCE) * radius,
                0,
            )
            .when(
                min_distance
                <= (cover_factor + ball_factor) * (1 + _ROUNDING_TOLERANCE) * radius,
                None,
            )
            .otherwise(F.col("ball_weight")),
            "_nearby": F.coalesce(
                min_distance
                <= (cover_factor + 2 * ball_factor)
                * (1 + 2 * _ROUNDING_TOLERANCE)
                * radius,
                F.lit(False),
            ),
            "_chosen": F.col("_chosen") + F.coalesce(F.array_size("_apart"), F.lit(0)),
        }
    ).drop("_centers", "_apart")
