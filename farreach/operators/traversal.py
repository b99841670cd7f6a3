"""Farthest-first traversal (Gonzalez, 1985) for groups of any size, and the coresets built from it."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.kernels.geometry import aggregate_by_group
from farreach.kernels.traversal import farthest_first_traversal, weighted_picks
from farreach.limits import Limits, require_integer
from farreach.lineage import iter_loop_checkpointers, measure
from farreach.operators.blocks import (
    PACKED_COLUMNS,
    apply_per_block,
    rows_per_block,
    pack_by_shard,
    pack_within_partitions,
)
from farreach.operators.grouped import apply_per_chunk, apply_per_group
from farreach.operators.points import (
    bucketize,
    drop_null_keys,
    split_by_size,
    valid_points,
    with_valid_weights,
)
from farreach.operators.skew import lookup_join

_PICKS_SCHEMA = "pick int, point_id long, features array<double>, gap double, weight long, reach double"

# Blocks are hashed into lanes (pre-aggregation buckets), and each lane keeps only its best candidate per step.
_MIN_LANES = 8
_MAX_LANES = 256
_NOT_IN_TRAVERSAL = -1


def farthest_first(
    points: DataFrame, k: int, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Select up to ``k`` centers per group: the first point, then repeatedly the point farthest from all centers.

    Ties are broken by lowest ``point_id``, and selection stops once every distinct position has been selected.
    The result is exact and does not depend on how the input is partitioned.

    Returns:
        The keys; ``pick`` (0-based), ``point_id`` and ``features``; ``gap``, the distance to the nearest earlier
        center; ``weight``, the count (or total ``weight``) of the points assigned to the center; and ``reach``,
        the maximum distance to an assigned point, plus that point's own ``reach`` if the input is a coreset.
    """
    require_integer("k", k, 1)
    return farthest_first_by_size(points, [k], dimension, keys).drop("size")


def farthest_first_by_size(
    points: DataFrame, sizes: Sequence[int], dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Run ``farthest_first`` for each of ``sizes`` with one shuffle of the points, labeling results by ``size``."""
    points = _traversal_input(points, keys)
    results = []
    if keys:
        task_points = Limits.of(points).task_points(dimension)
        small_groups, large_groups = split_by_size(
            points, dimension, keys, task_points, rows_per_block(points, dimension)
        )
        traverse_fn = partial(_picks_of_each_size, sizes=sizes)
        results.append(
            apply_per_group(
                small_groups,
                keys,
                traverse_fn,
                f"{_PICKS_SCHEMA}, size long",
                ["point_id"],
            )
        )
        blocks = None if large_groups is None else pack_by_shard(large_groups, keys)
    else:
        blocks = pack_within_partitions(valid_points(points, dimension), dimension)
    if blocks is not None:
        results += [
            _traverse_blocks(blocks, size, keys).selectExpr("*", f"{size}L AS size")
            for size in sizes
        ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "gap", F.expr("if(pick > 0, gap, NULL)")
    )


def weighted_coreset(
    points: DataFrame,
    size: int,
    n_buckets: int,
    dimension: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Bucket each group by ``point_id`` and select up to ``size`` weighted farthest-first centers per bucket."""
    return farthest_first(
        bucketize(points, n_buckets), size, dimension, [*keys, "bucket"]
    )


def select_representatives(
    points: DataFrame, size: int, dimension: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Select up to ``size`` weighted representatives per group, in one pass and without shuffling the points.

    Each chunk is traversed within its partition, and the selected points are traversed again. Every point is then
    within ``reach`` of its representative, at most four times the optimal radius for ``size`` centers. Unlike
    ``farthest_first``, the result depends on the physical layout of the input.
    """
    require_integer("size", size, 1)
    traverse_fn = partial(weighted_picks, size=size)
    chunk_rows = max(2 * size, rows_per_block(points, dimension))
    local_centers = measure(
        apply_per_chunk(
            _traversal_input(points, keys),
            keys,
            traverse_fn,
            _PICKS_SCHEMA,
            chunk_rows,
            ["point_id"],
        )
    )
    if local_centers.rows > Limits.of(points).task_points(dimension):
        return farthest_first(local_centers.frame, size, dimension, keys).fillna(
            np.inf, "gap"
        )
    return apply_per_group(
        local_centers.frame, keys, traverse_fn, _PICKS_SCHEMA, ["point_id"]
    )


def _traversal_input(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "weight" in points.columns:
        points = with_valid_weights(points)
    return drop_null_keys(points, keys).select(
        *keys, *[name for name in PACKED_COLUMNS if name in points.columns]
    )


def _picks_of_each_size(group: dict, sizes: Sequence[int]) -> dict:
    traversals = [weighted_picks(group, size) for size in sizes]
    columns = {
        name: np.concatenate([traversal[name] for traversal in traversals])
        for name in traversals[0]
    }
    return columns | {
        "size": np.repeat(sizes, [len(traversal["pick"]) for traversal in traversals])
    }


def _traverse_blocks(blocks: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """Traverse groups that span many blocks by proposing a full traversal and verifying it against each block.

    In each pass, every block replays the proposed traversal (``route``) and emits its farthest point per step as
    a candidate. If the best candidate matches the proposal at every step, the proposal is exact. Otherwise a
    traversal of the candidates becomes the next proposal, which is correct for at least one more step. All ``k``
    centers usually converge in a few passes, whereas selecting one at a time would take ``k`` passes.
    """
    n_lanes = max(_MIN_LANES, min(_MAX_LANES, Limits.of(blocks).task_rows // (2 * k)))
    pending_blocks = blocks.withColumn("route", F.lit(b""))
    previous_candidates = None
    results = []
    for checkpointer in iter_loop_checkpointers():
        candidates = apply_per_block(
            pending_blocks,
            keys,
            partial(_select_block_candidates, size=k),
            f"{_PICKS_SCHEMA}, block long",
        )
        farthest = F.min(
            F.struct((-F.col("gap")).alias("shortfall"), "point_id", "features", "gap")
        )
        candidates = (
            candidates.groupBy(
                *keys, "pick", F.pmod(F.xxhash64("block"), F.lit(n_lanes))
            )
            .agg(
                farthest.alias("best"),
                F.sum("weight").alias("weight"),
                F.max("reach").alias("reach"),
            )
            .select(
                *keys,
                "pick",
                "best.point_id",
                "best.features",
                "best.gap",
                "weight",
                "reach",
            )
            .withColumn("fresh", F.lit(True))
        )
        if previous_candidates is not None:
            candidates = candidates.unionByName(
                previous_candidates.withColumn("fresh", F.lit(False))
            )
        schema = f"{_PICKS_SCHEMA}, route binary, settled boolean"
        proposals = apply_per_group(
            candidates,
            keys,
            partial(_propose_traversal, size=k, spares=k * n_lanes),
            schema,
        )
        metrics = {
            "open": F.count_if(~F.col("settled")),
            "route_bytes": F.sum(F.length("route") + 64),
        }
        proposals = measure(proposals, checkpointer, **metrics)
        results.append(proposals.frame.filter("settled").drop("route", "settled"))
        if not proposals.figures["open"]:
            break
        unconverged = proposals.frame.filter("NOT settled")
        routes = unconverged.filter(F.col("pick") == 0).select(*keys, "route")
        pending_blocks = lookup_join(
            blocks, proposals.derived(routes, proposals.figures["route_bytes"]), keys
        )
        previous_candidates = unconverged.drop("route", "settled")
    return reduce(DataFrame.unionByName, results)


def _select_block_candidates(block: dict, size: int) -> dict:
    steps = np.frombuffer(block["route"]).reshape(-1, block["features"].shape[1] + 1)
    return weighted_picks(block, size, [(step[:-1], step[-1]) for step in steps]) | {
        "block": block["point_id"][0]
    }


def _propose_traversal(rows: dict, size: int, spares: int) -> dict:
    """Traverse a group's candidates. If not converged, also keep up to ``spares`` farthest unselected candidates."""
    ids, first_indices = np.unique(rows["point_id"], return_index=True)
    features = np.asfortranarray(rows["features"][first_indices])
    selected, gaps, _, distances = farthest_first_traversal(features, size)
    is_new = rows["fresh"]
    was_proposed = ~is_new & (rows["pick"] != _NOT_IN_TRAVERSAL)
    if np.array_equal(
        ids[selected],
        rows["point_id"][was_proposed][rows["pick"][was_proposed].argsort()],
    ):
        return {
            "pick": np.arange(len(selected)),
            "point_id": ids[selected],
            "features": features[selected],
            "gap": gaps,
            "weight": aggregate_by_group(
                rows["pick"][is_new], rows["weight"][is_new], len(selected)
            ),
            "reach": aggregate_by_group(
                rows["pick"][is_new], rows["reach"][is_new], len(selected), np.maximum
            ),
            "route": np.full(len(selected), None),
            "settled": True,
        }
    retained = np.concatenate(
        [selected, np.setdiff1d(np.argsort(-distances)[:spares], selected)]
    )
    pick = np.arange(len(retained))
    route = np.full(len(retained), None)
    pick[len(selected) :], route[0] = (
        _NOT_IN_TRAVERSAL,
        np.column_stack([features[selected], gaps]).tobytes(),
    )
    placeholders = {"gap": 0.0, "weight": 0, "reach": 0.0}
    return {
        "pick": pick,
        "point_id": ids[retained],
        "features": features[retained],
        "route": route,
        "settled": False,
    } | placeholders
