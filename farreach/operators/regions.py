"""Exact shuffle-based nearest-center assignment for center tables that are too large to broadcast."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.kernels.kdtree import CenterTree, find_nearest_centers
from farreach.limits import Limits
from farreach.operators.grouped import extend_per_group, to_numpy
from farreach.operators.skew import salt_join_keys, split_skewed_groups
from farreach.operators.small_centers import (
    broadcast_capacity,
    iter_group_indices,
    build_trees_by_group,
)

_REGIONS_PER_TASK = 8
_SAMPLES_PER_REGION = 64


def nearest_by_region(
    points: DataFrame,
    centers: DataFrame,
    dimension: int,
    keys: Sequence[str],
    excluding: str | None,
) -> DataFrame:
    """Find each point's nearest center by searching every spatial region that may contain it.

    A group whose centers fit in one task forms a single region. ``centers`` is scanned several times.
    """
    region_rows = max(2, Limits.of(points).task_points(dimension) // _REGIONS_PER_TASK)
    trees = _build_region_trees(centers, dimension, keys, region_rows)
    region_points = points.withColumn(
        "_region",
        F.explode(_candidate_regions(trees, keys, excluding)) if trees else F.lit(0),
    )
    region_centers = centers.withColumn(
        "_region", _primary_region(trees, keys) if trees else F.lit(0)
    )
    region_points, region_centers, tile_keys = salt_join_keys(
        region_points, region_centers, [*keys, "_region"], region_rows
    )

    combined = region_points.selectExpr(
        "*", "false AS _is_center", f"{excluding or '0L'} AS _id"
    ).unionByName(
        region_centers.selectExpr(
            *tile_keys, "features", "true AS _is_center", "center_id AS _id"
        ),
        allowMissingColumns=True,
    )
    search_fn = partial(_search_region, excluding=bool(excluding))
    assigned = extend_per_group(
        combined,
        tile_keys,
        ["features", "_is_center", "_id"],
        search_fn,
        "center_id long, distance double",
    )
    assigned = assigned.filter(~F.isnan("distance")).select(
        *points.columns, "center_id", "distance"
    )
    if not trees:
        return assigned
    nearest = F.min_by(F.struct("*"), F.struct("distance", "center_id"))
    return (
        assigned.groupBy(*keys, "point_id")
        .agg(nearest.alias("_best"))
        .select("_best.*")
    )


def _build_region_trees(
    centers: DataFrame, dimension: int, keys: Sequence[str], region_rows: int
) -> dict[tuple, CenterTree]:
    """Build a k-d tree over sampled centers for each group larger than ``region_rows``. Each leaf is a region.

    Sampling only affects load balancing. A region that is still too large is later split into tiles.
    """
    _, skewed_centers = split_skewed_groups(centers, keys, region_rows)
    if skewed_centers is None:
        return {}
    n_centers = skewed_centers.count()
    capacity = broadcast_capacity(centers, dimension)
    n_regions = 4 * n_centers // region_rows
    leaf_size = max(
        2, min(_SAMPLES_PER_REGION, region_rows // 4, capacity // (2 * n_regions))
    )
    fraction = min(1.0, min(n_regions * leaf_size, capacity / 2) / n_centers)
    return build_trees_by_group(
        skewed_centers.sample(fraction=fraction, seed=0).limit(capacity).toArrow(),
        keys,
        leaf_size,
    )


def _primary_region(trees: dict[tuple, CenterTree], keys: Sequence[str]) -> Column:
    @F.arrow_udf("long")
    def find_region(features: pa.Array, *group_columns: pa.Array) -> pa.Array:
        coords = to_numpy(features)
        regions = np.zeros(len(features), dtype=np.int64)
        for group, indices in iter_group_indices(group_columns, len(features)):
            if group in trees:
                regions[indices] = trees[group].home_leaf(coords[indices])
        return pa.array(regions)

    return find_region("features", *keys)


def _candidate_regions(
    trees: dict[tuple, CenterTree], keys: Sequence[str], excluding: str | None
) -> Column:
    """Return the regions that are no farther from a point than its nearest sampled center."""

    @F.arrow_udf("array<long>")
    def find_candidates(
        features: pa.Array, excluded_ids: pa.Array, *group_columns: pa.Array
    ) -> pa.Array:
        coords, matches = to_numpy(features), []
        for group, indices in iter_group_indices(group_columns, len(features)):
            if group in trees:
                _, radius = trees[group].nearest(
                    coords[indices],
                    to_numpy(excluded_ids)[indices] if excluding else None,
                )
                query_indices, regions = trees[group].leaves_within(
                    coords[indices], np.where(np.isnan(radius), np.inf, radius)
                )
                matches.append((indices[query_indices], regions))
            else:
                matches.append((indices, np.zeros_like(indices)))
        indices, regions = map(np.concatenate, zip(*matches))
        offsets = np.concatenate([[0], np.bincount(indices).cumsum()]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, regions[np.argsort(indices, kind="stable")]
        )

    return find_candidates.asNondeterministic()(
        "features", excluding or F.lit(0), *keys
    )


def _search_region(rows: dict, excluding: bool) -> dict:
    """Assign each point in a region to its nearest center there. Unassigned rows get a NaN distance."""
    features = rows["features"]
    ids = rows["_id"]
    is_center = rows["_is_center"]
    center_ids = np.zeros(len(ids), dtype=np.int64)
    distances = np.full(len(ids), np.nan)
    is_point = ~is_center
    if is_point.any() and is_center.any():
        excluded_ids = ids[is_point] if excluding else None
        center_ids[is_point], distances[is_point] = find_nearest_centers(
            features[is_point], ids[is_center], features[is_center], excluded_ids
        )
    return {"center_id": center_ids, "distance": distances}
