"""Size checks and search trees for center tables that are small enough to broadcast."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farreach.kernels.kdtree import LEAF_SIZE, CenterTree
from farreach.limits import Limits
from farreach.operators.grouped import to_numpy

# A search tree stores about three copies of each id and coordinate.
_BYTES_PER_VALUE = 24


def broadcast_capacity(centers: DataFrame, dimension: int) -> int:
    """Return the maximum number of centers that fit within the broadcast size limit."""
    return Limits.of(centers).broadcast_bytes // (_BYTES_PER_VALUE * (dimension + 1))


def collect_if_small(centers: DataFrame, dimension: int) -> pa.Table | None:
    """Collect the centers as an Arrow table, or return None if they are too large to broadcast."""
    capacity = broadcast_capacity(centers, dimension)
    table = centers.limit(capacity + 1).toArrow()
    return table if len(table) <= capacity else None


def build_center_tree(centers: pa.Table, leaf_size: int = LEAF_SIZE) -> CenterTree:
    """Build a k-d tree from an Arrow table of centers."""
    return CenterTree(
        to_numpy(centers["center_id"]), to_numpy(centers["features"]), leaf_size
    )


def build_trees_by_group(
    centers: pa.Table, keys: Sequence[str], leaf_size: int = LEAF_SIZE
) -> dict[tuple, CenterTree]:
    """Build one k-d tree per group from an Arrow table of centers."""
    groups = iter_group_indices([centers[key] for key in keys], len(centers))
    return {
        group: build_center_tree(centers.take(indices), leaf_size)
        for group, indices in groups
    }


def iter_group_indices(
    key_columns: Sequence[pa.Array], n_rows: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the key values and row indices of each group in a batch."""
    if not key_columns:
        if n_rows:
            yield (), np.arange(n_rows)
        return
    key_names = [f"key{index}" for index in range(len(key_columns))]
    table = pa.table([*key_columns, np.arange(n_rows)], [*key_names, "row"])
    groups = table.group_by(key_names, use_threads=False).aggregate([("row", "list")])
    for group, indices in zip(groups.select(key_names).to_pylist(), groups["row_list"]):
        yield tuple(group.values()), indices.values.to_numpy()
