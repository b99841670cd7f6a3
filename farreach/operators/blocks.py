"""Points packed into blocks for multi-pass algorithms.

A block is a single row that stores a few thousand points as binary columns. Scanning checkpointed blocks avoids
Parquet decoding, validation and row-by-row serialization to Python.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from farreach.limits import Limits
from farreach.lineage import checkpoint
from farreach.operators.grouped import Step, apply_per_chunk, apply_per_group

PACKED_COLUMNS = {
    "point_id": np.int64,
    "features": np.float64,
    "weight": np.int64,
    "reach": np.float64,
}

# Keeps each block small enough to fit in the CPU cache.
_BLOCKS_PER_TASK = 32


def rows_per_block(points: DataFrame, dimension: int) -> int:
    """Return the number of points per block."""
    return max(2, Limits.of(points).task_points(dimension) // _BLOCKS_PER_TASK)


def pack_within_partitions(points: DataFrame, dimension: int) -> DataFrame:
    """Pack points into checkpointed blocks within their existing partitions, each block sorted by ``point_id``."""
    return checkpoint(
        apply_per_chunk(
            points,
            (),
            _pack,
            _packed_schema(points),
            rows_per_block(points, dimension),
            ["point_id"],
        )
    )


def pack_by_shard(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each ``shard`` of each group into one checkpointed block, sorted by ``point_id``."""
    return checkpoint(
        apply_per_group(
            points, [*keys, "shard"], _pack, _packed_schema(points), ["point_id"]
        ).drop("shard")
    )


def apply_per_block(
    blocks: DataFrame, keys: Sequence[str], func: Step, schema: str
) -> DataFrame:
    """Apply ``func`` to the points of each block. Any columns added to a block are passed as scalars."""
    return apply_per_chunk(
        blocks, keys, lambda row: func(_unpack(row)), schema, chunk_rows=1
    )


def _packed_schema(points: DataFrame) -> str:
    return ", ".join(
        f"{name} binary" for name in PACKED_COLUMNS if name in points.columns
    )


def _pack(block: dict) -> dict:
    packed = {
        name: values.astype(PACKED_COLUMNS[name], copy=False).tobytes("F")
        for name, values in block.items()
    }
    return {name: np.array([values], dtype=object) for name, values in packed.items()}


def _unpack(row: dict) -> dict:
    block = {name: values[0] for name, values in row.items()}
    block |= {
        name: np.frombuffer(block[name], dtype)
        for name, dtype in PACKED_COLUMNS.items()
        if name in block
    }
    return block | {
        "features": block["features"].reshape((len(block["point_id"]), -1), order="F")
    }
