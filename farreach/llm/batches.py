"""Utilities for processing size-bounded Arrow batches of text as flat NumPy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Maximum tasks per stage. Beyond this, scheduling overhead outweighs the benefit, so tasks get larger instead.
MOST_TASKS = 100_000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Arrays derived from a text batch are many times its size. A row that exceeds the limit gets its own batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch. It must return the ``output_schema`` columns as arrays or lists."""
    return map_partitions(df, lambda batches: map(func, batches), output_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` consumes all batches of a partition and yields any number of results."""
    limit_arrow_batch_bytes(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, output_schema)


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets``. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all numeric lists and their offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values`` and ``offsets``. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its index within that segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by less than their last item's size."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


def hash_slices(
    view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte slices, given a ``sliding_uint64_view`` of the underlying data."""
    block_counts = (lengths + 7) // 8
    slice_idx, block_idx = segment_indices(block_counts)
    blocks = view[starts[slice_idx] + 8 * block_idx]
    offsets = sizes_to_offsets(block_counts)
    blocks[offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
    blocks = mix64(mix64(blocks) + block_idx.astype(np.uint64) * GOLDEN_RATIO_64)
    return mix64(np.add.reduceat(blocks, offsets[:-1]) + lengths.astype(np.uint64))


def hash_words(
    texts: pa.Array | pa.ChunkedArray, pattern: str
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts and return the 64-bit hash of each ASCII-lowercased word, plus per-text offsets.

    A word is a run of characters matching ``pattern``, which must match all non-ASCII characters.
    """
    data, offsets = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    word_byte_table = bytes(
        re.fullmatch(pattern, chr(byte)) is not None for byte in range(256)
    )
    in_word = np.frombuffer(
        b"\0" + lowered.translate(word_byte_table) + b"\0", dtype=bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return hash_slices(
        sliding_uint64_view(lowered), starts, ends - starts
    ), np.searchsorted(starts, offsets)
