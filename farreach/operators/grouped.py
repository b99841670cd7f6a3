"""Apply a NumPy function to each bounded-size group of a DataFrame.

This is similar to ``applyInArrow`` but converts many groups at a time, which matters when there are millions of
small groups. A ``Step`` function takes a group's columns as arrays (a vector column as one matrix) and returns its
output columns; all but the first may be scalars, which are repeated for each row. Key columns are passed through.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from farreach.operators.skew import repartition_for_compute

Step = Callable[[dict[str, np.ndarray]], dict]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Step,
    output_ddl: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Shuffle by ``keys`` and apply ``func`` to each complete group. The caller must bound the group sizes."""
    schema = _output_schema(df, keys, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield _run_step(table, keys, func, arrow_schema)

    return _sort_within_partitions(df, keys, order_by).mapInArrow(
        process_partition, schema
    )


def extend_per_group(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    func: Step,
    added_ddl: str,
) -> DataFrame:
    """Like ``apply_per_group``, but ``func`` reads only ``input_cols`` and its output is appended as new columns."""
    added_schema = StructType.fromDDL(added_ddl)
    arrow_fields = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            results = _apply_to_groups(
                table, _group_starts(table, keys), input_cols, func
            )
            for field in arrow_fields:
                values = np.concatenate([result[field.name] for result in results])
                table = table.append_column(field, _to_arrow(values, field.type))
            yield from table.to_batches()

    return _sort_within_partitions(df, keys).mapInArrow(
        process_partition, StructType([*df.schema, *added_schema])
    )


def apply_per_chunk(
    df: DataFrame,
    keys: Sequence[str],
    func: Step,
    output_ddl: str,
    chunk_rows: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Split each partition into chunks and apply ``func`` to each group within a chunk, without a shuffle."""
    schema = _output_schema(df, keys, output_ddl)
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in [*keys, *order_by]]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_chunks(batches, chunk_rows):
            yield _run_step(
                table.sort_by(sort_keys) if sort_keys else table,
                keys,
                func,
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array. Equal-length vectors become a column-major matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    if column.null_count or len(column.value_lengths().unique()) > 1:
        raise ValueError(
            "vectors are missing or of unequal length; pass the table through valid_points first"
        )
    return np.asfortranarray(column.flatten().to_numpy().reshape(len(column), -1))


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel(), arrow_type)


def _sort_within_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    df = repartition_for_compute(df, keys) if keys else df.repartition(1)
    return df.sortWithinPartitions(*keys, *order_by) if keys or order_by else df


def _output_schema(df: DataFrame, keys: Sequence[str], output_ddl: str) -> StructType:
    key_fields = [StructField(key, df.schema[key].dataType) for key in keys]
    return StructType(key_fields + StructType.fromDDL(output_ddl).fields)


def _group_starts(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(len(table), dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= to_numpy(pc.not_equal(table[key][1:], table[key][:-1]))
    return np.flatnonzero(is_start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables aligned to group boundaries."""
    buffer = []
    for batch in filter(len, batches):
        last_start = _group_starts(batch, keys)[-1]
        if last_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, rows_needed = [], chunk_rows
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.Table.from_batches([*buffer, batch[:rows_needed]])
            batch = batch[rows_needed:]
            buffer = []
            rows_needed = chunk_rows
        if len(batch):
            buffer.append(batch)
            rows_needed -= len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _apply_to_groups(
    table: pa.Table, starts: np.ndarray, input_cols: Sequence[str], func: Step
) -> list[dict]:
    columns = {name: to_numpy(table[name]) for name in input_cols}
    with np.errstate(over="ignore"):
        return [
            func({name: values[start:end] for name, values in columns.items()})
            for start, end in pairwise([*starts.tolist(), len(table)])
        ]


def _run_step(
    table: pa.Table, keys: Sequence[str], func: Step, schema: pa.Schema
) -> pa.RecordBatch:
    starts = _group_starts(table, keys)
    results = _apply_to_groups(
        table, starts, [name for name in table.column_names if name not in keys], func
    )
    row_counts = [len(next(iter(result.values()))) for result in results]
    arrays = [
        table[key].take(starts.repeat(row_counts)).combine_chunks() for key in keys
    ]
    for field in list(schema)[len(keys) :]:
        group_values = [result[field.name] for result in results]
        values = (
            np.repeat(group_values, row_counts)
            if np.isscalar(group_values[0])
            else np.concatenate(group_values)
        )
        arrays.append(_to_arrow(values, field.type))
    return pa.record_batch(arrays, schema=schema)
