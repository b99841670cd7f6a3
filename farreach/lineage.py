"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farreach.limits import Limits

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="farreach-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``frame`` and return it. In loops, use ``iter_loop_checkpointers``."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def as_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to compressed Parquet and read it back, so downstream steps benefit from column pruning."""
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def iter_loop_checkpointers() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Return an infinite iterator of functions that materialize a loop's state, one per iteration.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies. In a loop the estimate soon has
    millions of digits and stalls query planning, so every third iteration writes Parquet to reset it to the true size.
    """
    return cycle([checkpoint, checkpoint, as_table])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class Measured(NamedTuple):
    """A materialized DataFrame with the metrics observed while it was written."""

    frame: DataFrame
    rows: int
    size: int
    figures: dict

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= Limits.of(self.frame).broadcast_bytes

    def derived(self, frame: DataFrame, size: int | None = None) -> "Measured":
        """Reuse these metrics for a cheap derived view known to be no larger than this table, or ``size`` bytes."""
        return self._replace(frame=frame, size=self.size if size is None else size)


def measure(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> Measured:
    """Materialize ``frame`` with ``store``, collecting its row count, byte size and any ``metrics`` in one pass."""
    row_size = " + ".join(
        [
            "8L",
            *(_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema),
        ]
    )
    totals = [F.expr("count(*) AS _rows"), F.expr(f"sum({row_size}) AS _size")]
    observation = Observation()
    stored_df = store(
        frame.observe(
            observation,
            *totals,
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    observed = observation.get
    return Measured(
        stored_df, observed.pop("_rows"), observed.pop("_size") or 0, observed
    )


def _size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if not isinstance(dtype, ArrayType):
        return "8L"
    if isinstance(dtype.elementType, NumericType):
        return f"24L + 8L * coalesce(array_size({expr}), 0)"
    return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {_size_sql('item', dtype.elementType)}), 0)"
