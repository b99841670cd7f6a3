"""Parquet output storage for resumable jobs.

A table is written to a staging directory and renamed into place, so the commit is atomic, and a committed table
is never overwritten. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farreach.limits import require_non_empty_string

BATCHES_BETWEEN_COMPACTIONS = 16

_ARGUMENTS_FILE = "_arguments.json"
_SCHEMA_FILE = "_schema.json"
_COMPLETE_STATE = "_COMPLETE_STATE"

_log = logging.getLogger(__name__)


class JobFolder:
    """A job's output directory. Persists the job's arguments and raises ValueError if reused with different ones."""

    def __init__(self, spark: SparkSession, path: str, **arguments: object):
        require_non_empty_string("output folder", path)
        self.spark, self.root = spark, path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        requested_args = json.dumps(arguments, sort_keys=True)
        if not self.has(_ARGUMENTS_FILE):
            staging_file = self._staging_name()
            self._write_text(staging_file, requested_args)
            self.move(staging_file, _ARGUMENTS_FILE)
        elif (stored_args := self._read_text(_ARGUMENTS_FILE)) != requested_args:
            raise ValueError(
                f"{path} holds results for {stored_args}, not for {requested_args}; choose another folder"
            )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._located(name))

    def subfolder(self, name: str) -> str:
        """Return the path of a subdirectory, creating it if needed."""
        self._files.mkdirs(self._located(name))
        return self.path(name)

    def children(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._located(name))
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises OSError if the target exists or the rename fails."""
        target = self._located(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._located(name), target
        ):
            raise OSError(f"could not publish {self.path(new_name)}")

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        marker: str | None = None,
        **options: object,
    ) -> None:
        """Write a new table atomically, with an optional empty ``marker`` file. ``options`` go to DataFrameWriter."""
        staging_dir = self._staging_name()
        df.write.partitionBy(*partition_by).format("parquet").save(
            self.path(staging_dir), **options
        )
        self._write_text(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        if marker:
            self._write_text(f"{staging_dir}/{marker}", "")
        self.move(staging_dir, name)
        _log.info("stored %s", self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a committed table with the schema it was written with, even if it is empty."""
        schema = StructType.fromJson(
            json.loads(self._read_text(f"{name}/{_SCHEMA_FILE}"))
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Run a resumable step: build and write the table unless an earlier run committed it, then read it."""
        if self.has(name):
            _log.info("reusing %s from an earlier run", self.path(name))
        else:
            self.write(name, build_fn(), partition_by)
        return self.read(name)

    def _located(self, name: str):
        return self._hadoop_path(self.path(name))

    def _staging_name(self) -> str:
        return f"_staging/{uuid.uuid4().hex}"

    def _write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._located(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _read_text(self, name: str) -> str:
        stream = self._files.open(self._located(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class BatchTable:
    """An incrementally updated table, stored as one ``batch=<n>`` partition per batch.

    Writes are idempotent: writing a batch again is a no-op that returns False. ``read(before=n)`` always returns the
    snapshot that batch ``n`` originally read. Together these make it safe to replay a batch after a restart.
    """

    def __init__(
        self, store: JobFolder, name: str, schema: str, keys: Sequence[str] = ()
    ):
        self.folder = store
        self.name = name
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = self.folder.children(self.name)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def has_finished(self, batch: int, begun_in: "BatchTable") -> bool:
        """Check whether a batch is finished, for a job that writes each batch to ``begun_in`` first and here last.

        Raises ValueError if a new batch is older than a stored one or would skip an unfinished one.
        """
        finished_batches = self.batches()
        if batch in finished_batches:
            return True
        for started_batch in begun_in.batches():
            if started_batch > batch or (
                started_batch < batch and started_batch not in finished_batches
            ):
                raise ValueError(
                    f"batch {batch} is out of order: batch {started_batch} is later or unfinished"
                )
        return False

    def append(
        self, batch: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append ``df`` as a new batch."""
        return self._store(batch, df, partition_by)

    def replace(self, batch: int, df: DataFrame) -> bool:
        """Write ``df`` as a full snapshot that supersedes all earlier batches."""
        return self._store(batch, df, marker=_COMPLETE_STATE)

    def upsert(self, batch: int, df: DataFrame) -> bool:
        """Upsert rows by key. Only ``df`` is written, except when periodic compaction writes a full snapshot."""
        prior_batches = self._live_batches(batch)
        if len(prior_batches) < BATCHES_BETWEEN_COMPACTIONS:
            return self._store(batch, df)
        updates_df = df.select(*self.schema.names, F.lit(batch).alias("batch"))
        return self.replace(
            batch, self._latest(updates_df.unionByName(self._scan(prior_batches)))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to batch ``before``."""
        live_batches = self._live_batches(before)
        df = self._scan(live_batches)
        return (self._latest(df) if self.keys and len(live_batches) > 1 else df).select(
            *self.schema.names
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([batch]).select(*self.schema.names)

    def _part(self, batch: int) -> str:
        return f"{self.name}/batch={batch}"

    def _store(
        self,
        batch: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        marker: str | None = None,
    ) -> bool:
        if self.folder.has(self._part(batch)):
            return False
        typed_df = df.selectExpr(
            *[
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
        )
        self.folder.write(self._part(batch), typed_df, partition_by, marker)
        return True

    def _live_batches(self, before: int | None) -> list[int]:
        live_batches = []
        for batch in self._newest_first(before):
            live_batches.append(batch)
            if self.folder.has(f"{self._part(batch)}/{_COMPLETE_STATE}"):
                break
        return live_batches

    def _newest_first(self, before: int | None) -> Iterator[int]:
        # Probe consecutive batch ids first to avoid a directory listing, which gets slower as batches accumulate.
        while before is not None and self.folder.has(self._part(before - 1)):
            before -= 1
            yield before
        yield from (
            batch
            for batch in reversed(self.batches())
            if before is None or batch < before
        )

    def _scan(self, batches: list[int]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            StructType([*self.schema]).add("batch", "long")
        )
        if batches:
            reader = reader.option("basePath", self.folder.path(self.name))
        return reader.parquet(
            *[self.folder.path(self._part(batch)) for batch in batches]
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *[F.max_by(name, "batch").alias(name) for name in value_cols]
        )
