"""Base class and helpers for streaming jobs: output directory, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farreach.sources.store import JobFolder

# Unbounded state, such as deduplication keys, outgrows the heap, so default to RocksDB unless the session overrides it.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs over a streaming DataFrame. Recreating a job with the same output directory resumes it."""

    def __init__(self, spark: SparkSession, output: str, **job_params: object):
        self.spark = spark
        self.folder = JobFolder(spark, output, job=type(self).__name__, **job_params)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, **trigger_options: object
    ) -> list[StreamingQuery]:
        """Start the job's queries, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        queries = []
        settings = dict(STATE_STORE_CONF)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each shuffle partition has its own state store, and Spark's default count is sized for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _apply_default_settings(self.spark, settings):
            for name, writer in self.writers(stream_df).items():
                writer = writer.option(
                    "checkpointLocation", self.folder.path(f"_checkpoints/{name}")
                )
                queries.append(
                    (
                        writer.trigger(**trigger_options) if trigger_options else writer
                    ).start()
                )
        return queries

    @contextmanager
    def running(self, stream_df: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the job inside a ``with`` block, yielding a function that waits until all available data is processed."""
        queries = self.start(stream_df)

        def process_available() -> None:
            # Wait twice: the first call can return after a source poll that started before the latest data arrived.
            for query in 2 * queries:
                query.processAllAvailable()

        try:
            yield process_available
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def build_foreach_batch_writer(
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], bool],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer around ``write_batch``, which returns False if it skipped a replayed batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_id, batch_df):
            # A replayed batch must still be evaluated, or the state store would not commit its version.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session, so that queries copy them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
