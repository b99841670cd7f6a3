"""Backfill an order-sensitive streaming job from a stored table that is not sorted by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from farreach.limits import require_integer
from farreach.streaming.job import StreamJob

_INBOX_DIR = "backfill/inbox"
_STAGING_DIR = "backfill/waiting"
_MIN_ROWS_PER_FILE = 50_000


def assign_deliveries(df: DataFrame, arrival_col: str, deliveries: int) -> DataFrame:
    """Add a zero-based ``delivery`` column that splits the range of ``arrival_col`` into equal-width buckets."""
    require_integer("deliveries", deliveries, 1)
    is_date = isinstance(df.schema[arrival_col].dataType, DateType)
    arrival_time = (F.unix_date(arrival_col) if is_date else F.col(arrival_col)).cast(
        "double"
    )
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    if min_time == max_time:
        return df.withColumn("delivery", F.lit(0))
    bucket = F.floor((arrival_time - min_time) / (max_time - min_time) * deliveries)
    return df.withColumn("delivery", F.least(bucket, F.lit(deliveries - 1)).cast("int"))


def backfill(
    job: StreamJob, df: DataFrame, arrival_col: str, deliveries: int = 3
) -> DataFrame:
    """Replay a table through a job in ``arrival_col`` order and return the job's result.

    The rows are staged, then moved to an inbox directory one ``delivery`` partition at a time, so that each becomes
    one micro-batch. An interrupted backfill resumes from the job's checkpoint. If order does not matter, use
    ``stream_table`` to avoid the copy.
    """
    store = job.folder
    if not store.has(_STAGING_DIR):
        deliveries_df = assign_deliveries(df, arrival_col, deliveries)
        # Cap the file size: a table sorted by arrival would yield few files per delivery, and so few tasks per batch.
        rows_per_file = max(
            _MIN_ROWS_PER_FILE,
            df.count() // (deliveries * job.spark.sparkContext.defaultParallelism),
        )
        store.write(
            _STAGING_DIR, deliveries_df, ["delivery"], maxRecordsPerFile=rows_per_file
        )

    stream_df = job.spark.readStream.schema(df.schema).parquet(
        store.subfolder(_INBOX_DIR), recursiveFileLookup=True
    )
    pending_deliveries = [
        name.removeprefix("delivery=")
        for name in store.children(_STAGING_DIR)
        if name.startswith("delivery=")
    ]
    with job.running(stream_df) as process_available:
        process_available()
        for delivery in sorted(pending_deliveries, key=int):
            store.move(
                f"{_STAGING_DIR}/delivery={delivery}", f"{_INBOX_DIR}/{delivery}"
            )
            process_available()
    return job.result()
