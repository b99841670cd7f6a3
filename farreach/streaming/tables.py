"""Run a streaming job over a stored table when row order does not matter."""

import math
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame

from farreach.limits import require_integer
from farreach.sources.text import stream_lines
from farreach.streaming.job import StreamJob

_SOURCE_PARTS_DIR = "source_parts"


def stream_table(
    job: StreamJob, path: str, schema: str, n_batches: int = 3, as_text: bool = False
) -> DataFrame:
    """Stream a Parquet table through a job in about ``n_batches`` micro-batches and return the job's result.

    A directory is read once, in place, and later calls read only new files. Micro-batches consist of whole files,
    so a single-file table is first split into part files. With ``as_text``, a table of archived lines is written
    out as text files, which are then streamed.
    """
    require_integer("batches", n_batches, 1)
    source_df = job.spark.read.schema(schema).parquet(path)
    files = source_df.inputFiles()
    n_files = len(files)
    is_single_file = len(files) == 1 and basename(unquote(files[0])) == basename(path)
    if as_text or is_single_file:
        if not job.folder.has(_SOURCE_PARTS_DIR):
            staging_df, file_format = (
                (source_df.select("line"), "text")
                if as_text
                else (source_df, "parquet")
            )
            job.folder.write(
                _SOURCE_PARTS_DIR,
                staging_df,
                format=file_format,
                maxRecordsPerFile=math.ceil(source_df.count() / n_batches),
            )
        path = job.folder.path(_SOURCE_PARTS_DIR)
        n_files = sum(
            name.startswith("part-") for name in job.folder.children(_SOURCE_PARTS_DIR)
        )

    options = {"maxFilesPerTrigger": str(max(math.ceil(n_files / n_batches), 1))}
    if as_text:
        job.catch_up(stream_lines(job.spark, path, lineSep="\n", **options))
    else:
        job.catch_up(
            job.spark.readStream.schema(schema).options(**options).parquet(path)
        )
    return job.result()
