"""Jobs that load raw text into typed tables and quarantine malformed lines."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.limits import require_non_empty_string
from farreach.operators.points import bucketize, with_unit_weights
from farreach.sources.fingerprint import compute_fingerprint
from farreach.sources.store import JobFolder
from farreach.sources.text import (
    INVOICE_FIELDS,
    assign_point_ids,
    parse_invoice_lines,
    parse_point_lines,
    read_lines,
)


class MalformedLinesError(ValueError):
    """Raised in strict mode when the input contains malformed lines."""


class SortedLines(NamedTuple):
    """The persisted result of a text load. Every input line is in exactly one of the two DataFrames."""

    loaded: DataFrame
    quarantined: DataFrame


def load_with_quarantine(
    store: JobFolder,
    parse_fn: Callable[[], DataFrame],
    columns: Sequence[str],
    strict: bool,
) -> SortedLines:
    """Parse the input once into ``lines/status=loaded`` and ``lines/status=quarantined``.

    A strict run then fails if anything was quarantined, leaving the bad lines there to be looked at.
    """

    def build_lines() -> DataFrame:
        is_valid = F.col("reason").isNull()
        return parse_fn().select(
            "line_id",
            "file_name",
            *[F.when(is_valid, F.col(name)).alias(name) for name in columns],
            F.when(~is_valid, F.col("line")).alias("line"),
            "reason",
            F.when(is_valid, "loaded").otherwise("quarantined").alias("status"),
        )

    lines_df = store.table("lines", build_lines, ["status"])
    quarantined_df = lines_df.filter(F.col("status") == "quarantined").select(
        "line_id", "file_name", "line", "reason"
    )
    if strict and (sample_row := quarantined_df.first()):
        raise MalformedLinesError(
            f"{quarantined_df.count()} bad lines, such as {sample_row.line!r} in {sample_row.file_name} ({sample_row.reason});"
            f" see {store.path('lines/status=quarantined')}"
        )
    return SortedLines(
        lines_df.filter(F.col("status") == "loaded").select(
            "line_id", "file_name", *columns
        ),
        quarantined_df,
    )


def load_invoices(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    line_format: str = "text",
    fields: Sequence[str] = INVOICE_FIELDS,
) -> SortedLines:
    """Load the given ``fields`` of a purchase log into a typed table. If ``fields`` is empty, only validate the log."""
    require_non_empty_string("source", source)
    store = JobFolder(
        spark, output, job="load-invoices", source=source, fields=list(fields)
    )
    return load_with_quarantine(
        store,
        lambda: parse_invoice_lines(read_lines(spark, source, line_format)),
        fields,
        strict,
    )


def load_points(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    line_format: str = "text",
) -> SortedLines:
    """Load point files of any dimension into the ``points`` table, with IDs in input order and unit weights."""
    require_non_empty_string("source", source)
    store = JobFolder(spark, output, job="load-points", source=source)
    load_result = load_with_quarantine(
        store,
        lambda: parse_point_lines(read_lines(spark, source, line_format)),
        ["features"],
        strict,
    )

    def build_points() -> DataFrame:
        points_df = assign_point_ids(load_result.loaded).select(
            "line_id", "file_name", "point_id", "features"
        )
        return with_unit_weights(
            points_df.withColumn("dimension", F.array_size("features"))
        )

    return load_result._replace(loaded=store.table("points", build_points))


def write_bucketed_points(
    points_df: DataFrame, output: str, n_buckets: int
) -> DataFrame:
    """Write points with unit weights, partitioned by bucket so that later runs can read individual buckets.

    Fails if the output directory already holds different points.
    """
    bucketed_df = with_unit_weights(bucketize(points_df, n_buckets)).select(
        "point_id", "bucket", "features", "weight"
    )
    store = JobFolder(
        points_df.sparkSession,
        output,
        job="bucketize",
        source=compute_fingerprint(bucketed_df),
        n_buckets=n_buckets,
    )
    # Rebalance to write a few evenly sized files and split skewed buckets across tasks.
    return store.table(
        "points", lambda: bucketed_df.hint("rebalance", "bucket"), ["bucket"]
    )
