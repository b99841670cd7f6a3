"""Command-line interface with one subcommand per job. Run ``python -m farreach --help`` to list them."""

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farreach.jobs import kcenter, loading, popularity, sites
from farreach.plans.catalogue import all_plans
from farreach.session import build_session
from farreach.sources.store import JobFolder
from farreach.sources.text import (
    LINE_FORMATS,
    audit_point_files,
    read_lines,
    stream_lines,
)
from farreach.streaming.clustering import RunningCenters, SlidingCenters
from farreach.streaming.job import StreamJob
from farreach.streaming.monitoring import OutlierAlerts
from farreach.streaming.purchases import LiveTopProducts

MAX_DISPLAY_ROWS = 50

_STREAM_POINTS_SCHEMA = "point_id long, seen_at timestamp_ntz, features array<double>"


def report_popularity(
    spark, partitions, top, country, source, output, *, strict, line_format
):
    """Report the most popular products in a raw purchase log, or list all products."""
    report = popularity.report_popularity(
        spark, source, output, partitions, top, country, strict, line_format
    )
    return [report.counts, report.products.orderBy("rank" if top else "list_position")]


def answer_popularity_requests(spark, requests, table, output):
    """Process a table of popularity requests against a table of invoice lines."""
    results_df = popularity.answer_popularity_requests(
        spark.read.parquet(requests), spark.read.parquet(table), output
    )
    return [results_df.orderBy("run_id", "list_position")]


def merge_delivery(spark, batch, table, output):
    """Merge one batch of invoice lines into the stored pair and popularity tables."""
    job = popularity.IncrementalPopularity(spark, output)
    job.apply(batch, spark.read.parquet(table))
    return [job.popularity.read().orderBy("popularity", ascending=False)]


def cluster_each_file(spark, source, k, z, output, *, dimension, strict, line_format):
    """Solve k-center with outliers for each point file, without coresets."""
    return [
        kcenter.cluster_each_file(
            spark, source, output, k, z, dimension, strict, line_format
        ).orderBy("file_name")
    ]


def cluster_each_set(spark, table, k, z, output, *, strict):
    """Solve k-center with outliers for each set_id in a table of points, without coresets."""
    return [
        kcenter.cluster_each_set(
            spark.read.parquet(table), output, k, z, strict=strict
        ).orderBy("file_name")
    ]


def cluster_all_files(
    spark, source, k, z, buckets, output, *, dimension, strict, line_format
):
    """Solve k-center with outliers using coresets, treating all point files as one dataset."""
    return [
        kcenter.cluster_all_files(
            spark, source, output, k, z, buckets, dimension, strict, line_format
        )
    ]


def answer_cluster_requests(spark, requests, table, dimension, output):
    """Cluster a table of points once for each row in a table of requests."""
    requests_df = spark.read.parquet(requests)
    points_df = spark.read.parquet(table)
    return [
        kcenter.answer_cluster_requests(
            requests_df, points_df, output, dimension
        ).orderBy("run_id")
    ]


def label_points(spark, table, dimension, k, z, buckets, output):
    """Cluster a table of points and label each with its center or as an outlier."""
    labels_df = kcenter.label_points(
        spark.read.parquet(table), output, k, z, buckets, dimension
    )
    return [
        labels_df.groupBy("is_outlier", "center_id")
        .count()
        .orderBy("is_outlier", "center_id")
    ]


def select_sites(spark, table, candidates, dimension, k, z, output):
    """Choose which candidate sites to open for a table of points, and assign every point."""
    sites.select_sites(
        spark.read.parquet(table),
        spark.read.parquet(candidates),
        output,
        k,
        z,
        dimension,
    )
    return [spark.read.parquet(f"{output}/plan").orderBy("site_id")]


def load_invoices(spark, source, output, *, strict, line_format):
    """Load a raw purchase log into a typed table and quarantine malformed lines."""
    return _summarize_load(
        loading.load_invoices(spark, source, output, strict, line_format)
    )


def load_points(spark, source, output, *, strict, line_format):
    """Load point files into a table of vectors with sequential IDs and quarantine malformed lines."""
    return _summarize_load(
        loading.load_points(spark, source, output, strict, line_format)
    )


def audit_points(spark, source, output, *, line_format):
    """Check each point file for malformed lines, inconsistent dimensions and duplicates."""
    audit_point_files(read_lines(spark, source, line_format)).write.parquet(output)
    return [spark.read.parquet(output).orderBy("is_clean", "file_name")]


def watch_top_products(spark, top, country, source, output, *, every):
    """Maintain a report of the most popular products from a stream of raw log files."""
    return _run_stream(
        LiveTopProducts(spark, output, top, country), stream_lines(spark, source), every
    )


def watch_centers(spark, table, dimension, k, z, output, *, days, every):
    """Maintain cluster centers for a streaming table of points."""
    if days:
        job = SlidingCenters(spark, output, k, z, dimension, days)
    else:
        job = RunningCenters(spark, output, k, z, dimension)
    return _run_stream(
        job, spark.readStream.schema(_STREAM_POINTS_SCHEMA).parquet(table), every
    )


def watch_outliers(spark, table, dimension, centers, radius, output, *, every):
    """Write an alert for each incoming point that is outside the radius of every center."""
    job = OutlierAlerts(spark, output, spark.read.parquet(centers), dimension, radius)
    return _run_stream(
        job, spark.readStream.schema(_STREAM_POINTS_SCHEMA).parquet(table), every
    )


def run_plan(spark, plan, data_dir, output):
    """Run a predefined analysis on a data directory and write its result and job tables."""
    store = JobFolder(spark, output, plan=plan, data_dir=data_dir)
    plan_fn = all_plans()[plan]
    plan_kwargs = (
        {"output": store.path("job")}
        if "output" in inspect.signature(plan_fn).parameters
        else {}
    )
    return [store.table("result", lambda: plan_fn(spark, data_dir, **plan_kwargs))]


# Command parameters map to CLI arguments, and keyword-only ones to options. Each command returns DataFrames to display.
COMMANDS = (
    report_popularity,
    answer_popularity_requests,
    merge_delivery,
    cluster_each_file,
    cluster_each_set,
    cluster_all_files,
    answer_cluster_requests,
    label_points,
    select_sites,
    load_invoices,
    load_points,
    audit_points,
    watch_top_products,
    watch_centers,
    watch_outliers,
    run_plan,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. It rejects missing and out-of-range arguments before Spark starts."""
    argument_specs = {
        "source": {"help": "a headerless text file, or a folder of them"},
        "table": {"help": "a Parquet table of invoice lines or points"},
        "requests": {"help": "a Parquet table with one row of arguments per run"},
        "centers": {"help": "a Parquet table with center_id and features"},
        "candidates": {"help": "a Parquet table with site_id and features"},
        "data_dir": {"help": "a folder of Parquet tables"},
        "output": {
            "help": "the folder for the results; a job that is given the same folder again resumes"
        },
        "plan": {
            "choices": sorted(all_plans()),
            "metavar": "plan",
            "help": "one of: %(choices)s",
        },
        "country": {"help": "a country in any case, or 'all'"},
        "partitions": {
            "type": _min_value_parser(1),
            "help": "parts of the pair table, if more than the session's",
        },
        "top": {
            "type": _min_value_parser(0),
            "help": "how many products to report; in a batch job, 0 lists all by id",
        },
        "batch": {
            "type": _min_value_parser(0),
            "help": "the number of the delivery, rising from one to the next",
        },
        "k": {"type": _min_value_parser(1), "help": "the most centers"},
        "z": {"type": _min_value_parser(0), "help": "the number of outliers allowed"},
        "buckets": {
            "type": _min_value_parser(1),
            "help": "the number of parts that each contribute a coreset",
        },
        "dimension": {
            "type": _min_value_parser(1),
            "help": "coordinates per point; if optional, the most common number",
        },
        "radius": {
            "type": _min_value_parser(0, float),
            "help": "the distance that a center covers",
        },
        "days": {
            "type": _min_value_parser(1),
            "help": "forget points that are older than this many days",
        },
        "every": {
            "type": _min_value_parser(1),
            "help": "keep running, and look for new files after this many seconds",
        },
        "strict": {"action": "store_true", "help": "fail if any line is bad"},
        "line_format": {
            "choices": LINE_FORMATS,
            "default": "text",
            "help": "how the lines are stored",
        },
    }
    parser = argparse.ArgumentParser(
        prog="farreach", description="Product popularity and k-center with outliers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            flag = (
                f"--{parameter.name.replace('_', '-')}" if is_option else parameter.name
            )
            subparser.add_argument(flag, **argument_specs[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its results."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("farreach").setLevel(logging.INFO)
    try:
        result_dfs = args.pop("command")(build_session(), **args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    for df in result_dfs:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _min_value_parser(min_value: int, value_type: type = int) -> Callable[[str], float]:
    def number(text: str) -> float:
        if not min_value <= (value := value_type(text)) < math.inf:
            raise argparse.ArgumentTypeError(
                f"must be at least {min_value}, not {text}"
            )
        return value

    return number


def _summarize_load(load_result: loading.SortedLines) -> list[DataFrame]:
    return [
        load_result.loaded.selectExpr("count(*) AS n_loaded"),
        load_result.quarantined.groupBy("reason").count(),
    ]


def _run_stream(
    job: StreamJob, stream_df: DataFrame, every: int | None
) -> list[DataFrame]:
    """Process all available data and stop or, given a trigger interval, run until a query fails or is stopped."""
    if every is None:
        job.catch_up(stream_df)
    else:
        job.start(stream_df, processingTime=f"{every} seconds")
        job.spark.streams.awaitAnyTermination()
    return [job.result()]
