"""K-center jobs: cluster per file or set, cluster all files together, process a request table, and label points."""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farreach.functions.vectors import is_finite_vector, is_valid_point
from farreach.jobs.loading import load_with_quarantine
from farreach.jobs.requests import get_pending_requests
from farreach.limits import (
    require_valid_budget,
    require_non_empty_string,
    require_integer,
)
from farreach.lineage import checkpoint
from farreach.operators.kcenter import (
    kcenter_summary,
    solve_and_evaluate,
    solve_budgets,
    solve_coreset,
)
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import is_outlier
from farreach.operators.points import drop_null_keys, valid_points
from farreach.operators.skew import lookup_join
from farreach.operators.traversal import weighted_coreset
from farreach.sources.fingerprint import compute_fingerprint
from farreach.sources.store import BatchTable, JobFolder
from farreach.sources.text import parse_point_lines, read_lines, flag_dimension_outliers

# Maximum number of distinct (k, z) budgets that share one set of passes over the points.
_MAX_BUDGETS_PER_BATCH = 16


def cluster_each_file(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    z: int,
    dimension: int | None = None,
    strict: bool = False,
    line_format: str = "text",
) -> DataFrame:
    """Cluster each point file independently, without coresets; write ``centers`` and one ``report`` row per file.

    If ``dimension`` is omitted, it is inferred per file as the most common vector length. Non-conforming lines are
    quarantined and counted in ``n_rejected``. The reported objective excludes the ``z`` largest distances and any
    ties with them. A center's ``point_id`` is the ``line_id`` of its source line.
    """
    require_non_empty_string("source", source)
    require_valid_budget(k, z)
    store = JobFolder(
        spark,
        output,
        job="cluster-each-file",
        source=source,
        k=k,
        z=z,
        dimension=dimension,
    )
    points = _ingest_points(
        store, source, dimension, strict, line_format, ["file_name"]
    )
    return _write_report_per_input(store, points, k, z)


def cluster_each_set(
    df: DataFrame,
    output: str,
    k: int,
    z: int,
    key: str = "set_id",
    strict: bool = False,
) -> DataFrame:
    """Like ``cluster_each_file``, for a table of ``point_id`` and unvalidated ``features``, with ``key`` as file name."""
    require_valid_budget(k, z)
    df = drop_null_keys(df, [key]).selectExpr(
        "point_id AS line_id", f"CAST(`{key}` AS string) AS file_name", "features"
    )
    store = JobFolder(
        df.sparkSession,
        output,
        job="cluster-each-set",
        source=compute_fingerprint(df),
        k=k,
        z=z,
    )

    def flag_invalid_rows() -> DataFrame:
        flagged_df = df.withColumn("reason", F.when(~is_finite_vector(), "bad_number"))
        flagged_df = flag_dimension_outliers(flagged_df, ["file_name"])
        return flagged_df.withColumn("line", F.col("features").cast("string"))

    points = load_with_quarantine(
        store, flag_invalid_rows, ["features"], strict
    ).loaded.withColumnRenamed("line_id", "point_id")
    return _write_report_per_input(store, points, k, z)


def cluster_all_files(
    spark: SparkSession,
    source: str,
    output: str,
    k: int,
    z: int,
    n_buckets: int,
    dimension: int | None = None,
    strict: bool = False,
    line_format: str = "text",
) -> DataFrame:
    """Cluster all point files as one dataset using coresets; write the ``coreset``, ``centers`` and ``report`` tables.

    ``dimension`` defaults to the most common vector length across all files. The report also includes the job
    parameters, the quarantined line count as ``n_rejected``, and this run's duration per step in milliseconds. Points
    are bucketed by ``line_id``, which is also a center's ``point_id``.
    """
    require_non_empty_string("source", source)
    require_valid_budget(k, z)
    require_integer("n_buckets", n_buckets, 1)
    run_metadata = {"source": source, "k": k, "z": z, "n_buckets": n_buckets}
    store = JobFolder(
        spark, output, job="cluster-all-files", dimension=dimension, **run_metadata
    )

    def run_timed(
        step: str, step_fn: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        start_time = time.perf_counter()
        result = step_fn(*args)
        run_metadata[f"{step}_ms"] = int(1000 * (time.perf_counter() - start_time))
        return result

    points = run_timed(
        "read", _ingest_points, store, source, dimension, strict, line_format
    )
    dimension = run_metadata["dimension"] = dimension or _infer_dimension(points)
    coreset = run_timed(
        "coreset", _materialize_coreset, store, points, k, z, n_buckets, dimension
    )
    centers = run_timed(
        "solve", _materialize_centers, store, coreset, k, z, n_buckets, dimension
    )

    def build_report() -> DataFrame:
        summary_df = run_timed(
            "objective",
            lambda: checkpoint(kcenter_summary(points, centers, z, dimension)),
        )
        run_metadata["n_rejected"] = (
            store.read("lines").filter(F.col("status") == "quarantined").count()
        )
        return summary_df.withColumns(
            {name: F.lit(value) for name, value in run_metadata.items()}
        )

    return store.table("report", build_report)


def answer_cluster_requests(
    requests_df: DataFrame,
    points_df: DataFrame,
    output: str,
    dimension: int,
    concurrency: int = 4,
) -> DataFrame:
    """Cluster the same points once for each request (``run_id``, ``k``, ``z``, ``n_buckets``).

    Requests with the same ``n_buckets`` share passes over the points, and results are written as they complete.
    A rerun processes only new requests; it fails if the points or the parameters of a stored run have changed.
    Invalid requests are written to ``invalid_runs`` and do not block the others.
    """
    spark, points_df = requests_df.sparkSession, points_df.select(
        "point_id", "features"
    )
    store = JobFolder(
        spark,
        output,
        job="cluster-requests",
        source=compute_fingerprint(points_df),
        dimension=dimension,
    )
    request_schema = "run_id long, k int, z int, n_buckets int"
    result_schema = "n_centers int, final_radius double, guesses int, objective double"
    results_table = BatchTable(store, "runs", f"{request_schema}, {result_schema}")
    invalid_runs_table = BatchTable(store, "invalid_runs", request_schema)

    param_cols = ["n_buckets", "k", "z"]
    is_valid = F.expr("coalesce(k >= 1 AND z >= 0 AND n_buckets >= 1, false)")
    pending_df = get_pending_requests(
        requests_df, results_table.read(), param_cols
    ).frame.filter(is_valid)
    invalid_runs_table.replace(
        max(invalid_runs_table.batches(), default=-1) + 1, requests_df.filter(~is_valid)
    )

    def process_batch(configs: Sequence[Row]) -> None:
        n_buckets = configs[0].n_buckets
        solutions = solve_budgets(
            points_df,
            [(config.k, config.z) for config in configs],
            n_buckets,
            dimension,
        )
        results_df = lookup_join(
            pending_df.filter(F.col("n_buckets") == n_buckets), solutions, ["k", "z"]
        )
        results_table.append(min(config.first_run for config in configs), results_df)

    configs_df = (
        pending_df.groupBy(*param_cols)
        .agg(F.min("run_id").alias("first_run"))
        .orderBy(*param_cols)
    )
    configs_by_n_buckets = groupby(
        configs_df.toLocalIterator(), lambda config: config.n_buckets
    )
    config_batches = (
        configs
        for _, group in configs_by_n_buckets
        for configs in batched(group, _MAX_BUDGETS_PER_BATCH)
    )
    with ThreadPoolExecutor(concurrency) as pool:
        for chunk in batched(config_batches, 2 * concurrency):
            for future in [
                pool.submit(inheritable_thread_target(spark)(process_batch), configs)
                for configs in chunk
            ]:
                future.result()
    return results_table.read().join(requests_df, "run_id", "semi").drop(*param_cols)


def label_points(
    df: DataFrame, output: str, k: int, z: int, n_buckets: int, dimension: int
) -> DataFrame:
    """Cluster a table using coresets and label each point with its nearest center and an outlier flag.

    Writes ``quarantine`` (rows with invalid features), ``coreset``, ``centers`` and ``labels``. The labels are
    partitioned by ``is_outlier`` and then ``center_id``, so outliers are stored separately under ``is_outlier=true``.
    Fails if the output directory already holds labels for different input.
    """
    require_valid_budget(k, z)
    require_integer("n_buckets", n_buckets, 1)
    points = valid_points(df, dimension).select("point_id", "features")
    job_params = {"k": k, "z": z, "n_buckets": n_buckets, "dimension": dimension}
    fingerprint = compute_fingerprint(df.select("point_id", "features"))
    store = JobFolder(
        df.sparkSession, output, job="label", source=fingerprint, **job_params
    )
    store.table("quarantine", lambda: df.filter(~is_valid_point(dimension)))
    coreset = _materialize_coreset(
        store, df.select("point_id", "features"), k, z, n_buckets, dimension
    )
    centers = _materialize_centers(store, coreset, k, z, n_buckets, dimension)

    def build_labels() -> DataFrame:
        assignments_df = nearest_center(points, centers, dimension)
        center_lookup_df = centers.select(
            "center_id", F.col("point_id").alias("center_point_id")
        )
        return lookup_join(assignments_df, center_lookup_df, ["center_id"]).select(
            "point_id",
            F.col("center_id").cast("int"),
            "center_point_id",
            "distance",
            is_outlier(assignments_df, z).alias("is_outlier"),
        )

    return store.table("labels", build_labels, ["is_outlier", "center_id"])


def _write_report_per_input(
    folder: JobFolder, points: DataFrame, k: int, z: int
) -> DataFrame:
    def compute_input_stats() -> DataFrame:
        return (
            folder.read("lines")
            .groupBy("file_name")
            .agg(
                F.max(F.array_size("features")).alias("dimension"),
                F.count("features").alias("n_points"),
                F.count("reason").alias("n_rejected"),
            )
        )

    def build_report() -> DataFrame:
        input_stats_df = folder.table("inputs", compute_input_stats)
        centers = folder.table(
            "centers",
            lambda: solve_and_evaluate(points, input_stats_df, k, z, "file_name"),
        )
        metric_cols = ["first_radius", "final_radius", "guesses", "objective"]
        summary_df = centers.groupBy("file_name", *metric_cols).agg(
            F.expr("int(count(*)) AS n_centers")
        )
        summary_df = summary_df.join(input_stats_df, "file_name")
        param_cols = F.lit(k).alias("k"), F.lit(z).alias("z")
        return summary_df.select(
            "file_name",
            "n_points",
            "n_centers",
            *metric_cols,
            "dimension",
            *param_cols,
            "n_rejected",
        )

    return folder.table("report", build_report)


def _ingest_points(
    folder: JobFolder,
    source: str,
    dimension: int | None,
    strict: bool,
    line_format: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    def parse_lines() -> DataFrame:
        parsed_df = parse_point_lines(
            read_lines(folder.spark, source, line_format), dimension
        )
        return parsed_df if dimension else flag_dimension_outliers(parsed_df, keys)

    return load_with_quarantine(
        folder, parse_lines, ["features"], strict
    ).loaded.withColumnRenamed("line_id", "point_id")


def _infer_dimension(points: DataFrame) -> int:
    first_row = points.select("features").first()
    return len(first_row.features) if first_row else 1


def _materialize_coreset(
    folder: JobFolder, points: DataFrame, k: int, z: int, n_buckets: int, dimension: int
) -> DataFrame:
    return folder.table(
        "coreset", lambda: weighted_coreset(points, k + z + 1, n_buckets, dimension)
    )


def _materialize_centers(
    folder: JobFolder,
    coreset: DataFrame,
    k: int,
    z: int,
    n_buckets: int,
    dimension: int,
) -> DataFrame:
    return folder.table(
        "centers", lambda: solve_coreset(coreset, k, z, n_buckets, dimension)
    )
