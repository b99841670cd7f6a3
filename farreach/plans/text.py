"""End-to-end jobs over the archived raw text: the purchase log and the point files."""

from pyspark.sql import DataFrame, SparkSession

from farreach.jobs.kcenter import cluster_all_files, cluster_each_file, cluster_each_set
from farreach.jobs.loading import load_invoices, load_points
from farreach.jobs.popularity import report_popularity
from farreach.lineage import new_scratch_path
from farreach.operators.skew import lookup_join
from farreach.plans.inputs import SPATIAL_DIMENSION
from farreach.sources.tables import read_table, table_path
from farreach.sources.text import audit_point_files


def invoice_text_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of the purchase log into a typed table."""
    return load_invoices(
        spark, **_build_archive_job_args(spark, data_dir, "invoice_text", output)
    ).loaded.drop("file_name")


def invoice_text_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the purchase log lines that would fail a strict run, each with its rejection reason."""
    return load_invoices(
        spark,
        fields=(),
        **_build_archive_job_args(spark, data_dir, "invoice_text", output),
    ).quarantined


def point_text_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of the point files into a table of vectors with sequential ids."""
    return load_points(
        spark, **_build_archive_job_args(spark, data_dir, "point_text", output)
    ).loaded


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each point file for malformed lines, dimension mismatches and duplicate points."""
    return audit_point_files(read_table(spark, data_dir, "point_text"))


def popularity_top_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the five most popular products in the purchase log, with the log's line and distinct pair counts."""
    job_args = _build_archive_job_args(spark, data_dir, "invoice_text", output)
    report = report_popularity(
        spark,
        partitions=_get_shuffle_partitions(spark),
        top=5,
        country="all",
        **job_args,
    )
    return lookup_join(report.products, report.counts, (), "left")


def popularity_listing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each product's home-market popularity from the purchase log, ordered by product id."""
    job_args = _build_archive_job_args(spark, data_dir, "invoice_text", output)
    return report_popularity(
        spark,
        partitions=_get_shuffle_partitions(spark),
        top=0,
        country="great_marlend",
        **job_args,
    ).products


def kcenter_per_file_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster each point file with three centers and three outliers, reporting radius guesses and objective."""
    report_df = cluster_each_file(
        spark,
        k=3,
        z=3,
        dimension=SPATIAL_DIMENSION,
        **_build_archive_job_args(spark, data_dir, "point_text", output),
    )
    return report_df.drop("dimension", "k", "z", "n_rejected")


def kcenter_own_dimension_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster each point file and point set with three centers and three outliers, inferring its dimension."""
    output = output or new_scratch_path(spark, "own-dimension")
    file_report_df = cluster_each_file(
        spark,
        k=3,
        z=3,
        **_build_archive_job_args(
            spark, data_dir, "point_text", f"{output}/point_text"
        ),
    )
    set_report_df = cluster_each_set(
        read_table(spark, data_dir, "weighted_points"),
        f"{output}/weighted_points",
        k=3,
        z=3,
    )
    output_cols = [
        "file_name AS input_name",
        "dimension",
        "k",
        "z",
        "n_points",
        "n_rejected",
        "final_radius",
        "objective",
    ]
    return file_report_df.selectExpr("'point_text' AS source", *output_cols).union(
        set_report_df.selectExpr("'weighted_points'", *output_cols)
    )


def kcenter_all_files_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all point files together with six centers and 50 outliers, reporting radius guesses and objective."""
    job_args = _build_archive_job_args(spark, data_dir, "point_text", output)
    report_df = cluster_all_files(
        spark, k=6, z=50, n_buckets=16, dimension=SPATIAL_DIMENSION, **job_args
    )
    return report_df.select(
        "n_points", "n_centers", "first_radius", "final_radius", "guesses", "objective"
    )


def _build_archive_job_args(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> dict[str, str]:
    """Build job arguments to read a table of archived lines and write to ``output`` (default: a new scratch path)."""
    output = output or new_scratch_path(spark, table)
    return {
        "source": table_path(data_dir, table),
        "line_format": "parquet",
        "output": output,
    }


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
