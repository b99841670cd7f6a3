"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "invoice_lines": (
        "transaction_id string, product_id string, description string, quantity int, invoice_ts timestamp_ntz, "
        "unit_price decimal(12,2), customer_id long, country string, loaded_on date"
    ),
    "invoice_text": LINES_SCHEMA,
    "point_text": LINES_SCHEMA,
    "pickups": "point_id long, area_id long, seen_at timestamp_ntz, features array<double>",
    "sites": "site_id long, area_id long, features array<double>",
    "feature_points": "point_id long, seen_at timestamp_ntz, features array<double>, label string",
    "weighted_points": "point_id long, set_id long, features array<double>, weight long",
    "center_plans": "center_id long, plan_name string, features array<double>",
    "popularity_runs": "run_id long, n_partitions int, top_h int, country string",
    "cluster_runs": "run_id long, k int, z int, n_buckets int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
