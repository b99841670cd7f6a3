"""Readers and parsers for headerless, unquoted, comma-separated text: purchase logs and point files.

Raw text is represented as a DataFrame of ``line_id``, ``file_name`` and ``line``. The parsers keep every line and add
a ``reason`` column, which is null for valid lines, so that callers can fail on, drop or quarantine the invalid ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.functions.fields import (
    parse_integer,
    parse_number_list,
    parse_price,
    parse_timestamp,
)
from farreach.functions.vectors import is_finite_vector
from farreach.lineage import checkpoint
from farreach.operators.ranking import with_position
from farreach.operators.skew import lookup_join
from farreach.sources.tables import LINES_SCHEMA

LINE_FORMATS = ("text", "parquet")

# The fields of a purchase log line, in file order.
INVOICE_FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def read_lines(
    spark: SparkSession, path: str, line_format: str = "text", numbered: bool = True
) -> DataFrame:
    """Read lines from a text file or directory, or from a ``parquet`` table of archived lines.

    Text lines are numbered from 0 by file path and position, regardless of how Spark splits the files. Files that
    share a name get their full path as ``file_name``. Both require a checkpoint, so callers that need neither can
    set ``numbered=False`` and get null ids.
    """
    if line_format not in LINE_FORMATS:
        raise ValueError(
            f"line_format must be one of {LINE_FORMATS}, not {line_format!r}"
        )
    if line_format == "parquet":
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    text_df = spark.read.text(path)
    return (
        _add_row_numbers(_select_lines_with_splits(text_df), "line_id")
        if numbered
        else _select_lines_with_null_ids(text_df)
    )


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from text files as they arrive in a directory. ``line_id`` is always null."""
    return _select_lines_with_null_ids(spark.readStream.options(**options).text(path))


def parse_invoice_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into the typed ``INVOICE_FIELDS`` and add a ``reason`` for invalid lines.

    Every comma is a delimiter. Only the quantity and customer id must parse. A malformed timestamp or price and
    an empty or missing country become null, and extra fields are ignored.
    """
    fields_df = lines_df.withColumn(
        "_fields", as_generated_column(F.split("line", ",", len(INVOICE_FIELDS) + 1))
    )
    raw_cols = {
        name: F.get("_fields", index) for index, name in enumerate(INVOICE_FIELDS)
    }
    typed_cols = raw_cols | {
        "quantity": parse_integer(raw_cols["quantity"], "int"),
        "invoice_ts": parse_timestamp(raw_cols["invoice_ts"]),
        "unit_price": parse_price(raw_cols["unit_price"]),
        "customer_id": parse_integer(raw_cols["customer_id"], "bigint"),
        "country": F.nullif(raw_cols["country"], F.lit("")),
    }
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(raw_cols["customer_id"].isNull(), "too_few_fields")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("customer_id").isNull(), "bad_customer")
    )
    return (
        fields_df.withColumns(typed_cols).withColumn("reason", reason).drop("_fields")
    )


def parse_point_lines(lines_df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Add ``features`` and ``reason`` columns. If ``dimension`` is given, vectors of any other length are invalid."""
    reason = F.when(F.trim("line") == "", "blank").when(
        ~is_finite_vector(), "bad_number"
    )
    parsed_df = lines_df.withColumn(
        "features", as_generated_column(parse_number_list(F.col("line")))
    ).withColumn("reason", reason)
    return (
        parsed_df
        if dimension is None
        else _flag_dimension_mismatches(parsed_df, F.lit(dimension))
    )


def flag_dimension_outliers(
    parsed_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``reason`` on vectors whose length is not the mode of their group. Ties go to the length seen first."""
    parsed_df = checkpoint(parsed_df)
    dimensions = parsed_df.filter(F.col("reason").isNull()).groupBy(
        *keys, F.array_size("features").alias("_dimension")
    )
    dimensions = dimensions.agg(
        F.struct(-F.count("*"), F.min("line_id")).alias("order")
    )
    mode_df = dimensions.groupBy(*keys).agg(
        F.min_by("_dimension", "order").alias("_dimension")
    )
    return _flag_dimension_mismatches(
        lookup_join(parsed_df, mode_df, keys, "left"), F.col("_dimension")
    ).drop("_dimension")


def assign_point_ids(valid_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``point_id`` in ``line_id`` order."""
    return with_position(valid_df, ["line_id"], name="point_id").withColumn(
        "point_id", F.col("point_id") - 1
    )


def read_transactions(
    spark: SparkSession, path: str, on_error: str = "raise"
) -> DataFrame:
    """Read a purchase log as typed rows. Invalid lines fail the read, or are skipped with ``on_error="drop"``."""
    return _filter_valid_lines(
        parse_invoice_lines(read_lines(spark, path, numbered=False)), on_error
    ).select(*INVOICE_FIELDS)


def read_points(
    spark: SparkSession,
    path: str,
    dimension: int | None = None,
    on_error: str = "raise",
) -> DataFrame:
    """Read point files as ``point_id`` and ``features``, with ids assigned in file order.

    ``dimension`` defaults to the most common vector length, or the smallest on a tie. Malformed lines and dimension
    mismatches fail the read, or are skipped with ``on_error="drop"``. Only the parsed points are checkpointed, and
    they are never shuffled.
    """
    lines_df = _select_lines_with_splits(spark.read.text(path))
    if dimension is None:
        valid_df = parse_point_lines(lines_df).filter(F.col("reason").isNull())
        dimension = valid_df.agg(
            F.mode(F.array_size("features"), deterministic=True)
        ).first()[0]
    points_df = _filter_valid_lines(
        parse_point_lines(lines_df, dimension), on_error
    ).drop("line", "reason")
    return _add_row_numbers(points_df, "point_id").drop("file_name")


def audit_point_files(lines_df: DataFrame) -> DataFrame:
    """Return data quality metrics for each point file.

    Reports the counts of total, malformed and ragged lines, the dimension of the first valid line, and the number
    of distinct points with that dimension.
    """
    point_counts_df = (
        parse_point_lines(lines_df)
        .groupBy(
            "file_name",
            F.when(F.col("reason").isNull(), F.col("features")).alias("point"),
        )
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line"))
    )
    dimension_stats_df = point_counts_df.groupBy(
        "file_name", F.array_size("point").alias("dimension")
    ).agg(
        F.sum("lines").alias("lines"),
        F.count("point").alias("points"),
        F.min("first_line").alias("first_line"),
    )
    first_valid_line = F.when(F.col("dimension").isNotNull(), F.col("first_line"))
    file_stats_df = dimension_stats_df.groupBy("file_name").agg(
        F.sum("lines").alias("n_lines"),
        F.sum(F.when(F.col("dimension").isNull(), F.col("lines")).otherwise(0)).alias(
            "n_bad"
        ),
        F.min_by("dimension", first_valid_line).alias("dimension"),
        F.zeroifnull(F.min_by("lines", first_valid_line)).alias("n_regular"),
        F.zeroifnull(F.min_by("points", first_valid_line)).alias("n_distinct"),
    )
    return file_stats_df.selectExpr(
        "file_name",
        "n_lines",
        "n_bad",
        "dimension",
        "n_lines - n_bad - n_regular AS n_ragged",
        "n_distinct",
        "n_regular = n_lines AS is_clean",
    )


def _flag_dimension_mismatches(parsed_df: DataFrame, dimension: Column) -> DataFrame:
    mismatch_reason = F.when(F.array_size("features") != dimension, "wrong_dimension")
    return parsed_df.withColumn("reason", F.coalesce("reason", mismatch_reason))


def _select_lines_with_splits(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_name",
        F.col("value").alias("line"),
        *(f"_metadata.{name}" for name in _SPLIT_COLUMNS),
    )


def _add_row_numbers(df: DataFrame, id_col: str) -> DataFrame:
    """Add consecutive row numbers using offsets computed from the row count of each file split.

    The rows must still be in their original file splits. The unpartitioned window holds only one row per split.
    """
    df = checkpoint(df.select(F.monotonically_increasing_id().alias(id_col), "*"))
    file_name_window = Window.partitionBy("file_name")
    splits_df = df.groupBy(*_SPLIT_COLUMNS, "file_name").agg(
        F.count("*").alias("_rows"), F.max(id_col).alias("_last")
    )
    is_unique_name = F.min("file_path").over(file_name_window) == F.max(
        "file_path"
    ).over(file_name_window)
    splits_df = splits_df.select(
        *_SPLIT_COLUMNS,
        (
            F.sum("_rows").over(Window.orderBy(*_SPLIT_COLUMNS)) - 1 - F.col("_last")
        ).alias("_shift"),
        F.when(is_unique_name, F.col("file_name"))
        .otherwise(F.col("file_path"))
        .alias("_name"),
    )
    output_cols = {id_col: F.col(id_col) + F.col("_shift"), "file_name": F.col("_name")}
    numbered_df = lookup_join(df, splits_df, _SPLIT_COLUMNS).withColumns(output_cols)
    return numbered_df.drop(*_SPLIT_COLUMNS, "_shift", "_name")


def _select_lines_with_null_ids(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.lit(None).cast("long").alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )


def _filter_valid_lines(parsed_df: DataFrame, on_error: str) -> DataFrame:
    is_valid = F.col("reason").isNull()
    if on_error == "drop":
        return parsed_df.filter(is_valid)
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'drop', not {on_error!r}")
    parse_error = F.raise_error(
        F.format_string("%s in %s: %s", "reason", "file_name", "line")
    )
    # A non-deterministic filter blocks predicate pushdown, so even lines that are filtered out later are validated.
    return parsed_df.filter(
        F.when(is_valid, F.spark_partition_id() >= 0).otherwise(parse_error)
    )
