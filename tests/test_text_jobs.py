"""Tests that each text job returns the same rows for text files and for a Parquet archive of their lines."""

import pytest

from farreach.jobs import kcenter, loading, popularity
from tests.support.data import write_text_files
from tests.support.rows import collect_sorted_rows

JOBS = {
    "top": (
        "invoice_text",
        lambda *args, **kwargs: popularity.report_popularity(
            *args, 1, 5, "all", **kwargs
        ).products,
    ),
    "list": (
        "invoice_text",
        lambda *args, **kwargs: popularity.report_popularity(
            *args, 9, 0, "all", **kwargs
        ).products,
    ),
    "load-invoices": (
        "invoice_text",
        lambda *args, **kwargs: loading.load_invoices(*args, **kwargs).loaded,
    ),
    "load-points": (
        "point_text",
        lambda *args, **kwargs: loading.load_points(*args, **kwargs).loaded,
    ),
    "each-file": (
        "point_text",
        lambda *args, **kwargs: kcenter.cluster_each_file(*args, 3, 3, **kwargs),
    ),
    "all-files": (
        "point_text",
        lambda *args, **kwargs: kcenter.cluster_all_files(*args, 6, 50, 16, **kwargs),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_text_and_parquet_inputs_produce_same_rows(spark, sample_data, tmp_path, name):
    table, job = JOBS[name]
    content_expr = "string_agg(line || chr(10), '' ORDER BY line_id)"
    files = sample_data.rows(
        f"SELECT file_name, {content_expr} FROM {table} GROUP BY file_name"
    )
    archive_path = str(tmp_path / "archive.parquet")
    line_id_expr = "row_number() OVER (ORDER BY file_name, line_id) - 1"
    sample_data.duckdb.sql(
        f"SELECT {line_id_expr} AS line_id, file_name, line FROM {table}"
    ).write_parquet(archive_path)

    text_result_df = job(
        spark, write_text_files(tmp_path, **dict(files)), str(tmp_path / "from-text")
    )
    archive_result_df = job(
        spark, archive_path, str(tmp_path / "from-archive"), line_format="parquet"
    )
    columns = [
        column
        for column in text_result_df.columns
        if column != "source" and not column.endswith("_ms")
    ]
    assert (
        collect_sorted_rows(text_result_df, *columns)
        == collect_sorted_rows(archive_result_df, *columns)
        != []
    )
