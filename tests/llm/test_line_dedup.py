import pytest
from pyspark.sql import functions as F

from farreach.lineage import create_local_dataframe
from farreach.llm import plans, plans_sql
from farreach.llm.line_dedup import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import uses_python_udf
from tests.support.data import override_limits
from tests.support.rows import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_plan_matches_sql_without_python_udfs(spark, sample_dir, sample_sql, capsys):
    result = plans.boilerplate_free_texts(spark, sample_dir)
    assert_same_rows(result, sample_sql(plans_sql.LINE_DEDUP_SQL))
    assert not uses_python_udf(result, capsys)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_only_lines_shared_by_min_sites(spark, broadcast_bytes):
    pages = [
        (1, "a", "menu\nown\n\nlocal\nmenu"),
        (2, "a", "local\nlocal\nlocal"),
        (3, "", " menu\r\nother\n"),
        (4, None, "menu"),
        (4, None, "menu"),
        (None, "b", "no id\nmenu\n\nlocal"),
        (None, "c", None),
        (5, "c", ""),
    ]
    with override_limits(spark, broadcast_bytes=broadcast_bytes, task_rows=2):
        result = remove_boilerplate(
            create_local_dataframe(spark, pages, PAGES_SCHEMA), min_sites=4
        )
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, None, 0, 0),
        (None, "no id\n\nlocal", 4, 1),
        (1, "own\n\nlocal", 5, 2),
        (2, "local\nlocal\nlocal", 3, 0),
        (3, "other\n", 3, 1),
        (4, "", 1, 1),
        (4, "", 1, 1),
        (5, "", 1, 0),
    ]


def test_keep_first_retains_one_copy_of_mirrored_article(spark):
    pages = create_local_dataframe(
        spark,
        [(7 - n, f"site{n}", f"title\nbody\nfooter {n}") for n in range(3)],
        PAGES_SCHEMA,
    )
    result = remove_boilerplate(pages, min_sites=3, keep_first=True)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (5, "title\nbody\nfooter 2"),
        (6, "footer 1"),
        (7, "footer 0"),
    ]


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = F.array(*map(F.lit, [3, *range(290, 311), 2000]))
    lines = F.filter(site_counts, lambda site_count: F.col("id") < site_count).cast(
        "array<string>"
    )
    pages = spark.range(2000).select(
        F.col("id").alias("doc_id"), "id", F.array_join(lines, "\n").alias("text")
    )
    boilerplate_rows = collect_sorted_rows(
        find_boilerplate_lines(
            extract_line_occurrences(pages, "id"), 300, sketch_bits=7
        ),
        "exact",
        "n_sites",
    )
    assert [exact for exact, _ in boilerplate_rows] == [False] + [True] * 11
    assert [n_sites for _, n_sites in boilerplate_rows[1:]] == list(range(300, 311))
