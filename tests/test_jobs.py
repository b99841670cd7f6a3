"""Tests for batch job outputs, input validation and recovery after failure. All input lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from farreach.jobs import kcenter, loading, popularity
from farreach.jobs.coresets import MonthlyCoresets
from farreach.jobs.segments import segment_customers
from farreach.lineage import create_local_dataframe
from farreach.sources import store
from farreach.sources.store import BatchTable, JobFolder
from tests.support.data import override_limits, stopped_before, write_text_files
from tests.support.rows import make_dated_points_df, make_points_df, collect_sorted_rows

PURCHASE_LOG = "T,9,,1,,,1,Here\nT,9,,1,,,01,here\nT,9,,2,,,2,There\nT,10,,1,,,2,HERE\nT,10,,-1,,,3,Here\nid,product,name\n"


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_load_preserves_all_lines_and_is_idempotent(spark, tmp_path, output):
    source = write_text_files(tmp_path, log=PURCHASE_LOG)
    for _ in range(2):
        result = loading.load_invoices(spark, source, output)
        assert collect_sorted_rows(result.loaded, "line_id") == [
            (line_id,) for line_id in range(5)
        ]
        assert collect_sorted_rows(result.quarantined) == [
            (5, "log", "id,product,name", "too_few_fields")
        ]
    with pytest.raises(loading.MalformedLinesError, match="1 bad lines"):
        loading.load_invoices(spark, source, output, strict=True)


def test_output_store_rejects_reuse_with_different_arguments(spark, output):
    JobFolder(spark, output, k=1)
    with pytest.raises(ValueError, match="choose another folder"):
        JobFolder(spark, output, k=2)


def test_count_validation_fails_on_mismatch(spark):
    left_df, right_df = (
        create_local_dataframe(
            spark, [("a", count)], "product_id string, popularity long"
        )
        for count in (1, 2)
    )
    with pytest.raises(RuntimeError, match="disagree"):
        popularity.validate_counts_match(left_df, right_df)


def test_labelling_resumes_from_stored_coreset(spark, output):
    points_df = make_points_df(spark, [0, 1, 5, 100, 101, 1000, [1, 2]])
    with stopped_before("centers"):
        kcenter.label_points(points_df, output, k=2, z=1, n_buckets=1, dimension=1)
    coreset_mtimes = get_parquet_mtimes(f"{output}/coreset")
    labels_df = kcenter.label_points(
        points_df, output, k=2, z=1, n_buckets=1, dimension=1
    )
    assert coreset_mtimes and get_parquet_mtimes(f"{output}/coreset") == coreset_mtimes
    assert collect_sorted_rows(
        labels_df.filter("NOT is_outlier"), "point_id", "center_id"
    ) == list(enumerate([0, 0, 0, 1, 1]))
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/labels/is_outlier=true"), "point_id"
    ) == [(5,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "point_id"
    ) == [(6,)]


def test_skips_completed_requests_and_records_invalid_requests(spark, output):
    runs = [(1, 1, 0, 1), (2, 2, 0, 2), (3, 0, 0, 1)]
    points_df = make_points_df(spark, [0, 1, 99])
    requests_df = create_local_dataframe(
        spark, runs, "run_id long, k int, z int, n_buckets int"
    )
    with stopped_before("runs/batch=2"):
        kcenter.answer_cluster_requests(requests_df, points_df, output, dimension=1)
    initial_mtimes = get_parquet_mtimes(f"{output}/runs/batch=1")
    results_df = kcenter.answer_cluster_requests(
        requests_df, points_df, output, dimension=1
    )
    assert (
        initial_mtimes
        and get_parquet_mtimes(f"{output}/runs/batch=1") == initial_mtimes
    )
    assert collect_sorted_rows(results_df, "run_id", "objective") == [
        (1, 99.0),
        (2, 1.0),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/invalid_runs/batch=1"))
        == runs[2:]
    )


def test_processes_new_cluster_requests_and_rejects_modified_requests(spark, output):
    def run_requests(*runs):
        requests_df = create_local_dataframe(
            spark, runs, "run_id long, k int, z int, n_buckets int"
        )
        return kcenter.answer_cluster_requests(
            requests_df, make_points_df(spark, [0, 1, 99]), output, dimension=1
        )

    run_requests((1, 1, 0, 1))
    assert collect_sorted_rows(
        run_requests((1, 1, 0, 1), (2, 2, 0, 1), (3, 2, 0, 1)), "run_id", "objective"
    ) == [(1, 99), (2, 1), (3, 1)]
    with pytest.raises(ValueError, match="run 1 was answered for other arguments"):
        run_requests((1, 12, 0, 1))


def test_processes_new_popularity_requests_and_rejects_modified_requests(spark, output):
    def run_requests(*runs, customer_id=1):
        requests_df = create_local_dataframe(
            spark, runs, "run_id long, n_partitions int, top_h int, country string"
        )
        schema = "product_id string, customer_id long, quantity int, country string"
        lines_df = create_local_dataframe(spark, [("a", customer_id, 1, "X")], schema)
        return collect_sorted_rows(
            popularity.answer_popularity_requests(requests_df, lines_df, output),
            "run_id",
            "status",
        )

    assert run_requests((1, 1, 5, "x"), (3, None, 5, "x")) == [
        (1, "ok"),
        (3, "invalid"),
    ]
    initial_mtimes = get_parquet_mtimes(output)
    assert run_requests((1, 1, 5, "x"), (2, 1, 0, "y"), (3, None, 5, "x")) == [
        (1, "ok"),
        (2, "empty"),
        (3, "invalid"),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(output).items()
    with pytest.raises(ValueError, match="run 3 was answered for other arguments"):
        run_requests((3, 1, 5, "x"))
    with pytest.raises(ValueError, match="choose another folder"):
        run_requests((1, 1, 5, "x"), customer_id=2)


def test_jobs_reject_output_reuse_with_different_input_data(spark, output):
    def run_labelling(*positions):
        return kcenter.label_points(
            make_points_df(spark, positions), f"{output}/labels", 1, 0, 1, dimension=1
        )

    def run_segmentation(*customer_ids):
        rows = [(customer_id, "a", "T") for customer_id in customer_ids]
        purchases_df = create_local_dataframe(
            spark, rows, "customer_id long, product_id string, transaction_id string"
        )
        return segment_customers(purchases_df, f"{output}/segments", 1, 0, 1)

    def run_bucketing(*positions):
        return loading.write_bucketed_points(
            make_points_df(spark, positions), f"{output}/buckets", 2
        )

    for job in (run_labelling, run_segmentation, run_bucketing):
        assert collect_sorted_rows(job(1, 2)) == collect_sorted_rows(job(1, 2))
        with pytest.raises(ValueError, match="choose another folder"):
            job(1, 3)


def test_infers_dimension_from_most_common_vector_length_per_file_or_directory(
    spark, tmp_path, output
):
    source = write_text_files(
        tmp_path, a="7\n0,0,0\n1,0,0\n9,9,9\n", b="0,0\n3,4\n", c="x,y\n"
    )
    per_file_df = kcenter.cluster_each_file(spark, source, f"{output}/each", k=1, z=0)
    expected = [("a", 3, 3, 1, 243**0.5), ("b", 2, 2, 0, 5.0)]
    columns = "file_name", "dimension", "n_points", "n_rejected", "objective"
    assert collect_sorted_rows(per_file_df, *columns) == expected
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/each/lines/status=quarantined"), "line"
    ) == [("7",), ("x,y",)]
    with override_limits(spark, tree_rows=2):
        assert (
            collect_sorted_rows(
                kcenter.cluster_each_file(spark, source, f"{output}/large", k=1, z=0),
                *columns,
            )
            == expected
        )
    all_files_df = kcenter.cluster_all_files(
        spark, source, f"{output}/all", k=1, z=0, n_buckets=1
    )
    assert collect_sorted_rows(all_files_df, "dimension", "n_points", "n_rejected") == [
        (3, 3, 4)
    ]


def test_small_batch_does_not_shuffle_stored_pairs(spark, capsys):
    stored_df = spark.range(1000).selectExpr(
        "id AS customer_id", "string(id % 7) AS product_id"
    )
    batch_df = create_local_dataframe(
        spark, [(1, "1"), (1, "2")], "customer_id long, product_id string"
    )
    new_pairs_df = popularity.find_new_pairs(batch_df, stored_df)
    new_pairs_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(new_pairs_df) == [(1, "2")]


def test_batch_is_applied_exactly_once_after_replay_or_failure(spark, output):
    schema = "product_id string, customer_id long, quantity int, loaded_on date"
    first_date = date(2024, 1, 1)
    second_date = date(2024, 5, 1)
    first_df = create_local_dataframe(
        spark, [("a", 1, 1, first_date), ("b", 1, 1, first_date)], schema
    )
    second_df = create_local_dataframe(
        spark, [("a", 1, 1, second_date), ("a", 2, 1, second_date)], schema
    )
    popularity.IncrementalPopularity(spark, output).apply(1, first_df)
    with stopped_before("popularity/batch=2"):
        popularity.IncrementalPopularity(spark, output).apply(2, second_df)
    job = popularity.IncrementalPopularity(spark, output)
    with pytest.raises(ValueError, match="out of order"):
        job.apply(3, second_df)
    for batch_id, batch_df in [
        (1, first_df),
        (2, second_df),
        (2, second_df),
        (3, second_df),
    ]:
        job.apply(batch_id, batch_df)
    assert collect_sorted_rows(job.popularity.read()) == [
        ("a", 2, first_date, second_date),
        ("b", 1, first_date, first_date),
    ]


def test_late_arriving_points_rebuild_only_affected_month(spark, output):
    job = MonthlyCoresets(spark, output, size=2, dimension=1)
    job.apply(
        0,
        make_dated_points_df(
            spark, [(0, "2024-01-05", 0), (1, "2024-02-05", 50), (2, None, 7)]
        ),
    )
    job.apply(
        1, make_dated_points_df(spark, [(3, "2024-01-31", 1), (4, "2024-01-31", 2)])
    )
    assert collect_sorted_rows(job.coresets.read_batch(1), "month_start") == [
        (date(2024, 1, 1),)
    ]
    assert collect_sorted_rows(job.merged(), "point_id", "weight") == [(0, 3), (1, 1)]


def test_compaction_preserves_upserts(spark, output, monkeypatch):
    monkeypatch.setattr(store, "BATCHES_BETWEEN_COMPACTIONS", 2)
    table = BatchTable(
        JobFolder(spark, output), "counts", "key int, value int", keys=["key"]
    )
    for batch_id, key in enumerate([0, 1, 1, 2]):
        assert table.upsert(
            batch_id,
            create_local_dataframe(spark, [(key, batch_id)], "key int, value int"),
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 2), (2, 3)]
    assert (
        collect_sorted_rows(table.read_batch(2))
        == collect_sorted_rows(table.read(before=3))
        == [(0, 0), (1, 2)]
    )
