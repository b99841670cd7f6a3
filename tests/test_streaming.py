"""Tests that streaming jobs count each row exactly once, even after a failure between state update and output write."""

from datetime import date, datetime

import pytest

from farreach.kernels.doubling import deserialize_summaries
from farreach.lineage import create_local_dataframe
from farreach.streaming.backfill import backfill
from farreach.streaming.clustering import GroupCoresets, RunningCenters, SlidingCenters
from farreach.streaming.monitoring import CenterLoad, OutlierAlerts, WeeklyObjective
from farreach.streaming.purchases import (
    CountryPopularity,
    DailyPopularity,
    LiveTopProducts,
    NewBuyers,
)
from farreach.streaming.tables import stream_table
from tests.support.data import stopped_before
from tests.support.rows import (
    make_centers_df,
    make_dated_points_df,
    collect_sorted_rows,
)

INVOICE_LINE_SCHEMA = "transaction_id string, product_id string, customer_id long, quantity int, country string"
POINTS = [
    (0, "2024-01-01", 0),
    (1, "2024-01-02", 1),
    (2, "2024-01-01", 50),
    (3, "2024-01-09", 50),
    (4, None, None),
]
EXPECTED_DAILY_LOAD = [
    (0, date(2024, 1, 1), 2, 50.0),
    (0, date(2024, 1, 2), 1, 1.0),
    (0, date(2024, 1, 9), 1, 50.0),
]


def make_purchases_df(spark, *rows):
    """Build a DataFrame of purchases of one product from (customer ID, invoice date, load date) tuples."""
    invoice_lines = [
        (
            "T",
            "a",
            customer_id,
            1,
            "X",
            datetime.fromisoformat(invoice_date),
            date.fromisoformat(load_date),
        )
        for customer_id, invoice_date, load_date in rows
    ]
    return create_local_dataframe(
        spark,
        invoice_lines,
        f"{INVOICE_LINE_SCHEMA}, invoice_ts timestamp_ntz, loaded_on date",
    )


def run_backfill_with_restart(make_job, stored_table, df, arrival_col):
    with stopped_before(f"{stored_table}/batch=1"):
        backfill(make_job(), df, arrival_col, deliveries=2)
    return collect_sorted_rows(backfill(make_job(), df, arrival_col, deliveries=2))


def read_state_store(spark, output_dir, query_name, **options):
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{output_dir}/_checkpoints/{query_name}")
    )


@pytest.mark.parametrize(
    "job, stored_table, expected",
    [
        (NewBuyers, "pairs", [("a", 1), ("a", 2)]),
        (CountryPopularity, "popularity", [("x", "a", 2)]),
    ],
)
def test_purchase_streams_resume_after_failure(
    spark, output, job, stored_table, expected
):
    first_date = "2024-01-01"
    later_date = "2024-06-01"
    purchases_df = make_purchases_df(
        spark,
        (1, first_date, first_date),
        (1, first_date, later_date),
        (2, first_date, later_date),
        (2, first_date, later_date),
    )
    assert (
        run_backfill_with_restart(
            lambda: job(spark, output), stored_table, purchases_df, "loaded_on"
        )
        == expected
    )


@pytest.mark.parametrize(
    "job, arguments, stored_table, expected",
    [
        (CenterLoad, {}, "load", EXPECTED_DAILY_LOAD),
        (
            OutlierAlerts,
            {"radius": 1},
            "alerts",
            [(2, datetime(2024, 1, 1), 0, 50), (3, datetime(2024, 1, 9), 0, 50)],
        ),
        (
            WeeklyObjective,
            {"z": 1},
            "weeks",
            [(date(2024, 1, 1), 3, 1.0), (date(2024, 1, 8), 1, None)],
        ),
    ],
)
def test_monitoring_jobs_resume_after_failure(
    spark, output, job, arguments, stored_table, expected
):
    def make_job():
        return job(spark, output, make_centers_df(spark, [0]), dimension=1, **arguments)

    assert (
        run_backfill_with_restart(
            make_job, stored_table, make_dated_points_df(spark, POINTS), "point_id"
        )
        == expected
    )


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output):
    table_path = str(tmp_path / "table")
    schema = "product_id string, customer_id long, quantity int"
    lines_df = spark.range(60, numPartitions=6).selectExpr(
        "'a' AS product_id", "id % 45 AS customer_id", "1 AS quantity"
    )
    lines_df.write.parquet(table_path)
    with stopped_before("pairs/batch=1"):
        stream_table(NewBuyers(spark, output), table_path, schema)
    job = NewBuyers(spark, output)
    assert collect_sorted_rows(stream_table(job, table_path, schema)) == [
        ("a", customer_id) for customer_id in range(45)
    ]
    assert job.pairs.batches() == [0, 1, 2]
    assert [name for name in job.folder.children("") if not name.startswith("_")] == [
        "pairs"
    ]


@pytest.mark.parametrize("stored_table", ["report", "quarantine"])
def test_live_top_products_resumes_after_mid_batch_failure(
    spark, tmp_path, output, stored_table
):
    # Synthetic log lines, alternating between valid and corrupt.
    log_lines = [
        line
        for i, product in enumerate("aabab")
        for line in (f"T,{product},,1,,,{i % 3},X", f"bad {i}")
    ]
    table_path = str(tmp_path / "log")
    create_local_dataframe(
        spark, [(line,) for line in log_lines], "line string"
    ).coalesce(1).write.parquet(table_path)
    with stopped_before(f"{stored_table}/batch=1"):
        stream_table(
            LiveTopProducts(spark, output, 2, "x"),
            table_path,
            "line string",
            as_text=True,
        )
    job = LiveTopProducts(spark, output, 2, "x")
    assert collect_sorted_rows(
        stream_table(job, table_path, "line string", as_text=True)
    ) == [(1, "a", 2), (2, "b", 2)]
    assert collect_sorted_rows(job.quarantine.read(), "line") == [
        (line,) for line in log_lines[1::2]
    ]


def test_group_coresets_resume_after_failure(spark, output):
    points_df = make_dated_points_df(spark, POINTS).selectExpr("*", "7L AS area")
    result = run_backfill_with_restart(
        lambda: GroupCoresets(spark, output, "area", 3, 1),
        "coresets",
        points_df,
        "point_id",
    )
    assert result == [(7, 4, [0, 1, 2], [1, 1, 2], 0.0)] or result == [
        (7, 4, [0, 1, 3], [1, 1, 2], 0.0)
    ]


def test_running_centers_resume_after_failure(spark, output):
    points_df = make_dated_points_df(spark, POINTS)
    result = run_backfill_with_restart(
        lambda: RunningCenters(spark, output, 2, 0, 1), "centers", points_df, "point_id"
    )
    [(n_points, (near_center_id, far_center_id))] = result
    assert n_points == 4 and near_center_id in (0, 1) and far_center_id in (2, 3)


def test_days_outside_sliding_window_are_evicted_from_state(spark, output):
    points = [
        (0, "2024-01-01", 0),
        (1, "2024-01-03", 1),
        (10, "2024-01-05", 2),
        (20, "2024-01-02", 3),
        (30, None, 4),
    ]
    job = SlidingCenters(spark, output, k=3, z=0, dimension=1, days=3)
    result_df = backfill(
        job, make_dated_points_df(spark, points), "point_id", deliveries=4
    )
    assert collect_sorted_rows(result_df) == [(date(2024, 1, 5), 2, [1, 10])]
    retained_summaries = [
        row[0]
        for row in collect_sorted_rows(
            read_state_store(spark, output, "centers"), "value.groupState.summary"
        )
    ]
    assert sorted(deserialize_summaries(retained_summaries, 1)["point_id"]) == [1, 10]


def test_expired_days_are_evicted_and_future_invoices_do_not_trigger_expiry(
    spark, output
):
    purchases_df = make_purchases_df(
        spark,
        (1, "2024-01-01", "2024-01-01"),
        (1, "2031-01-01", "2024-01-01"),
        (2, "2024-01-01", "2024-01-08"),
        (3, "2024-01-01", "2024-01-09"),
        (4, "2024-01-19", "2024-01-19"),
    )
    job = DailyPopularity(spark, output, grace_days=7)
    expected_counts = [
        (date(2024, 1, 1), "a", 2),
        (date(2024, 1, 19), "a", 1),
        (date(2031, 1, 1), "a", 1),
    ]
    assert (
        collect_sorted_rows(backfill(job, purchases_df, "loaded_on")) == expected_counts
    )
    assert collect_sorted_rows(job.set_aside.read(), "customer_id") == [(3,)]
    state_keys = collect_sorted_rows(
        read_state_store(spark, output, "popularity", operatorId=1),
        "key.invoice_date",
        "key.customer_id",
    )
    assert state_keys == [(date(2024, 1, 19), 4), (date(2031, 1, 1), 1)]
