"""Scalability tests for the operators: skew handling, shared checkpoints and efficient query plans."""

import re
from itertools import accumulate, islice
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farreach.lineage import (
    CHECKPOINT_SETTING,
    iter_loop_checkpointers,
    measure,
    get_shared_dir,
)
from farreach.operators import ranking, skew
from farreach.operators.grouped import apply_per_group
from farreach.plans import evaluation, geometry, popularity
from tests.support.data import override_limits, settings
from tests.support.rows import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 300 rows, where the first 100 share key 0."""
    return spark.range(300, numPartitions=4).selectExpr(
        "id", "if(id < 100, 0, id % 50 + 1) AS key"
    )


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_limit_is_salted_and_matches_plain_join(
    spark, skewed, how, capsys
):
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    with override_limits(spark, broadcast_bytes=0, task_rows=20):
        joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df, capsys)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how), *joined_df.columns
    )


def test_salting_splits_hot_key_and_preserves_join_result(spark, skewed):
    other_df = skewed.withColumnRenamed("id", "other_id")
    left_df, right_df, salted_keys = skew.salt_join_keys(skewed, other_df, ["key"], 20)
    assert (
        max(
            skew.max_group_size(left_df, salted_keys),
            skew.max_group_size(right_df, salted_keys),
        )
        <= 40
    )
    assert collect_sorted_rows(
        left_df.join(right_df, salted_keys), "id", "other_id"
    ) == collect_sorted_rows(skewed.join(other_df, "key"), "id", "other_id")


def test_positions_and_running_totals_continue_across_partitions(spark, skewed):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 9,
        },
    ):
        positions_df = ranking.with_position(skewed, [F.desc("id")], ["key"])
        totals_df = ranking.with_running_total(skewed, "id", ["id"], ["key"], "total")
    assert collect_sorted_rows(positions_df.filter("key = 0"), "id", "position") == [
        (row_id, 100 - row_id) for row_id in range(100)
    ]
    assert collect_sorted_rows(totals_df.filter("key = 0"), "id", "total") == list(
        enumerate(accumulate(range(100)))
    )


def test_rows_at_ranks_handles_large_ranks_with_many_ties(spark, skewed):
    sorted_rows = sorted(collect_sorted_rows(skewed), key=lambda row: (-row[1], row[0]))
    with override_limits(spark, top_rows=5, task_rows=20):
        actual = collect_sorted_rows(
            ranking.rows_at_ranks(skewed, "key", [1, 77, 250, 301], ties=["id"]),
            "rank",
            "id",
            "key",
        )
    assert actual == [(rank, *sorted_rows[rank - 1]) for rank in (1, 77, 250)]


def test_apply_per_group_does_not_split_groups_across_arrow_batches(spark, skewed):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        group_sizes = collect_sorted_rows(
            apply_per_group(
                skewed, ["key"], lambda group: {"n": [len(group["id"])]}, "n long"
            )
        )
    assert group_sizes == collect_sorted_rows(skewed.groupBy("key").count())


def test_large_values_count_toward_broadcast_limit(spark):
    with override_limits(spark, broadcast_bytes=10_000):
        assert measure(
            spark.range(3).selectExpr("array(named_struct('text', 'short')) AS notes")
        ).fits_broadcast
        assert not measure(
            spark.range(3).selectExpr("array(repeat('long', 1000)) AS notes")
        ).fits_broadcast


def test_iterative_joins_keep_plan_size_estimates_bounded(spark, capsys):
    df = spark.range(3)
    for checkpointer in islice(iter_loop_checkpointers(), 12):
        measured = measure(
            df.join(df.selectExpr("id", "1 AS step"), "id").selectExpr(
                "id + step AS id"
            ),
            checkpointer,
        )
        df = measured.frame
        assert measure(df.join(df, "id").filter("id < 0")).rows == 0
    assert (measured.rows, collect_sorted_rows(df)) == (3, [(12,), (13,), (14,)])
    df.explain("cost")
    assert not re.search(r"sizeInBytes=\S+E\+\d{3}", capsys.readouterr().out)


def test_cluster_session_requires_shared_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_top_products_prunes_columns_and_avoids_global_sort(spark, sample_data, capsys):
    plan = get_physical_plan(popularity.top_products(spark, sample_data.folder), capsys)
    assert (
        "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint>" in plan
    )
    assert "GreaterThan(quantity,0)" in plan and "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|Python|Arrow", plan)


@pytest.mark.parametrize(
    "plan",
    [
        geometry.assign_nearest_center,
        geometry.assign_nearest_site,
        evaluation.top_outliers,
    ],
)
def test_point_assignment_avoids_shuffle(spark, sample_data, capsys, plan):
    assert not re.search(
        "Exchange|Join", get_physical_plan(plan(spark, sample_data.folder), capsys)
    )


@pytest.mark.parametrize(
    "plan",
    [geometry.radius_join, geometry.radius_self_join, geometry.point_center_distances],
)
def test_distance_joins_avoid_cross_joins_and_python_udfs(
    spark, sample_data, capsys, plan
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow",
        get_physical_plan(plan(spark, sample_data.folder), capsys),
    )
