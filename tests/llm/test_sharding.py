import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farreach.llm import plans
from farreach.llm.sharding import (
    assign_shards,
    build_virtual_nodes,
    hash_to_ring,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, uses_python_udf
from tests.support.data import override_limits
from tests.support.rows import assert_same_rows, collect_sorted_rows


def make_doc_ids_df(spark, n_rows):
    return spark.range(n_rows).toDF("doc_id")


def validate_and_get_shard_sizes(assigned_df):
    """Assert that each shard's slots are contiguous from zero and return the row count per shard."""
    assignments = collect_sorted_rows(assigned_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


def test_plan_balances_shards_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    result = plans.balanced_shards(spark, sample_dir)
    counts = validate_and_get_shard_sizes(result)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    encoded = {n: text.encode() for n, text in sample_texts.items()}
    expected = [
        (n, len(data) + 8, zlib.crc32(data), "rows", None)
        for n, data in encoded.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert not uses_python_udf(result, capsys)


def test_clockwise_ring_probe_skips_only_full_shards(spark):
    assigned_df = assign_shards(
        make_doc_ids_df(spark, 3000), 10, slack=0.05, virtual_nodes=4
    )
    counts, (points, owners) = validate_and_get_shard_sizes(assigned_df), zip(
        *build_virtual_nodes(spark, 10, 4)
    )
    assert max(counts.values()) == 315
    for point, shard in collect_sorted_rows(
        assigned_df.select(hash_to_ring("doc_id"), "shard")
    ):
        probe_order = (2 * owners)[bisect_left(points, point) :]
        assert all(
            counts[skipped_shard] == 315
            for skipped_shard in probe_order[: probe_order.index(shard)]
        )


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.10), (0.25, 0.05)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    df = make_doc_ids_df(spark, 20_000)
    before, after = (
        collect_sorted_rows(assign_shards(df, n_shards, slack=slack), "doc_id", "shard")
        for n_shards in (24, 25)
    )
    assert len(set(after) - set(before)) < most_moved * 20_000


def test_splitting_hot_key_across_tasks_preserves_assignments(spark):
    df = make_doc_ids_df(spark, 900).withColumn(
        "site", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id"))
    )
    expected = collect_sorted_rows(assign_shards(df, 7, key="site"))
    with override_limits(spark, task_rows=40):
        assert (
            collect_sorted_rows(assign_shards(df.repartition(3), 7, key="site"))
            == expected
        )


def test_duplicate_and_null_ids_get_distinct_slots(spark):
    df = make_doc_ids_df(spark, 600).selectExpr(
        "CASE doc_id % 3 WHEN 0 THEN 5 WHEN 1 THEN doc_id END AS doc_id"
    )
    with override_limits(spark, task_rows=20):
        assert set(validate_and_get_shard_sizes(assign_shards(df, 6)).values()) == {100}
    assert validate_and_get_shard_sizes(
        assign_shards(make_doc_ids_df(spark, 2), 6)
    ) == {0: 1, 1: 1}


def test_write_shards_preserves_all_rows(spark, output):
    assigned_df = assign_shards(make_documents_df(spark, EDGE_CASE_TEXTS), 2)
    write_shards(assigned_df, output, file_rows=3)
    written_df = spark.read.parquet(output)
    assert collect_sorted_rows(written_df, *assigned_df.columns) == collect_sorted_rows(
        assigned_df
    )
    assert len(written_df.inputFiles()) == 4
