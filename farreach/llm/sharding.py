"""Balanced sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring. A row belongs to the first node at or after the hash of its key;
if that node's shard is full, the row overflows clockwise. All rows in the arc between two nodes follow the same probe
sequence, so overflow is resolved from per-arc counts, and the rows are shuffled only once, to be ranked.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farreach.limits import Limits, require_non_negative, require_integer
from farreach.lineage import as_table

_RING_BITS = 62


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add or replace ``shard``, a zero-based shard id, and ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. Without slack, row counts differ by at
    most one; with slack, fewer rows move when a shard is added. Null is treated as a regular key, and hot keys also
    overflow to other shards. Within an arc, a hash of ``doc_id`` determines which rows overflow; rows with duplicate
    ids each get their own slot. Text does not affect the assignment, other columns pass through regardless of their
    names, and empty input gives empty output.

    The collected and broadcast tables have one row per virtual node and one per ``task_rows`` input rows.
    """
    require_integer("n_shards", n_shards, 1)
    require_integer("virtual_nodes", virtual_nodes, 1)
    require_non_negative("slack", slack)
    spark = df.sparkSession
    node_positions, node_shards = zip(
        *build_virtual_nodes(spark, n_shards, virtual_nodes)
    )
    hashed = df.select(
        F.struct("*").alias("row"),
        hash_to_ring(key).alias("point"),
        hash_to_ring(F.xxhash64("doc_id")).alias("priority"),
    )
    ranked, arc_counts = _rank_within_arcs(_assign_arcs(hashed, node_positions))

    allocations = _allocate_with_overflow(
        arc_counts,
        node_shards,
        _compute_shard_capacities(arc_counts.total(), n_shards, slack),
    )
    allocations = _create_broadcast_table(
        spark,
        allocations,
        "arc int, first_rank long, length long, shard int, first_slot long",
    )
    offset = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(allocations, "arc").filter(
        (offset >= 0) & (offset < F.col("length"))
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("first_slot") + offset)
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write a new Parquet table partitioned as ``shard=<s>/part=<p>``, with up to ``file_rows`` sorted slots each."""
    require_integer("file_rows", file_rows, 1)
    with_part = assigned.withColumn("part", F.expr(f"slot div {file_rows}"))
    sorted_df = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def hash_to_ring(*cols: Column | str) -> Column:
    """Hash the given columns to a position on the ring."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _RING_BITS)


def build_virtual_nodes(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return (position, shard) for every virtual node in ring order. Adding a shard does not move existing nodes."""
    node_ids = spark.range(n_shards * virtual_nodes, numPartitions=1)
    nodes = node_ids.select(
        hash_to_ring(F.lit("node"), "id"), F.expr(f"id div {virtual_nodes}")
    )
    return sorted(map(tuple, nodes.collect()))


def _assign_arcs(df: DataFrame, node_positions: tuple[int, ...]) -> DataFrame:
    """Find each row's ``arc`` with an equi-join on fixed-width ring cells, each of which overlaps only a few arcs."""
    shift = _RING_BITS - len(node_positions).bit_length()
    cell_arcs = [
        (cell, lower, upper, index % len(node_positions))
        for index, (lower, upper) in enumerate(
            zip((-1, *node_positions), (*node_positions, (1 << _RING_BITS) - 1))
        )
        for cell in range((lower + 1) >> shift, (upper >> shift) + 1)
    ]
    cells = _create_broadcast_table(
        df.sparkSession, cell_arcs, "cell long, after long, until long, arc int"
    )
    joined = df.withColumn("cell", F.shiftright("point", shift)).join(cells, "cell")
    return joined.filter("point > after AND point <= until").select(
        "row", "arc", "priority"
    )


def _rank_within_arcs(df: DataFrame) -> tuple[DataFrame, Counter]:
    """Rank each arc's rows by priority and count them. Skewed arcs are range-partitioned by priority into lanes."""
    spark = df.sparkSession
    limit = Limits.of(df).task_rows
    arc_counts = Counter(dict(df.groupBy("arc").count().collect()))
    lane_widths = [
        (arc, (1 << _RING_BITS) // math.ceil(count / limit) + 1)
        for arc, count in arc_counts.items()
    ]
    df = df.join(
        _create_broadcast_table(spark, lane_widths, "arc int, width long"), "arc"
    )
    lane = F.expr("priority div width").alias("lane")

    lane_counts = [(arc, 0, count) for arc, count in arc_counts.items()]
    if any(count > limit for _, _, count in lane_counts):
        lane_counts = df.groupBy("arc", lane).count().collect()
    if any(count > 4 * limit for _, _, count in lane_counts):
        # Only a heavily duplicated id can skew a lane. Spread its rows with unique ids, materialized to stay stable.
        df = as_table(
            df.withColumn("priority", hash_to_ring(F.monotonically_increasing_id()))
        )
        lane_counts = df.groupBy("arc", lane).count().collect()

    lane_offsets, running_counts = [], Counter()
    for arc, lane_id, count in sorted(lane_counts):
        lane_offsets.append((arc, lane_id, running_counts[arc]))
        running_counts[arc] += count
    rank_in_lane = (
        F.row_number().over(Window.partitionBy("arc", "lane").orderBy("priority")) - 1
    )
    df = df.select("*", lane).join(
        _create_broadcast_table(spark, lane_offsets, "arc int, lane long, start long"),
        ["arc", "lane"],
    )
    return (
        df.select("row", "arc", (F.col("start") + rank_in_lane).alias("rank")),
        arc_counts,
    )


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_with_overflow(
    arc_counts: Counter, node_shards: tuple[int, ...], capacities: list[int]
) -> list[tuple]:
    """Split arcs into (arc, first rank, length, shard, first slot) allocations, placing rows with fewer hops first."""
    loads, allocations = [0] * len(capacities), []
    pending, hops = dict(sorted(arc_counts.items())), 0
    while pending:
        for arc, remaining in pending.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if n_allocated := min(remaining, capacities[shard] - loads[shard]):
                allocations.append(
                    (arc, arc_counts[arc] - remaining, n_allocated, shard, loads[shard])
                )
                loads[shard] += n_allocated
                pending[arc] -= n_allocated
        pending, hops = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, hops + 1
    return allocations


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a broadcast DataFrame from rows of integers, which Spark parses from a single string literal."""
    lines = F.explode(
        F.split(F.lit(";".join(",".join(map(str, row)) for row in rows)), ";")
    )
    lines_df = (
        spark.range(1, numPartitions=1).select(lines.alias("line")).filter("line != ''")
    )
    return F.broadcast(lines_df.select(F.inline(F.array(F.from_csv("line", schema)))))
