"""Skew-aware joins and splits that stay balanced when one key holds a large share of the rows.

Joins detect hot keys from a sample. Sampling only affects how the work is partitioned; every row is still joined.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import Limits
from farreach.lineage import Measured, measure

_TASKS_PER_CORE = 4

# Expected sample count for a key at the row limit, so a key of twice that size is practically never missed.
_SAMPLES_AT_LIMIT = 100

_log = logging.getLogger(__name__)


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for a CPU-bound stage.

    Adaptive query execution coalesces partitions by data size, which would leave cores idle here. Coalescing is
    therefore only allowed when the session configures many more shuffle partitions than there are cores.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_partitions > _TASKS_PER_CORE * spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(n_partitions, *keys)


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table that has few rows per key (``inner``, ``left``, ``semi`` or ``anti``).

    The lookup table is broadcast if its measured size allows. Otherwise hot keys in ``df`` are salted and the
    matching lookup rows replicated. Without keys, it must have at most one row, which is attached to every row.
    """
    if not keys:
        scalar_row = (
            (lookup.frame if isinstance(lookup, Measured) else lookup)
            .select(F.struct("*"))
            .scalar()
        )
        df = df.withColumn("_only", scalar_row)
        return (
            (df if how == "left" else df.dropna(subset="_only"))
            .select("*", "_only.*")
            .drop("_only")
        )
    if not isinstance(lookup, Measured):
        lookup = measure(lookup)
    if lookup.fits_broadcast:
        return _join(df, F.broadcast(lookup.frame), keys, how, condition)

    sample, threshold = _sample_with_threshold(
        df.select(*keys), Limits.of(df).task_rows
    )
    hot_keys = _shard_counts(sample, keys, threshold, threshold)
    _log.info(
        "shuffling a lookup of %d bytes on %s, with %d hot keys",
        lookup.size,
        keys,
        hot_keys.rows,
    )
    if not hot_keys.rows:
        return _join(df, lookup.frame.hint("merge"), keys, how, condition)
    shard_counts = (
        F.broadcast(hot_keys.frame) if hot_keys.fits_broadcast else hot_keys.frame
    )
    salted = df.withColumn("_salt", F.spark_partition_id()).join(
        shard_counts, list(keys), "left"
    )
    salted = salted.withColumn(
        "_salt", F.col("_salt") % _one_if_null("_shards")
    ).select(*df.columns, "_salt")
    replicated = (
        lookup.frame.join(shard_counts, list(keys), "left")
        .withColumn("_salt", _explode_salts("_shards"))
        .drop("_shards")
    )
    return _join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int, shard_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``limit`` rows and larger, skewed groups (None if there are none).

    With ``shard_rows``, skewed groups get a ``shard`` column that hashes ``point_id`` into shards of about that size.
    """
    skewed_keys = _shard_counts(df, keys, limit, shard_rows or limit)
    if not skewed_keys.rows:
        return df, None
    _log.info(
        "%d groups by %s have over %d rows and are split across tasks",
        skewed_keys.rows,
        keys,
        limit,
    )
    tagged = lookup_join(df, skewed_keys, keys, "left")
    skewed = tagged.filter(F.col("_shards").isNotNull())
    if shard_rows:
        skewed = skewed.withColumn("shard", F.pmod(F.xxhash64("point_id"), "_shards"))
    return tagged.filter(F.col("_shards").isNull()).drop("_shards"), skewed.drop(
        "_shards"
    )


def salt_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the keys of a many-to-many join so that none has much more than ``tile_rows`` rows on either side.

    Each hot key is split into a grid of tiles. Left rows are replicated across one grid row and right rows across
    one grid column, so every pair is still joined exactly once. Returns both sides and the new join keys.
    """
    combined_keys = left.selectExpr(*keys, "true AS _left").unionByName(
        right.selectExpr(*keys, "false AS _left")
    )
    sample, threshold = _sample_with_threshold(combined_keys, tile_rows)
    grid_sizes = sample.groupBy(*keys).agg(
        F.expr(f"greatest(ceil(count_if(_left) / {threshold}), 1) AS _high"),
        F.expr(f"greatest(ceil(count_if(NOT _left) / {threshold}), 1) AS _wide"),
    )
    hot_keys = measure(grid_sizes.filter("_high > 1 OR _wide > 1"))
    if not hot_keys.rows:
        return left, right, list(keys)
    _log.info("cutting %d hot values of %s into tiles", hot_keys.rows, keys)

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        tiled = lookup_join(df, hot_keys, keys, "left")
        tiled = tiled.withColumn(
            f"_tile{hash_axis}",
            F.pmod(F.xxhash64(*df.columns), _one_if_null(hash_axis)),
        )
        return tiled.withColumn(
            f"_tile{replicate_axis}", _explode_salts(replicate_axis)
        ).drop(hash_axis, replicate_axis)

    return (
        assign_tiles(left, "_high", "_wide"),
        assign_tiles(right, "_wide", "_high"),
        [*keys, "_tile_high", "_tile_wide"],
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their pairs across tasks."""
    left, right, tile_keys = salt_join_keys(
        left, right, keys, Limits.of(left).tile_rows
    )
    joined = _join(
        repartition_for_compute(left, tile_keys),
        repartition_for_compute(right, tile_keys).hint("merge"),
        tile_keys,
        "inner",
        condition,
    )
    return joined.drop(*tile_keys[len(keys) :])


def _sample_with_threshold(df: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return a sample of ``df`` and the row threshold ``limit`` scaled to that sample."""
    if limit <= _SAMPLES_AT_LIMIT:
        return df, limit
    return df.sample(fraction=_SAMPLES_AT_LIMIT / limit, seed=0), _SAMPLES_AT_LIMIT


def _shard_counts(
    df: DataFrame, keys: Sequence[str], limit: int, shard_rows: int
) -> Measured:
    skewed_keys = df.groupBy(*keys).count().filter(F.col("count") > limit)
    return measure(
        skewed_keys.select(*keys, F.ceil(F.col("count") / shard_rows).alias("_shards"))
    )


def _one_if_null(count: str) -> Column:
    return F.coalesce(count, F.lit(1))


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _one_if_null(count) - 1))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.expr(f"`{key}` = `{alias}`") for key, alias in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
