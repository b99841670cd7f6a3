"""Top-n, row numbering and order statistics that never sort a large group in a single task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farreach.limits import Limits
from farreach.lineage import checkpoint, measure
from farreach.operators.skew import lookup_join

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_BINS_PER_LOG_UNIT = 512


def with_position(
    df: DataFrame, order: Order, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number per group, using a range sort and the row counts of preceding partitions."""
    sorted_df = _range_sorted(df, [*keys, *order], name)
    if keys:
        partition_stats = sorted_df.groupBy(*keys, "_part").agg(
            F.count("*").alias("_rows"), F.max(name).alias("_last")
        )
        cumulative_rows = F.sum("_rows").over(
            Window.partitionBy(*keys).orderBy("_part")
        )
        offsets = partition_stats.select(
            *keys, "_part", (cumulative_rows - F.col("_last")).alias("_shift")
        )
        sorted_df = lookup_join(sorted_df, offsets, [*keys, "_part"])
    else:
        partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
        counts = np.array(
            [
                partition_sizes.get(part, 0)
                for part in range(max(partition_sizes, default=0) + 1)
            ]
        )
        offsets = 1 + counts.cumsum() - counts - (np.arange(len(counts)) << _ROW_BITS)
        sorted_df = sorted_df.withColumn(
            "_shift", F.get(F.lit(offsets), F.col("_part"))
        )
    return sorted_df.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_part", "_shift"
    )


def with_running_total(
    df: DataFrame, value_col: str, order: Order, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a running total of ``value_col`` per group, combining sums within and across range partitions."""
    sorted_df = _range_sorted(df, [*keys, *order], "_row")
    partition_totals = sorted_df.groupBy(*keys, "_part").agg(
        F.sum(value_col).alias("_total")
    )
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_part")) - F.col(
        "_total"
    )
    sorted_df = lookup_join(
        sorted_df,
        partition_totals.select(*keys, "_part", offset.alias("_earlier")),
        [*keys, "_part"],
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_part").orderBy("_row")
    )
    return sorted_df.select(*df.columns, (F.col("_earlier") + local_sum).alias(name))


def top_n(df: DataFrame, order: Order, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank`` (bigint).

    For small ``n``, each partition keeps only its local top rows before the shuffle.
    """
    if n > Limits.of(df).top_rows:
        return with_position(df, order, keys, "rank").filter(F.col("rank") <= n)
    if not keys:
        df = df.orderBy(*order).limit(n)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    if keys:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def rows_at_ranks(
    df: DataFrame,
    value_col: str,
    ranks: Sequence[int] | Callable[[Column], Column],
    keys: Sequence[str] = (),
    ties: Order = (),
) -> DataFrame:
    """Return the rows at the given ranks, with each group ordered by the non-negative ``value_col`` descending.

    ``ranks`` is either a sequence of 1-based ranks or a function that maps the group size to one rank. Large
    ranks are located with a logarithmic histogram, so only the bins that contain them are sorted.
    """
    limits = Limits.of(df)
    order = [F.desc(value_col), *ties]
    if not callable(ranks) and max(ranks) <= limits.top_rows:
        return top_n(df, order, max(ranks), keys).filter(F.col("rank").isin(*ranks))

    binned = df.withColumn("_bin", _log_histogram_bin(value_col))
    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").count()
    histogram = histogram.withColumns(
        {
            "_above": F.sum("count").over(group_window.orderBy(F.desc("_bin")))
            - F.col("count"),
            "_size": F.sum("count").over(group_window),
        }
    )
    target_ranks = (
        F.array(ranks(F.col("_size"))) if callable(ranks) else F.lit(list(ranks))
    )
    ranks_in_bin = F.filter(
        target_ranks.cast("array<long>"),
        lambda rank: (rank - F.col("_above")).between(1, F.col("count")),
    )
    target_bins = (
        histogram.withColumn("_ranks", ranks_in_bin)
        .filter(F.size("_ranks") > 0)
        .drop("_size")
    )
    target_bins = measure(target_bins, fullest=F.max("count"))

    candidates = lookup_join(binned, target_bins, [*keys, "_bin"])
    if (target_bins.figures["fullest"] or 0) <= limits.task_rows:
        bin_window = Window.partitionBy(*keys, "_bin").orderBy(*order)
        candidates = candidates.withColumn("rank", F.row_number().over(bin_window))
    else:
        candidates = with_position(candidates, order, [*keys, "_bin"], "rank")
    ranked = candidates.withColumn("rank", F.col("rank") + F.col("_above"))
    return ranked.filter(F.array_contains("_ranks", F.col("rank"))).select(
        *df.columns, "rank"
    )


def top_n_threshold(df: DataFrame, value_col: str, n: int) -> float:
    """Compute in one pass a close lower bound on the ``n``-th largest non-negative value, or 0 if there are fewer."""
    histogram = df.groupBy(_log_histogram_bin(value_col)).agg(
        F.count("*").alias("_rows"), F.min(value_col).alias("_least")
    )
    histogram = histogram.withColumn(
        "_reaching", F.sum("_rows").over(Window.orderBy(F.desc("_least")))
    )
    return (
        histogram.filter(F.col("_reaching") >= n).agg(F.max("_least")).first()[0] or 0.0
    )


def _log_histogram_bin(value_col: str) -> Column:
    """Return the value's logarithmic histogram bin. The range of a double bounds the number of bins."""
    return F.expr(
        f"coalesce(floor(ln({value_col}) * {_BINS_PER_LOG_UNIT}), {-(2**63)}L)"
    )


def _range_sorted(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Range-sort the rows, adding the partition id (``_part``) and an id (``name``) consecutive per partition."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Checkpoint to pin the sampled range boundaries, so per-partition statistics stay valid if a task is rerun.
    sorted_df = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    return sorted_df.withColumn("_part", F.shiftright(name, _ROW_BITS).cast("int"))
