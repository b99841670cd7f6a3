"""Incrementally maintained monthly coresets with support for late-arriving points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.functions.columns import period_start
from farreach.limits import require_integer
from farreach.operators.points import drop_null_keys, valid_points
from farreach.operators.traversal import farthest_first
from farreach.sources.store import BatchTable, JobFolder

_MONTH_KEYS = ["month_start"]


class MonthlyCoresets:
    """Maintains a weighted farthest-first coreset of ``size`` points for each calendar month of ``seen_at``.

    Points are partitioned by month. Each batch recomputes only the affected months and reads only their
    partitions, so the result does not depend on arrival order.
    """

    def __init__(self, spark: SparkSession, output: str, size: int, dimension: int):
        require_integer("size", size, 1)
        self.size, self.dimension = size, dimension
        store = JobFolder(
            spark, output, job="monthly-coresets", size=size, dimension=dimension
        )
        self.points = BatchTable(
            store, "points", "point_id long, features array<double>, month_start date"
        )
        picks_type = "array<struct<pick: int, point_id: long, features: array<double>, weight: long, reach: double>>"
        self.coresets = BatchTable(
            store, "coresets", f"month_start date, picks {picks_type}", keys=_MONTH_KEYS
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Ingest one batch of new points. Batch IDs must increase; a committed batch is skipped."""
        if self.coresets.has_finished(batch_id, begun_in=self.points):
            return
        points_df = valid_points(batch_df, self.dimension).withColumn(
            "month_start", period_start("seen_at", "month")
        )
        self.points.append(
            batch_id, drop_null_keys(points_df, _MONTH_KEYS), partition_by=_MONTH_KEYS
        )
        affected_months = (
            self.points.read_batch(batch_id)
            .select(*_MONTH_KEYS)
            .distinct()
            .toArrow()["month_start"]
            .to_pylist()
        )
        affected_df = self.points.read().filter(
            F.col("month_start").isin(affected_months)
        )
        sorted_picks = F.sort_array(
            F.collect_list(F.struct("pick", "point_id", "features", "weight", "reach"))
        )
        updates_df = (
            farthest_first(affected_df, self.size, self.dimension, _MONTH_KEYS)
            .groupBy(*_MONTH_KEYS)
            .agg(sorted_picks.alias("picks"))
        )
        self.coresets.upsert(batch_id, updates_df)

    def merged(self) -> DataFrame:
        """Merge the stored monthly coresets into a single coreset without rereading the points."""
        return farthest_first(
            self.coresets.read().select(F.inline("picks")), self.size, self.dimension
        )
