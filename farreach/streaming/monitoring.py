"""Streaming jobs that monitor how well a fixed set of centers covers a stream of points.

Each micro-batch is assigned to centers with the batch operators and merged into stored tables, which are the only
state. Late-arriving points therefore always count toward their event-time day or week.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farreach.functions.columns import period_start
from farreach.functions.vectors import is_valid_point
from farreach.limits import require_non_negative, require_integer
from farreach.operators.nearest import nearest_center
from farreach.operators.points import drop_null_keys, valid_points
from farreach.operators.ranking import top_n
from farreach.sources.store import BatchTable
from farreach.streaming.job import StreamJob, build_foreach_batch_writer


class PlanMonitor(StreamJob):
    """Base class for jobs that compare a stream of points with a static table of centers.

    Input rows have ``point_id``, ``seen_at`` and unvalidated ``features``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centers: DataFrame,
        dimension: int,
        **job_params: object,
    ):
        super().__init__(spark, output, dimension=dimension, **job_params)
        self.centers = valid_points(centers, dimension)
        self.dimension = dimension

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "points": build_foreach_batch_writer(
                stream_df.select("point_id", "seen_at", "features"), self.absorb
            )
        }

    @abstractmethod
    def absorb(self, batch_id: int, batch_df: DataFrame) -> bool:
        """Merge a micro-batch into the stored tables. Return False if it was already merged."""

    def assigned(self, df: DataFrame) -> DataFrame:
        return nearest_center(
            valid_points(df, self.dimension), self.centers, self.dimension
        )


class CenterLoad(PlanMonitor):
    """Maintains the point count (``weight``) and maximum distance (``radius``) per center and day."""

    def __init__(
        self, spark: SparkSession, output: str, centers: DataFrame, dimension: int
    ):
        super().__init__(spark, output, centers, dimension)
        schema = "center_id long, seen_date date, weight long, radius double"
        self.load = BatchTable(
            self.folder, "load", schema, keys=["center_id", "seen_date"]
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> bool:
        incoming_df = self.assigned(drop_null_keys(batch_df, ["seen_at"])).selectExpr(
            "center_id",
            "date(seen_at) AS seen_date",
            "1L AS weight",
            "distance AS radius",
            "true AS changed",
        )
        merged_df = (
            incoming_df.unionByName(
                self.load.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(*self.load.keys)
            .agg(
                F.sum("weight").alias("weight"),
                F.max("radius").alias("radius"),
                F.max("changed").alias("changed"),
            )
        )
        return self.load.upsert(batch_id, merged_df.filter("changed"))

    def result(self) -> DataFrame:
        return self.load.read()


class OutlierAlerts(PlanMonitor):
    """Appends an alert for each point farther than ``radius`` from its nearest center, and quarantines invalid rows."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centers: DataFrame,
        dimension: int,
        radius: float,
    ):
        require_non_negative("radius", radius)
        super().__init__(spark, output, centers, dimension, radius=radius)
        self.radius = radius
        base_schema = "point_id long, seen_at timestamp_ntz"
        self.alerts = BatchTable(
            self.folder, "alerts", f"{base_schema}, center_id long, distance double"
        )
        self.quarantine = BatchTable(
            self.folder, "quarantine", f"{base_schema}, features array<double>"
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> bool:
        self.quarantine.append(
            batch_id, batch_df.filter(~is_valid_point(self.dimension))
        )
        return self.alerts.append(
            batch_id, self.assigned(batch_df).filter(F.col("distance") > self.radius)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class WeeklyObjective(PlanMonitor):
    """Maintains the exact objective per week, storing only the point count and the ``z + 1`` largest distances."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        centers: DataFrame,
        dimension: int,
        z: int,
    ):
        require_integer("z", z, 0)
        super().__init__(spark, output, centers, dimension, z=z)
        self.z = z
        schema = "week_start date, n_points long, largest array<double>"
        self.weeks = BatchTable(self.folder, "weeks", schema, keys=["week_start"])

    def absorb(self, batch_id: int, batch_df: DataFrame) -> bool:
        week_keys = self.weeks.keys
        existing_df = self.weeks.read(before=batch_id)
        batch_df = drop_null_keys(
            batch_df.withColumn("week_start", period_start("seen_at", "week")),
            week_keys,
        )
        farthest_df = top_n(
            self.assigned(batch_df).select(*week_keys, "distance"),
            [F.desc("distance")],
            self.z + 1,
            week_keys,
        )
        top_distances = F.slice(
            F.sort_array(F.flatten(F.collect_list("largest")), asc=False), 1, self.z + 1
        )
        merged_df = (
            valid_points(batch_df, self.dimension)
            .groupBy(*week_keys)
            .agg(F.count("*").alias("n_points"), F.lit(True).alias("changed"))
            .unionByName(
                farthest_df.select(*week_keys, F.array("distance").alias("largest")),
                allowMissingColumns=True,
            )
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*week_keys)
            .agg(
                F.sum("n_points").alias("n_points"),
                top_distances.alias("largest"),
                F.max("changed").alias("changed"),
            )
        )
        return self.weeks.upsert(batch_id, merged_df.filter("changed"))

    def result(self) -> DataFrame:
        return self.weeks.read().select(
            "week_start", "n_points", F.get("largest", self.z).alias("objective")
        )
