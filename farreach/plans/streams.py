"""Plans that run the streaming jobs over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from farreach.lineage import new_scratch_path
from farreach.plans import inputs
from farreach.plans.inputs import PLANAR_DIMENSION, MEASUREMENT_DIMENSION
from farreach.sources.tables import SCHEMAS, read_table, table_path
from farreach.streaming.backfill import backfill
from farreach.streaming.clustering import GroupCoresets, RunningCenters, SlidingCenters
from farreach.streaming.job import StreamJob
from farreach.streaming.monitoring import CenterLoad, OutlierAlerts, WeeklyObjective
from farreach.streaming.purchases import (
    CountryPopularity,
    DailyPopularity,
    LiveTopProducts,
    NewBuyers,
)
from farreach.streaming.tables import stream_table


def stream_popularity_top_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return Ölvaria's ten most popular products after streaming all raw log files."""
    job = LiveTopProducts(
        spark, output or new_scratch_path(spark, "live-top"), top=10, country="ölvaria"
    )
    return _run_table_stream(job, data_dir, "invoice_text", as_text=True)


def stream_new_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each product-customer pair once, when its first purchase arrives."""
    job = NewBuyers(spark, output or new_scratch_path(spark, "new-buyers"))
    return _run_table_stream(job, data_dir, "invoice_lines")


def stream_country_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert popularity per country and product and return the resulting table."""
    job = CountryPopularity(
        spark, output or new_scratch_path(spark, "country-popularity")
    )
    return _run_table_stream(job, data_dir, "invoice_lines")


def stream_daily_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct buyers per product and invoice date, excluding rows loaded more than seven days late."""
    job = DailyPopularity(
        spark, output or new_scratch_path(spark, "daily-popularity"), grace_days=7
    )
    return backfill(
        job,
        read_table(spark, data_dir, "invoice_lines").select(
            *job.set_aside.schema.names
        ),
        "loaded_on",
    )


def stream_center_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the daily pickup count and maximum pickup distance for each current depot."""
    depots = inputs.center_plan(spark, data_dir, "depots_now", PLANAR_DIMENSION)
    job = CenterLoad(
        spark,
        output or new_scratch_path(spark, "center-load"),
        depots,
        PLANAR_DIMENSION,
    )
    return _run_table_stream(job, data_dir, "pickups")


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each measurement whose distance to the nearest current profile exceeds 25."""
    profiles = inputs.center_plan(
        spark, data_dir, "profiles_now", MEASUREMENT_DIMENSION
    )
    job = OutlierAlerts(
        spark,
        output or new_scratch_path(spark, "alerts"),
        profiles,
        MEASUREMENT_DIMENSION,
        radius=25.0,
    )
    return _run_table_stream(job, data_dir, "feature_points")


def stream_kcenter_objective(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the weekly k-center objective of the current profiles, allowing ten outliers."""
    profiles = inputs.center_plan(
        spark, data_dir, "profiles_now", MEASUREMENT_DIMENSION
    )
    job = WeeklyObjective(
        spark,
        output or new_scratch_path(spark, "weekly-objective"),
        profiles,
        MEASUREMENT_DIMENSION,
        z=10,
    )
    return _run_table_stream(job, data_dir, "feature_points")


def stream_coreset_by_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a coreset of at most 16 weighted pickups per area."""
    output = output or new_scratch_path(spark, "area-coresets")
    job = GroupCoresets(
        spark, output, key="area_id", size=16, dimension=PLANAR_DIMENSION
    )
    return _run_table_stream(job, data_dir, "pickups")


def stream_kcenter_outliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all measurements in a single pass, with 12 centers and 50 outliers."""
    job = RunningCenters(
        spark,
        output or new_scratch_path(spark, "running-centers"),
        k=12,
        z=50,
        dimension=MEASUREMENT_DIMENSION,
    )
    return _run_table_stream(job, data_dir, "feature_points")


def stream_sliding_kcenter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the measurements in a 30-day sliding window, with 12 centers and 10 outliers."""
    output = output or new_scratch_path(spark, "sliding-centers")
    job = SlidingCenters(
        spark, output, k=12, z=10, dimension=MEASUREMENT_DIMENSION, days=30
    )
    return _run_table_stream(job, data_dir, "feature_points")


def _run_table_stream(
    job: StreamJob, data_dir: str, table: str, as_text: bool = False
) -> DataFrame:
    return stream_table(
        job, table_path(data_dir, table), SCHEMAS[table], as_text=as_text
    )
