"""Plans for center selection on the point tables and for the models built on those centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.jobs.coresets import MonthlyCoresets
from farreach.jobs.kcenter import answer_cluster_requests, label_points
from farreach.jobs.sites import select_sites
from farreach.lineage import checkpoint, new_scratch_path
from farreach.models import centers, means, novelty, prototypes
from farreach.operators import cover, kcenter, traversal
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import objective
from farreach.operators.skew import lookup_join
from farreach.plans import inputs
from farreach.plans.geometry import CITY_BLOCK_DEGREES
from farreach.plans.inputs import (
    AREA_KEY,
    PLANAR_DIMENSION,
    MEASUREMENT_DIMENSION,
    SET_KEY,
)
from farreach.sources.store import JobFolder
from farreach.sources.tables import read_table
from farreach.streaming.backfill import assign_deliveries

_CLUSTERING_PARAMS = {"k": 10, "z": 50, "n_buckets": 16}


def farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 32 measurements by farthest-first traversal and report the covering radius at each step."""
    selected_centers = traversal.farthest_first(
        inputs.measurements(spark, data_dir), 32, MEASUREMENT_DIMENSION
    )
    return selected_centers.select(F.col("pick").alias("center_id"), "point_id", "gap")


def farthest_first_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 8 centers per area by farthest-first traversal, weighted by the number of pickups assigned to each."""
    selected_centers = traversal.farthest_first(
        read_table(spark, data_dir, "pickups"), 8, PLANAR_DIMENSION, AREA_KEY
    )
    return selected_centers.select(
        "area_id", F.col("pick").alias("center_id"), "point_id", "weight"
    )


def weighted_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted coreset of the measurements from 16 buckets, sized for 10 centers and 50 outliers."""
    measurements = read_table(spark, data_dir, "feature_points")
    return traversal.weighted_coreset(
        measurements, size=10 + 50 + 1, n_buckets=16, dimension=MEASUREMENT_DIMENSION
    ).drop("gap")


def greedy_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the 10 pickups with the most uncovered pickups within one city block.

    Each selected center covers all pickups within three blocks.
    """
    return cover.greedy_cover(
        inputs.pickups(spark, data_dir),
        k=10,
        radius=CITY_BLOCK_DEGREES,
        dimension=PLANAR_DIMENSION,
    ).drop("features")


def kcenter_outliers_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 4 centers per weighted set, allowing a total outlier weight of at most 10."""
    weighted_points = read_table(spark, data_dir, "weighted_points")
    solution = kcenter.kcenter_outliers_by_group(
        weighted_points, k=4, z=10, dimension=PLANAR_DIMENSION, keys=SET_KEY, alpha=2.0
    )
    return solution.select(
        "set_id", "center_id", "point_id", "final_radius", "guesses", "uncovered_weight"
    )


def site_hubs_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 3 hub sites per area with 2 outliers, running k-center directly without a coreset."""
    sites = inputs.sites(spark, data_dir).withColumnRenamed("site_id", "point_id")
    solution = kcenter.kcenter_outliers_by_group(
        sites, k=3, z=2, dimension=PLANAR_DIMENSION, keys=AREA_KEY
    )
    return solution.withColumnRenamed("point_id", "site_id").drop("features")


def kcenter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 10 centers for the measurements with 50 outliers, using coresets from 16 buckets."""
    return _measurement_centers(spark, data_dir).select(
        "center_id", "point_id", "features", "covered_weight"
    )


def kcenter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters, radius guesses and full-input objective of the ``kcenter_outliers`` plan."""
    solution = checkpoint(_measurement_centers(spark, data_dir))
    summary = kcenter.kcenter_summary(
        inputs.measurements(spark, data_dir),
        solution,
        _CLUSTERING_PARAMS["z"],
        MEASUREMENT_DIMENSION,
    )
    return summary.select(
        *[F.lit(value).alias(name) for name, value in _CLUSTERING_PARAMS.items()], "*"
    )


def kcenter_outliers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 4 pickup centers per area with 20 outliers and compute each area's objective."""
    pickups = read_table(spark, data_dir, "pickups")
    z = 20
    solution = checkpoint(
        kcenter.kcenter_outliers(
            pickups, k=4, z=z, n_buckets=8, dimension=PLANAR_DIMENSION, keys=AREA_KEY
        )
    )
    scores = objective(
        nearest_center(
            inputs.pickups(spark, data_dir), solution, PLANAR_DIMENSION, AREA_KEY
        ),
        z,
        AREA_KEY,
    )
    return solution.join(scores, AREA_KEY).select(
        "area_id", "center_id", "point_id", "final_radius", "objective"
    )


def kcenter_runs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every valid clustering request on the measurements and return the results."""
    requests = read_table(spark, data_dir, "cluster_runs")
    measurements = read_table(spark, data_dir, "feature_points")
    return answer_cluster_requests(
        requests,
        measurements,
        output or new_scratch_path(spark, "cluster-requests"),
        MEASUREMENT_DIMENSION,
    )


def kcenter_label_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each measurement with one of 12 centers and flag the 50 farthest as outliers."""
    measurements = read_table(spark, data_dir, "feature_points")
    return label_points(
        measurements,
        output or new_scratch_path(spark, "labels"),
        k=12,
        z=50,
        n_buckets=16,
        dimension=MEASUREMENT_DIMENSION,
    )


def site_selection_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select 12 candidate sites, allowing 10% of pickups as outliers, and assign every pickup to one of them."""
    pickups = inputs.pickups(spark, data_dir)
    sites = inputs.sites(spark, data_dir)
    output = output or new_scratch_path(spark, "sites")
    return select_sites(
        pickups,
        sites,
        output,
        k=12,
        z=pickups.count() // 10,
        dimension=PLANAR_DIMENSION,
    )


def coreset_monthly_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build monthly coresets of the measurements, update them with a second batch, and merge them into one."""
    job = MonthlyCoresets(
        spark,
        output or new_scratch_path(spark, "monthly-coresets"),
        size=61,
        dimension=MEASUREMENT_DIMENSION,
    )
    n_batches = 2
    batched_points = assign_deliveries(
        read_table(spark, data_dir, "feature_points"), "point_id", n_batches
    )
    for batch_id in range(n_batches):
        job.apply(batch_id, batched_points.filter(F.col("delivery") == batch_id))
    return job.merged().select("pick", "point_id", "weight")


def monthly_center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 centers with 10 outliers to each month's measurements and compute their month-over-month drift."""
    return centers.compute_monthly_drift(
        inputs.measurements(spark, data_dir),
        k=12,
        z=10,
        dimension=MEASUREMENT_DIMENSION,
    )


def sampled_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 centers on a sample of the measurements and compute their full-input objective with 1% outliers."""
    measurements = inputs.measurements(spark, data_dir)
    n_points = measurements.count()
    z = n_points // 100
    selected_centers = centers.fit_centers_on_sample(
        measurements, n_points, k=12, z=z, dimension=MEASUREMENT_DIMENSION
    )
    scores = objective(
        nearest_center(measurements, selected_centers, MEASUREMENT_DIMENSION), z
    )
    summary = lookup_join(
        centers.collect_center_ids(selected_centers), scores, (), "left"
    )
    return summary.selectExpr(f"{n_points}L AS n_points", f"{z}L AS z", "*")


def kcenter_tight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 centers with 50 outliers and report a lower bound that certifies a 4-approximation."""
    fit = centers.fit_certified_centers(
        inputs.measurements(spark, data_dir),
        k=12,
        z=50,
        dimension=MEASUREMENT_DIMENSION,
    )
    return centers.collect_center_ids(fit.centers).select(
        F.lit(fit.n_points).cast("long").alias("n_points"),
        "center_point_ids",
        F.lit(fit.objective).cast("double").alias("objective"),
        F.lit(fit.lower_bound).cast("double").alias("lower_bound"),
    )


def choose_k_and_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the measurements, inferring the number of centers and outliers from the data."""
    return centers.auto_cluster(
        inputs.measurements(spark, data_dir), MEASUREMENT_DIMENSION
    )


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine a draft plan with 10 iterations of trimmed k-means (50 outliers); return one row per center and axis."""
    initial_centers = inputs.center_plan(
        spark, data_dir, "profiles_draft_5", MEASUREMENT_DIMENSION
    )
    fitted = means.trimmed_kmeans(
        inputs.measurements(spark, data_dir),
        initial_centers,
        z=50,
        iterations=10,
        dimension=MEASUREMENT_DIMENSION,
    )
    return fitted.select(
        "center_id", F.posexplode("features").alias("axis", "coordinate"), "n_members"
    )


def novelty_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every timestamped measurement against a stored ``model`` trained on those seen before August 2024."""
    timestamped = inputs.measurements(spark, data_dir).filter(
        F.col("seen_at").isNotNull()
    )
    timestamped = timestamped.selectExpr(
        "point_id", "seen_at < TIMESTAMP_NTZ '2024-08-01' AS is_training", "features"
    )
    store = JobFolder(
        spark, output or new_scratch_path(spark, "novelty"), data_dir=str(data_dir)
    )
    training = timestamped.filter("is_training")
    model = store.table(
        "model",
        lambda: novelty.fit_novelty_model(
            training, k=12, z=50, dimension=MEASUREMENT_DIMENSION
        ),
    )
    return novelty.score_novelty(timestamped, model, MEASUREMENT_DIMENSION).drop(
        "features"
    )


def prototype_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each measurement by the nearest of 500 stored ``prototypes``.

    Labelled points whose ID is a multiple of 5 are held out as a test set, and the test ``accuracy`` is also stored.
    """
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("point_id") % 5 == 0, "test")
        .otherwise("train")
    )
    measurements = inputs.measurements(spark, data_dir).withColumn("split", split)
    store = JobFolder(
        spark, output or new_scratch_path(spark, "prototypes"), data_dir=str(data_dir)
    )
    training, held_out = (
        measurements.filter(F.col("split") == name) for name in ("train", "test")
    )
    model = store.table(
        "prototypes",
        lambda: prototypes.fit_prototypes(training, 500, MEASUREMENT_DIMENSION),
    )
    store.table(
        "accuracy",
        lambda: prototypes.accuracy(
            prototypes.classify(held_out, model, MEASUREMENT_DIMENSION)
        ),
    )
    classified = prototypes.classify(measurements, model, MEASUREMENT_DIMENSION)
    return classified.select("point_id", "split", "prototype_id", "predicted_label")


def _measurement_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kcenter.kcenter_outliers(
        read_table(spark, data_dir, "feature_points"),
        dimension=MEASUREMENT_DIMENSION,
        **_CLUSTERING_PARAMS,
    )
