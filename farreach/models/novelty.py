"""Novelty detection: flag points that fall outside the clusters of the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.models.centers import fit_centers
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import objective
from farreach.operators.skew import lookup_join


def fit_novelty_model(train_df: DataFrame, k: int, z: int, dimension: int) -> DataFrame:
    """Fit centers and a ``threshold`` covering all but ``z`` training points. Returns no rows for ``z`` or fewer points."""
    centers = fit_centers(train_df, k, z, dimension).select("center_id", "features")
    model = lookup_join(
        centers, objective(nearest_center(train_df, centers, dimension), z), (), "left"
    )
    return model.withColumnRenamed("objective", "threshold").filter(
        F.col("threshold").isNotNull()
    )


def score_novelty(points: DataFrame, model: DataFrame, dimension: int) -> DataFrame:
    """Add the nearest ``center_point_id``, the ``distance`` to it, the ``threshold`` and ``is_novel``."""
    assigned = nearest_center(points, model, dimension).withColumnRenamed(
        "center_id", "center_point_id"
    )
    scored = lookup_join(
        assigned, model.agg(F.max("threshold").alias("threshold")), (), "left"
    )
    return scored.withColumn("is_novel", F.col("distance") > F.col("threshold"))
