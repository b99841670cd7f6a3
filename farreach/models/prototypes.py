"""Nearest-prototype classification, which represents the training set with a small number of labelled points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import checkpoint
from farreach.operators.nearest import nearest_center
from farreach.operators.ranking import top_n
from farreach.operators.skew import lookup_join


def fit_prototypes(
    train_df: DataFrame, size: int, dimension: int, iterations: int = 1
) -> DataFrame:
    """Select up to ``size`` training points as prototypes, with ``center_id``, ``features`` and ``predicted_label``.

    Initial centers are sampled uniformly and moved to the centroid of their cluster's majority class. The
    training point nearest to each center becomes a prototype and takes the majority ``label`` of the points
    assigned to it, which makes the model robust to a small amount of label noise.
    """
    require_integer("size", size, 1)
    train_df = train_df.select("point_id", "features", "label").filter(
        F.col("label").isNotNull()
    )
    centers = top_n(
        train_df, [F.xxhash64("point_id"), "point_id"], size
    ).withColumnRenamed("point_id", "center_id")
    for _ in range(iterations):
        centers = _majority_label_centroids(train_df, centers, dimension)
    nearest_points = top_n(
        nearest_center(train_df, centers, dimension),
        ["distance", "point_id"],
        1,
        ["center_id"],
    )
    prototypes = checkpoint(
        nearest_points.select(F.col("point_id").alias("center_id"), "features")
    )
    majority_labels = _majority_label_centroids(train_df, prototypes, dimension)
    return prototypes.join(
        majority_labels.select("center_id", F.col("label").alias("predicted_label")),
        "center_id",
    )


def classify(points: DataFrame, prototypes: DataFrame, dimension: int) -> DataFrame:
    """Add the ``prototype_id`` and ``predicted_label`` of each point's nearest prototype."""
    assigned = nearest_center(points, prototypes, dimension).drop("distance")
    predictions = lookup_join(
        assigned, prototypes.select("center_id", "predicted_label"), ["center_id"]
    )
    return predictions.withColumnRenamed("center_id", "prototype_id")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_points``, ``n_correct`` and ``accuracy``, computed over points with a non-null ``label``."""
    counts = predictions.agg(
        F.count("label").alias("n_points"),
        F.count_if(F.col("label") == F.col("predicted_label")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_points"))


def _majority_label_centroids(
    train_df: DataFrame, centers: DataFrame, dimension: int
) -> DataFrame:
    """Return each non-empty cluster's majority label and the centroid of its points with that label."""
    centroid = F.array(*[F.avg(F.get("features", axis)) for axis in range(dimension)])
    by_label = nearest_center(train_df, centers, dimension).groupBy(
        "center_id", "label"
    )
    by_label = by_label.agg(F.count("*").alias("votes"), centroid.alias("features"))
    return top_n(by_label, [F.desc("votes"), "label"], 1, ["center_id"])
