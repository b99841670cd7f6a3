"""Holdout splitting and sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import measure
from farreach.operators.skew import lookup_join

N_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(False)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids and return the ``doc_id``, ``label`` and ``text`` of their documents.

    Ids are sampled by hash, so the result does not depend on partitioning. With ``balanced``, each label gets a
    roughly equal share of ``max_rows``. If an id has several labels, the lowest is used.
    """
    require_integer("max_rows", max_rows, 1)
    labels = labels.select("doc_id", "label").dropna()
    strata = ["label"] if balanced else []
    stratum_sizes = measure(
        labels.groupBy(*strata).agg(F.approx_count_distinct("doc_id").alias("size"))
    )
    # Scaling an id's hash to the stratum size approximates its rank within the stratum.
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("size")
    candidates = (
        lookup_join(labels, stratum_sizes, strata)
        .withColumn("draw", approx_rank)
        .filter(F.col("draw") <= 2 * max_rows)
    )
    deduplicated = candidates.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.min("draw").alias("draw")
    )
    sampled = (
        deduplicated.orderBy("draw", "doc_id").limit(max_rows).select("doc_id", "label")
    )
    return lookup_join(documents.select("doc_id", "text"), sampled, ["doc_id"])
