"""Customer segmentation by purchase activity, and the top products per segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.lineage import checkpoint
from farreach.operators.kcenter import kcenter_outliers
from farreach.operators.nearest import nearest_center
from farreach.operators.objective import is_outlier
from farreach.operators.popularity import product_popularity, top_products
from farreach.operators.purchases import PAIR_KEYS
from farreach.operators.skew import lookup_join
from farreach.sources.fingerprint import compute_fingerprint
from farreach.sources.store import JobFolder

ACTIVITY_COLUMNS = ["product_id", "transaction_id"]


def compute_customer_activity(purchases_df: DataFrame) -> DataFrame:
    """Return one point per customer, with the distinct product and transaction counts as features."""
    counts = F.array(*[F.count_distinct(name) for name in ACTIVITY_COLUMNS]).cast(
        "array<double>"
    )
    return purchases_df.groupBy(F.col("customer_id").alias("point_id")).agg(
        counts.alias("features")
    )


def segment_customers(
    purchases_df: DataFrame, output_path: str, k: int, z: int, n_buckets: int
) -> DataFrame:
    """Cluster customers by activity and store each one's ``segment`` and ``is_outlier`` flag.

    Fails if ``output_path`` already holds segments computed from different purchases.
    """

    def build_segments() -> DataFrame:
        customers_df = checkpoint(compute_customer_activity(purchases_df))
        centers_df = kcenter_outliers(
            customers_df, k, z, n_buckets, len(ACTIVITY_COLUMNS)
        )
        assigned_df = nearest_center(customers_df, centers_df, len(ACTIVITY_COLUMNS))
        return assigned_df.select(
            F.col("point_id").alias("customer_id"),
            F.col("center_id").cast("int").alias("segment"),
            is_outlier(assigned_df, z).alias("is_outlier"),
        )

    fingerprint = compute_fingerprint(
        purchases_df.select("customer_id", *ACTIVITY_COLUMNS)
    )
    store = JobFolder(
        purchases_df.sparkSession,
        output_path,
        job="segments",
        source=fingerprint,
        k=k,
        z=z,
        n_buckets=n_buckets,
    )
    return store.table("segments", build_segments)


def top_products_by_segment(
    purchases_df: DataFrame, segments_df: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` products with the most buyers in each segment, excluding outlier customers."""
    members_df = segments_df.filter(~F.col("is_outlier")).select(
        "customer_id", "segment"
    )
    segment_purchases_df = lookup_join(
        purchases_df.select(*PAIR_KEYS), members_df, ["customer_id"]
    )
    return top_products(
        product_popularity(segment_purchases_df, ["segment"]), n, ["segment"]
    )
