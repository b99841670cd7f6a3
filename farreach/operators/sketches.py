"""Approximate popularity using HyperLogLog sketches, which can be merged without materializing customer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import period_start
from farreach.operators.popularity import top_products
from farreach.operators.purchases import country_key

# A sketch has 2 ** precision registers: a standard error of 1.15% at 13 and 0.8% at 14. Small counts are near exact.
STORED_PRECISION = 13
RANKING_PRECISION = 14


def approximate_popularity(
    purchases: DataFrame, precision: int = STORED_PRECISION
) -> DataFrame:
    """Compute the exact ``n_purchases`` and a ``popularity_estimate`` per product, with a single shuffle of sketches."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision))
    return purchases.groupBy("product_id").agg(
        F.count("*").alias("n_purchases"), estimate.alias("popularity_estimate")
    )


def approximate_top_products(
    purchases: DataFrame, n: int, precision: int = RANKING_PRECISION
) -> DataFrame:
    """Return the ``n`` products with the highest ``popularity_estimate``, with a 1-based ``rank``."""
    estimates = approximate_popularity(purchases, precision).withColumnRenamed(
        "popularity_estimate", "popularity"
    )
    return top_products(estimates, n).withColumnRenamed(
        "popularity", "popularity_estimate"
    )


def buyer_sketches(
    purchases: DataFrame, precision: int = STORED_PRECISION
) -> DataFrame:
    """Build one ``buyers`` sketch per product, country and month from dated purchases."""
    month = period_start("invoice_ts", "month").alias("month_start")
    return purchases.groupBy("product_id", country_key().alias("country"), month).agg(
        F.hll_sketch_agg("customer_id", precision).alias("buyers")
    )


def quarterly_popularity(sketches: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` across all countries into a ``popularity_estimate`` per product and quarter."""
    return sketches.groupBy(
        "product_id", period_start("month_start", "quarter").alias("quarter_start")
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("popularity_estimate"))
