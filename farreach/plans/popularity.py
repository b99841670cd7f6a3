"""Product popularity plans over the typed invoice lines."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.jobs.popularity import IncrementalPopularity, answer_popularity_requests
from farreach.jobs.segments import segment_customers, top_products_by_segment
from farreach.lineage import new_scratch_path
from farreach.models.recommendations import count_hits, recommend
from farreach.operators import (
    baskets,
    offers,
    points,
    popularity,
    purchases,
    sketches,
    trends,
)
from farreach.plans import inputs
from farreach.sources.store import JobFolder
from farreach.sources.tables import read_table


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that are valid purchases."""
    return inputs.purchases(spark, data_dir).select(
        "transaction_id", "product_id", "customer_id", "quantity"
    )


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all home-market invoice lines, including returns, matching the country case-insensitively."""
    lines_df = purchases.filter_country(
        read_table(spark, data_dir, "invoice_lines"), "GREAT_MARLEND"
    )
    return lines_df.select(
        "transaction_id", "product_id", "customer_id", "quantity", "country"
    )


def project_product_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product and customer of every purchase, keeping duplicates."""
    return purchases.project_product_customer(inputs.purchases(spark, data_dir))


def country_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product and customer of every purchase in Ölvaria."""
    return purchases.project_product_customer(
        purchases.filter_country(inputs.purchases(spark, data_dir), "ölvaria")
    )


def purchase_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct pairs in 16 buckets, hashing product and customer since purchases have no id."""
    bucketed_df = points.bucketize(
        inputs.purchases(spark, data_dir), 16, hashed=purchases.PAIR_KEYS
    )
    return bucketed_df.groupBy("bucket").agg(
        F.count("*").alias("n_purchases"),
        F.count_distinct(*purchases.PAIR_KEYS).alias("n_pairs"),
    )


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines, purchases and distinct product-customer pairs, per country and overall."""
    return purchases.input_counts(read_table(spark, data_dir, "invoice_lines"))


def product_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product-customer pairs."""
    return purchases.product_customer_pairs(inputs.purchases(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per product."""
    return popularity.product_popularity(inputs.purchases(spark, data_dir))


def product_popularity_two_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per product with a partial and a final aggregation of the deduplicated pairs."""
    return popularity.product_popularity_two_phase(
        product_customer_pairs(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the most distinct buyers."""
    return popularity.top_products(product_popularity(spark, data_dir), 5)


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the popularity of every product, ordered by product id."""
    return popularity.list_products(product_popularity(spark, data_dir))


def top_products_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products, including ties at the cutoff, each with its most common description."""
    top_products_df = popularity.top_products_with_ties(
        product_popularity(spark, data_dir), 100
    )
    return popularity.with_most_common_description(
        top_products_df, inputs.purchases(spark, data_dir)
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular products per country, excluding null and empty countries."""
    purchases_df = inputs.purchases(spark, data_dir).filter(F.col("country") != "")
    counts_df = popularity.product_popularity(
        purchases_df.withColumn("country", purchases.country_key()), ["country"]
    )
    return popularity.top_products(counts_df, 5, ["country"])


def popularity_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's popularity per country alongside its overall popularity."""
    return popularity.country_rollup(inputs.purchases(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular products per month, with their rank in the previous month."""
    return trends.monthly_top_products(_read_dated_purchases(spark, data_dir), 10)


def rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per product over a trailing four-week window, as of each Monday."""
    return trends.rolling_popularity(_read_dated_purchases(spark, data_dir), weeks=4)


def popularity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-time buyers and cumulative popularity per product and month."""
    return trends.popularity_growth(_read_dated_purchases(spark, data_dir))


def product_pair_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that at least three customers bought together in a single transaction."""
    return baskets.product_pair_popularity(
        inputs.purchases(spark, data_dir), min_customers=3
    )


def popular_unbought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular products that each customer has not bought."""
    return offers.popular_unbought_products(inputs.purchases(spark, data_dir), 5)


def greedy_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten products by greedy maximum coverage of distinct customers."""
    return offers.greedy_product_reach(inputs.purchases(spark, data_dir), 10)


def approx_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product."""
    return sketches.approximate_popularity(inputs.purchases(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the highest estimated popularity."""
    return sketches.approximate_top_products(inputs.purchases(spark, data_dir), 20)


def popularity_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate quarterly popularity from sketches stored per product, country and month."""
    store = JobFolder(
        spark,
        output or new_scratch_path(spark, "buyer-sketches"),
        data_dir=str(data_dir),
    )
    sketches_df = store.table(
        "sketches",
        lambda: sketches.buyer_sketches(_read_dated_purchases(spark, data_dir)),
    )
    return sketches.quarterly_popularity(sketches_df)


def popularity_runs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the results of every request in the ``popularity_runs`` table."""
    requests_df = read_table(spark, data_dir, "popularity_runs")
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return answer_popularity_requests(
        requests_df, lines_df, output or new_scratch_path(spark, "popularity-requests")
    )


def popularity_incremental_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the invoice lines incrementally in quarterly batches and return the stored popularity table."""
    job = IncrementalPopularity(
        spark, output or new_scratch_path(spark, "incremental-popularity")
    )
    job.apply_by_quarter(read_table(spark, data_dir, "invoice_lines"))
    return job.popularity.read()


def segment_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers by activity into at most six segments and return the top five products per segment."""
    purchases_df = inputs.purchases(spark, data_dir)
    segments = segment_customers(
        purchases_df,
        output or new_scratch_path(spark, "segments"),
        k=6,
        z=20,
        n_buckets=8,
    )
    return top_products_by_segment(purchases_df, segments, 5)


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products per customer, training on purchases before August 2024.

    The stored ``hits`` table compares the recommendations with a popularity baseline on the held-out later purchases.
    """
    dated_df = _read_dated_purchases(spark, data_dir)
    is_training = F.expr("invoice_ts < TIMESTAMP_NTZ '2024-08-01'")
    train_df = dated_df.filter(is_training)
    test_df = dated_df.filter(~is_training)
    store = JobFolder(
        spark,
        output or new_scratch_path(spark, "recommendations"),
        data_dir=str(data_dir),
    )
    get_rankings = cache(lambda: recommend(train_df, 10))
    recommendations_df = store.table("recommendations", lambda: get_rankings().model)
    store.table(
        "hits",
        lambda: count_hits(get_rankings()._replace(model=recommendations_df), test_df),
    )
    return recommendations_df


def _read_dated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.dated_purchases(read_table(spark, data_dir, "invoice_lines"))
