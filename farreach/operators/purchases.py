"""Filter invoice lines to purchases and derive distinct product-customer pairs.

Invoice lines have ``product_id``, ``customer_id``, ``quantity`` and ``country``. Product ids are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_COUNTRIES = "all"
PAIR_KEYS = ["product_id", "customer_id"]

# Faster key order for sorts and joins, because the numeric customer_id resolves most comparisons.
PAIR_KEYS_BY_CUSTOMER = ["customer_id", "product_id"]


def is_purchase() -> Column:
    """Return a predicate for lines with a positive quantity and non-null product and customer ids."""
    return F.expr("quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL")


def country_key() -> Column:
    """Return the country grouping key: lowercased, not trimmed, and an empty string when null."""
    return F.coalesce(F.lower("country"), F.lit(""))


def filter_purchases(invoice_lines: DataFrame) -> DataFrame:
    """Filter invoice lines to purchases. Product returns are dropped and do not offset earlier purchases."""
    return invoice_lines.filter(is_purchase())


def dated_purchases(invoice_lines: DataFrame) -> DataFrame:
    """Filter invoice lines to purchases with a non-null ``invoice_ts``."""
    return filter_purchases(invoice_lines).filter(F.col("invoice_ts").isNotNull())


def filter_country(invoice_lines: DataFrame, country: str) -> DataFrame:
    """Filter to one country, or keep every line if ``country`` is ``all``. Both matches are case-insensitive."""
    if country.lower() == ALL_COUNTRIES:
        return invoice_lines
    return invoice_lines.filter(F.lower("country") == F.lower(F.lit(country)))


def project_product_customer(invoice_lines: DataFrame) -> DataFrame:
    """Select the ``product_id`` and ``customer_id`` columns."""
    return invoice_lines.select(*PAIR_KEYS)


def product_customer_pairs(purchases: DataFrame) -> DataFrame:
    """Return the distinct product-customer pairs."""
    return project_product_customer(purchases).distinct()


def input_counts(invoice_lines: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_purchases`` and distinct ``n_pairs`` per country (``scope`` country) and overall (all)."""
    purchase_keys = [
        F.when(is_purchase(), F.col(name)).alias(name) for name in PAIR_KEYS
    ]
    pair_counts = invoice_lines.groupBy(
        country_key().alias("country"), *purchase_keys
    ).count()
    totals = [
        F.zeroifnull(F.sum("count")).alias("n_rows"),
        F.zeroifnull(
            F.sum(F.when(F.col("product_id").isNotNull(), F.col("count")))
        ).alias("n_purchases"),
    ]
    by_country = pair_counts.groupBy("country").agg(
        *totals, F.expr("count(product_id, customer_id) AS n_pairs")
    )
    overall = pair_counts.agg(
        F.lit("").alias("country"),
        *totals,
        F.count_distinct(*PAIR_KEYS).alias("n_pairs")
    )
    return by_country.selectExpr("'country' AS scope", "*").unionByName(
        overall.selectExpr("'all' AS scope", "*")
    )
