"""Product popularity: the exact number of distinct customers who bought a product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import checkpoint, measure
from farreach.operators.purchases import country_key
from farreach.operators.ranking import top_n, with_position
from farreach.operators.scopes import popularity_by_value
from farreach.operators.skew import lookup_join


def popularity_order() -> list[Column]:
    """Return the sort order used by all rankings: popularity descending, then product id ascending."""
    return [F.desc("popularity"), F.asc("product_id")]


def product_popularity(purchases: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``popularity`` of every purchased product, per group if ``keys`` are given.

    Spark first deduplicates by product and customer, so a hot product key is distributed across all tasks.
    """
    return purchases.groupBy(*keys, "product_id").agg(
        F.count_distinct("customer_id").alias("popularity")
    )


def product_popularity_two_phase(
    pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``popularity`` from deduplicated product-customer pairs by summing per-partition partial counts."""
    return pairs.groupBy(*keys, "product_id").agg(F.count("*").alias("popularity"))


def top_products(popularity: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` most popular products per group, with a 1-based ``rank``."""
    require_integer("n", n, 1)
    ranked = top_n(popularity, popularity_order(), n, keys)
    return ranked.select(*keys, F.col("rank").cast("int"), "product_id", "popularity")


def list_products(popularity: DataFrame) -> DataFrame:
    """Return every product with a 1-based ``list_position`` in code-point order of its id, so ``10`` precedes ``9``."""
    numbered = with_position(popularity, ["product_id"], name="list_position")
    return numbered.select("product_id", "list_position", "popularity")


def top_products_with_ties(popularity: DataFrame, n: int) -> DataFrame:
    """Return the products with ``rank`` at most ``n``; equally popular products share a rank, as in SQL ``RANK``."""
    require_integer("n", n, 1)
    popularity = checkpoint(popularity)
    popularity_counts = (
        popularity.groupBy("popularity").count().orderBy(F.desc("popularity")).limit(n)
    )
    rank = (
        F.sum("count").over(Window.orderBy(F.desc("popularity"))) - F.col("count") + 1
    )
    ranks = popularity_counts.select("popularity", rank.alias("rank")).filter(
        F.col("rank") <= n
    )
    return lookup_join(popularity, ranks, ["popularity"]).select(
        "product_id", F.col("rank").cast("int"), "popularity"
    )


def with_most_common_description(
    products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Add each product's most frequent non-empty trimmed ``description``, breaking ties lexicographically."""
    measured = measure(products)
    descriptions = purchases.select(
        "product_id", F.trim("description").alias("description")
    ).filter("description != ''")
    description_counts = (
        lookup_join(descriptions, measured, ["product_id"], "semi")
        .groupBy("product_id", "description")
        .count()
    )
    most_common = top_n(
        description_counts, [F.desc("count"), "description"], 1, ["product_id"]
    )
    return measured.frame.join(
        most_common.select("product_id", "description"), "product_id", "left"
    )


def country_rollup(purchases: DataFrame) -> DataFrame:
    """Return popularity per product and country, with ``overall_popularity`` and the country's ``share`` of it.

    A customer who bought a product in several countries counts once toward ``overall_popularity``.
    """
    countries = (
        purchases.select("country").distinct().withColumn("country", country_key())
    )
    counts = popularity_by_value(
        purchases.withColumn("country", country_key()), "country", countries
    )
    counts = counts.withColumn(
        "overall_popularity", F.max("popularity").over(Window.partitionBy("product_id"))
    )
    return counts.dropna(subset="country").select(
        "product_id",
        "country",
        "popularity",
        "overall_popularity",
        F.expr("popularity / overall_popularity AS share"),
    )
