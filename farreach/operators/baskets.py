"""Market basket analysis: products that customers buy together.

Products are indexed so that a pair can be encoded as a single bigint. For regular (non-skewed) customers, pairs are
never shuffled with the customer ID: they are deduplicated within the customer's row and pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.limits import Limits, require_integer
from farreach.lineage import checkpoint, measure
from farreach.operators.popularity import product_popularity
from farreach.operators.ranking import top_n, with_position
from farreach.operators.skew import (
    lookup_join,
    split_skewed_groups,
    repartition_for_compute,
    salted_join,
)

_BASKET_KEYS = ["transaction_id", "customer_id"]
_PRODUCT_INDEX_BITS = 32
_ENCODE_PAIR_SQL = f"shiftleft(low, {_PRODUCT_INDEX_BITS}) | high"
_DECODE_PAIR_SQL = [
    f"shiftrightunsigned(pair, {_PRODUCT_INDEX_BITS}) AS low",
    f"pair & {2**_PRODUCT_INDEX_BITS - 1} AS high",
]


def product_pair_popularity(purchases: DataFrame, min_customers: int) -> DataFrame:
    """Return pairs (``product_a`` < ``product_b``) that at least ``min_customers`` customers bought in one transaction.

    Products with fewer than ``min_customers`` buyers are pruned first. Transactions of any size are included.
    """
    require_integer("min_customers", min_customers, 1)
    frequent_products = (
        product_popularity(purchases)
        .filter(F.col("popularity") >= min_customers)
        .select("product_id")
    )
    product_index = measure(
        with_position(checkpoint(frequent_products), ["product_id"], name="number")
    )
    if product_index.rows >= 2**_PRODUCT_INDEX_BITS:
        raise OverflowError(
            f"{product_index.rows} products are too many to number; raise min_customers"
        )

    def index_products(lines: DataFrame) -> DataFrame:
        return lookup_join(
            lines.select(*_BASKET_KEYS, "product_id"), product_index, ["product_id"]
        ).drop("product_id")

    regular, heavy = split_skewed_groups(
        purchases, ["customer_id"], Limits.of(purchases).tile_rows
    )
    pair_counts = _regular_customer_pairs(index_products(regular))
    if heavy is not None:
        pair_counts = _add_heavy_customer_pairs(
            pair_counts, checkpoint(index_products(heavy).distinct()), min_customers
        )
    pairs = (
        _sum_pair_counts(pair_counts)
        .filter(F.col("popularity") >= min_customers)
        .selectExpr(*_DECODE_PAIR_SQL, "popularity")
    )
    for index_column, product_column in (("low", "product_a"), ("high", "product_b")):
        pairs = lookup_join(
            pairs,
            product_index.derived(
                product_index.frame.toDF(product_column, index_column)
            ),
            [index_column],
        )
    return pairs.select("product_a", "product_b", "popularity")


def _regular_customer_pairs(items: DataFrame) -> DataFrame:
    """Return one row per customer and ``pair``. Lines per customer are bounded, which also bounds the pair array."""
    baskets = (
        repartition_for_compute(items, ["customer_id"])
        .groupBy("customer_id", "transaction_id")
        .agg(F.sort_array(F.collect_set("number")).alias("basket"))
        .filter("size(basket) > 1")
    )
    basket_pairs_sql = f"transform(basket, (low, at) -> transform(slice(basket, at + 2, size(basket)), high -> {_ENCODE_PAIR_SQL}))"
    distinct_pairs_sql = f"array_distinct(flatten(transform(baskets, basket -> flatten({basket_pairs_sql}))))"
    customers = baskets.groupBy("customer_id").agg(
        F.collect_list("basket").alias("baskets")
    )
    return customers.selectExpr(
        f"explode({distinct_pairs_sql}) AS pair", "1L AS popularity"
    )


def _add_heavy_customer_pairs(
    pair_counts: DataFrame, items: DataFrame, min_customers: int
) -> DataFrame:
    """Add pair counts for customers with too many lines to fit in one row, using a salted self-join of their baskets.

    A qualifying pair must also occur outside any set of ``min_customers - 1`` customers. The large baskets of that many
    of the heaviest customers are therefore never expanded into pairs, only checked against pairs found elsewhere.
    """

    def as_join_sides(df: DataFrame) -> list[DataFrame]:
        return [df.withColumnRenamed("number", side) for side in ("low", "high")]

    large_baskets = checkpoint(
        items.groupBy(*_BASKET_KEYS)
        .count()
        .filter(F.col("count") > Limits.of(items).tile_rows // 4)
    )
    customer_loads = large_baskets.groupBy("customer_id").agg(
        F.sum(F.pow("count", 2)).alias("load")
    )
    heaviest_customers = top_n(
        customer_loads, [F.desc("load"), "customer_id"], min_customers
    ).filter(F.col("rank") < min_customers)
    deferred_baskets = measure(
        lookup_join(large_baskets, heaviest_customers, ["customer_id"], "semi")
    )
    items_to_expand = (
        lookup_join(items, deferred_baskets, _BASKET_KEYS, "anti")
        if deferred_baskets.rows
        else items
    )
    pair_buyers = salted_join(
        *as_join_sides(items_to_expand), _BASKET_KEYS, F.col("low") < F.col("high")
    )
    pair_buyers = pair_buyers.selectExpr(
        f"{_ENCODE_PAIR_SQL} AS pair", "customer_id"
    ).distinct()
    if deferred_baskets.rows:
        pair_counts = checkpoint(_sum_pair_counts(pair_counts))
        pair_buyers = checkpoint(pair_buyers)
        candidates = (
            pair_counts.select("pair")
            .union(pair_buyers.select("pair"))
            .distinct()
            .selectExpr("pair", *_DECODE_PAIR_SQL)
        )
        low_items, high_items = as_join_sides(
            lookup_join(items, deferred_baskets, _BASKET_KEYS, "semi")
        )
        matched_pairs = lookup_join(
            lookup_join(candidates, low_items, ["low"]),
            high_items,
            [*_BASKET_KEYS, "high"],
            "semi",
        )
        pair_buyers = pair_buyers.union(
            matched_pairs.select("pair", "customer_id")
        ).distinct()
    return pair_counts.union(pair_buyers.selectExpr("pair", "1L AS popularity"))


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.groupBy("pair").agg(F.sum("popularity").alias("popularity"))
