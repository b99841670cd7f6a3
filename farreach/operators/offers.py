"""Product recommendations: top unbought products per customer, and products that maximize customer reach."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import (
    Measured,
    as_table,
    checkpoint,
    create_local_dataframe,
    measure,
)
from farreach.operators.popularity import (
    popularity_order,
    product_popularity,
    product_popularity_two_phase,
)
from farreach.operators.purchases import PAIR_KEYS, product_customer_pairs
from farreach.operators.ranking import top_n, with_position
from farreach.operators.skew import lookup_join

# A customer's purchases are encoded as one bitmask per page of this many ranking positions.
PAGE_BITS = 64

_PAGE_SQL = f"(position - 1) div {PAGE_BITS}"
_BIT_SQL = f"shiftleft(1L, int((position - 1) % {PAGE_BITS}))"
_CUSTOMER_KEY = ["customer_id"]
_ID_ROW_BYTES = 16


def popular_unbought_products(purchases: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most popular products that each customer has not bought."""
    offers = top_unbought_products(purchases, popularity_ranking(purchases), n)
    return offers.select("customer_id", "rank", "product_id", "popularity")


def popularity_ranking(purchases: DataFrame) -> Measured:
    """Return every purchased product with its ``popularity`` and 1-based ``position``."""
    return measure(with_position(product_popularity(purchases), popularity_order()))


def purchased_bitmask(page: int) -> Column:
    """Aggregate the ``position`` values on the given 0-based page into a bitmask."""
    return F.expr(f"bit_or(if({_PAGE_SQL} = {page}, {_BIT_SQL}, 0L))")


def top_unbought_products(purchases: DataFrame, ranking: Measured, n: int) -> DataFrame:
    """Return the first ``n`` products in ``ranking`` that each customer has not bought, with a 1-based ``rank``.

    The first page is enough for most customers. Later pages are searched only for customers with fewer than ``n``
    unbought positions on it.
    """
    require_integer("n", n, 1)
    purchased = lookup_join(
        purchases.select(*PAIR_KEYS), ranking, ["product_id"]
    ).select("customer_id", "position")
    fits_first_page = PAGE_BITS - F.bit_count("_owned") >= n
    first_pages = purchased.groupBy("customer_id").agg(
        purchased_bitmask(0).alias("_owned")
    )
    first_pages = measure(first_pages, unanswered=F.count_if(~fits_first_page))

    offers = first_pages.frame.filter(fits_first_page).select(
        "customer_id", F.posexplode(_first_unset_bits(n)).alias("_index", "_bit")
    )
    offers = offers.selectExpr(
        "customer_id", "_index + 1 AS rank", "_bit + 1L AS position"
    )
    if n_remaining := first_pages.figures["unanswered"]:
        remaining = first_pages.derived(
            first_pages.frame.filter(~fits_first_page).drop("_owned"),
            n_remaining * _ID_ROW_BYTES,
        )
        offers = offers.unionByName(
            _search_all_pages(
                lookup_join(purchased, remaining, _CUSTOMER_KEY, "semi"), n
            )
        )
    return lookup_join(
        offers.withColumn("rank", F.col("rank").cast("int")), ranking, ["position"]
    ).drop("position")


def greedy_product_reach(purchases: DataFrame, n: int) -> DataFrame:
    """Greedily select up to ``n`` products, each bought by the most customers not yet reached (maximum coverage).

    Returns ``step`` (1-based), ``product_id``, ``new_customers`` and the running total ``reached``. Product-customer
    pairs are materialized once; each step subtracts the newly reached customers from the per-product counts.
    """
    require_integer("n", n, 1)
    pairs = as_table(
        product_customer_pairs(purchases).sortWithinPartitions("product_id")
    )
    top_product = F.min(F.struct(-F.col("popularity"), "product_id"))
    unreached = product_popularity_two_phase(pairs)
    selected = []
    reached = 0
    for step in range(1, n + 1):
        counts = measure(
            unreached, product=top_product["product_id"], gain=F.max("popularity")
        )
        if not counts.rows:
            break
        product_id = counts.figures["product"]
        gain = counts.figures["gain"]
        reached += gain
        selected.append((step, product_id, gain, reached))
        buyers = pairs.filter(
            F.col("product_id").isin([row[1] for row in selected])
        ).groupBy("customer_id")
        new_customers = (
            buyers.agg(F.bool_and(F.col("product_id") == product_id).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        decrements = lookup_join(
            pairs,
            counts.derived(new_customers, gain * _ID_ROW_BYTES),
            _CUSTOMER_KEY,
            "semi",
        )
        decrements = decrements.selectExpr("product_id", "-1L AS popularity")
        unreached = (
            counts.frame.union(decrements)
            .groupBy("product_id")
            .agg(F.sum("popularity").alias("popularity"))
        )
        unreached = unreached.filter("popularity > 0")
    return create_local_dataframe(
        purchases.sparkSession,
        selected,
        "step int, product_id string, new_customers long, reached long",
    )


def _search_all_pages(purchased: DataFrame, n: int) -> DataFrame:
    """Return each customer's first ``n`` unbought positions.

    A page with at most half its bits set yields at least half a page of positions, which bounds the pages to search.
    """
    half_page = PAGE_BITS // 2
    pages = purchased.groupBy("customer_id", F.expr(f"{_PAGE_SQL} AS _page")).agg(
        F.expr(f"bit_or({_BIT_SQL}) AS _owned")
    )
    pages = checkpoint(pages)
    last_page = F.count_if(F.bit_count("_owned") > half_page) + (n - 1) // half_page
    candidate_pages = pages.groupBy("customer_id").agg(last_page.alias("_last"))
    candidate_pages = candidate_pages.select(
        "customer_id", F.explode(F.sequence(F.lit(0), "_last")).alias("_page")
    )
    unbought = (
        candidate_pages.join(pages.hint("merge"), ["customer_id", "_page"], "left")
        .fillna(0, "_owned")
        .withColumn("_bit", F.explode(_first_unset_bits(n)))
        .selectExpr("customer_id", f"_page * {PAGE_BITS} + _bit + 1 AS position")
    )
    return top_n(unbought, ["position"], n, _CUSTOMER_KEY)


def _first_unset_bits(n: int) -> Column:
    """Return the indices of the first ``n`` unset bits in ``_owned``."""
    candidate_bits = (
        f"sequence(0, least(bit_count(_owned) + {min(n, PAGE_BITS)}, {PAGE_BITS}) - 1)"
    )
    return F.expr(
        f"slice(filter({candidate_bits}, bit -> getbit(_owned, bit) = 0), 1, {n})"
    )
