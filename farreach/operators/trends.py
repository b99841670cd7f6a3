"""Product popularity over time. The input is the output of ``purchases.dated_purchases``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farreach.functions.columns import period_start
from farreach.limits import require_integer
from farreach.operators.popularity import popularity_order, product_popularity
from farreach.operators.purchases import PAIR_KEYS, PAIR_KEYS_BY_CUSTOMER
from farreach.operators.ranking import with_position
from farreach.operators.scopes import popularity_in_ranges

# Weeks are numbered from this Monday.
_REFERENCE_MONDAY = date(1970, 1, 5)


def monthly_top_products(purchases: DataFrame, n: int) -> DataFrame:
    """Return each month's top ``n`` products with their prior-month ``previous_rank``, which may exceed ``n``."""
    require_integer("n", n, 1)
    month_keys = ["month_start"]
    monthly = product_popularity(
        purchases.withColumn("month_start", period_start("invoice_ts", "month")),
        month_keys,
    )
    ranked = with_position(monthly, popularity_order(), month_keys, "rank")
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "product_id",
        F.col("rank").alias("previous_rank"),
    )
    top_ranked = ranked.filter(F.col("rank") <= n).join(
        previous_ranks, ["month_start", "product_id"], "left"
    )
    return top_ranked.select(
        "month_start",
        F.col("rank").cast("int"),
        "product_id",
        "popularity",
        F.col("previous_rank").cast("int"),
    )


def rolling_popularity(purchases: DataFrame, weeks: int) -> DataFrame:
    """Count each product's distinct buyers in the ``weeks`` weeks before every Monday (``as_of``)."""
    require_integer("weeks", weeks, 1)
    next_week_index = (
        F.floor(
            F.datediff(F.col("invoice_ts").cast("date"), F.lit(_REFERENCE_MONDAY)) / 7
        )
        + 1
    )
    as_of = F.date_add(F.lit(_REFERENCE_MONDAY), 7 * F.col("scope").cast("int")).alias(
        "as_of"
    )
    return popularity_in_ranges(purchases, next_week_index, weeks).select(
        "product_id", as_of, "popularity"
    )


def popularity_growth(purchases: DataFrame) -> DataFrame:
    """Compute ``buyers``, first-time ``new_buyers`` and cumulative ``popularity_to_date`` per product and month."""
    monthly_pairs = purchases.select(
        *PAIR_KEYS, period_start("invoice_ts", "month").alias("month_start")
    ).distinct()
    # Both windows have at most one row per month in each partition, so they stay small.
    is_new = (
        F.row_number().over(
            Window.partitionBy(*PAIR_KEYS_BY_CUSTOMER).orderBy("month_start")
        )
        == 1
    )
    monthly = (
        monthly_pairs.withColumn("is_new", is_new)
        .groupBy("product_id", "month_start")
        .agg(F.count("*").alias("buyers"), F.count_if("is_new").alias("new_buyers"))
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    return monthly.withColumn(
        "popularity_to_date", F.sum("new_buyers").over(cumulative_window)
    )
