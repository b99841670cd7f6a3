"""Tests for the popularity, basket and offer operators on small synthetic purchase datasets."""

from collections import Counter
from datetime import date, datetime
from itertools import combinations

import pytest

from farreach.lineage import create_local_dataframe
from farreach.operators import baskets, offers, popularity, purchases, scopes, trends
from tests.support.data import override_limits
from tests.support.rows import collect_sorted_rows


def make_invoice_lines_df(spark, *rows):
    return create_local_dataframe(
        spark, rows, "product_id string, customer_id long, quantity int, country string"
    )


def pairs(spark, customers_by_product):
    rows = [
        (product, customer)
        for product, customers in customers_by_product.items()
        for customer in customers
    ]
    return create_local_dataframe(spark, rows, "product_id string, customer_id long")


def test_popularity_ignores_returns_and_null_customers(spark):
    lines_df = make_invoice_lines_df(
        spark,
        ("a", 1, 5, "x"),
        ("a", 1, -5, "x"),
        ("a", 2, 0, "x"),
        ("a", None, 1, "x"),
        ("b", 3, None, "x"),
    )
    assert collect_sorted_rows(
        popularity.product_popularity(purchases.filter_purchases(lines_df))
    ) == [("a", 1)]


@pytest.mark.parametrize(
    "country, customers", [("ALL", [1, 2, 3, 4]), ("ölvaria", [1, 2]), ("nowhere", [])]
)
def test_country_filter_is_case_insensitive_and_does_not_trim(
    spark, country, customers
):
    lines_df = make_invoice_lines_df(
        spark,
        ("a", 1, 1, "Ölvaria"),
        ("a", 2, 1, "ÖLVARIA"),
        ("a", 3, 1, "Ölvaria "),
        ("a", 4, 1, None),
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            purchases.filter_country(lines_df, country), "customer_id"
        )
    ] == customers


def test_listings_sort_by_code_point_and_rankings_break_ties_by_id(spark):
    popularity_df = popularity.product_popularity(
        pairs(spark, {"9": [1, 2], "10": [1, 2, 2], "9A": [1, 2, 3], "": [1]})
    )
    assert collect_sorted_rows(popularity.list_products(popularity_df)) == [
        ("", 1, 1),
        ("10", 2, 2),
        ("9", 3, 2),
        ("9A", 4, 3),
    ]
    assert collect_sorted_rows(popularity.top_products(popularity_df, 2)) == [
        (1, "9A", 3),
        (2, "10", 2),
    ]
    assert collect_sorted_rows(popularity.top_products_with_ties(popularity_df, 2)) == [
        ("10", 2, 2),
        ("9", 2, 2),
        ("9A", 1, 3),
    ]


def test_rolling_popularity_counts_distinct_customers_per_window(spark):
    sunday = datetime(2024, 1, 7, 23, 59)
    monday = datetime(2024, 1, 8)
    rows = [("a", 1, sunday), ("a", 1, monday), ("a", 2, monday)]
    purchases_df = create_local_dataframe(
        spark, rows, "product_id string, customer_id long, invoice_ts timestamp_ntz"
    )
    expected = [
        ("a", date(2024, 1, 8), 1),
        ("a", date(2024, 1, 15), 2),
        ("a", date(2024, 1, 22), 2),
    ]
    assert (
        collect_sorted_rows(trends.rolling_popularity(purchases_df, weeks=2))
        == expected
    )


def test_scope_popularity_is_correct_across_bitmask_pages(spark):
    purchases_df = spark.range(-70, 70).selectExpr(
        "'a' AS product_id", "id div 10 AS customer_id", "id AS value"
    )
    scope_customers = {
        (scope, int(value / 10))
        for value in range(-70, 70)
        for scope in range(value, value + 66)
    }
    by_range_df = scopes.popularity_in_ranges(purchases_df, purchases_df.value, 66)
    assert collect_sorted_rows(by_range_df, "scope", "popularity") == sorted(
        Counter(scope for scope, _ in scope_customers).items()
    )
    by_value_df = scopes.popularity_by_value(
        purchases_df, "value", purchases_df.filter("value < 60")
    )
    assert collect_sorted_rows(by_value_df, "value", "popularity") == [
        (None, 14),
        *[(value, 1) for value in range(-70, 60)],
    ]


@pytest.mark.parametrize("min_customers", [1, 3])
def test_pair_popularity_includes_oversized_baskets(spark, min_customers):
    products_by_basket = {
        ("giant", 1): range(40),
        ("again", 1): range(3),
        ("giant", 2): range(5, 35),
        ("third", 3): range(20, 39),
    }
    products_by_basket |= {
        ("small", customer): range(customer - 4, customer) for customer in range(4, 12)
    }
    rows = [
        (*basket, str(product))
        for basket, products in products_by_basket.items()
        for product in products
    ]
    purchases_df = create_local_dataframe(
        spark, rows, "transaction_id string, customer_id long, product_id string"
    )
    customer_pairs = {
        (customer, pair)
        for (_, customer), products in products_by_basket.items()
        for pair in combinations(sorted(map(str, products)), 2)
    }
    expected = [
        (*pair, count)
        for pair, count in Counter(pair for _, pair in customer_pairs).items()
        if count >= min_customers
    ]
    with override_limits(spark, tile_rows=8):
        assert collect_sorted_rows(
            baskets.product_pair_popularity(purchases_df, min_customers)
        ) == sorted(expected)


@pytest.mark.parametrize("n_wholesalers", [1, 2])
def test_large_baskets_below_min_customers_are_not_expanded_into_pairs(
    spark, n_wholesalers
):
    lines_df = spark.range(60_000 * n_wholesalers).selectExpr(
        "string(id % 20000) AS product_id", "id div 20000 AS basket"
    )
    wholesale_df = lines_df.selectExpr(
        "product_id", "string(basket) AS transaction_id", "basket div 3 AS customer_id"
    )
    single_item_df = spark.range(20_000).selectExpr("string(id)", "'single'", "id + 10")
    assert (
        baskets.product_pair_popularity(wholesale_df.union(single_item_df), 3).count()
        == 0
    )


def test_offers_exclude_purchased_products_for_high_volume_customers(spark):
    customers_by_product = {f"{i:03}": [1, 2] for i in range(200)} | {
        "rare": [2],
        "rarer": [3],
    }
    actual = collect_sorted_rows(
        offers.popular_unbought_products(pairs(spark, customers_by_product), 2),
        "customer_id",
        "rank",
        "product_id",
    )
    assert actual == [
        (1, 1, "rare"),
        (1, 2, "rarer"),
        (2, 1, "rarer"),
        (3, 1, "000"),
        (3, 2, "001"),
    ]


def test_greedy_product_reach_prefers_new_customers_and_stops_at_full_coverage(spark):
    purchases_df = pairs(spark, {"a": [1, 2, 3], "b": [1, 2], "c": [4], "d": [4]})
    assert collect_sorted_rows(offers.greedy_product_reach(purchases_df, 10)) == [
        (1, "a", 3, 3),
        (2, "c", 1, 4),
    ]
