"""Exact popularity over overlapping scopes, such as rolling windows or per-country and overall totals.

Scopes are numbered, and each purchase records its scope membership in a bitmask. A purchase is therefore shuffled
once per page of 64 scopes that it belongs to (nearly always one page) instead of once per scope.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.lineage import measure
from farreach.operators.purchases import PAIR_KEYS
from farreach.operators.ranking import with_position
from farreach.operators.skew import lookup_join


def popularity_in_ranges(purchases: DataFrame, first: Column, length: int) -> DataFrame:
    """Compute ``popularity`` per product and ``scope``; a purchase counts in ``length`` scopes starting at ``first``."""
    ranges = purchases.select(
        *PAIR_KEYS, first.alias("first"), (first + length - 1).alias("last")
    )
    paged = ranges.selectExpr(
        "*", "explode(sequence(floor(first / 64), floor(last / 64))) AS page"
    )
    start_mask = "shiftleft(-1L, int(greatest(first - 64 * page, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(63 - least(last - 64 * page, 63)))"
    return _count_scope_bits(
        paged.selectExpr(*PAIR_KEYS, "page", f"{start_mask} & {end_mask} AS mask")
    )


def popularity_by_value(purchases: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Compute ``popularity`` per product for each ``key`` value in ``values``, plus an overall row with a null key."""
    scopes = measure(
        with_position(values.select(key).dropna().distinct(), [key], name="scope")
    )
    scoped = lookup_join(
        purchases.select(*PAIR_KEYS, key), scopes, [key], "left"
    ).fillna(0, "scope")
    # Scope 0 represents all purchases.
    paged = scoped.selectExpr(
        "*", "explode(if(scope < 64, array(0L), array(0L, scope div 64))) AS page"
    )
    mask = "if(page = 0, 1L, 0L) | if(page = scope div 64, shiftleft(1L, int(scope % 64)), 0L)"
    counts = _count_scope_bits(paged.selectExpr(*PAIR_KEYS, "page", f"{mask} AS mask"))
    return lookup_join(counts, scopes, ["scope"], "left").select(
        key, "product_id", "popularity"
    )


def _count_scope_bits(scope_masks: DataFrame) -> DataFrame:
    pair_masks = scope_masks.groupBy(*PAIR_KEYS, "page").agg(
        F.bit_or("mask").alias("mask")
    )
    set_bits = pair_masks.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "getbit(mask, bit) = 1"
    )
    return set_bits.groupBy("product_id", F.expr("64 * page + bit AS scope")).agg(
        F.count("*").alias("popularity")
    )
