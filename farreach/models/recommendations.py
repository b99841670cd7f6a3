"""Personalized product rankings from latent factors (PureSVD; Cremonesi, Koren and Turrin, 2010).

Product factors are fitted by subspace iteration on the full product-customer matrix: each customer averages the
vectors of their products, and each product sums the vectors of its buyers. A customer's score for a product is the
inner product of their vectors. Products are searched in descending order of norm, and a customer's search stops once no
remaining product can enter their top N, so the ranking is exact without materializing all pairs.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import Limits
from farreach.lineage import Measured, as_table, iter_loop_checkpointers, measure
from farreach.models.customer_blocks import CustomerBlocks
from farreach.operators.grouped import apply_per_chunk, to_numpy
from farreach.operators.offers import top_unbought_products, popularity_ranking
from farreach.operators.purchases import PAIR_KEYS, PAIR_KEYS_BY_CUSTOMER
from farreach.operators.ranking import with_position
from farreach.operators.skew import lookup_join
from farreach.operators.small_centers import broadcast_capacity

N_FACTORS = 16
POWER_ITERATIONS = 2

_FACTOR_COLUMNS = [f"taste{axis}" for axis in range(N_FACTORS)]
_CUSTOMER_KEY = ["customer_id"]
_RECOMMENDATION_COLUMNS = ["customer_id", "rank", "product_id"]
_MAX_SCORES_PER_BATCH = 1 << 19
_PAGE_GROWTH_FACTOR = 4

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EIGENVALUE_TOLERANCE = 1e-13


class Recommendations(NamedTuple):
    """Personalized and popularity-based rankings, each with ``customer_id``, ``rank`` (1-based) and ``product_id``."""

    model: DataFrame
    popularity: DataFrame


def recommend(purchases: DataFrame, n: int) -> Recommendations:
    """Recommend to each customer ``n`` products that only other customers have bought, or all of them if fewer exist."""
    pairs = as_table(purchases.select(*PAIR_KEYS_BY_CUSTOMER).distinct())
    blocks = CustomerBlocks(pairs, N_FACTORS)
    by_popularity = top_unbought_products(
        blocks.pairs, popularity_ranking(pairs), n
    ).select(*_RECOMMENDATION_COLUMNS)
    return Recommendations(
        rank_products(blocks, fit_product_factors(blocks), n), by_popularity
    )


def count_hits(
    recommendations: Recommendations, later_purchases: DataFrame
) -> DataFrame:
    """Count the recommendations (``n_recommended``) and those later purchased (``hits``) per non-empty ``ranking``."""
    rankings = [
        df.select(*PAIR_KEYS, F.lit(name).alias("ranking"))
        for name, df in recommendations._asdict().items()
    ]
    purchased = (
        later_purchases.select(*PAIR_KEYS_BY_CUSTOMER)
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    outcomes = reduce(DataFrame.union, rankings).join(
        purchased, PAIR_KEYS_BY_CUSTOMER, "left"
    )
    return outcomes.groupBy("ranking").agg(
        F.count("*").alias("n_recommended"), F.count("_hit").alias("hits")
    )


def fit_product_factors(pairs: DataFrame | CustomerBlocks) -> DataFrame:
    """Return the number of ``buyers`` and the factor ``vector`` for each ``product_id`` in the distinct ``pairs``.

    Vectors are scaled down by buyer count when aggregated per customer, so best sellers do not dominate the factors.
    """
    blocks = _as_customer_blocks(pairs)
    vector = F.array(
        *[
            F.xxhash64("product_id", F.lit(axis)) / 2.0**63 * F.sqrt("buyers")
            for axis in _FACTOR_COLUMNS
        ]
    )
    products = measure(
        blocks.pairs.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    for remaining in reversed(range(POWER_ITERATIONS)):
        # Re-orthonormalize every two steps; beyond that, weak factors would be lost to rounding error.
        first_step = _power_iteration_step(blocks, products, vector)
        vector = F.col("vector")
        second_step = _power_iteration_step(blocks, first_step, vector)
        previous = first_step.derived(
            first_step.frame.select(
                "product_id", _scale_by_buyers(vector).alias("previous")
            )
        )
        iterates = lookup_join(second_step.frame, previous, ["product_id"]).drop(
            "product_id"
        )
        basis = _orthonormal_basis(iterates, attracting_only=not remaining)
        projection_sql = [
            " + ".join(
                f"{weight!r}D * get(vector, {axis})" for axis, weight in enumerate(row)
            )
            for row in basis
        ]
        projected = F.array(*map(F.expr, projection_sql)).alias("vector")
        products = second_step.derived(
            second_step.frame.select("product_id", "buyers", projected)
        )
    return as_table(products.frame)


def rank_products(
    pairs: DataFrame | CustomerBlocks, products: DataFrame, n: int
) -> DataFrame:
    """Return each customer's ``n`` highest-scoring unpurchased products, breaking ties by larger norm, then popularity.

    Products are broadcast one page at a time, each within the broadcast limit, to customers whose top N is not final.
    """
    blocks = _as_customer_blocks(pairs)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    products = measure(
        with_position(products, [norm.desc(), F.desc("buyers"), "product_id"])
    )
    customer_factors = blocks.customer_totals(
        products, _scale_by_buyers(F.col("vector"))
    ).withColumnRenamed("total", "taste")
    empty_top_n = F.expr(
        "named_struct('positions', CAST(array() AS array<long>), 'scores', CAST(array() AS array<double>))"
    )
    active = measure(customer_factors.withColumn("best", empty_top_n))

    positions = products.frame.select("product_id", "position")
    finished = []
    page_start = 1
    page_size = Limits.of(positions).tile_rows
    checkpointers = iter_loop_checkpointers()
    while active.rows or not finished:
        page_size = max(min(page_size, broadcast_capacity(positions, N_FACTORS)), 1)
        on_page = F.col("position").between(page_start, page_start + page_size - 1)
        page = products.frame.filter(on_page).toArrow().sort_by("position")["vector"]
        purchased = lookup_join(blocks.pairs, positions.filter(on_page), ["product_id"])
        active_purchases = (
            lookup_join(purchased, active, _CUSTOMER_KEY, "semi")
            if finished
            else purchased
        )
        excluded = active_purchases.groupBy("customer_id").agg(
            F.collect_list("position").alias("barred")
        )
        best = _make_page_search_udf(
            page, page_start, n, is_last=page_start + page_size > products.rows
        )("taste", "barred", "best")
        updated = active.frame.join(excluded, _CUSTOMER_KEY, "left").select(
            "customer_id", "taste", best.alias("best")
        )
        updated = measure(
            updated, next(checkpointers), left=F.count_if(~F.col("best.final"))
        )
        finished.append(updated.frame.filter("best.final"))
        n_active = updated.figures["left"]
        row_bytes = updated.size // max(updated.rows, 1)
        active = Measured(
            updated.frame.filter("NOT best.final"), n_active, n_active * row_bytes, {}
        )
        page_start = page_start + page_size
        page_size = _PAGE_GROWTH_FACTOR * page_size

    top_n_lists = reduce(DataFrame.union, finished)
    ranked = top_n_lists.selectExpr(
        "customer_id", "posexplode(best.positions) AS (rank, position)"
    )
    scanned = positions.filter(F.col("position") < page_start)
    return lookup_join(
        ranked.withColumn("rank", F.col("rank") + 1), scanned, ["position"]
    ).select(*_RECOMMENDATION_COLUMNS)


def _as_customer_blocks(pairs: DataFrame | CustomerBlocks) -> CustomerBlocks:
    return (
        pairs if isinstance(pairs, CustomerBlocks) else CustomerBlocks(pairs, N_FACTORS)
    )


def _power_iteration_step(
    blocks: CustomerBlocks, products: Measured, vector: Column
) -> Measured:
    """Return each product's ``buyers`` and its next ``vector``, computed from the other products its buyers purchased."""
    return measure(blocks.product_pulls(products, _scale_by_buyers(vector)), as_table)


def _scale_by_buyers(vector: Column) -> Column:
    """Divide a product vector by ``buyers + 1``, its scaling in per-customer aggregates."""
    return F.array(
        *[F.get(vector, axis) / (F.col("buyers") + 1) for axis in range(N_FACTORS)]
    )


def _orthonormal_basis(products: DataFrame, attracting_only: bool) -> list[list[float]]:
    """Return orthonormal combinations of the factors; ``attracting_only`` zeroes those without a positive eigenvalue.

    The basis is derived from two fixed-size inner product matrices: the latest iterate with itself and with the
    previous iterate. A positive eigenvalue marks a direction along which purchases are positively associated.
    """
    partial_sums = apply_per_chunk(
        products,
        (),
        _inner_products,
        "cell int, value double",
        _MAX_SCORES_PER_BATCH // N_FACTORS,
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    entries = np.bincount(
        totals["cell"].to_numpy(), totals["value"].to_numpy(), 2 * N_FACTORS**2
    )
    gram, cross_gram = entries.reshape(2, N_FACTORS, N_FACTORS)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors / np.sqrt(
        np.where(
            eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues.max(), eigenvalues, np.inf
        )
    )
    cross_eigenvalues, rotation = np.linalg.eigh(whitening.T @ cross_gram @ whitening)
    return (
        whitening @ rotation * (cross_eigenvalues > 0) if attracting_only else whitening
    ).T.tolist()


def _inner_products(chunk: dict) -> dict:
    matrices = (
        np.vstack([chunk["vector"].T / (chunk["buyers"] + 1), chunk["previous"].T])
        @ chunk["vector"]
    )
    return {"cell": np.arange(matrices.size), "value": matrices.ravel()}


def _make_page_search_udf(
    page: pa.ChunkedArray, first: int, n: int, is_last: bool
) -> Callable[..., Column]:
    """Build a UDF that merges one page of products into each customer's top N and flags whether it is ``final``."""
    vectors = page.combine_chunks().flatten().to_numpy().reshape(-1, N_FACTORS)
    merge_page = partial(_merge_top_n, page=vectors, first=first, n=n)
    batch_size = _MAX_SCORES_PER_BATCH // (len(vectors) + n) + 1

    @F.arrow_udf("positions array<long>, scores array<double>, final boolean")
    def search_page(
        customer_factors: pa.Array, barred: pa.Array, best: pa.Array
    ) -> pa.Array:
        factors = to_numpy(customer_factors)
        batches = [
            slice(start, start + batch_size)
            for start in range(0, len(factors), batch_size)
        ]
        positions, scores = map(
            np.vstack,
            zip(
                *(
                    merge_page(factors[batch], barred[batch], best[batch])
                    for batch in batches
                )
            ),
        )
        is_final = is_last | (
            scores[:, -1]
            >= np.linalg.norm(factors, axis=1) * np.linalg.norm(vectors[-1])
        )
        is_filled = scores > -np.inf
        offsets = pa.array(np.append(0, is_filled.sum(axis=1).cumsum()), pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[is_filled])
            for values in (positions, scores)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(is_final)], ["positions", "scores", "final"]
        )

    return search_page


def _merge_top_n(
    tastes: np.ndarray,
    barred: pa.Array,
    best: pa.Array,
    page: np.ndarray,
    first: int,
    n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n`` positions and scores across the current results and a page. Empty slots score ``-inf``."""
    scores = np.hstack([np.full((len(tastes), n), -np.inf), tastes @ page.T])
    scores[barred.value_parent_indices(), barred.flatten().to_numpy() - first + n] = (
        -np.inf
    )
    is_filled = np.arange(n) < best.field("scores").value_lengths().to_numpy()[:, None]
    previous_positions = np.zeros(is_filled.shape, np.int64)
    scores[:, :n][is_filled], previous_positions[is_filled] = (
        best.field("scores").flatten(),
        best.field("positions").flatten(),
    )

    rows = np.arange(len(tastes))
    top_positions = []
    top_scores = []
    for _ in range(n):
        slot = scores.argmax(axis=1)
        top_positions.append(
            np.where(slot < n, previous_positions[rows, slot % n], slot - n + first)
        )
        top_scores.append(scores[rows, slot])
        scores[rows, slot] = -np.inf
    return np.column_stack(top_positions), np.column_stack(top_scores)
