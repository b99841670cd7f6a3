"""Vector aggregation over customer-product pairs, without shuffling a vector for every pair.

Customers are hash-partitioned into blocks of about ``task_rows`` pairs. Each product vector is sent once to every block
containing one of its buyers, and each block returns one partial sum. The pairs are shuffled only as arrays of ids.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from farreach.limits import Limits
from farreach.lineage import Measured, as_table, measure
from farreach.operators.grouped import to_numpy
from farreach.operators.purchases import PAIR_KEYS_BY_CUSTOMER
from farreach.operators.skew import lookup_join


class CustomerBlocks:
    """Distinct customer-product pairs, partitioned once for repeated sums of vectors of length ``dimension``.

    Skewed customers with more than ``task_rows`` products do not fit in a block and are aggregated with distributed joins.
    Both aggregations take a ``products`` table and skip pairs whose ``product_id`` is not in it. The ``vector`` expression
    is evaluated on product rows after the shuffle, so a vector derived from a few columns is never shuffled itself.
    """

    def __init__(self, pairs: DataFrame, dimension: int):
        self._axes = range(dimension)
        pairs = pairs.select(*PAIR_KEYS_BY_CUSTOMER)
        max_rows = Limits.of(pairs).task_rows
        parallelism = pairs.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(math.ceil(pairs.count() / max_rows), parallelism)
        skewed_customers = measure(
            pairs.groupBy("customer_id")
            .count()
            .where(F.col("count") > max_rows)
            .drop("count")
        )
        self._crowded = (
            lookup_join(pairs, skewed_customers, ["customer_id"], "semi")
            if skewed_customers.rows
            else None
        )
        unskewed_pairs = (
            lookup_join(pairs, skewed_customers, ["customer_id"], "anti")
            if skewed_customers.rows
            else pairs
        )

        block_id = F.pmod(F.xxhash64("customer_id"), F.lit(self._n_blocks)).cast("int")
        by_customer = self._dealt(unskewed_pairs.withColumn("block", block_id)).groupBy(
            "block", "customer_id"
        )
        self._baskets = as_table(
            by_customer.agg(F.collect_list("product_id").alias("products"))
        )
        block_products = self._baskets.select(
            "block", F.explode("products").alias("product_id")
        ).distinct()
        self._routes = measure(
            block_products.groupBy("product_id").agg(
                F.collect_list("block").alias("blocks")
            ),
            as_table,
        )

    @property
    def pairs(self) -> DataFrame:
        """The pairs, colocated by customer so that grouping by customer shuffles little data."""
        exploded = self._baskets.select(
            "customer_id", F.explode("products").alias("product_id")
        )
        return (
            exploded if self._crowded is None else exploded.unionByName(self._crowded)
        )

    def customer_totals(self, products: Measured, vector: Column) -> DataFrame:
        """Return each ``customer_id`` with the sum of their product vectors as ``total``."""
        block_vectors = self._sent(products, vector)
        totals = self._per_block(
            self._baskets,
            block_vectors,
            _sum_block_by_customer,
            "customer_id",
            "total array<double>",
        )
        if self._crowded is None:
            return totals
        skewed_pairs = lookup_join(self._crowded, products, ["product_id"]).withColumn(
            "vector", vector
        )
        return totals.union(
            skewed_pairs.groupBy("customer_id").agg(self._vector_sum().alias("total"))
        )

    def product_pulls(self, products: Measured, vector: Column) -> DataFrame:
        """Return each ``product_id`` with its number of ``buyers`` and the sum of their contributions as ``vector``.

        A buyer contributes the sum of their other products' vectors, divided by their total product count.
        """
        non_null_baskets = self._baskets.dropna(subset="customer_id")
        block_vectors = self._sent(products, vector)
        partial_sums = [
            self._per_block(
                non_null_baskets,
                block_vectors,
                _sum_block_by_product,
                "product_id",
                "buyers long, vector array<double>",
            )
        ]
        if self._crowded is not None:
            skewed_pairs = lookup_join(
                self._crowded, products, ["product_id"]
            ).withColumn("vector", vector)
            totals = skewed_pairs.groupBy("customer_id").agg(
                self._vector_sum().alias("total"), F.count("*").alias("n_owned")
            )
            contribution = F.array(
                *[
                    F.expr(f"(get(total, {axis}) - get(vector, {axis})) / n_owned")
                    for axis in self._axes
                ]
            )
            partial_sums.append(
                lookup_join(skewed_pairs, totals, ["customer_id"]).select(
                    "product_id", F.lit(1), contribution
                )
            )
        by_product = reduce(DataFrame.union, partial_sums).groupBy("product_id")
        return by_product.agg(
            F.sum("buyers").alias("buyers"), self._vector_sum().alias("vector")
        )

    def _sent(self, products: Measured, vector: Column) -> DataFrame:
        """Replicate each product's vector to every block that contains one of its buyers."""
        routed = lookup_join(products.frame, self._routes, ["product_id"]).withColumn(
            "block", F.explode("blocks")
        )
        return self._dealt(routed.drop("blocks")).select(
            "block", "product_id", vector.alias("vector")
        )

    def _per_block(
        self,
        baskets: DataFrame,
        block_vectors: DataFrame,
        func: Callable,
        key: str,
        value_ddl: str,
    ) -> DataFrame:
        """Cogroup baskets and vectors by block, and call ``func`` with both tables and each pair's row indices in them."""
        schema = StructType(
            [
                StructField(key, self.pairs.schema[key].dataType),
                *StructType.fromDDL(value_ddl),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def process_block(customers: pa.Table, vectors: pa.Table) -> pa.Table:
            if not len(customers) or not len(vectors):
                return arrow_schema.empty_table()
            product_lists = customers["products"].combine_chunks()
            product = pc.index_in(
                product_lists.flatten(), value_set=vectors["product_id"]
            )
            customer = product_lists.value_parent_indices().filter(product.is_valid())
            return func(
                customers,
                vectors,
                customer.to_numpy(),
                product.drop_null().to_numpy().astype(np.intp),
            )

        return (
            self._dealt(baskets)
            .groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")

    def _vector_sum(self) -> Column:
        return F.array(*[F.expr(f"sum(get(vector, {axis}))") for axis in self._axes])


def _sum_block_by_customer(
    customers: pa.Table, vectors: pa.Table, customer: np.ndarray, product: np.ndarray
) -> pa.Table:
    totals = [
        np.bincount(customer, component[product], len(customers))
        for component in to_numpy(vectors["vector"]).T
    ]
    n_products = np.bincount(customer, minlength=len(customers))
    return pa.table(
        {"customer_id": customers["customer_id"], "total": _to_vector_array(totals)}
    ).filter(n_products > 0)


def _sum_block_by_product(
    customers: pa.Table, vectors: pa.Table, customer: np.ndarray, product: np.ndarray
) -> pa.Table:
    n_products = np.bincount(customer)[customer]
    contribution_sums = []
    for component in to_numpy(vectors["vector"]).T:
        pair_values = component[product]
        leave_one_out_sums = (
            np.bincount(customer, pair_values, len(customers))[customer] - pair_values
        )
        contribution_sums.append(
            np.bincount(product, leave_one_out_sums / n_products, len(vectors))
        )
    n_buyers = np.bincount(product, minlength=len(vectors))
    result = pa.table(
        {
            "product_id": vectors["product_id"],
            "buyers": n_buyers,
            "vector": _to_vector_array(contribution_sums),
        }
    )
    return result.filter(n_buyers > 0)


def _to_vector_array(components: list[np.ndarray]) -> pa.Array:
    values = np.column_stack(components).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(components)), pa.array(values, pa.float64())
    )
