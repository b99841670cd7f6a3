"""Product popularity jobs: report on a raw log, process a request table, and update incrementally by batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farreach.jobs.loading import load_with_quarantine
from farreach.jobs.requests import get_pending_requests
from farreach.limits import require_non_empty_string, require_integer
from farreach.lineage import checkpoint, create_local_dataframe, measure
from farreach.operators.popularity import (
    list_products,
    product_popularity,
    product_popularity_two_phase,
    top_products,
)
from farreach.operators.purchases import (
    ALL_COUNTRIES,
    PAIR_KEYS,
    PAIR_KEYS_BY_CUSTOMER,
    filter_country,
    filter_purchases,
    product_customer_pairs,
)
from farreach.operators.ranking import with_position
from farreach.operators.scopes import popularity_by_value
from farreach.operators.skew import lookup_join
from farreach.sources.fingerprint import compute_fingerprint
from farreach.sources.store import BatchTable, JobFolder
from farreach.sources.text import parse_invoice_lines, read_lines


class PopularityReport(NamedTuple):
    """The persisted product list and a single-row DataFrame with ``n_lines`` and ``n_pairs``."""

    products: DataFrame
    counts: DataFrame


def report_popularity(
    spark: SparkSession,
    source: str,
    output: str,
    partitions: int,
    top: int,
    country: str,
    strict: bool = False,
    line_format: str = "text",
) -> PopularityReport:
    """Report the ``top`` most popular products in a purchase log for one ``country`` (or ``all``).

    With ``top=0``, list every product by ID after reconciling the stored pair counts with distinct customer
    counts from the invoice lines. ``partitions`` repartitions the pair table only if it exceeds
    ``spark.sql.shuffle.partitions``, and never affects the report.
    """
    require_non_empty_string("source", source)
    require_integer("partitions", partitions, 1)
    require_integer("top", top, 0)
    require_non_empty_string("country", country)
    store = JobFolder(
        spark, output, job="popularity", source=source, top=top, country=country.lower()
    )
    observations: dict[str, Observation] = {}

    def observe_row_count(name: str, df: DataFrame) -> DataFrame:
        return df.observe(
            observations.setdefault(name, Observation()), F.count("*").alias("rows")
        )

    def parse_lines() -> DataFrame:
        return observe_row_count(
            "lines",
            parse_invoice_lines(read_lines(spark, source, line_format, numbered=False)),
        )

    def build_pairs() -> DataFrame:
        distinct_df = product_customer_pairs(purchases_df)
        needs_repartition = partitions > int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return observe_row_count(
            "pairs",
            (
                distinct_df.repartition(partitions, *PAIR_KEYS)
                if needs_repartition
                else distinct_df
            ),
        )

    load_result = load_with_quarantine(
        store, parse_lines, [*PAIR_KEYS, "quantity", "country"], strict
    )
    purchases_df = filter_country(filter_purchases(load_result.loaded), country)
    pairs_df = store.table("pairs", build_pairs)

    def build_counts() -> DataFrame:
        # Use observed row counts where available; only tables written by an earlier run need a recount.
        table_names = "lines", "pairs"
        row_counts = [
            (
                observations[name].get["rows"]
                if name in observations
                else store.read(name).count()
            )
            for name in table_names
        ]
        return create_local_dataframe(spark, [row_counts], "n_lines long, n_pairs long")

    def build_report() -> DataFrame:
        if top:
            return top_products(product_popularity_two_phase(pairs_df), top)
        popularity_df = checkpoint(product_popularity_two_phase(pairs_df))
        validate_counts_match(popularity_df, product_popularity(purchases_df))
        return list_products(popularity_df)

    return PopularityReport(
        store.table("report", build_report), store.table("counts", build_counts)
    )


def validate_counts_match(popularity_df: DataFrame, recount_df: DataFrame) -> None:
    """Raise ``RuntimeError`` unless both popularity tables have the same products with the same counts."""
    joined_df = popularity_df.join(
        recount_df.withColumnRenamed("popularity", "recount"), "product_id", "full"
    )
    if mismatch := joined_df.filter(
        ~F.col("popularity").eqNullSafe(F.col("recount"))
    ).first():
        raise RuntimeError(f"the two popularity counts disagree: {mismatch}")


def answer_popularity_requests(
    requests_df: DataFrame, lines_df: DataFrame, output: str
) -> DataFrame:
    """Process all requests (``run_id``, ``n_partitions``, ``top_h``, ``country``) in one pass over the invoice lines.

    Results are partitioned by run. A request that is ``invalid``, or ``empty`` because no purchases match, gets one
    row with that ``status`` and does not block the others. A rerun processes only new requests; it fails if the
    invoice lines or the parameters of a stored run have changed.
    """
    fingerprint = compute_fingerprint(
        lines_df.select(*PAIR_KEYS, "quantity", "country")
    )
    store = JobFolder(
        requests_df.sparkSession, output, job="popularity-requests", source=fingerprint
    )
    result_schema = "run_id long, list_position long, status string, product_id string, popularity long"
    results_table = BatchTable(
        store,
        "results",
        f"{result_schema}, n_partitions int, top_h int, country string",
    )
    param_cols = ["n_partitions", "top_h", "country"]
    pending = get_pending_requests(
        requests_df, results_table.read().filter("list_position <= 1"), param_cols
    )
    if pending.rows:
        results_table.append(
            len(results_table.batches()),
            lookup_join(
                _compute_request_results(pending.frame, lines_df), pending, ["run_id"]
            ),
            ["run_id"],
        )
    return results_table.read().join(requests_df, "run_id", "semi").drop(*param_cols)


def _compute_request_results(requests_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    requests_df = requests_df.selectExpr(
        "run_id",
        "top_h",
        "lower(country) AS country",
        "top_h > 0 AS ranked",
        "coalesce(n_partitions >= 1 AND top_h >= 0 AND country IS NOT NULL, false) AS valid",
    )
    valid_requests = measure(requests_df.filter("valid"))
    ranking_keys = ["country", "ranked"]
    purchases_df = filter_purchases(lines_df).withColumn("country", F.lower("country"))
    country_requests_df = valid_requests.frame.filter(F.col("country") != ALL_COUNTRIES)
    popularity_df = popularity_by_value(
        purchases_df, "country", country_requests_df
    ).fillna(ALL_COUNTRIES, "country")

    rankings_df = lookup_join(
        popularity_df,
        valid_requests.derived(valid_requests.frame.select(*ranking_keys).distinct()),
        ["country"],
    )
    rankings_df = rankings_df.selectExpr("*", "if(ranked, popularity, 0) AS _score")
    rankings_df = with_position(
        rankings_df, [F.desc("_score"), "product_id"], ranking_keys, "list_position"
    )
    results_df = lookup_join(
        rankings_df,
        valid_requests,
        ranking_keys,
        condition=F.expr("NOT ranked OR list_position <= top_h"),
    ).selectExpr(
        "run_id", "list_position", "'ok' AS status", "product_id", "popularity"
    )

    matched_runs_df = results_df.filter(F.col("list_position") == 1).select("run_id")
    unmatched_runs_df = lookup_join(
        requests_df, valid_requests.derived(matched_runs_df), ["run_id"], "anti"
    ).selectExpr(
        "run_id", "0L AS list_position", "if(valid, 'empty', 'invalid') AS status"
    )
    return results_df.unionByName(unmatched_runs_df, allowMissingColumns=True)


def find_new_pairs(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of ``incoming_df`` (one per product-customer pair) that are not in ``existing_df``.

    Existing pairs are pre-filtered without a shuffle, by a semi join on the incoming pairs or else on their
    customers, if either is small enough to broadcast.
    """
    incoming = measure(incoming_df)
    existing_df = existing_df.select(*PAIR_KEYS_BY_CUSTOMER)
    if incoming.fits_broadcast:
        matched_pairs = incoming.derived(
            lookup_join(existing_df, incoming, PAIR_KEYS_BY_CUSTOMER, "semi")
        )
        return lookup_join(incoming.frame, matched_pairs, PAIR_KEYS_BY_CUSTOMER, "anti")
    customers = measure(incoming.frame.select("customer_id").distinct())
    if customers.fits_broadcast:
        existing_df = lookup_join(existing_df, customers, ["customer_id"], "semi")
    return incoming.frame.join(existing_df.hint("merge"), PAIR_KEYS_BY_CUSTOMER, "anti")


class IncrementalPopularity:
    """Incrementally maintains the pair and popularity tables from batches of invoice lines, oldest first.

    Each batch appends only new pairs and upserts only the products that gained a customer. The popularity
    table is written last and serves as the commit marker for the batch.
    """

    def __init__(self, spark: SparkSession, output: str):
        store = JobFolder(spark, output, job="incremental-popularity")
        self.pairs = BatchTable(
            store, "pairs", "product_id string, customer_id long, gained_on date"
        )
        self.popularity = BatchTable(
            store,
            "popularity",
            "product_id string, popularity long, first_gain_on date, last_gain_on date",
            keys=["product_id"],
        )

    def apply(self, batch_id: int, lines_df: DataFrame) -> None:
        """Merge one batch. Batch IDs must increase; a committed batch is skipped and an interrupted one is resumed."""
        if self.popularity.has_finished(batch_id, begun_in=self.pairs):
            return
        incoming_df = (
            filter_purchases(lines_df)
            .groupBy(*PAIR_KEYS_BY_CUSTOMER)
            .agg(F.min("loaded_on").alias("gained_on"))
        )
        self.pairs.append(
            batch_id, find_new_pairs(incoming_df, self.pairs.read(before=batch_id))
        )
        deltas_df = (
            self.pairs.read_batch(batch_id)
            .groupBy("product_id")
            .agg(
                F.count("*").alias("gained"),
                F.min("gained_on").alias("first"),
                F.max("gained_on").alias("last"),
            )
        )
        updates_df = deltas_df.join(
            self.popularity.read(before=batch_id), "product_id", "left"
        ).select(
            "product_id",
            (F.zeroifnull("popularity") + F.col("gained")).alias("popularity"),
            F.least("first_gain_on", "first").alias("first_gain_on"),
            F.greatest("last_gain_on", "last").alias("last_gain_on"),
        )
        self.popularity.upsert(batch_id, updates_df)

    def apply_by_quarter(self, lines_df: DataFrame) -> None:
        """Backfill history in one batch per calendar quarter of ``loaded_on``, with IDs such as 20241 for Q1 2024."""
        lines_by_quarter = lines_df.groupBy(
            (F.year("loaded_on") * 10 + F.quarter("loaded_on")).alias("batch")
        )
        for batch_id, start_date, end_date in sorted(
            lines_by_quarter.agg(F.min("loaded_on"), F.max("loaded_on")).collect()
        ):
            self.apply(
                batch_id,
                lines_df.filter(F.col("loaded_on").between(start_date, end_date)),
            )
