"""Detect and remove training documents that overlap with an evaluation benchmark.

A window is an n-gram of ``window`` words from a benchmark item (``item_id``, ``text``). A shorter item forms a single
window, and an item without words has none. A document is contaminated if it contains an exact match of any window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.limits import require_integer
from farreach.lineage import checkpoint
from farreach.llm.phrase_index import (
    build_index,
    find_phrases,
    term_count,
    extract_terms,
)
from farreach.llm.text import DOCUMENT_KEY, document_key, with_document_key
from farreach.operators.skew import lookup_join, salted_join


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each distinct window of each benchmark item."""
    require_integer("window", window, 1)
    items = benchmark.select(
        "item_id", as_generated_column(extract_terms()).alias("terms")
    ).filter(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    windows = F.transform(starts, lambda start: F.slice("terms", start, window))
    return items.select("item_id", F.explode(windows).alias("terms")).distinct()


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per window match: ``DOCUMENT_KEY``, ``item_id``, ``start``, ``length`` and ``displacement``.

    ``slop`` is how far a word may be from its expected position, which allows matches with inserted or swapped words.
    ``index`` is an optional precomputed postings table for the documents; by default one is built for the benchmark's
    terms.
    """
    windows = checkpoint(build_benchmark_windows(benchmark, window))
    phrases = checkpoint(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = find_phrases(
        build_index(documents, phrases) if index is None else index, phrases, slop
    )
    phrase_items = lookup_join(windows, phrases, ["terms"]).select(
        "phrase_id", "item_id"
    )
    return salted_join(checkpoint(matches), phrase_items, ["phrase_id"]).drop(
        "phrase_id"
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report benchmark contamination for each input row as ``doc_id``, ``n_words`` and three sorted arrays.

    ``hit_words`` holds the word positions covered by exact window matches, and ``item_ids`` the items of those
    windows. ``near_item_ids`` holds the additional items that match only within ``slop``. All three are empty for a
    null or empty text.

    An item with a null id contributes to ``hit_words`` but is not listed. Duplicate items count once, and duplicate
    documents produce identical rows. Long texts are indexed without truncation, and other columns are ignored. Empty
    input returns no rows, and an empty benchmark matches nothing.
    """

    def collect_sorted_set(column: Column) -> Column:
        return F.sort_array(F.collect_set(column))

    is_exact = F.col("displacement") == 0
    matches = find_benchmark_matches(documents, benchmark, window, slop)
    matched_words = matches.withColumn(
        "word", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    hits_by_doc = matched_words.groupBy(*DOCUMENT_KEY).agg(
        collect_sorted_set(F.when(is_exact, F.col("word"))).alias("hit_words"),
        collect_sorted_set(F.when(is_exact, F.col("item_id"))).alias("item_ids"),
        collect_sorted_set(F.col("item_id")).alias("all_item_ids"),
    )
    word_counts = documents.select(
        "doc_id", *document_key(), term_count().alias("n_words")
    )
    return lookup_join(word_counts, hits_by_doc, DOCUMENT_KEY, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce(F.array_except("all_item_ids", "item_ids"), F.array()).alias(
            "near_item_ids"
        ),
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns. Null and empty texts are kept."""
    contaminated_keys = (
        find_benchmark_matches(documents, benchmark, window, slop)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return lookup_join(
        with_document_key(documents), contaminated_keys, DOCUMENT_KEY, "anti"
    ).select("row.*")
