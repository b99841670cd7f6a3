"""Boilerplate removal: drop lines that occur on many distinct sites, such as menus, footers and banners.

Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by 64-bit hash. Blank lines are treated as
formatting and always kept. All documents with a null site count as one site.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.limits import require_integer
from farreach.lineage import as_table, checkpoint, measure
from farreach.llm.text import (
    DOCUMENT_KEY,
    WHITESPACE_CHARS,
    document_key,
    with_document_key,
)
from farreach.operators.skew import lookup_join

# An estimate is trusted only if it lies more than this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return a row per non-blank line: document key, ``doc_id``, ``site``, 0-based ``line_number``, ``line_hash``."""
    keyed = documents.select(
        F.inline(
            F.array(
                F.struct(*document_key(), "doc_id", F.col(site).alias("site"), "text")
            )
        )
    )
    lines = keyed.select(
        *DOCUMENT_KEY, "doc_id", "site", F.posexplode(F.split("text", "\n"))
    )
    content = F.btrim("col", F.lit(WHITESPACE_CHARS))
    return lines.filter(content != "").select(
        *DOCUMENT_KEY,
        "doc_id",
        "site",
        F.col("pos").alias("line_number"),
        F.xxhash64(content).alias("line_hash")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return ``line_hash``, ``n_sites``, ``exact`` and ``first_doc_id`` for lines on at least ``min_sites`` sites.

    Each task keeps a HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, and the aggregation merges them,
    so a line on millions of sites costs no more than one on hundreds. Only lines whose estimate is within the error
    margin of the threshold are counted exactly, which is cheap because they occur on few sites.
    """
    require_integer("min_sites", min_sites, 2)
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    approx_counts = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)).alias(
            "n_sites"
        ),
        F.min("doc_id").alias("first_doc_id"),
    )
    candidates = checkpoint(
        approx_counts.filter(F.col("n_sites") >= min_sites - margin)
    )
    is_certain = F.col("n_sites") >= min_sites + margin

    borderline = lookup_join(
        lines, candidates.filter(~is_certain).select("line_hash"), ["line_hash"], "semi"
    )
    per_site = borderline.groupBy("line_hash", "site").agg(
        F.min("doc_id").alias("doc_id")
    )
    exact_counts = per_site.groupBy("line_hash").agg(
        F.count("*").alias("n_sites"), F.min("doc_id").alias("first_doc_id")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return (
        candidates.filter(is_certain)
        .withColumn("exact", F.lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove the lines that occur on at least ``min_sites`` sites from every document.

    ``text`` is rewritten, and ``n_lines`` and ``n_removed`` are added or replaced. A null text stays null and has no
    lines; a text with every line removed becomes empty. Duplicate rows do not increase site counts and get identical
    results. With ``keep_first``, each line is kept in the lowest-id document that contains it, so one copy of a widely
    mirrored article is retained. Long texts are processed in full, other columns pass through regardless of their
    names, and empty input gives empty output.
    """
    lines = as_table(extract_line_occurrences(documents, site))
    boilerplate = measure(
        find_boilerplate_lines(lines, min_sites, sketch_bits).select(
            "line_hash", "first_doc_id"
        )
    )
    lines_to_remove = lookup_join(lines, boilerplate, ["line_hash"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    removals = lines_to_remove.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("line_number").alias("removed")
    )

    joined = lookup_join(with_document_key(documents), removals, DOCUMENT_KEY, "left")
    joined = joined.select(
        "row", "removed", as_generated_column(F.split("row.text", "\n")).alias("lines")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    output_columns = {
        "text": F.coalesce(cleaned_text, "row.text"),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")
