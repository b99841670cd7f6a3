"""Exact text deduplication, applied before more expensive comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.functions.columns import as_generated_column
from farreach.lineage import Measured, measure
from farreach.llm.text import digest, text_or_empty
from farreach.operators.skew import lookup_join


def with_digests(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (with nulls replaced by empty strings) and the text's ``digest``."""
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.withColumn("digest", as_generated_column(digest("text")))


def find_duplicate_texts(hashed_docs: DataFrame) -> Measured:
    """Return the ``digest``, row count (``copies``) and minimum id (``first_id``) of each duplicated text."""
    counts = hashed_docs.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return measure(counts.filter("copies > 1"))


def deduplicate_texts(hashed_docs: DataFrame, duplicates: Measured) -> DataFrame:
    """Return ``digest``, ``copies``, ``first_id`` and ``text`` per distinct text. Only duplicates are shuffled."""
    unique_docs = lookup_join(hashed_docs, duplicates, ["digest"], "anti")
    unique_docs = unique_docs.selectExpr(
        "digest", "1L AS copies", "doc_id AS first_id", "text"
    )
    return unique_docs.unionByName(
        lookup_join(hashed_docs, duplicates, ["digest"]).drop("doc_id").distinct()
    )
