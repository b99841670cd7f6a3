"""Entry points that run each corpus operator with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    quality_rules,
    quality_trees,
    sharding,
    suffix_dedup,
    tokenization,
)
from farreach.llm.tables import read_table
from farreach.llm.text import text_or_empty
from farreach.llm.training import held_out

N_SHARDS = 24
ID_BYTES = 8
QUALITY_SCORE_THRESHOLD = 0.3


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% ``held_out`` split."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, returning each text with its total and removed line counts."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 400-byte substrings duplicated in the corpus, and hash the remaining bytes."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of base license phrases per document, with the labels of matched phrases and notices."""

    def join_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        join_labels(F.col("places.label")).alias("base_labels"),
        join_labels(F.concat("places.label", "spans.label")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched benchmark items.

    ``n_near_items`` counts additional items that match when words may be displaced by up to two positions.
    """
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.detect_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Row counts of the 24 shards differ by at most one."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, N_SHARDS).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.filter(~held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base and learned quality rules, returning each document's statistics, outcome and rejection reason."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(documents, read_training_labels(spark, data_dir))
    return quality_rules.apply_quality_rules(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, with boosted trees trained without the ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    forest = quality_trees.train_forest(
        documents, read_training_labels(spark, data_dir)
    )
    return quality_trees.score_documents(documents, forest).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids round-trip to the exact text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenization.encode_and_verify(documents, tokenization.load_vocabulary())
