"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, whatever their names. Null and empty
texts are dropped in the first stage and duplicate rows in the third, though every stage accepts them. Long texts are
not truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.lineage import new_scratch_path
from farreach.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    plans,
    quality_rules,
    tokenization,
)
from farreach.llm.tables import read_table
from farreach.llm.text import WHITESPACE_TOKEN_PATTERN
from farreach.session import build_session
from farreach.sources.store import JobFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or fail a rule learned from the training labels."""
    return quality_rules.filter_documents(
        docs, quality_rules.learn_rules(docs, plans.read_training_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and drop documents left with no words as a result.

    Each line is kept in the first document that contains it, so that widely mirrored articles are not lost entirely.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("others")
    stripped_df = line_dedup.remove_boilerplate(
        docs.select("doc_id", "source", "text", passthrough_struct), keep_first=True
    )
    is_modified = F.col("n_removed") > 0
    retained_df = stripped_df.filter(
        ~is_modified | F.col("text").rlike(WHITESPACE_TOKEN_PATTERN)
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("others.n_chars"))
    updated_row = (
        F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return retained_df.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and flag whether they decode back to the original."""
    return tokenization.encode_and_verify(docs, tokenization.load_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as a Parquet table named after its stage.

    Tables are written to ``output``, which defaults to a new directory under the shared checkpoint directory.
    Rerunning with the same ``output`` skips completed stages.
    """
    store = JobFolder(
        spark,
        output or new_scratch_path(spark, "corpus"),
        job="corpus",
        data_dir=str(sf_dir),
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
