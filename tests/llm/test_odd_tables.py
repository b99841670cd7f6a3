"""Test every plan and stage against empty tables, nulls, duplicates and extra columns with conflicting names."""

from collections import Counter

import pytest

import corpus_pipeline
from farreach.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    plans,
    quality_rules,
    sharding,
    tokenization,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    write_tables,
)

PLANS = (
    plans.boilerplate_free_texts,
    plans.repeated_bytes,
    plans.near_duplicates,
    plans.license_findings,
    plans.benchmark_overlap,
    plans.balanced_shards,
    plans.predicted_languages,
    plans.rule_verdicts,
    plans.quality_scores,
    plans.tokenized_documents,
)
LONG_DOCUMENT = (50, generate_text(1, 9000), "xx", "site", 1)
DOCUMENT_CASES = {
    "empty": [],
    "null": [(None, None, None, None, None), (1, None, None, None, None)],
    "odd": [
        *(
            (n, text, None if n % 2 else "yy", None if n % 3 else "", None)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        LONG_DOCUMENT,
        LONG_DOCUMENT,
        (50, generate_text(2, 80), "xx", "site", -1),
        (None, generate_text(3, 80), "xx", "site", 0),
        (-(2**63), generate_text(4, 80), "", "site", 0),
    ],
}


@pytest.fixture(scope="module", params=DOCUMENT_CASES)
def tables(request, spark, tmp_path_factory):
    rows = DOCUMENT_CASES[request.param]
    labels = (
        [(50, 1, 0), (50, 0, None), (3, None, 1), (None, 1, 1), (5, 0, 0), (1, 1, 0)]
        if rows
        else []
    )
    benchmark = (
        [
            (1, None),
            (None, "one"),
            (2, generate_text(2, 20)),
            (2, generate_text(2, 20)),
            (3, ""),
        ]
        if rows
        else []
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    return rows, write_tables(
        spark, data_dir, documents=rows, labels=labels, benchmark=benchmark
    )


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_returns_one_row_per_input_row(spark, tables, plan):
    rows, data_dir = tables
    assert Counter(row.doc_id for row in plan(spark, data_dir).collect()) == Counter(
        row[0] for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_documents(spark, tables, name, stage):
    rows, data_dir = tables
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = stage(spark, input_df, data_dir)
    output_rows = result.collect()
    assert Counter(row.doc_id for row in output_rows) <= Counter(row[0] for row in rows)
    assert all(
        row[column] == column
        for row in output_rows
        for column in CONFLICTING_COLUMN_NAMES
    )
    assert name == "sentencepiece" or result.dtypes == input_df.dtypes


@pytest.mark.parametrize(
    "operator",
    [
        line_dedup.remove_boilerplate,
        jaccard_join.drop_near_duplicates,
        lambda df: decontamination.decontaminate(
            df, df.selectExpr("doc_id AS item_id", "'absent' AS text")
        ),
        lambda df: quality_rules.filter_documents(df, quality_rules.DecisionList()),
        lambda df: sharding.assign_shards(df, 3),
        lambda df: tokenization.encode_and_verify(df, tokenization.load_vocabulary()),
    ],
    ids=["lines", "near_duplicates", "decontamination", "rules", "shards", "tokens"],
)
def test_preserves_extra_columns_with_conflicting_names(spark, operator):
    rows = operator(
        add_conflicting_columns(
            make_documents_df(spark, [generate_text(1, 60), generate_text(2, 9000)])
        )
    ).collect()
    assert [[row[name] for name in CONFLICTING_COLUMN_NAMES] for row in rows] == [
        list(CONFLICTING_COLUMN_NAMES)
    ] * 2
