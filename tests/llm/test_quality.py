import numpy as np
import pytest

from farreach.lineage import create_local_dataframe
from farreach.llm import plans
from farreach.llm.quality_rules import (
    Condition,
    DecisionList,
    fit_decision_list,
    filter_documents,
    apply_quality_rules,
)
from farreach.llm.quality_trees import (
    BoostingParams,
    fit_forest,
    score_documents,
    train_forest,
)
from farreach.llm.statistics import FEATURES, TrainingExamples, collect_quality_examples
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    uses_python_udf,
)
from tests.support.rows import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FEATURE_NAMES = list(FEATURES)


def generate_labeled_examples(seed, noise):
    """Generate random training examples, flipping each label with probability `noise`.

    An example is low quality if its first two features are both high or its third is very low.
    """
    rng = np.random.default_rng(seed)
    features = rng.random((3000, len(FEATURES)))
    is_bad = (features[:, 0] > 0.6) & (features[:, 1] > 0.5) | (features[:, 2] <= 0.1)
    return TrainingExamples(features, is_bad == (rng.random(len(is_bad)) < noise))


def test_rule_plan_computes_exact_statistics_and_rejects_low_quality_documents(
    spark, sample_dir, sample_texts, capsys
):
    result = plans.rule_verdicts(spark, sample_dir)
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        [(n, *brute.compute_base_statistics(text)) for n, text in sample_texts.items()],
    )
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = [row for row in result.collect() if row.doc_id in labels]
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean([row.kept == labels[row.doc_id] for row in rows if not row.base_failed])
        > 0.99
    )
    assert not uses_python_udf(result, capsys)


def test_edge_case_statistics_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "l\n \n \nl\nl \nl\r\nl",
        "<#>|",
    ]
    texts += [generate_text(1, 90_000), "a\vb\fc\x1cd\x85e\xa0f"]
    texts += map(
        " ".join,
        [
            unique_words,
            unique_words[1:],
            unique_words[:45] + unique_words[:15],
            unique_words[:44] + unique_words[:15],
        ],
    )
    result = apply_quality_rules(make_documents_df(spark, texts), DecisionList())
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        [(n, *brute.compute_base_statistics(text)) for n, text in enumerate(texts)],
    )
    assert [kept for _, kept in collect_sorted_rows(result, "doc_id", "kept")[-4:]] == [
        True,
        False,
        True,
        False,
    ]


def test_rejection_reason_is_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    high_word_count = Condition("word_count", True, 100)
    rules = DecisionList(((mostly_uppercase, high_word_count), (mostly_uppercase,)))
    corpus = make_documents_df(
        spark,
        [
            generate_text(1, 200).upper(),
            generate_text(2, 60).upper(),
            generate_text(3, 200),
            "SHORT",
        ],
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(
            apply_quality_rules(corpus, rules), "doc_id", "reason"
        )
    ] == [
        "capital_share > 0.5 and word_count > 100",
        "capital_share > 0.5",
        None,
        "too short",
    ]
    assert collect_sorted_rows(filter_documents(corpus, rules), "doc_id") == [(2,)]


def test_sequential_covering_recovers_short_rules_despite_label_noise():
    rules = fit_decision_list(generate_labeled_examples(0, noise=0.03)).rules
    features, labels = generate_labeled_examples(1, noise=0)
    columns = dict(zip(FEATURE_NAMES, features.T))
    rejected = np.any(
        [
            np.all(
                [condition.test(columns[condition.name]) for condition in rule], axis=0
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected != labels).mean() > 0.98
    assert len(rules) <= 4 and max(map(len, rules)) <= 4


def test_random_labels_produce_no_rules():
    assert fit_decision_list(generate_labeled_examples(0, noise=0.5)).rules == ()


def test_forest_plan_is_accurate_on_held_out_documents(spark, sample_dir, sample_texts):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = plans.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_boosting_learns_interaction_and_vectorized_scores_match_tree_traversal():
    forest = fit_forest(
        generate_labeled_examples(0, noise=0.03), BoostingParams(n_trees=30, depth=3)
    )
    features, labels = generate_labeled_examples(1, noise=0)
    assert ((forest.probability(features) > 0.5) == labels).mean() > 0.98

    def traverse(tree, row, node=0):
        if node >= 7:
            return forest.leaf[tree, node - 7]
        return traverse(
            tree,
            row,
            2 * node
            + (
                2
                if row[forest.feature[tree, node]] > forest.threshold[tree, node]
                else 1
            ),
        )

    expected = [
        forest.bias + sum(traverse(tree, row) for tree in range(30))
        for row in features[:50]
    ]
    assert forest.log_odds(features[:50]) == pytest.approx(expected)


def test_score_defaults_to_one_half_without_usable_labels(spark):
    corpus = make_documents_df(spark, EDGE_CASE_TEXTS)
    forest = train_forest(
        corpus,
        create_local_dataframe(
            spark, [(0, None), (None, 1), (99, 1)], "doc_id long, quality int"
        ),
    )
    assert collect_sorted_rows(score_documents(corpus, forest)) == [
        (n, 0.5) for n in range(len(EDGE_CASE_TEXTS))
    ]


def test_training_sample_is_bounded_with_duplicate_rows(spark):
    corpus = make_documents_df(
        spark,
        [generate_text(n % 40, 9) for n in range(200)],
        [n % 40 for n in range(200)],
    )
    labels = create_local_dataframe(
        spark, [(n % 40, n % 2) for n in range(80)], "doc_id long, quality int"
    )
    assert collect_quality_examples(corpus, labels, 10).features.shape == (
        10,
        len(FEATURES),
    )
