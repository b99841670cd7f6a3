import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farreach.llm import jaccard_join, plans, plans_sql, shingles
from farreach.llm.batches import sizes_to_offsets
from farreach.llm.copies import find_duplicate_texts, deduplicate_texts, with_digests
from farreach.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from farreach.llm.prefix_tree import TokenSets
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
)
from tests.support.data import override_limits
from tests.support.rows import assert_same_rows, collect_sorted_rows

set_edits = st.tuples(st.sets(st.integers(0, 149), max_size=40), st.integers(0, 9))


@settings(deadline=None)
@given(st.lists(set_edits, min_size=1, max_size=12), st.integers(40, 100))
def test_prefix_tree_similarity_search_matches_brute_force(variants, percent):
    sets = [set(range(20, 120)) ^ toggled for toggled, _ in variants]
    sizes = np.array(
        [len(tokens) + n_unshared for tokens, (_, n_unshared) in zip(sets, variants)]
    )
    tree = TokenSets(
        np.concatenate([sorted(tokens) for tokens in sets]),
        sizes_to_offsets(list(map(len, sets))),
        sizes,
    )
    rows = np.arange(len(sets))
    assert {
        (row, neighbor)
        for row, neighbors in tree.similar(rows, rows, percent)
        for neighbor in neighbors
    } == {
        (a, b)
        for a in rows
        for b in rows
        if (100 + percent) * len(sets[a] & sets[b]) >= percent * sizes[[a, b]].sum()
    }


def test_plan_matches_sql(spark, sample_dir, sample_sql):
    assert_same_rows(
        plans.near_duplicates(spark, sample_dir),
        sample_sql(plans_sql.NEAR_DUPLICATES_SQL),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{number}" for number in range(200)]
    texts = [" ".join(words[:end]) for end in (104, 84, 68, 55)] + [
        " ".join(words[:104]).upper()
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a  b\tc\nd",
        generate_text(1, 20_000),
        make_near_duplicate(generate_text(1, 20_000), 1, 90),
    ]
    expected = brute.similar_groups(texts)
    assert [row[2] for row in expected[:5]] == [0, 0, 0, 3, 0]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)), expected
    )


@pytest.mark.parametrize(("n_words", "percent"), [(5, 80), (2, 50)])
def test_tiling_skewed_groups_does_not_drop_or_duplicate_links(spark, n_words, percent):
    base = generate_text(0, 120)
    footer = generate_text(1, 25)
    texts = [make_near_duplicate(base, n, n % 4) for n in range(70)] + [
        f"{base} page{n}" for n in range(25)
    ]
    texts += [f"{generate_text(n, 3 + n % 9)} {footer}" for n in range(2, 50)] + [
        generate_text(99, 30)
    ] * 30
    random.Random(0).shuffle(texts)
    with override_limits(spark, broadcast_bytes=2000, task_rows=40):
        groups = find_near_duplicate_groups(
            make_documents_df(spark, texts),
            n_words,
            percent,
            tile_sets=12,
            block_bytes=9000,
        )
        assert_same_rows(groups, brute.similar_groups(texts, n_words, percent))


@pytest.mark.parametrize("most_receivers", [2, 4])
def test_multi_stage_counting_matches_single_stage_ordering(spark, most_receivers):
    texts = [
        make_near_duplicate(generate_text(n % 9, 150), n, n % 3) for n in range(300)
    ] + [generate_text(n, 40) for n in range(10, 60)]
    hashed_df = with_digests(
        make_documents_df(
            spark,
            [f"{text} {generate_text(99, 8)}" for text in texts]
            + list(EDGE_CASE_TEXTS),
        )
    )
    args = (
        deduplicate_texts(hashed_df, find_duplicate_texts(hashed_df)),
        300_000,
        5,
        80,
        9000,
    )
    single_stage_rows = collect_sorted_rows(
        shingles.build_ordered_shingle_sets(*args), "first_id", "size", "tokens"
    )
    with patch.object(shingles, "_MOST_RECEIVERS", most_receivers):
        assert (
            collect_sorted_rows(
                shingles.build_ordered_shingle_sets(*args), "first_id", "size", "tokens"
            )
            == single_stage_rows
        )
    assert sum(bool(tokens) for _, _, tokens in single_stage_rows) > 150


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(spark):
    words = generate_text(0, 300).split()
    texts = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]])
        for n in range(1500)
    ]
    with patch.object(
        jaccard_join,
        "_link_tile",
        lambda tile, percent: pytest.fail("a tile was compared"),
    ):
        groups = find_near_duplicate_groups(
            make_documents_df(spark, texts), tile_sets=1
        )
        assert set(collect_sorted_rows(groups, "component_id", "n_links")) == {
            (0, 1499)
        }


def test_keeps_one_row_per_near_duplicate_group(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    third = generate_text(3, 100)
    rows = [
        (9, first),
        (4, make_near_duplicate(first, 1, 1)),
        (5, second),
        (5, second),
        (None, second),
        *[(None, third)] * 2,
    ]
    ids, texts = zip(*rows, (5, "same id, other text"), (6, ""), (7, ""), (8, None))
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, texts, ids))
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        rows[1],
        rows[2],
        rows[5],
        *zip(ids[-4:], texts[-4:]),
    }
    assert deduplicated_df.count() == 7
