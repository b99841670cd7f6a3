import hashlib
import os
import random
import tracemalloc
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farreach.llm import plans, suffix_dedup
from farreach.llm.induced_sort import descending_suffixes
from farreach.llm.spill import SpillStorage, SpillableArray
from farreach.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
)
from tests.support.data import override_limits
from tests.support.rows import assert_same_rows

repetitive_symbols = st.lists(
    st.tuples(st.lists(st.integers(1, 4), max_size=9), st.integers(1, 12)), max_size=8
)


def assert_matches_brute_force(spark, texts, length, **options):
    rows = (
        remove_duplicate_substrings(make_documents_df(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        ([tuple(span) for span in row.spans], row.kept) for row in rows
    ] == brute.remove_repeated_spans(texts, length)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(repetitive_symbols, st.sampled_from([512, 4096, 1 << 20]))
def test_induced_sort_returns_suffix_order_and_lcp_array(
    tmp_path_factory, patterns, memory_bytes
):
    text = [
        symbol for pattern, n_repeats in patterns for symbol in pattern * n_repeats
    ] + [0]
    storage = SpillStorage(str(tmp_path_factory.getbasetemp()), memory_bytes)
    positions, lcp = map(
        np.concatenate, zip(*descending_suffixes(np.array(text), 5, storage))
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert positions.tolist() == expected_order
    assert lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in pairwise(expected_order)
        ),
    ]


def test_shard_sort_uses_less_memory_than_full_suffix_array(tmp_path):
    half = np.random.default_rng(0).integers(1, 5, 500_000)
    storage = SpillStorage(str(tmp_path), 1 << 20)
    text = SpillableArray(storage, np.uint16, [half, half, [0]]).finish()
    tracemalloc.start()
    n_repeated = sum(
        int((block.common >= 400).sum())
        for block in descending_suffixes(text, 5, storage)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_repeated == len(half) - 399
    assert peak_bytes < 12 * len(text)
    assert not list(tmp_path.iterdir())


def test_plan_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            sample_texts.items(),
            brute.remove_repeated_spans(list(sample_texts.values()), 400),
        )
    ]
    assert_same_rows(plans.repeated_bytes(spark, sample_dir), expected)


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    passage = generate_text(1, 200, ("ka", "lo", "mi"))
    other_passage = generate_text(2, 200, ("ka", "lo", "mi"))
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{other_passage[:399]}",
        f"F{other_passage[:399]}G",
        other_passage[399:],
        "é" * 201,
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "short",
            "short",
            generate_text(3, 12_000) + other_passage[500:1000],
        ],
        400,
    )


@pytest.mark.parametrize("length", [1, 7, 30])
def test_random_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab é", [8, 1, 1, 1], k=rng.randrange(150)))
        for _ in range(40)
    ]
    assert_matches_brute_force(spark, [*texts, "q"], length)


def test_hot_anchors_small_shards_and_spills_do_not_change_results(spark, tmp_path):
    passage = generate_text(0, 30)
    texts = [
        f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}" for n in range(1, 30)
    ]
    texts += [make_near_duplicate(generate_text(50, 120), n, 2) for n in range(12)] + [
        generate_text(60, 40)
    ] * 20
    with override_limits(spark, broadcast_bytes=0, task_rows=10):
        size_limits = {
            "shard_bytes": 20_000,
            "hot_anchor_runs": 8,
            "memory_bytes": 1 << 16,
        }
        assert_matches_brute_force(
            spark, texts, 60, spill_dir=str(tmp_path), **size_limits
        )


def test_skewed_near_duplicate_group_does_not_create_oversized_shard(spark):
    texts = [
        make_near_duplicate(generate_text(1, 500), n, 4) + f" page{n}"
        for n in range(150)
    ]
    original_sort = suffix_dedup.descending_suffixes

    def sort_with_size_limit(text, *args):
        if len(text) > 50_000:
            raise MemoryError(f"a shard has {len(text)} bytes")
        return original_sort(text, *args)

    with patch.object(suffix_dedup, "descending_suffixes", sort_with_size_limit):
        assert_matches_brute_force(
            spark, texts, 60, shard_bytes=20_000, hot_anchor_runs=16
        )


def test_task_sorts_multiple_shards_sequentially(spark):
    texts = [make_near_duplicate(generate_text(n % 12, 60), n, 1) for n in range(40)]
    with patch.object(suffix_dedup, "MOST_TASKS", 2):
        assert_matches_brute_force(spark, texts, 60, shard_bytes=3000)
