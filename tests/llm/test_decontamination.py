import hashlib
import random

import pytest

from farreach.lineage import as_table, create_local_dataframe
from farreach.llm import plans
from farreach.llm.decontamination import (
    find_benchmark_matches,
    detect_contamination,
    decontaminate,
)
from farreach.llm.phrase_index import build_postings
from farreach.llm.tables import SCHEMAS
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_stored_rows,
    uses_python_udf,
)
from tests.support.data import override_limits
from tests.support.rows import assert_same_rows, collect_sorted_rows


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, SCHEMAS["benchmark"])


def test_plan_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in sample_texts.items():
        n_words, hits, matched_item_ids = brute.find_benchmark_overlap(text, items)
        item_ids_digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                len(matched_item_ids),
                item_ids_digest,
                bool(hits),
            )
        )
    result = plans.benchmark_overlap(spark, sample_dir)
    assert_same_rows(result.drop("n_near_items"), expected)
    assert not uses_python_udf(result, capsys)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_short_items_repeated_words_and_edge_cases_match_brute_force(
    spark, broadcast_bytes
):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aAb,c", k=rng.randrange(120))) for _ in range(30)
    ] + list(EDGE_CASE_TEXTS)
    items = [
        (10, "a a a a a"),
        (9, "B-c"),
        (9, "B-c"),
        (8, "b c"),
        (7, "one"),
        (6, "é"),
    ]
    items += [(5, "la " * 9), (4, "c a b a c c")]
    items += [(3, None), (2, "?!"), (None, "a b c d"), (1, "a b unheard")]
    with override_limits(
        spark, broadcast_bytes=broadcast_bytes, task_rows=90, tile_rows=90
    ):
        result = detect_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, items),
            window=4,
            slop=1,
        )
    expected = [
        (n, *brute.find_benchmark_overlap(text, items, 4))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result.drop("near_item_ids"), expected)


def test_prebuilt_index_supports_proximity_search(spark):
    texts = [
        "x Rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b x x c d",
        "rare b x x x c d",
        "b c d b c d",
    ]
    corpus = make_documents_df(spark, ["x " * 29 + text for text in texts])
    matches = find_benchmark_matches(
        corpus,
        make_benchmark_df(spark, [(1, "rare b c d")]),
        slop=2,
        index=as_table(build_postings(corpus)),
    )
    assert collect_sorted_rows(matches, "key_id", "start", "displacement") == [
        (0, 30, 0),
        (1, 29, 1),
        (2, 29, 1),
        (3, 29, 2),
    ]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    words = brute.tokenize_words(generate_text(1, 30))
    contaminated, near_miss = (
        f"{generate_text(2, 5000)} {' '.join(words[5:end])}" for end in (15, 14)
    )
    corpus = make_documents_df(
        spark,
        [contaminated, contaminated, near_miss, contaminated, None, ""],
        [1, 1, 1, None, None, 2],
    )
    clean_df = decontaminate(
        corpus, make_benchmark_df(spark, [(1, generate_text(1, 30))])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, near_miss),
        (2, ""),
    ]


def test_duplicate_rows_add_no_postings(spark):
    index = build_postings(
        make_documents_df(
            spark, ["a b"] * 500 + ["c", "d"], [7] * 250 + [None] * 250 + [7, 8]
        )
    )
    assert collect_sorted_rows(index, "key_id", "term") == [
        (0, "a"),
        (0, "b"),
        (7, "a"),
        (7, "b"),
        (7, "c"),
        (8, "d"),
    ]
