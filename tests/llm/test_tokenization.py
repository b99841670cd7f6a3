import os
import random
import struct
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from farreach.lineage import create_local_dataframe
from farreach.llm import plans
from farreach.llm.lattice import viterbi_segment, find_best_boundary_states, max_plus
from farreach.llm.pieces import Vocabulary
from farreach.llm.tokenization import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    decode,
    encode,
    encode_and_verify,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )


def build_unigram_model(scores):
    """Return a serialized SentencePiece unigram model containing `<unk>` and the pieces in `scores`."""

    def encode_field(field_number, value):
        return bytes([field_number << 3 | 2, len(value)]) + value

    pieces = [
        encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def test_plan_matches_sentencepiece_ids_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    expected = [
        (n, ids, len(ids), True)
        for n, ids in zip(sample_texts, library.encode(list(sample_texts.values())))
    ]
    assert collect_sorted_rows(plans.tokenized_documents(spark, sample_dir)) == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeth .=-\n"), max_size=5))
def test_viterbi_segmentation_matches_byte_pair_encoding(vocabulary, library, texts):
    token_ids = viterbi_segment(
        vocabulary, [vocabulary.normalize(text) for text in texts]
    )
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]


@pytest.mark.parametrize("chunk_chars", [1, 101])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, library, chunk_chars
):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 700 + "x",
        "erthe" * 300,
        "梦𠀀😀é" * 99,
        "=" * 333,
        generate_text(1, 2000),
        generate_text(1, 2000),
    ]
    encoded = encode(
        make_documents_df(spark, texts),
        vocabulary,
        giant_chars=4,
        chunk_chars=chunk_chars,
    )
    decoded = collect_sorted_rows(
        decode(encoded, vocabulary), "doc_id", "token_ids", "text"
    )
    assert decoded == [
        (n, library.encode(text or ""), text or "") for n, text in enumerate(texts)
    ]


def test_round_trip_succeeds_for_large_texts_and_fails_for_literal_whitespace_marker(
    spark, vocabulary, library
):
    texts = [generate_text(1, 60_000), "a" * 200_000, "a▁b"]
    encoded = encode_and_verify(
        make_documents_df(spark, texts, [None, 1, 2]), vocabulary
    )
    rows = collect_sorted_rows(encoded, "doc_id", "token_ids", "round_trip")
    assert [row[1:] for row in rows] == list(
        zip(library.encode(texts), [True, True, False])
    )


def test_unigram_segmentation_is_optimal_with_cross_word_pieces(spark):
    scores = {
        "a": -3,
        "b": -3.5,
        "▁": -2,
        "ab": -4,
        "ba": -4.25,
        "aab": -5,
        "▁a": -4.5,
        "b▁a": -4.75,
        "bbbb": -6,
    }
    model = build_unigram_model(scores)
    rng = random.Random(0)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [
        " ".join("".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(n))
        for n in range(1, 60, 3)
    ]
    rows = collect_sorted_rows(
        encode(make_documents_df(spark, texts), Vocabulary(model), 20, 9),
        "doc_id",
        "token_ids",
    )
    for (_, ids), text in zip(rows, texts, strict=True):
        assert processor.decode(ids) == text
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, processor.encode(text))
        )


@pytest.mark.parametrize("n_chunks", [1, 2, 5, 12])
def test_max_plus_tree_reduction_finds_best_path(n_chunks):
    rng = np.random.default_rng(n_chunks)
    matrices = [
        rng.integers(-9, 0, shape).astype(float)
        for shape in pairwise(rng.integers(1, 5, n_chunks + 1))
    ]
    transitions = zip(
        matrices, pairwise(find_best_boundary_states(matrices)), strict=True
    )
    assert (
        sum(matrix[transition] for matrix, transition in transitions)
        == reduce(max_plus, matrices).max()
    )


def test_decode_handles_null_control_and_invalid_token_ids(spark, vocabulary, library):
    word_ids = library.encode("word")
    incomplete_utf8_id = library.piece_to_id("<0xC3>")
    token_id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, incomplete_utf8_id],
        [*word_ids, None, -4, 10**6],
    ]
    decoded = decode(
        create_local_dataframe(
            spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [text for _, text in collect_sorted_rows(decoded, "doc_id", "text")] == [
        "",
        "",
        "word",
        "word�",
        "word" + " ⁇ " * 3,
    ]
