"""Batched Viterbi decoding of tokenization lattices, and the max-plus algebra that combines the chunks of a text.

The *state* at a chunk boundary is the piece that contains the last character before it. A chunk's *transfer matrix*
holds the best path score for each pair of entry and exit states. The max-plus product of these matrices is associative,
so a tree reduction finds the best boundary states for a whole text. Each chunk can then be decoded independently.
"""

import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farreach.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    segment_indices,
    sizes_to_offsets,
    split_by_size,
)
from farreach.llm.pieces import CHARACTER_BITS, Vocabulary

_STRING_SEPARATOR = (1 << CHARACTER_BITS) - 1
_MAX_BATCH_BYTES = 1 << 17
_WORD_START = re.compile("(?<=[^ ]) ")


class Chunk(NamedTuple):
    """The span ``text[start:end]``. ``text`` includes enough context for any piece that crosses either boundary."""

    text: str
    start: int
    end: int


class BoundaryStates(NamedTuple):
    """The candidate pieces at a chunk boundary, with the number of characters each has before and after it."""

    piece: np.ndarray
    before: np.ndarray
    after: np.ndarray


class _ViterbiPaths:
    """Viterbi tables for a batch of strings: the ``score`` and ``last`` piece of the best path to each position."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        strings: pa.Array,
        previous_piece: np.ndarray | int,
    ):
        self.vocabulary = vocabulary
        self.sizes = pc.utf8_length(strings).to_numpy()
        code_points = np.frombuffer(
            flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.characters = np.insert(code_points, self.sizes.cumsum(), _STRING_SEPARATOR)
        self.origins = sizes_to_offsets(self.sizes + 1)[:-1]
        self.score = np.full(len(self.characters), -np.inf)
        self.last = np.full(len(self.characters), vocabulary.unknown)
        self.score[self.origins], self.last[self.origins] = 0, previous_piece

        # Advance all strings in lockstep, one character at a time. Ties go to the path with the longer last piece.
        starts, pieces = self._edges()
        offsets = segment_indices(self.sizes + 1)[1].astype(
            np.min_scalar_type(self.sizes.max())
        )[starts]
        order = np.argsort(offsets, kind="stable")
        starts, pieces = starts[order], pieces[order]
        for lo, hi in pairwise(sizes_to_offsets(np.bincount(offsets)).tolist()):
            start, piece = starts[lo:hi], pieces[lo:hi]
            end = start + vocabulary.lengths[piece]
            path_score = self.through(start, piece)
            improved = np.flatnonzero(path_score > self.score[end])
            self.score[end[improved]], self.last[end[improved]] = (
                path_score[improved],
                piece[improved],
            )

    def through(self, start: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the score of the best path to each ``start``, extended by the corresponding ``piece``."""
        return self.score[start] + self.vocabulary.weights(self.last[start], piece)

    def backtrace(self) -> pa.ListArray:
        """Return the piece ids on each string's best path, with byte fallback for unknown characters if available."""
        vocabulary = self.vocabulary
        piece_by_start = np.full(len(self.characters), -1)
        position = self.origins + self.sizes
        origin = self.origins
        while (active := position > origin).any():
            position = position[active]
            origin = origin[active]
            piece = self.last[position]
            position = position - vocabulary.lengths[piece]
            piece_by_start[position] = piece

        counts = (piece_by_start >= 0).astype(np.intp)
        unknown = np.flatnonzero(piece_by_start == vocabulary.unknown)
        use_byte_fallback = len(unknown) and vocabulary.byte_ids is not None
        if use_byte_fallback:
            counts[unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], self.characters[unknown], "right"
            )
        ids = piece_by_start.repeat(counts).astype(np.int32)
        if use_byte_fallback:
            utf8_bytes = self.characters[unknown].tobytes().decode("utf-32-le").encode()
            ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return unflatten_lists(
            ids, sizes_to_offsets(np.add.reduceat(counts, self.origins))
        )

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every lattice edge, traversing the trie from all positions at once."""
        vocabulary = self.vocabulary
        start = np.flatnonzero(self.characters != _STRING_SEPARATOR)
        node = vocabulary.trie.get(self.characters[start].astype(np.int64))
        char_piece = vocabulary.piece_at[node]
        starts = [start]
        pieces = [np.where(char_piece < 0, vocabulary.unknown, char_piece)]
        while len(active := np.flatnonzero(node >= 0)):
            start = start[active]
            node = vocabulary.trie.get(
                node[active] << CHARACTER_BITS | self.characters[start + len(starts)]
            )
            piece = vocabulary.piece_at[node]
            matched = np.flatnonzero(piece >= 0)
            starts.append(start[matched])
            pieces.append(piece[matched])
        return np.concatenate(starts), np.concatenate(pieces)


def viterbi_segment(vocabulary: Vocabulary, texts: Sequence[str]) -> pa.ListArray:
    """Segment each normalized text into piece ids.

    If no piece can span the start of a word, each distinct word is segmented only once.
    """
    data, text_offsets = flatten_bytes(pa.array(texts, pa.large_string()))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    if vocabulary.splits_at_spaces:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = unflatten_bytes(data, word_offsets).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_string())
    batches = split_by_size(
        pc.binary_length(distinct_words).to_numpy(), _MAX_BATCH_BYTES
    )
    segmented = [
        _ViterbiPaths(vocabulary, distinct_words[batch], vocabulary.unknown).backtrace()
        for batch in batches
    ]
    ids = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return unflatten_lists(
        ids.flatten(),
        ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
    )


def split_into_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int
) -> list[Chunk]:
    """Split ``text`` into chunks of ``chunk_chars`` characters. The last chunk also includes the remainder.

    The chunk size is at least twice the longest piece, so that pieces at adjacent boundaries cannot overlap.
    """
    context_chars = vocabulary.longest
    size = max(chunk_chars, 2 * context_chars)
    boundaries = [0, *range(size, len(text) - size + 1, size), len(text)]
    spans = (
        (max(start - context_chars, 0), start, end)
        for start, end in pairwise(boundaries)
    )
    return [
        Chunk(text[offset : end + context_chars], start - offset, end - offset)
        for offset, start, end in spans
    ]


def get_boundary_states(
    vocabulary: Vocabulary, text: str, boundary: int
) -> BoundaryStates:
    """Return the states at a boundary, in the same order for both adjacent chunks.

    The start of a text has a single empty state.
    """
    if not boundary:
        return BoundaryStates(*np.array([[vocabulary.unknown], [0], [0]]))
    states = [(vocabulary.ids.get(text[boundary - 1], vocabulary.unknown), 1, 0)]
    for before in range(1, min(vocabulary.longest, boundary) + 1):
        for after in range(
            before == 1, min(vocabulary.longest - before, len(text) - boundary) + 1
        ):
            if (
                piece := vocabulary.ids.get(text[boundary - before : boundary + after])
            ) is not None:
                states.append((piece, before, after))
    return BoundaryStates(*np.array(states).T)


def compute_transfer_matrices(
    vocabulary: Vocabulary, chunks: Sequence[Chunk]
) -> list[tuple[np.ndarray, BoundaryStates]]:
    """Return each chunk's transfer matrix and the exit states that index its columns.

    Each matrix is exact up to an additive constant, which does not affect the best path.
    """
    trimmed_chunks = [_drop_interior_words(vocabulary, chunk) for chunk in chunks]
    exit_states = {
        trimmed: get_boundary_states(vocabulary, trimmed.text, trimmed.end)
        for trimmed in set(trimmed_chunks)
    }
    subproblems = [
        (trimmed, piece, trimmed.start + after)
        for trimmed in exit_states
        for piece, _, after in zip(
            *get_boundary_states(vocabulary, trimmed.text, trimmed.start)
        )
    ]
    rows = {trimmed: [] for trimmed in exit_states}
    for batch in split_by_size(
        np.array([len(trimmed.text) for trimmed, _, _ in subproblems]), _MAX_BATCH_BYTES
    ):
        strings = pa.array(
            [trimmed.text[start:] for trimmed, _, start in subproblems[batch]]
        )
        paths = _ViterbiPaths(
            vocabulary, strings, np.array([piece for _, piece, _ in subproblems[batch]])
        )
        for origin, (trimmed, _, start) in zip(paths.origins, subproblems[batch]):
            chunk_exits = exit_states[trimmed]
            rows[trimmed].append(
                paths.through(
                    origin + trimmed.end - start - chunk_exits.before, chunk_exits.piece
                )
            )
    matrices = {
        trimmed: (np.array(rows[trimmed]), states)
        for trimmed, states in exit_states.items()
    }
    return [matrices[trimmed] for trimmed in trimmed_chunks]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product, which is the combined transfer matrix of two adjacent spans."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state index at every boundary along a best path.

    Multiplies adjacent pairs of matrices, recurses on the products, then recovers the state inside each pair.
    """
    if len(matrices) == 1:
        return list(divmod(int(matrices[0].argmax()), matrices[0].shape[1]))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer = find_best_boundary_states(
        [*(max_plus(left, right) for left, right in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer[len(pairs) :]


def _drop_interior_words(vocabulary: Vocabulary, chunk: Chunk) -> Chunk:
    """Drop whole words that no boundary piece can overlap, since they add the same score to every matrix entry."""
    text, start, end = chunk
    interior = start + vocabulary.longest, end - vocabulary.longest
    first_word = vocabulary.splits_at_spaces and _WORD_START.search(text, *interior)
    if not first_word:
        return chunk
    drop_end = len(text[: text.rindex(" ", 0, end - vocabulary.longest)].rstrip(" "))
    return Chunk(
        text[: first_word.start()] + text[drop_end:],
        start,
        end - drop_end + first_word.start(),
    )
