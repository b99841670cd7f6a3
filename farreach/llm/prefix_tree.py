"""A Jaccard similarity join of two bounded collections of sets, probing a prefix tree of one with the other.

Sets are ascending arrays of tokens. Sorted lexicographically, they form a compressed trie: a node is a range of sets,
and its edge holds their next common tokens. The overlap of each probe with an edge is computed once for the whole
subtree, and a probe is pruned as soon as the remaining tokens cannot bring it up to the required overlap.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


class TokenSets:
    """Sets that store only the tokens other sets may share. ``sizes`` also count the tokens unique to each set."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self.sizes, self.lengths = sizes, np.diff(offsets)
        self.vocabulary, ranks = np.unique(tokens, return_inverse=True)
        self.ranks = [ranks[start:end] for start, end in pairwise(offsets.tolist())]
        self.bits = self._bit_rows(
            np.arange(len(sizes)).repeat(self.lengths), ranks, len(sizes)
        )
        self._tokens_after_word = self.lengths[:, None] - np.bitwise_count(
            self.bits
        ).cumsum(axis=1, dtype=np.int32)

    def similar(
        self, indexed: np.ndarray, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each ``indexed`` set that has matches, with the ``probes`` of at least ``percent`` Jaccard similarity."""
        indexed = np.array(
            sorted(indexed, key=lambda row: self.ranks[row].astype(">u4").tobytes()),
            dtype=np.intp,
        )
        prefix_lengths = np.array(
            [
                _common_prefix_length(self.ranks[row], self.ranks[next_row])
                for row, next_row in pairwise(indexed)
            ]
        )
        stack = (
            [(0, len(indexed), 0, probes, np.zeros(len(probes), np.int64))]
            if len(indexed)
            else []
        )
        while stack:
            low, high, depth, candidates, overlap = stack.pop()
            subtree = indexed[low:high]
            is_leaf = high - low == 1
            path = self.ranks[subtree[0]]
            end = len(path) if is_leaf else prefix_lengths[low : high - 1].min()
            if end > depth:
                overlap = overlap + self._overlap(
                    candidates, subtree[0], int(path[depth]), int(path[end - 1])
                )

            max_remaining = self.lengths[subtree].max() - end
            if end and max_remaining:
                max_remaining = np.minimum(
                    max_remaining, self._tokens_after(candidates, int(path[end - 1]))
                )
            threshold = percent * (self.sizes[subtree].min() + self.sizes[candidates])
            can_match = (100 + percent) * (overlap + max_remaining) >= threshold
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates) and is_leaf:
                yield int(subtree[0]), candidates
            elif len(candidates):
                splits = low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == end)
                stack += [
                    (start, stop, end, candidates, overlap)
                    for start, stop in pairwise([low, *splits.tolist(), high])
                ]

    def marks(self, tokens: np.ndarray) -> np.ndarray:
        """Encode a subset of the stored tokens as a bitmask for ``first_shared_is_marked``."""
        return self._bit_rows(
            np.zeros(len(tokens), np.intp), np.searchsorted(self.vocabulary, tokens), 1
        )[0]

    def first_shared_is_marked(
        self, row: int, others: np.ndarray, token_mask: np.ndarray
    ) -> np.ndarray:
        """For each of ``others``, return whether the lowest token it shares with ``row`` is set in ``token_mask``."""
        word_indices = np.flatnonzero(self.bits[row])
        shared_bits = (
            self.bits[others[:, None], word_indices] & self.bits[row, word_indices]
        )
        first_nonzero = (shared_bits != 0).argmax(axis=1)
        word = shared_bits[np.arange(len(others)), first_nonzero]
        return word & -word & token_mask[word_indices[first_nonzero]] != 0

    def _bit_rows(self, rows: np.ndarray, ranks: np.ndarray, n_rows: int) -> np.ndarray:
        bits = np.zeros((n_rows, len(self.vocabulary) // 64 + 1), np.uint64)
        word, bit = np.divmod(ranks, 64)
        np.bitwise_or.at(
            bits.ravel(), rows * bits.shape[1] + word, 1 << bit.astype(np.uint64)
        )
        return bits

    def _overlap(
        self, probes: np.ndarray, row: int, min_rank: int, max_rank: int
    ) -> np.ndarray:
        """Count the tokens each probe shares with ``row`` from ``min_rank`` to ``max_rank``, inclusive."""
        word_range = slice(min_rank // 64, max_rank // 64 + 1)
        edge_bits = self.bits[row, word_range].copy()
        edge_bits[0] &= ~np.uint64((1 << min_rank % 64) - 1)
        edge_bits[-1] &= np.uint64((2 << max_rank % 64) - 1)
        return np.bitwise_count(self.bits[probes, word_range] & edge_bits).sum(
            axis=1, dtype=np.int64
        )

    def _tokens_after(self, probes: np.ndarray, rank: int) -> np.ndarray:
        word, bit = divmod(rank, 64)
        return self._tokens_after_word[probes, word] + np.bitwise_count(
            self.bits[probes, word] >> bit >> 1
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
