"""A SentencePiece vocabulary, represented as the weights of a lattice whose best path is the encoding.

In a unigram model, the weight of a piece is its score. A byte-pair encoding (BPE) model has no such scores, but its
encoding is the only segmentation in which every adjacent pair of pieces, encoded in isolation, yields the same two
pieces (Berglund and van der Merwe, 2023). A BPE transition therefore has weight 0 if that holds and -inf otherwise.
"""

import struct
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from farreach.llm.batches import GOLDEN_RATIO_64

SPACE_MARK = "▁"
CHARACTER_BITS = 21

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER_SPEC = 1, 2
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_KIND = 3
_MODEL_TYPE = 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BYTE_PAIR = 1, 2

# SentencePiece's surface form for the unknown piece, and its penalty relative to the lowest piece score.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10

_PAIR_CACHE_BITS = 20


class IntegerHashMap:
    """A hash map of non-negative integers with vectorized lookups. Missing keys return -1."""

    def __init__(self, entries: dict[int, int]):
        self._bits = (8 * len(entries) + 1).bit_length()
        keys, values = (
            np.array(list(items), np.int64) for items in (entries, entries.values())
        )
        order = np.argsort(_hash_to_slots(keys, self._bits))
        # Linear probing: each key takes the first free slot at or after its hash slot.
        slots = np.maximum.accumulate(
            _hash_to_slots(keys[order], self._bits) - np.arange(len(keys))
        ) + np.arange(len(keys))
        self._keys, self._values = np.full((2, (1 << self._bits) + len(keys) + 1), -1)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(keys, self._bits)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self._values[slots]


class Vocabulary:
    """A unigram or BPE model without user-defined pieces. Literal spaces replace ``SPACE_MARK`` throughout.

    Attributes:
        ids: the id of every piece that can match text.
        lengths: the number of characters that each id covers; 1 for the unknown piece.
        trie: trie transitions, keyed by ``node << CHARACTER_BITS | code point``. The root is 0.
        piece_at: the id that ends at each trie node, or -1; the last entry is a sentinel for node -1.
        byte_ids: the id of each byte value, used as the fallback for unknown characters; None if the model has none.
        surfaces: the bytes that each id decodes to.
    """

    def __init__(self, model: bytes):
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        fields = _fields(model)
        texts, scores, kinds = zip(*map(_parse_piece, fields[_PIECES]))
        model_type = _fields(b"".join(fields[_TRAINER_SPEC])).get(
            _MODEL_TYPE, [_UNIGRAM]
        )[-1]
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or not set(kinds) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and byte-pair models without user-defined or unused pieces are supported"
            )

        self.ids = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        self.unknown = kinds.index(_UNKNOWN)
        self.lengths = np.array(
            [len(text) if kind == _NORMAL else 1 for text, kind in zip(texts, kinds)]
        )
        self.longest = int(self.lengths.max())
        self.splits_at_spaces = not any(" " in text.lstrip(" ") for text in self.ids)
        self.prefix = self.normalize("a").removesuffix("a")
        self.trie, self.piece_at = _build_trie(self.ids)
        self.byte_ids = (
            np.array([texts.index(f"<0x{byte:02X}>") for byte in range(256)])
            if _BYTE in kinds
            else None
        )
        self.surfaces = pa.array(
            map(_get_surface_bytes, texts, kinds), pa.large_binary()
        )

        self._scores = np.array(scores)
        self._scores[self.unknown] = (
            min(scores[piece_id] for piece_id in self.ids.values()) - _UNKNOWN_PENALTY
        )
        self._merges = (
            _MergeTable(self.ids, scores) if model_type == _BYTE_PAIR else None
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.model`` file. Executors receive the vocabulary from the driver and do not need the file."""
        return cls(Path(path).read_bytes())

    def normalize(self, text: str) -> str:
        """Apply the model's text normalization, which usually prepends a space."""
        return self._normalizer.normalize(text).replace(SPACE_MARK, " ")

    def weights(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each piece given the previous one. Pass the unknown id if there is no previous piece."""
        if self._merges is None:
            return self._scores[piece_ids]
        return np.where(self._merges.stay_apart(previous_ids, piece_ids), 0.0, -np.inf)


class _MergeTable:
    """The BPE merge history of each piece: its first and last part and the score of the next merge at every step."""

    def __init__(self, ids: dict[str, int], scores: Sequence[float]):
        self._size = len(scores)
        self._steps = max(map(len, ids))
        self._merge_scores = np.append(scores, -np.inf)
        splits = (
            (ids.get(text[:i]), ids.get(text[i:]), text)
            for text in ids
            for i in range(1, len(text))
        )
        self._merged = IntegerHashMap(
            {
                left * self._size + right: ids[text]
                for left, right, text in splits
                if None not in (left, right)
            }
        )
        self._first = np.arange(self._size).repeat(self._steps)
        self._last, self._next_score = self._first.copy(), np.full(
            len(self._first), -np.inf
        )
        self._reachable = np.ones(self._size, dtype=bool)
        for text, piece_id in ids.items():
            self._reachable[piece_id] = all(
                char in ids for char in text
            ) and self._record(text, ids, scores)
        self._remembered = None

    def _record(self, text: str, ids: dict[str, int], scores: Sequence[float]) -> bool:
        """Record the merges of ``text``, best score first and leftmost on ties. Return whether one piece remains."""
        parts, step = list(text), ids[text] * self._steps
        while candidates := [
            (scores[ids[a + b]], -i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ids
        ]:
            score, neg_index = max(candidates)
            self._first[step], self._last[step], self._next_score[step] = (
                ids[parts[0]],
                ids[parts[-1]],
                score,
            )
            parts[-neg_index : 2 - neg_index] = [
                parts[-neg_index] + parts[1 - neg_index]
            ]
            step += 1
        return len(parts) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each concatenated pair encodes back to the same two pieces. Recent results are cached."""
        if self._remembered is None:
            self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1)
        pair_keys = left * self._size + right
        slots = _hash_to_slots(pair_keys, _PAIR_CACHE_BITS)
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = self._remembered[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave the merges of two pieces and check that no merge across their boundary takes priority."""
        is_compatible = self._reachable[right]
        pair_indices = np.arange(len(left))
        left = left * self._steps
        right = right * self._steps
        while len(pair_indices):
            boundary_score = self._merge_scores[
                self._merged.get(self._last[left] * self._size + self._first[right])
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair_indices[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            advance_left = left_score >= right_score
            pair_indices = pair_indices[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_compatible


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)


def _build_trie(ids: dict[str, int]) -> tuple[IntegerHashMap, np.ndarray]:
    transitions, terminals = {}, {}
    for text, piece_id in ids.items():
        node = 0
        for character in text:
            node = transitions.setdefault(
                node << CHARACTER_BITS | ord(character), len(transitions) + 1
            )
        terminals[node] = piece_id
    return IntegerHashMap(transitions), np.array(
        [terminals.get(node, -1) for node in range(len(transitions) + 2)]
    )


def _parse_piece(message: bytes) -> tuple[str, float, int]:
    fields = _fields(message)
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, [bytes(4)])[-1])
    return (
        fields[_PIECE_TEXT][-1].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_PIECE_KIND, [_NORMAL])[-1],
    )


def _get_surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = (
            _read_varint(message, offset)
            if tag & 7 in (0, 2)
            else (8 if tag & 7 == 1 else 4, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(message)) if message[i] < 128) + 1
    return sum((byte & 127) << 7 * i for i, byte in enumerate(message[offset:end])), end
