"""Word shingles for each text, in a global order with the least frequent first.

Shingles are 64-bit hashes. Texts are hash-partitioned into blocks, and each block emits its partial counts for
aggregation, as one packed list per hash range. Counting uses truncated hashes (*keys*), so collisions can overestimate
a count but never underestimate it, and a shingle gets the same count in every block.

A very large corpus has more ranges than a block has keys. Its counts are aggregated in several stages, each of which
subdivides the ranges, so that lists stay long and a shingle that occurs in every text does not skew a single task.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from farreach.llm.batches import (
    GOLDEN_RATIO_64,
    MOST_TASKS,
    ddl_to_arrow_schema,
    unflatten_lists,
    flatten_bytes,
    hash_words,
    segment_indices,
    mix64,
    sizes_to_offsets,
    run_starts,
)
from farreach.llm.text import WHITESPACE_TOKEN_PATTERN

_KEY_COUNTS_SCHEMA = "sender long, receiver long, keys binary, counts binary"
_SHINGLE_SETS_SCHEMA = (
    "digest binary, copies long, first_id long, size long, tokens array<long>"
)

# Size of the key space per corpus byte, and the number of blocks' worth of keys in each range.
_KEYS_PER_BYTE = 16
_BLOCKS_PER_RANGE = 4

# Maximum fan-out per sender. At this limit, two stages cover more than 100 TB in 2 MB blocks.
_MOST_RECEIVERS = 4096

# A token is the bit length of a shingle's count, followed by this many bits of its hash.
_HASH_BITS = 57


def build_ordered_shingle_sets(
    texts: DataFrame, corpus_bytes: int, n_words: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return ``digest``, ``copies``, ``first_id``, the shingle set ``size`` and ``tokens`` for deduplicated ``texts``.

    ``tokens`` holds the shingles that may also occur in another text, in ascending order. It is empty if they make up
    less than ``percent`` of the set, since no other set can then reach the similarity threshold.
    """
    n_blocks = max(
        math.ceil(corpus_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_ranges, *spans = _plan_stage_spans(math.ceil(n_blocks / _BLOCKS_PER_RANGE))
    key_bits = min(max((corpus_bytes * _KEYS_PER_BYTE).bit_length(), 32), _HASH_BITS)
    partition_counts = partial(_dealt, range_width=(1 << key_bits) // n_ranges + 1)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(min(n_ranges, MOST_TASKS), key).groupBy(key)

    blocks = repartition_and_group(
        texts.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))),
        "block",
    )
    stages = [blocks]
    stage_func = partial(_count_block_shingles, n_words=n_words, key_bits=key_bits)
    for span in spans:
        counts_df = _apply_cogrouped(
            partial(stage_func, deal=partial(partition_counts, span=span)),
            _KEY_COUNTS_SCHEMA,
            stages[-1],
        )
        stages = [*stages, repartition_and_group(counts_df, "receiver")]
        stage_func = _merge_and_forward_counts

    responses_df = _apply_cogrouped(_find_shared_keys, _KEY_COUNTS_SCHEMA, stages[-1])
    for stage in reversed(stages[1:-1]):
        responses_df = _apply_cogrouped(
            _propagate_shared_keys,
            _KEY_COUNTS_SCHEMA,
            stage,
            repartition_and_group(responses_df, "sender"),
        )
    order_tokens = partial(
        _order_block_tokens, n_words=n_words, key_bits=key_bits, percent=percent
    )
    return _apply_cogrouped(
        order_tokens,
        _SHINGLE_SETS_SCHEMA,
        blocks,
        repartition_and_group(responses_df, "sender"),
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts, including duplicates, and the per-text offsets.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    word_hashes, offsets = hash_words(texts, WHITESPACE_TOKEN_PATTERN)
    word_counts = np.diff(offsets)
    padded = np.insert(word_hashes, offsets[1:].repeat(n_words), 0)
    rolling_hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes + padded[shift : shift + len(rolling_hashes)]
        ) * GOLDEN_RATIO_64
    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    text_idx, shingle_idx = segment_indices(shingle_counts)
    return mix64(
        rolling_hashes[offsets[text_idx] + n_words * text_idx + shingle_idx]
    ), sizes_to_offsets(shingle_counts)


def _plan_stage_spans(min_ranges: int) -> list[int]:
    """Return the total number of ranges, followed by the ranges per receiver at each stage, down to 1."""
    n_stages = max(math.ceil(math.log(min_ranges, _MOST_RECEIVERS)), 1)
    fan_out = math.ceil(min_ranges ** (1 / n_stages))
    return [fan_out**power for power in range(n_stages, -1, -1)]


def _apply_cogrouped(
    func: Callable[..., dict],
    output_ddl: str,
    grouped: GroupedData,
    answers: GroupedData | None = None,
) -> DataFrame:
    schema = ddl_to_arrow_schema(output_ddl)
    if answers is None:
        return grouped.applyInArrow(
            lambda group: pa.table(func(group), schema), output_ddl
        )
    return grouped.cogroup(answers).applyInArrow(
        lambda left, right: pa.table(func(left, right), schema), output_ddl
    )


def _count_block_shingles(
    block: pa.Table, n_words: int, key_bits: int, deal: Callable[..., dict]
) -> dict:
    keys = np.sort(hash_shingles(block["text"], n_words)[0] >> 64 - key_bits).view(
        np.int64
    )
    starts = run_starts(keys)
    return deal(
        block["block"][0].as_py(), keys[starts], np.diff(starts, append=len(keys))
    )


def _dealt(
    sender: int, keys: np.ndarray, counts: np.ndarray, range_width: int, span: int
) -> dict:
    """Range-partition key counts. Each group of ``span`` ranges has ``span`` receivers, salted by sender."""
    receiver = keys // (range_width * span) * span + sender % span
    return _pack_key_counts(
        np.full(len(keys), sender), receiver, keys, np.minimum(counts, 255)
    )


def _merge_and_forward_counts(lists: pa.Table, deal: Callable[..., dict]) -> dict:
    keys, counts, _ = _unpack_key_counts(lists)
    order, starts, totals = _sum_counts_by_key(keys, counts)
    return deal(lists["receiver"][0].as_py(), keys[order[starts]], totals)


def _find_shared_keys(lists: pa.Table) -> dict:
    """Return each sender's keys that occur more than once in the corpus, with the bit length of their counts."""
    keys, counts, row_idx = _unpack_key_counts(lists)
    order, starts, totals = _sum_counts_by_key(keys, counts)
    bit_lengths = np.empty(len(keys), np.uint8)
    bit_lengths[order] = (
        np.frexp(totals)[1].astype(np.uint8).repeat(np.diff(starts, append=len(keys)))
    )
    shared_idx = np.flatnonzero(bit_lengths > 1)
    return _build_responses(
        lists, row_idx[shared_idx], keys[shared_idx], bit_lengths[shared_idx]
    )


def _propagate_shared_keys(lists: pa.Table, answers: pa.Table) -> dict:
    keys, _, row_idx = _unpack_key_counts(lists)
    shared_keys, bit_lengths, _ = _unpack_key_counts(answers.sort_by("receiver"))
    positions = np.searchsorted(shared_keys, keys)
    shared_idx = np.flatnonzero(np.append(shared_keys, -1)[positions] == keys)
    return _build_responses(
        lists, row_idx[shared_idx], keys[shared_idx], bit_lengths[positions[shared_idx]]
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and each distinct key's start in that order and total count."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return order, starts, np.add.reduceat(counts[order], starts, dtype=np.int64)


def _build_responses(
    lists: pa.Table, row: np.ndarray, keys: np.ndarray, bit_lengths: np.ndarray
) -> dict:
    return _pack_key_counts(
        lists["sender"].to_numpy()[row],
        lists["receiver"].to_numpy()[row],
        keys,
        bit_lengths,
    )


def _order_block_tokens(
    block: pa.Table, answers: pa.Table, n_words: int, key_bits: int, percent: int
) -> dict:
    shared_keys, bit_lengths, _ = _unpack_key_counts(answers.sort_by("receiver"))
    shared_keys = np.append(shared_keys, 1 << key_bits)
    bit_lengths = bit_lengths.astype(np.int64)
    hashes, offsets = hash_shingles(block["text"], n_words)
    hashes = (hashes >> 64 - _HASH_BITS).view(np.int64)
    sizes, token_sets = [], []
    for start, end in pairwise(offsets.tolist()):
        text_hashes = np.sort(hashes[start:end])
        text_hashes = text_hashes[run_starts(text_hashes)]
        text_keys = text_hashes >> _HASH_BITS - key_bits
        positions = np.searchsorted(shared_keys, text_keys)
        shared_idx = np.flatnonzero(shared_keys[positions] == text_keys)
        if 100 * len(shared_idx) < percent * len(text_hashes):
            shared_idx = shared_idx[:0]
        sizes.append(len(text_hashes))
        token_sets.append(
            np.sort(
                bit_lengths[positions[shared_idx]] << _HASH_BITS
                | text_hashes[shared_idx]
            )
        )
    tokens = unflatten_lists(
        np.concatenate(token_sets),
        sizes_to_offsets([len(token_set) for token_set in token_sets]),
    )
    return {name: block[name] for name in ("digest", "copies", "first_id")} | {
        "size": sizes,
        "tokens": tokens,
    }


def _pack_key_counts(
    sender: np.ndarray, receiver: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> dict:
    """Pack one row per sender and receiver. The sorted keys are delta-encoded and byte-shuffled to compress well."""
    starts = run_starts(sender, receiver)
    row_slices = [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(keys)])
    ]
    return {
        "sender": sender[starts],
        "receiver": receiver[starts],
        "keys": [
            np.diff(keys[row_slice], prepend=0)
            .view(np.uint8)
            .reshape(-1, 8)
            .T.tobytes()
            for row_slice in row_slices
        ],
        "counts": [
            counts[row_slice].astype(np.uint8).tobytes() for row_slice in row_slices
        ],
    }


def _unpack_key_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed rows into keys, counts and the source row index of each key."""
    counts, offsets = flatten_bytes(packed["counts"])
    keys = np.empty(len(counts), np.int64)
    for byte_planes, (start, end) in zip(packed["keys"], pairwise(offsets.tolist())):
        deltas = (
            np.frombuffer(byte_planes.as_buffer(), np.uint8)
            .reshape(8, -1)
            .T.copy()
            .view(np.int64)
        )
        keys[start:end] = deltas.cumsum()
    return keys, counts, np.arange(len(packed), dtype=np.int32).repeat(np.diff(offsets))
