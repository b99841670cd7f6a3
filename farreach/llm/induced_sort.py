"""Block-wise, external-memory construction of suffix and longest common prefix (LCP) arrays by induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) with the priority queues and LCP induction of Bingmann, Fischer and
Osipov (2013). A suffix is *S-type* (``rises``, ``rising``) if it is smaller than the next suffix, and *L-type*
otherwise. An S-type suffix preceded by an L-type suffix is a leftmost S-type, or *LMS*, suffix (``valleys``). The
sorted LMS suffixes induce the order of the L-type suffixes in one ascending scan, and these induce the order of the
S-type suffixes in a descending scan. LMS suffixes are sorted by recursing on a reduced text of at most half the length.

Scans use sequential I/O. The text itself needs random access and is memory-mapped if it is large.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from farreach.llm.batches import run_starts
from farreach.llm.spill import BucketQueue, SpillStorage, SpillableArray

_UNBOUNDED = np.iinfo(np.int32).max

# Bits per in-block index (three are packed into one sort key), and working memory per suffix in a block.
_INDEX_BITS = 21
_BYTES_PER_SUFFIX = 256


class Suffixes(NamedTuple):
    """A block of sorted suffixes: the start ``position`` of each and its LCP with the previous one (``common``)."""

    position: np.ndarray
    common: np.ndarray

    def part(self, first: int, end: int) -> "Suffixes":
        return Suffixes(self.position[first:end], self.common[first:end])


def descending_suffixes(
    text: np.ndarray, alphabet: int, scratch: SpillStorage
) -> Iterator[Suffixes]:
    """Return all suffixes in descending order, in blocks.

    Symbols must be less than ``alphabet``, and ``text`` must end with the sentinel 0, which occurs nowhere else.
    """
    return _RecursionLevel(text, np.arange(alphabet + 1), scratch).descending()


class _RecursionLevel:
    """One level of the SA-IS recursion.

    ``cuts`` holds the bucket boundaries in the alphabet. Each bucket has a single symbol or at most one block of
    suffixes.
    """

    def __init__(self, text: np.ndarray, cuts: np.ndarray, scratch: SpillStorage):
        self.text = text
        self.cuts = cuts
        self.scratch = scratch
        self.block = min(
            max(scratch.memory_bytes // _BYTES_PER_SUFFIX, 2), 1 << _INDEX_BITS - 1
        )
        self.bucket_of = scratch.zeros(int(cuts[-1]), np.min_scalar_type(len(cuts)))
        for bucket, (low, high) in enumerate(pairwise(cuts)):
            self.bucket_of[low:high] = bucket
        self.rises = self._classify()
        blocks = (np.arange(first, end) for first, end in self._blocks(len(text)))
        self.valleys = SpillableArray(
            scratch, np.int64, (block[self._is_valley(block)] for block in blocks)
        ).finish()

    def descending(self) -> Iterator[Suffixes]:
        if len(self.text) == 1:
            return iter([self._last_suffix()])
        return self._induce_all(
            self._reversed(self._descending_valleys(), len(self.valleys))
        )

    def _classify(self) -> np.ndarray:
        is_s_type = self.scratch.zeros(len(self.text), bool)
        is_s_type[-1] = True
        for first, end in reversed(self._blocks(len(self.text) - 1)):
            cur = self.text[first:end]
            nxt = self.text[first + 1 : end + 1]
            run_end = np.minimum.accumulate(
                np.where(cur != nxt, np.arange(end - first), end - first)[::-1]
            )[::-1]
            is_s_type[first:end] = np.append(cur < nxt, is_s_type[end])[run_end]
        return is_s_type

    def _is_valley(self, position: np.ndarray) -> np.ndarray:
        return self.rises.take(position) & ~self.rises.take(position - 1)

    def _descending_valleys(self) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in descending order by sorting the reduced text and mapping its LCPs back."""
        presorted = _filter_suffixes(
            self._induce_all(self._valleys_by_symbol()), self._is_valley
        )
        presorted = self._reversed(presorted, len(self.valleys))
        names, cuts = self._name_valleys(presorted)
        if cuts[-1] < len(names):
            reduced = _RecursionLevel(names, cuts, self.scratch).descending()
            reduced = (
                (self.valleys[lms_idx], self.valleys[lms_idx + lcp])
                for lms_idx, lcp in reduced
            )
            blocks = (
                (position, first_mismatch - position)
                for position, first_mismatch in reduced
            )
        else:
            chunks = (
                presorted.position[first:end][::-1]
                for first, end in reversed(self._blocks(len(names)))
            )
            blocks = ((position, np.zeros_like(position)) for position in chunks)
        last_position = None
        for position, known_lcp in blocks:
            prev_position = np.append(
                len(self.text) - 1 if last_position is None else last_position,
                position[:-1],
            )
            yield Suffixes(position, self._extended(position, prev_position, known_lcp))
            last_position = position[-1]

    def _valleys_by_symbol(self) -> Suffixes:
        """Sort the LMS suffixes by their first symbol, which is enough to induce the order of the LMS substrings."""

        def iter_descending() -> Iterator[Suffixes]:
            for bucket in reversed(range(len(self.cuts) - 1)):
                while (pairs := queue.pop(bucket, self.block)).size:
                    yield Suffixes(
                        pairs[0][np.argsort(-pairs[1], kind="stable")],
                        np.ones_like(pairs[0]),
                    )

        with closing(BucketQueue(self.scratch)) as queue:
            for first, end in self._blocks(len(self.valleys)):
                pairs = np.stack(
                    [self.valleys[first:end], self.text[self.valleys[first:end]]]
                )
                order, buckets, starts = self._by_bucket(pairs[1])
                _push_to_buckets(queue, buckets, starts, pairs.take(order, axis=1))
            return self._reversed(iter_descending(), len(self.valleys))

    def _name_valleys(self, presorted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Name each LMS substring by its dense rank, and return the reduced text with its bucket boundaries."""
        # LMS positions are never adjacent, so position // 2 is a unique key.
        dtype = np.min_scalar_type(-len(self.text))
        names = self.scratch.zeros(len(self.valleys), dtype)
        lookup = self.scratch.zeros(len(self.text) // 2 + 1, dtype)
        for first, end in self._blocks(len(names)):
            lookup[self.valleys[first:end] >> 1] = np.arange(first, end)
        name = np.array([-1])
        length = np.array([0])
        splitters = []
        for first, end in self._blocks(len(names)):
            position, lcp = presorted.part(first, end)
            lms_idx = lookup[position >> 1].astype(np.intp)
            length = np.append(
                length[-1], self.valleys.take(lms_idx + 1, mode="clip") - position + 1
            )
            name = name[-1] + np.cumsum(
                (lcp < length[1:]) | (length[1:] != length[:-1])
            )
            names[lms_idx] = name
            splitters += [name[0], name[0] + 1]
        return names, np.unique([*splitters, name[-1] + 1])

    def _induce_all(self, lms_suffixes: Suffixes) -> Iterator[Suffixes]:
        # LMS suffixes come last among those with the same first symbol, so dropping them does not change any LCP.
        scanned = self._scan(lms_suffixes, rising=False)
        indexed = (
            (block, np.flatnonzero(~self.rises.take(block.position)))
            for block in scanned
        )
        l_suffixes = (
            Suffixes(block.position[l_idx], block.common[l_idx])
            for block, l_idx in indexed
        )
        yield from self._scan(
            self._reversed(l_suffixes, len(self.text) - len(self.valleys)), rising=True
        )
        yield self._last_suffix()

    def _scan(self, seeds: Suffixes, rising: bool) -> Iterator[Suffixes]:
        """Merge sorted ``seeds`` with the suffixes they induce: S-type descending if ``rising``, else L-type ascending."""
        # Per bucket, the minimum LCP seen since its last push, or -1 before the first push.
        min_lcp = np.full(len(self.cuts) - 1, -1)
        cursor = 0
        with closing(BucketQueue(self.scratch)) as queue:
            for bucket in range(len(min_lcp))[:: -1 if rising else 1]:
                low, high = self.cuts[bucket : bucket + 2].tolist()
                end = bisect_left(
                    seeds.position,
                    True,
                    cursor,
                    key=lambda pos: not low <= self.text[pos] < high,
                )
                bucket_seeds, cursor, is_single_symbol = (
                    seeds.part(cursor, end),
                    end,
                    high - low == 1,
                )
                if is_single_symbol:
                    blocks = self._stream_symbol(queue, bucket, bucket_seeds)
                else:
                    blocks = self._sort_symbols(
                        Suffixes(*queue.pop(bucket, self.block)),
                        bucket_seeds,
                        low,
                        high,
                        rising,
                    )
                for block in blocks:
                    inducing, symbol = self._predecessors(block.position, rising)
                    if not is_single_symbol:
                        outside_bucket = np.flatnonzero(
                            (symbol < low) | (symbol >= high)
                        )
                        inducing, symbol = (
                            inducing[outside_bucket],
                            symbol[outside_bucket],
                        )
                    order, buckets, starts = self._by_bucket(symbol)
                    _push_to_buckets(
                        queue,
                        buckets,
                        starts,
                        _induce_predecessors(
                            block, inducing[order], buckets, starts, min_lcp
                        ),
                    )
                    yield block

    def _stream_symbol(
        self, queue: BucketQueue, bucket: int, seeds: Suffixes
    ) -> Iterator[Suffixes]:
        """Yield the queued suffixes of a single-symbol bucket, followed by its seeds.

        No sort is needed: suffixes are enqueued in order, including those induced from within the same bucket.
        """
        last_position = self._last_suffix().position
        while (pairs := queue.pop(bucket, self.block)).size:
            last_position = pairs[0, -1:]
            yield Suffixes(*pairs)
        for first, end in self._blocks(len(seeds.position)):
            position, lcp = seeds.part(first, end)
            if first == 0:
                lcp = np.append(
                    self._extended(position[:1], last_position, np.zeros(1, np.int64)),
                    lcp[1:],
                )
            yield Suffixes(position, lcp)

    def _sort_symbols(
        self, queued: Suffixes, seeds: Suffixes, low: int, high: int, rising: bool
    ) -> Iterator[Suffixes]:
        """Sort a multi-symbol bucket in memory, including the chains of suffixes induced within the bucket."""
        input_lcp = np.concatenate([queued.common, seeds.common]).astype(np.int32)
        if not len(input_lcp):
            return
        links = [np.arange(len(input_lcp))]
        chain = [np.concatenate([queued.position, seeds.position])]
        offset = 0
        while len(chain[-1]):
            inducing, symbol = self._predecessors(chain[-1], rising)
            inducing = inducing[(low <= symbol) & (symbol < high)]
            links.append(offset + inducing)
            offset += len(chain[-1])
            chain.append(chain[-1][inducing] - 1)
        position = np.concatenate(chain)
        symbol = self.text.take(position).astype(np.int64)
        symbol = high - 1 - symbol if rising else symbol - low

        # For equal symbols, queued suffixes sort first and seeds last, each in input order. Chained suffixes sort
        # between them, in the order of the suffixes that induced them.
        tiebreaker = np.full(len(position), len(queued.position))
        tiebreaker[: len(input_lcp)] = links[0] + (links[0] >= len(queued.position))
        order, left, right, lcp = _sort_by_prefix_doubling(
            symbol, tiebreaker, np.concatenate(links)
        )

        same_symbol = symbol[left] == symbol[right]
        n_queued = len(queued.position)
        same_source = (np.maximum(left, right) < len(input_lcp)) & (
            (left < n_queued) == (right < n_queued)
        )
        known = np.flatnonzero(same_symbol & same_source)
        unknown = np.flatnonzero(same_symbol & ~same_source)
        lcp[known] += _range_minima(input_lcp, left[known] + 1, right[known])
        lcp[unknown] += self._extended(
            position[left[unknown]], position[right[unknown]], np.ones_like(unknown)
        )
        yield Suffixes(position[order], np.append(0, lcp))

    def _predecessors(
        self, position: np.ndarray, rising: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes that induce a predecessor in this scan, and each predecessor's first symbol."""
        inducing = np.flatnonzero(
            (self.rises.take(position - 1) == rising) & (position > 0)
        )
        return inducing, self.text.take(position[inducing] - 1)

    def _by_bucket(
        self, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stable-sort symbols by bucket and return the sort order, the distinct buckets and their start offsets."""
        bucket = self.bucket_of.take(symbol)
        order = np.argsort(bucket, kind="stable")
        starts = run_starts(bucket.take(order))
        return order, bucket[order[starts]], starts

    def _extended(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Extend the ``known_lcp`` lower bounds to exact LCPs by comparing symbols. The sentinel 0 never matches."""
        lcp = known_lcp.copy()
        active_pairs = np.arange(len(known_lcp))
        left = left + known_lcp
        right = right + known_lcp
        while len(active_pairs):
            symbol = self.text.take(left)
            matching = np.flatnonzero((symbol == self.text.take(right)) & (symbol > 0))
            active_pairs = active_pairs[matching]
            left = left[matching] + 1
            right = right[matching] + 1
            lcp[active_pairs] += 1
        return lcp

    def _reversed(self, blocks: Iterable[Suffixes], capacity: int) -> Suffixes:
        """Materialize up to ``capacity`` sorted suffixes in reverse order."""
        position = self.scratch.zeros(capacity, np.int64)
        lcp = self.scratch.zeros(capacity + 1, np.int32)
        first = capacity
        for block in blocks:
            first, end = first - len(block.position), first
            position[first:end], lcp[first + 1 : end + 1] = (
                block.position[::-1],
                block.common[::-1],
            )
        return Suffixes(position[first:], lcp[first:capacity])

    def _last_suffix(self) -> Suffixes:
        return Suffixes(np.array([len(self.text) - 1]), np.array([0]))

    def _blocks(self, length: int) -> list[tuple[int, int]]:
        return list(pairwise([*range(0, length, self.block), length]))


def _push_to_buckets(
    queue: BucketQueue, buckets: np.ndarray, starts: np.ndarray, pairs: np.ndarray
) -> None:
    for bucket, (first, end) in zip(
        buckets.tolist(), pairwise([*starts.tolist(), pairs.shape[1]])
    ):
        queue.push(bucket, pairs[:, first:end])


def _induce_predecessors(
    block: Suffixes,
    inducing: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    min_lcp: np.ndarray,
) -> np.ndarray:
    """Return the positions and LCPs of the induced predecessors, grouped by bucket. Updates ``min_lcp`` in place.

    The LCP of two consecutive suffixes in a queue is one more than the LCP of the two suffixes that induced them.
    """
    lcp = np.append(block.common, _UNBOUNDED).astype(np.int32)
    range_starts = np.append(0, inducing + 1)
    tail_starts = range_starts[np.append(starts, len(inducing))[1:]]
    range_starts[starts] = 0
    inducing_lcp = _range_minima(lcp, range_starts[:-1], inducing)
    inducing_lcp[starts] = np.minimum(inducing_lcp[starts], min_lcp[buckets])
    tail_minima = np.minimum.accumulate(lcp[::-1])[::-1]
    np.minimum(min_lcp, tail_minima[0], out=min_lcp)
    min_lcp[buckets] = tail_minima[tail_starts]
    return np.array([block.position[inducing] - 1, inducing_lcp + 1])


def _filter_suffixes(
    blocks: Iterable[Suffixes], predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[Suffixes]:
    """Filter sorted suffixes by position, recomputing each LCP as the minimum since the previously selected suffix."""
    carry = 0
    for position, lcp in blocks:
        selected = np.flatnonzero(predicate(position))
        min_lcp = np.minimum.reduceat(
            np.concatenate([[carry], lcp, [_UNBOUNDED]]), np.append(0, selected + 2)
        )
        carry = min_lcp[-1]
        yield Suffixes(position[selected], min_lcp[:-1])


def _sort_by_prefix_doubling(
    symbol: np.ndarray, tiebreaker: np.ndarray, link: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort nodes by the sequence of (symbol, tiebreaker) keys along their links, using prefix doubling.

    Nodes that link to themselves must have unique keys. Returns the sort order and, for each adjacent pair in it, the
    two nodes where their chains first differ and the number of steps to reach them.
    """
    order = np.empty_like(link)
    rank = np.empty_like(link)
    slots = nodes = np.arange(len(link))
    major_key = symbol
    minor_key = tiebreaker
    levels = []
    while True:
        # Re-sort only the tied nodes, within the slots they occupy. A node's rank is the first slot of its tie group.
        keys = np.sort((major_key << _INDEX_BITS | minor_key) << _INDEX_BITS | nodes)
        nodes = keys & (1 << _INDEX_BITS) - 1
        starts = run_starts(keys >> _INDEX_BITS)
        sizes = np.diff(starts, append=len(keys))
        order[slots], rank[nodes] = nodes, slots[starts].repeat(sizes)
        if len(starts) == len(keys):
            break
        tied = (sizes > 1).repeat(sizes)
        slots, nodes = slots[tied], nodes[tied]
        levels.append((rank.copy(), link, slots[:-1]))
        major_key = rank[nodes]
        minor_key = rank[link[nodes]]
        link = link[link]

    left = order[:-1].copy()
    right = order[1:].copy()
    steps = np.zeros(len(order) - 1, np.int64)
    for level, (rank, link, slots) in reversed(list(enumerate(levels))):
        tied = slots[rank[left[slots]] == rank[right[slots]]]
        left[tied], right[tied] = link[left[tied]], link[right[tied]]
        steps[tied] += 1 << level
    return order, left, right, steps


def _range_minima(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Answer inclusive range minimum queries with a sparse table built level by level, as most ranges are short."""
    minima = np.minimum(values.take(lows), values.take(highs))
    long_ranges = np.flatnonzero(highs - lows > 1)
    width = 1
    lows = lows[long_ranges]
    highs = highs[long_ranges]
    levels = np.frexp((highs - lows).astype(np.float32))[1].astype(np.int8)
    for level in range(2, levels.max(initial=0) + 1):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        queries = np.flatnonzero(levels == level)
        minima[long_ranges[queries]] = np.minimum(
            values.take(lows[queries]), values.take(highs[queries] - width + 1)
        )
    return minima
