"""Exact substring deduplication (Lee et al., 2022) using sharded suffix sorting.

A *window* is ``length`` consecutive bytes of a text. Its *anchor* is a content-defined substring, so equal windows
have equal anchors, and adjacent windows usually share one (Schleimer et al., 2003). Windows whose anchor occurs only
once cannot be duplicates. The rest are shuffled, as pieces of text, to the shard of their anchor, where the longest
common prefixes of adjacent suffixes identify the duplicates. Hashes only partition windows; matching compares bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import as_table, measure, get_shared_dir
from farreach.llm.batches import (
    GOLDEN_RATIO_64,
    MOST_TASKS,
    limit_arrow_batch_bytes,
    sliding_uint64_view,
    flatten_bytes,
    hash_slices,
    map_batches,
    map_partitions,
    run_starts,
)
from farreach.llm.copies import find_duplicate_texts, deduplicate_texts, with_digests
from farreach.llm.induced_sort import descending_suffixes
from farreach.llm.spill import SpillStorage, SpillableArray
from farreach.llm.text import digest
from farreach.operators.skew import lookup_join

# Alphabet of a shard's text: 0 terminates the shard, 1 terminates a piece, and byte values start at 2.
_END_OF_SHARD = 0
_END_OF_PIECE = 1
_FIRST_BYTE = 2

_WINDOWS_PER_PIECE = 4096
_HOT_BLOCK_WINDOWS = 256
_WINDOWS_PER_BATCH = 1 << 15


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    shard_bytes: int = 4 << 20,
    hot_anchor_runs: int = 16_384,
    memory_bytes: int = 16 << 20,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs elsewhere, in the same or another text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text, the maximal removed ``spans`` (zero-based
    ``start``, exclusive ``end``) and the ``kept`` bytes, which may end mid-character. All occurrences are removed,
    including overlapping ones, and matches never cross text boundaries. A null text is treated as empty. Repeated rows
    count as duplicates of each other. Long texts are sorted in overlapping pieces, so no match is missed. Ids are only
    passed through, other columns are ignored, and empty input gives empty output.

    The remaining arguments tune execution and do not affect the result. A shard holds about ``shard_bytes`` regardless
    of corpus size, and an anchor that occurs more than ``hot_anchor_runs`` times is split. Within a task, any queue or
    array larger than ``memory_bytes`` spills to ``spill_dir``, which must be mounted on the executors. It defaults to
    the shared checkpoint directory if that is a mounted path; otherwise shards stay in memory.
    """
    require_integer("length", length, 1)
    require_integer("shard_bytes", shard_bytes, 1)
    require_integer("hot_anchor_runs", hot_anchor_runs, 1)
    require_integer("memory_bytes", memory_bytes, 1)
    scratch = SpillStorage(
        spill_dir or _get_mounted_shared_dir(documents.sparkSession), memory_bytes
    )
    hashed_docs = with_digests(documents)
    eligible_docs = hashed_docs.filter(F.octet_length("text") >= length)
    duplicate_texts = find_duplicate_texts(eligible_docs)
    texts = deduplicate_texts(eligible_docs, duplicate_texts).select(
        "digest", F.col("text").cast("binary").alias("data")
    )

    pieces = _extract_pieces(
        texts, _find_candidate_runs(texts, length, hot_anchor_runs), length
    )
    duplicate_runs = _find_duplicate_runs(pieces, length, shard_bytes, scratch)
    byte_ranges = _merged(duplicate_runs.withColumn("last", F.col("last") + length - 1))
    span = _span_struct("first", F.col("last") + 1)
    spans = byte_ranges.groupBy("digest").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    annotated_docs = lookup_join(
        lookup_join(hashed_docs, duplicate_texts, ["digest"], "left"),
        spans,
        ["digest"],
        "left",
    )
    n_bytes = F.octet_length("text").cast("long")
    removed_spans = F.when(
        F.col("copies") > 1, F.array(_span_struct(F.lit(0), n_bytes))
    ).otherwise(F.col("spans"))
    return annotated_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        F.coalesce(removed_spans, F.array()).alias("spans"),
        _remove_spans(
            F.col("text").cast("binary"), removed_spans, documents.sparkSession
        ).alias("kept"),
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, hot_anchor_runs: int
) -> DataFrame:
    """Find runs of possibly duplicated windows: ``digest``, ``first`` and ``last`` start, and the shard key ``owner``.

    An anchor's owner is one of the text blocks that contain it, so near-duplicates are co-located as a few long pieces
    instead of one overlapping piece per anchor. A nearly hot anchor is its own owner, so that several of them do not
    skew one shard. For hot anchors, each whole window becomes its own anchor and blocks are short. An owner then has
    few distinct pieces however many texts contain them, and identical pieces are deduplicated before the shuffle.
    """

    def find_shared_runs(
        df: DataFrame, anchor_bytes: int, block_windows: int
    ) -> tuple[DataFrame, int]:
        find_runs = partial(_find_anchor_runs, length=length, anchor_bytes=anchor_bytes)
        schema = "digest binary, anchor long, first long, last long, places long"
        runs = as_table(map_batches(df, find_runs, schema))
        block_id = F.xxhash64("digest", F.expr(f"first div {block_windows}"))
        anchor_stats = runs.groupBy("anchor").agg(
            F.sum("places").alias("all_places"),
            F.count("*").alias("n_runs"),
            F.min(block_id).alias("owner"),
        )
        shared_anchors = measure(
            anchor_stats.filter("all_places > 1").drop("all_places"),
            hottest=F.max("n_runs"),
        )
        return (
            lookup_join(runs, shared_anchors, ["anchor"]),
            shared_anchors.figures["hottest"] or 0,
        )

    runs, max_anchor_runs = find_shared_runs(
        texts.withColumn("offset", F.lit(0)), max(length // 3, 1), _WINDOWS_PER_PIECE
    )
    runs = runs.withColumn(
        "owner", F.expr(f"if(4 * n_runs > {hot_anchor_runs}, anchor, owner)")
    )
    if max_anchor_runs <= hot_anchor_runs:
        return runs
    is_hot = F.col("n_runs") > hot_anchor_runs
    hot_pieces = _extract_pieces(
        texts, runs.filter(is_hot).withColumn("owner", F.lit(0)), length
    )
    refined_runs, _ = find_shared_runs(hot_pieces, length, _HOT_BLOCK_WINDOWS)
    return runs.filter(~is_hot).unionByName(refined_runs)


def _find_anchor_runs(batch: pa.RecordBatch, length: int, anchor_bytes: int) -> dict:
    """Find maximal runs of windows that share an anchor, with ``places`` counting its occurrences in each run."""
    data, offsets = flatten_bytes(batch["data"])
    chunk_runs = [
        _select_anchors(data, offsets, chunk_start, length, anchor_bytes)
        for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH)
    ]
    row_idx, first, last, anchor = map(np.concatenate, zip(*chunk_runs))
    starts = run_starts(row_idx, anchor)
    occurrences = np.diff(starts, append=len(row_idx))
    row_idx = row_idx[starts]
    shift = batch["offset"].to_numpy()[row_idx] - offsets[row_idx]
    return {
        "digest": batch["digest"].take(row_idx),
        "anchor": anchor[starts].view(np.int64),
        "first": first[starts] + shift,
        "last": last[starts + occurrences - 1] + shift,
        "places": occurrences,
    }


def _select_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    length: int,
    anchor_bytes: int,
) -> tuple:
    """Return each run's row index, first and last window start, and anchor (the substring with the lowest prefix hash)."""
    view = sliding_uint64_view(
        data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + length - 1]
    )
    prefixes = view[: len(view) - anchor_bytes + 1] << 8 * max(8 - anchor_bytes, 0)
    minimizers = (
        prefixes * GOLDEN_RATIO_64 >> 32 << 32
        | np.arange(len(prefixes), dtype=np.uint64)
    ).view(np.int64)
    width, n_candidates = 1, length - anchor_bytes + 1
    while step := min(width, n_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    # Also split runs where windows start or stop crossing a text boundary.
    boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
    first = np.union1d(
        run_starts(minimizers),
        boundaries[(boundaries >= 0) & (boundaries < len(minimizers))],
    )
    last = np.append(first[1:], len(minimizers)) - 1
    row_idx = np.searchsorted(offsets, chunk_start + first, "right") - 1
    in_bounds = chunk_start + first + length <= offsets[row_idx + 1]
    anchor_starts = minimizers[first[in_bounds]] & 0xFFFFFFFF
    anchor = hash_slices(view, anchor_starts, np.full(len(anchor_starts), anchor_bytes))
    return (
        row_idx[in_bounds],
        chunk_start + first[in_bounds],
        chunk_start + last[in_bounds],
        anchor,
    )


def _extract_pieces(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Return pieces (``digest``, ``owner``, ``offset``, ``data``) that contain each window of ``runs`` exactly once."""
    offsets = F.sequence("first", "last", F.lit(_WINDOWS_PER_PIECE))
    piece_ranges = _merged(runs, "owner").withColumn("offset", F.explode(offsets))
    size = (
        F.least(F.col("last") - F.col("offset"), F.lit(_WINDOWS_PER_PIECE - 1)) + length
    )
    slice_struct = F.struct("owner", "offset", size.alias("size"))
    slices_by_digest = piece_ranges.groupBy("digest").agg(
        F.collect_list(slice_struct).alias("cuts")
    )
    text_slices = lookup_join(texts, slices_by_digest, ["digest"]).select(
        "digest", "data", F.inline("cuts")
    )
    piece = F.substring(
        "data", (F.col("offset") + 1).cast("int"), F.col("size").cast("int")
    )
    return text_slices.select("digest", "owner", "offset", piece.alias("data"))


def _find_duplicate_runs(
    pieces: DataFrame, length: int, shard_bytes: int, scratch: SpillStorage
) -> DataFrame:
    """Return ``digest`` and the ``first`` and ``last`` start of each run of windows duplicated within their shard."""
    materialized = measure(pieces.withColumn("piece", digest("data")), as_table)
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(materialized.size / shard_bytes),
        min(parallelism, materialized.rows),
        1,
    )
    partitioned = (
        materialized.frame.groupBy("owner", "piece", "data")
        .count()
        .repartition(min(n_shards, MOST_TASKS), "owner")
    )
    shard_index = F.pmod(F.xxhash64("owner"), F.lit(math.ceil(n_shards / MOST_TASKS)))
    shards = partitioned.select(
        shard_index.alias("turn"), "piece", "data", "count"
    ).sortWithinPartitions("turn")
    find_duplicates = partial(
        _find_duplicates_in_partition, length=length, scratch=scratch
    )
    piece_runs = map_partitions(
        shards, find_duplicates, "piece binary, first long, last long"
    )
    runs_with_offsets = lookup_join(
        materialized.frame.select("digest", "offset", "piece"), piece_runs, ["piece"]
    )
    return runs_with_offsets.selectExpr(
        "digest", "offset + first AS first", "offset + last AS last"
    )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], length: int, scratch: SpillStorage
) -> Iterator[dict]:
    """Process a partition's shards sequentially. ``turn`` identifies each one when there are more shards than tasks."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch["turn"].to_numpy()).tolist(), len(batch)]
        )
    )
    for _, shard in groupby(chunks, lambda chunk: chunk["turn"][0].as_py()):
        yield from _find_duplicates_in_shard(shard, length, scratch)


def _find_duplicates_in_shard(
    batches: Iterator[pa.RecordBatch], length: int, scratch: SpillStorage
) -> Iterator[dict]:
    """Find duplicate runs by suffix-sorting a shard's distinct pieces. A repeated piece is a duplicate in full."""
    symbols = SpillableArray(scratch, np.uint16)
    piece_stats = SpillableArray(scratch, np.int64)
    piece_ids = SpillableArray(scratch, np.uint8)
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        symbols.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _END_OF_PIECE)
        )
        piece_stats.append(
            np.column_stack([np.diff(offsets), batch["count"].to_numpy()])
        )
        piece_ids.append(flatten_bytes(batch["piece"])[0])
    symbols.append([_END_OF_SHARD])
    text = symbols.finish()

    is_duplicate = scratch.zeros(len(text), bool)
    prev_position = 0
    for positions, lcp in descending_suffixes(text, _FIRST_BYTE + 256, scratch):
        match_idx = np.flatnonzero(lcp >= length)
        is_duplicate[positions[match_idx]] = is_duplicate[
            np.append(prev_position, positions)[match_idx]
        ] = True
        prev_position = positions[-1]

    piece_start, output_rows = 0, []
    for piece_id, (size, count) in zip(
        piece_ids.finish().reshape(-1, 16), piece_stats.finish().reshape(-1, 2)
    ):
        duplicate_mask = is_duplicate[piece_start : piece_start + size - length + 1] | (
            count > 1
        )
        runs = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        output_rows += [
            (piece_id.tobytes(), first, end - 1) for first, end in runs.tolist()
        ]
        piece_start += size + 1
        if output_rows and (
            len(output_rows) >= _WINDOWS_PER_BATCH or piece_start == len(text) - 1
        ):
            yield dict(zip(("piece", "first", "last"), zip(*output_rows)))
            output_rows = []


def _merged(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping inclusive ranges (``first``, ``last``) with the same ``digest`` and ``keys``."""
    window_spec = Window.partitionBy("digest", *keys).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.when(F.col("first") <= prev_max_last + 1, 0).otherwise(1)
    flagged = (
        ranges.select("digest", *keys, "first", "last")
        .repartition("digest")
        .withColumn("opens", is_group_start)
    )
    numbered = flagged.withColumn("number", F.sum("opens").over(window_spec))
    merged = numbered.groupBy("digest", *keys, "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.drop("number")


def _span_struct(start: Column | str, end: Column) -> Column:
    return F.struct(start, end).cast("struct<start: long, end: long>")


def _remove_spans(data: Column, spans: Column, spark: SparkSession) -> Column:
    """Remove the sorted ``spans`` from ``data``. Texts with nothing to remove are not sent to the Python worker."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_byte_ranges, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    limit_arrow_batch_bytes(spark)
    return F.coalesce(remove_spans_udf(F.when(spans.isNotNull(), data), spans), data)


def _remove_byte_ranges(data: bytes | None, spans: list[dict] | None) -> bytes | None:
    if data is None:
        return None
    retained_ranges = zip(
        [0, *(span["end"] for span in spans)],
        [*(span["start"] for span in spans), len(data)],
    )
    return b"".join(data[start:end] for start, end in retained_ranges)


def _get_mounted_shared_dir(spark: SparkSession) -> str | None:
    uri = urlparse(get_shared_dir(spark))
    return unquote(uri.path) if uri.scheme in ("", "file") else None
