"""SentencePiece encoding and decoding of a corpus, with long documents distributed across many tasks.

A text is encoded as the best path through its piece lattice. Long texts are split into chunks whose transfer matrices
are computed in parallel and combined with max-plus products. This determines the piece at every chunk boundary, so
each chunk can then be backtracked independently. Shorter texts are encoded as a single chunk, without a shuffle.
"""

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import as_table
from farreach.llm.batches import (
    ddl_to_arrow_schema,
    unflatten_bytes,
    flatten_bytes,
    map_partitions,
    segment_indices,
    sizes_to_offsets,
)
from farreach.llm.lattice import (
    Chunk,
    viterbi_segment,
    find_best_boundary_states,
    split_into_chunks,
    compute_transfer_matrices,
)
from farreach.llm.pieces import Vocabulary
from farreach.llm.text import text_or_empty
from farreach.operators.skew import repartition_for_compute

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
LONG_TEXT_CHARS = 32_768
CHUNK_CHARS = 4096

_CHUNK_KEY = ["serial", "number"]
_CUTS_SCHEMA = "serial long, number long, skip long, reach long"


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the SentencePiece model at ``path``, or the default model from the ``TOKENIZER_DIR`` directory."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Vocabulary.load(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    giant_chars: int = LONG_TEXT_CHARS,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Null and empty texts produce no tokens, and no special tokens are added.

    For a BPE model the ids match SentencePiece exactly. For a unigram model they maximize the total score, and the
    chunk size only affects tie-breaking. Unknown characters fall back to bytes, or to one unknown token if the model
    has no byte fallback. Texts longer than ``giant_chars`` characters are split into chunks of ``chunk_chars``.
    Rows are encoded independently, other columns pass through regardless of name, and empty input gives empty output.
    """
    map_batches = _make_batch_mapper(documents, vocabulary)
    short_docs, long_docs = _split_by_length(
        documents, F.struct("*").dropFields("text", "token_ids"), giant_chars
    )
    short_encoded = map_batches(
        short_docs, _encode_texts, f"{_get_row_ddl(short_docs)}, token_ids array<int>"
    )
    return short_encoded.unionByName(
        _encode_in_chunks(long_docs, map_batches, chunk_chars)
    ).select("row.*", "token_ids")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``text``, adding or replacing that column. A null array decodes to an empty string.

    Control tokens produce no output. Null and out-of-vocabulary ids are treated as unknown, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    rows = encoded.select(F.struct("*").dropFields("text").alias("row"))
    return _make_batch_mapper(rows, vocabulary)(
        rows, _decode_rows, f"{rows.schema.toDDL()}, text string"
    ).select("row.*", "text")


def encode_and_verify(
    documents: DataFrame,
    vocabulary: Vocabulary,
    giant_chars: int = LONG_TEXT_CHARS,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Like ``encode``, but also add ``n_tokens`` and ``round_trip`` (whether decoding reproduces the original text).

    The round trip fails if the model normalizes the text, or if it contains U+2581, which SentencePiece reads as a space.
    """
    map_batches = _make_batch_mapper(documents, vocabulary)
    passthrough = F.struct("*").dropFields(
        "text", "token_ids", "n_tokens", "round_trip"
    )
    row = F.struct(
        passthrough.alias("others"), F.sha2(text_or_empty(), 256).alias("original")
    )
    short_docs, long_docs = _split_by_length(documents, row, giant_chars)
    output_schema = (
        f"{_get_row_ddl(short_docs)}, token_ids array<int>, round_trip boolean"
    )
    # Encode and verify in one step: chained steps would each need a Python worker, and its memory, in every task.
    short_verified = map_batches(short_docs, _encode_and_verify_texts, output_schema)
    verified = short_verified.unionByName(
        map_batches(
            _encode_in_chunks(long_docs, map_batches, chunk_chars),
            _verify_round_trip,
            output_schema,
        )
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return verified.select("row.others.*", "token_ids", n_tokens, "round_trip")


def _split_by_length(
    documents: DataFrame, row: Column, giant_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into short and long DataFrames, each with ``row`` and ``text`` columns."""
    require_integer("giant_chars", giant_chars, 0)
    rows = documents.select(row.alias("row"), text_or_empty().alias("text"))
    is_long = (F.octet_length("text") > giant_chars) & (F.length("text") > giant_chars)
    return rows.filter(~is_long), rows.filter(is_long)


def _encode_in_chunks(
    long_docs: DataFrame, map_batches: Callable[..., DataFrame], chunk_chars: int
) -> DataFrame:
    """Return ``row`` and ``token_ids``. Only a text's small matrices and final ids are regrouped into a single task."""
    require_integer("chunk_chars", chunk_chars, 1)
    chunk_schema = f"serial long, number long, text string, start long, end long, head struct<{_get_row_ddl(long_docs)}>"
    docs_with_id = long_docs.withColumn("serial", F.monotonically_increasing_id())
    chunks = as_table(
        map_batches(docs_with_id, _chunk_texts, chunk_schema, chunk_chars)
    )
    chunk_texts = repartition_for_compute(chunks.drop("head"), _CHUNK_KEY)
    matrices = map_batches(
        chunk_texts,
        _compute_chunk_matrices,
        "serial long, number long, weights binary, reaches array<long>",
    )
    cuts_schema = ddl_to_arrow_schema(_CUTS_SCHEMA)
    cuts = matrices.groupBy("serial").applyInArrow(
        lambda group: pa.table(_find_best_cuts(group), cuts_schema), _CUTS_SCHEMA
    )
    encoded_chunks = map_batches(
        chunk_texts.join(cuts, _CHUNK_KEY),
        _encode_chunks,
        "serial long, number long, ids array<int>",
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"]
    )
    passthrough = chunks.filter("number = 0").select("serial", "head.row")
    return (
        encoded_chunks.groupBy("serial")
        .agg(ordered_ids.alias("token_ids"))
        .join(passthrough, "serial")
        .drop("serial")
    )


def _get_row_ddl(df: DataFrame) -> str:
    return df.select("row").schema.toDDL()


def _make_batch_mapper(
    df: DataFrame, vocabulary: Vocabulary
) -> Callable[..., DataFrame]:
    """Build a batch mapper for functions that take the vocabulary. Its sparse tables are compressed and broadcast once."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        zlib.compress(cloudpickle.dumps(vocabulary), level=1)
    )

    def map_batches(
        input_df: DataFrame,
        func: Callable[..., dict],
        output_schema: str,
        *args: object,
    ) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            local_vocab = None
            for batch in batches:
                local_vocab = local_vocab or cloudpickle.loads(
                    zlib.decompress(broadcast_vocab.value)
                )
                yield func(batch, local_vocab, *args)

        return map_partitions(input_df, process_partition, output_schema)

    return map_batches


def _normalize_texts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> list[str]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return [vocabulary.normalize(text.decode(errors="replace")) for text in texts]


def _encode_texts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    return {
        "row": batch["row"],
        "token_ids": viterbi_segment(vocabulary, _normalize_texts(batch, vocabulary)),
    }


def _chunk_texts(
    batch: pa.RecordBatch, vocabulary: Vocabulary, chunk_chars: int
) -> dict:
    """Split each text into chunks. The first chunk carries the row's other columns in ``head``."""
    chunks = [
        split_into_chunks(vocabulary, text, chunk_chars)
        for text in _normalize_texts(batch, vocabulary)
    ]
    row_idx, chunk_idx = segment_indices(
        np.array([len(doc_chunks) for doc_chunks in chunks])
    )
    columns = dict(
        zip(
            Chunk._fields,
            zip(*(chunk for doc_chunks in chunks for chunk in doc_chunks)),
        )
    )
    passthrough = (
        batch.select(["row"])
        .to_struct_array()
        .take(pa.array(row_idx, mask=chunk_idx > 0))
    )
    return columns | {
        "serial": batch["serial"].take(row_idx),
        "number": chunk_idx,
        "head": passthrough,
    }


def _batch_to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *(batch[name].to_pylist() for name in Chunk._fields)))


def _compute_chunk_matrices(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    results = compute_transfer_matrices(vocabulary, _batch_to_chunks(batch))
    return {
        "serial": batch["serial"],
        "number": batch["number"],
        "weights": [matrix.tobytes() for matrix, _ in results],
        "reaches": [states.after.tolist() for _, states in results],
    }


def _find_best_cuts(matrices: pa.Table) -> dict:
    """Find how far one text's best-path boundary pieces extend into each chunk (``skip``) and past it (``reach``)."""
    matrices = matrices.sort_by("number")
    state_offsets = matrices["reaches"].to_pylist()
    weights = [
        np.frombuffer(data.as_buffer()).reshape(-1, len(offsets))
        for data, offsets in zip(matrices["weights"], state_offsets)
    ]
    end_offsets = [
        offsets[state]
        for offsets, state in zip(state_offsets, find_best_boundary_states(weights)[1:])
    ]
    return {
        "serial": matrices["serial"],
        "number": matrices["number"],
        "skip": [0, *end_offsets[:-1]],
        "reach": end_offsets,
    }


def _encode_chunks(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    cuts = zip(
        _batch_to_chunks(batch), batch["skip"].to_pylist(), batch["reach"].to_pylist()
    )
    texts = [
        chunk.text[chunk.start + start_offset : chunk.end + end_offset]
        for chunk, start_offset, end_offset in cuts
    ]
    return {
        "serial": batch["serial"],
        "number": batch["number"],
        "ids": viterbi_segment(vocabulary, texts),
    }


def _encode_and_verify_texts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    return _verify_round_trip(
        pa.record_batch(_encode_texts(batch, vocabulary)), vocabulary
    )


def _verify_round_trip(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in _decode_token_ids(batch["token_ids"], vocabulary)
    ]
    round_trip = pc.equal(pc.struct_field(batch["row"], "original"), digests)
    return {
        "row": batch["row"],
        "token_ids": batch["token_ids"],
        "round_trip": round_trip,
    }


def _decode_rows(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    return {
        "row": batch["row"],
        "text": _decode_token_ids(
            pc.struct_field(batch["row"], "token_ids"), vocabulary
        ),
    }


def _decode_token_ids(token_ids: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown
    )
    data, offsets = flatten_bytes(vocabulary.surfaces.take(ids))
    raw_texts = unflatten_bytes(
        data,
        offsets[sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())],
    ).to_pylist()
    return [
        text.decode(errors="replace").removeprefix(vocabulary.prefix)
        for text in raw_texts
    ]
