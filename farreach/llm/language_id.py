"""Language identification from raw bytes, using a length-weighted average of per-window predictions."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.llm.batches import flatten_bytes, map_batches, segment_indices
from farreach.llm.byte_network import (
    PADDING_ID,
    FILTER_WIDTHS,
    WINDOW_BYTES,
    Network,
    fit_network,
)
from farreach.llm.training import sample_labelled_documents

UNDETERMINED_LANGUAGE = "und"

# Windows overlap just enough for every convolution filter to be applied at every byte position.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_INFERENCE_BATCH_WINDOWS = 64


class LanguageModel(NamedTuple):
    """A trained network and its language labels, in class index order.

    If there was no training data, ``languages`` is empty and ``network`` is None.
    """

    languages: tuple[str, ...]
    network: Network | None

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes. Empty texts get zeros."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        text_idx, window_idx = segment_indices(-(-sizes // _STRIDE))
        starts = offsets[text_idx] + window_idx * _STRIDE
        ends = offsets[text_idx + 1]
        weights = np.minimum(ends - starts, _STRIDE) / sizes[text_idx]
        # Shift the last window of each text back so that it is filled with context instead of padding.
        starts = np.maximum(np.minimum(starts, ends - WINDOW_BYTES), offsets[text_idx])
        scores = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(
            0, len(text_idx) if self.network else 0, _INFERENCE_BATCH_WINDOWS
        ):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_WINDOWS)
            probabilities = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(scores, text_idx[batch], probabilities * weights[batch, None])
        return scores


def train_language_model(
    documents: DataFrame,
    max_rows: int = 8000,
    windows_per_row: int = 8,
    steps: int = 500,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_rows`` documents, sampled evenly across languages.

    Each document contributes ``windows_per_row`` windows, evenly spaced over its text. Rows with no id, no language or
    no letters are ignored. The result does not depend on partitioning.
    """
    require_integer("windows_per_row", windows_per_row, 1)
    require_integer("steps", steps, 1)
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(
        documents, labels, max_rows, balanced=True
    ).filter(_has_letter())
    window_idx = F.explode(F.sequence(F.lit(0), F.lit(windows_per_row - 1))).alias(
        "number"
    )
    sample = sample.select(
        "doc_id", "label", F.col("text").cast("binary").alias("data"), window_idx
    )
    max_start = F.greatest(F.length("data") - WINDOW_BYTES, F.lit(0))
    start = (max_start * (F.col("number") + 0.5) / windows_per_row).cast("int")
    window = F.min(F.substring("data", start + 1, WINDOW_BYTES)).alias("window")
    table = sample.groupBy("doc_id", "number", "label").agg(window).toArrow()
    if not len(table):
        return LanguageModel((), None)

    table = table.sort_by([("doc_id", "ascending"), ("number", "ascending")])
    languages, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(table["window"])
    return LanguageModel(
        tuple(languages),
        fit_network(_extract_windows(data, offsets[:-1], offsets[1:]), classes, steps),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, and that language's mean probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Long texts are scored in full, in batches of windows. Rows are classified
    independently, other columns are ignored, and empty input gives empty output.
    """
    labels = pa.array([UNDETERMINED_LANGUAGE, *model.languages])

    def predict_batch(batch: pa.RecordBatch) -> dict:
        scores = np.pad(model.votes(batch["text"]), ((0, 0), (1, 0)))
        best = scores.argmax(axis=1)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(best),
            "score": scores.max(axis=1).clip(0, 1),
        }

    texts = documents.select(
        "doc_id", F.when(_has_letter(), F.col("text")).alias("text")
    )
    return map_batches(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None],
        data.take(positions, mode="clip"),
        np.int16(PADDING_ID),
    )
