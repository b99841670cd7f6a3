"""Document quality scoring with gradient-boosted trees over text statistics.

Trees are grown level by level on histograms of binned features, with logistic loss and Newton steps (Friedman,
2001; Ke et al., 2017). Every tree is a perfect binary tree, so the forest is stored as three rectangular arrays and
inference is vectorized across all documents in a batch and all trees.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farreach.limits import require_integer
from farreach.llm.batches import flatten_lists, map_batches
from farreach.llm.statistics import (
    TrainingExamples,
    feature_vector,
    collect_quality_examples,
    compute_text_counts,
)


class Forest(NamedTuple):
    """One row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``; values above the threshold go right."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the bias plus the sum of leaf values across all trees for each row of ``features``."""
        n_trees, n_internal_nodes = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), dtype=np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return self.bias + self.leaf[trees, node - n_internal_nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability that each row of ``features`` is good."""
        return _sigmoid(self.log_odds(features))


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``penalty`` is the L2 penalty on leaf values; ``min_gain`` is the minimum split gain."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_gain: float = 1.0


def train_forest(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on the texts of at most ``max_rows`` documents that have a ``quality`` in ``labels``, where 1 is good.

    With no training examples, the forest scores every document 0.5.
    """
    return fit_forest(collect_quality_examples(documents, labels, max_rows), params)


def score_documents(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for the full text of each row.

    A null text is scored as an empty one, whose statistics are all 0. Rows are scored independently, other columns
    are ignored, and empty input gives empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        features = flatten_lists(batch["features"])[0].reshape(len(batch), -1)
        return {"doc_id": batch["doc_id"], "score": forest.probability(features)}

    features_df = compute_text_counts(documents, "doc_id").select(
        "doc_id", feature_vector().alias("features")
    )
    return map_batches(features_df, score_batch, "doc_id long, score double")


def fit_forest(
    examples: TrainingExamples, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees sequentially, each to the residuals of the preceding trees."""
    require_integer("n_trees", params.n_trees, 1)
    require_integer("depth", params.depth, 1)
    require_integer("n_bins", params.n_bins, 2)
    features, is_good = examples
    edges = np.array([_bin_edges(values, params.n_bins) for values in features.T])
    bins = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )

    bias = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    log_odds, trees = np.full(len(is_good), bias), []
    for _ in range(params.n_trees):
        probability = _sigmoid(log_odds)
        split_feature, split_bin, leaf_values, leaf_indices = _grow_tree(
            bins, is_good - probability, probability * (1 - probability), params
        )
        trees.append((split_feature, edges[split_feature, split_bin], leaf_values))
        log_odds += leaf_values[leaf_indices]
    return Forest(*map(np.array, zip(*trees)), bias)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between adjacent values: half at quantiles and half in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, n_bins // 2) * len(values) / (n_bins // 2)
    )
    split_indices = np.union1d(
        quantile_indices[quantile_indices < len(unique_values) - 1],
        np.argsort(-np.diff(unique_values))[: n_bins // 2],
    )
    return np.pad(
        (unique_values[split_indices] + unique_values[split_indices + 1]) / 2,
        (0, n_bins - len(split_indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple:
    """Return each internal node's split feature and last left bin, the leaf values, and each example's leaf index."""
    n_rows, n_features = bins.shape
    node, split_features, split_bins = np.zeros(n_rows, dtype=np.intp), [], []
    for level in range(params.depth):
        shape = (1 << level, n_features, params.n_bins)
        histogram_indices = (
            (node[:, None] * n_features + np.arange(n_features)) * params.n_bins + bins
        ).ravel()
        residual_sum, hessian_sum = (
            np.bincount(histogram_indices, weights.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (residual, hessian)
        )
        left_score = residual_sum**2 / (hessian_sum + params.penalty)
        right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + params.penalty
        )
        gain = (left_score + right_score - left_score[..., -1:]).reshape(1 << level, -1)
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), params.n_bins)
        # A node whose best gain is below min_gain routes all examples to its left child.
        split_bin[gain.max(axis=1) < params.min_gain] = params.n_bins - 1
        node = 2 * node + (
            bins[np.arange(n_rows), split_feature[node]] > split_bin[node]
        )
        split_features.append(split_feature)
        split_bins.append(split_bin)
    residual_sum, hessian_sum = (
        np.bincount(node, weights, 1 << params.depth) for weights in (residual, hessian)
    )
    leaf_values = params.learning_rate * residual_sum / (hessian_sum + params.penalty)
    return np.concatenate(split_features), np.concatenate(split_bins), leaf_values, node


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
