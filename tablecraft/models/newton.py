"""Logistic regression using Newton's method, for datasets with many rows and few features.

A full set of one-hot indicators leaves directions in which the only curvature comes from the
penalty. More rows make those directions relatively flatter, so L-BFGS needs more passes, while
Newton's method needs about ten. In each pass, tasks sum the loss and its derivatives, and only
those sums are collected to the driver.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tablecraft.features.preprocessing import FEATURES
from tablecraft.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 50

# Stop after a step whose predicted relative decrease in loss is below this tolerance.
_TOLERANCE = 1e-12


def fit_logistic_weights(
    examples: DataFrame, label: str, num_features: int, penalty: float
) -> np.ndarray | None:
    """Minimise the summed log loss plus ``penalty / 2`` times the sum of squared weights.

    Returns ``num_features`` weights followed by the unpenalised intercept. Returns ``None`` unless
    all features are finite, the labels are 0 and 1 with both present, and the solver converges.
    """
    arrays_df = examples.select(label, vector_to_array(FEATURES).alias(FEATURES))
    blocks = checkpoint(arrays_df.mapInArrow(_pack_batches, "data binary"))
    penalties = np.append(np.full(num_features, penalty), 0)
    weights = np.zeros(num_features + 1)
    step = np.zeros(num_features + 1)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        sums = _summed(blocks, candidate)
        (loss, positives, negatives, invalid_count), gradient, hessian = np.split(
            sums, [4, 4 + len(candidate)]
        )
        if invalid_count or not (positives and negatives and np.isfinite(sums).all()):
            return None
        loss += penalties @ candidate**2 / 2
        if loss > best_loss * (1 + _TOLERANCE):
            step /= 2
            continue
        gradient = gradient + penalties * candidate
        hessian = hessian.reshape(len(candidate), -1) + np.diag(penalties)
        try:
            weights, best_loss, step = (
                candidate,
                loss,
                np.linalg.solve(hessian, gradient),
            )
        except np.linalg.LinAlgError:
            return None
        if 0 <= gradient @ step <= _TOLERANCE * loss:
            return weights - step
    return None


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch by column, plus an intercept column. Indicators use one byte per row."""
    for batch in filter(len, batches):
        labels, features = batch.columns
        values = features.flatten().to_numpy().reshape(len(batch), -1)
        columns = np.vstack([values.T, np.ones(len(batch))])
        is_indicator = ((columns == 0) | (columns == 1)).all(axis=1)
        block = (
            labels.to_numpy(),
            is_indicator,
            columns[is_indicator].astype(bool),
            columns[~is_indicator],
        )
        yield pa.record_batch({"data": [pickle.dumps(block)]})


def _summed(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum :func:`_compute_block_sums` over all blocks in one pass, in block order."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_blocks = (
            pickle.loads(data.as_buffer())
            for batch in batches
            for data in batch["data"]
        )
        zeros = np.zeros(4 + len(weights) + len(weights) ** 2)
        sums = sum(
            (_compute_block_sums(weights, *block) for block in partition_blocks), zeros
        )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partition_sums = blocks.mapInArrow(sum_partition, "sums binary").collect()
    return sum(np.frombuffer(row.sums) for row in partition_sums)


def _compute_block_sums(
    weights: np.ndarray,
    labels: np.ndarray,
    is_indicator: np.ndarray,
    indicator_columns: np.ndarray,
    numeric_columns: np.ndarray,
) -> np.ndarray:
    """Return the loss, label counts (1, 0, invalid), gradient and Hessian as one flat array."""
    columns = np.empty((len(is_indicator), len(labels)))
    columns[is_indicator], columns[~is_indicator] = indicator_columns, numeric_columns
    margins = weights @ columns
    odds = np.exp(-np.abs(margins))
    loss = np.sum(np.log1p(odds) + np.maximum(margins * (1 - 2 * labels), 0))
    gradient = columns @ (np.where(margins > 0, 1, odds) / (1 + odds) - labels)
    columns *= np.sqrt(odds) / (1 + odds)
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    loss_and_counts = [loss, positives, negatives, len(labels) - positives - negatives]
    return np.concatenate([loss_and_counts, gradient, (columns @ columns.T).ravel()])
