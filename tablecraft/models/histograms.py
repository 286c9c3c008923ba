"""Task-level routines for tree training: bin rows, build per-node histograms and select splits.

Binning and splitting follow the same rules as MLlib's trees. For 0/1 labels the variance is half
the Gini impurity, so one criterion covers both regression and classification.

A row's weight and weighted label are packed into the real and imaginary parts of one complex
number (``stats``), so a single pass sums both. A tree is an array of ``NODE_DTYPE``, root first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tablecraft.features.preprocessing import FEATURES
from tablecraft.functions.names import col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are computed from a sample and then applied to every row.
MAX_BINS = 32
EDGE_SAMPLE_ROWS = 10_000

# ``left`` is 0 for a leaf; the right child is at ``left + 1``. ``gain`` is the variance reduction.
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("left", "<i4")]
    + [(name, "<f8") for name in ("threshold", "gain", "weight", "value")]
)

# A node's best split sends bins <= ``cut`` to the left child. ``gain`` is 0 if there is no split.
SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "i4"), ("gain", "f8"), ("left", "c16"), ("all", "c16")]
)

BinEdges = Sequence[Sequence[float]]

# Values below these tolerances are floating-point noise and must not affect split selection.
_NO_WEIGHT = 1e-8
SAME_GAIN = 1e-9
_NO_GAIN = 1e-24

# Small enough for a batch to stay in the CPU cache during tree traversal.
_ROWS_PER_BATCH = 2**14


def row_hash(examples: DataFrame) -> Column:
    """Hash the id column of training examples. All of a row's random draws derive from it."""
    return xxhash64(col(examples.columns[0])).alias("key")


def feature_values() -> Column:
    """Return the features as the float32 array that trees use, for :func:`to_feature_matrix`."""
    return vector_to_array(FEATURES, "float32").alias(FEATURES)


def to_feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the :func:`feature_values` column of an Arrow table or batch to a matrix."""
    values = pa.chunked_array(batch[FEATURES]).combine_chunks().flatten()
    return values.to_numpy().reshape(len(batch), -1)


def draw_row_randoms(keys: np.ndarray, seed: int) -> np.ndarray:
    """Draw an integer in [0, 65,536) for each :func:`row_hash`, independent of partitioning."""
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return (keys.view(np.uint64) * multiplier >> np.uint64(48)).view(np.int64)


def fit_bin_edges(examples: DataFrame, row_count: int) -> BinEdges:
    """Compute each feature's bin edges from a sample, collecting only the edges to the driver."""

    def compute_sample_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        edges = compute_bin_edges(to_feature_matrix(pa.Table.from_batches(batches)))
        yield pa.record_batch({"edges": pa.array(edges, pa.list_(pa.float64()))})

    sample_df = examples.filter(pmod(row_hash(examples), row_count) < EDGE_SAMPLE_ROWS)
    features_df = sample_df.select(feature_values()).repartition(1)
    return [
        row.edges
        for row in features_df.mapInArrow(
            compute_sample_edges, "edges array<double>"
        ).collect()
    ]


def compute_bin_edges(values: np.ndarray) -> BinEdges:
    """Compute roughly equal-frequency bin edges per column, midway between distinct values."""
    edges, steps = [], np.arange(1, MAX_BINS)
    for column in values.T:
        distinct, counts = np.unique(column.astype(float), return_counts=True)
        midpoints = (distinct[:-1] + distinct[1:]) / 2
        if len(distinct) > MAX_BINS:
            midranks = (np.cumsum(counts) - counts / 2)[1:]
            indices = np.searchsorted(
                midranks, steps * len(column) / MAX_BINS, side="right"
            )
            indices = np.maximum.accumulate(indices - steps) + steps
            midpoints = midpoints[indices[indices < len(midpoints)]]
        edges.append(midpoints.tolist())
    return edges


def bin_values(values: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Map each value to its bin index: the number of that feature's edges below the value."""
    bins = np.empty(values.shape, np.uint8)
    for feature, feature_edges in enumerate(edges):
        bins[:, feature] = np.searchsorted(feature_edges, values[:, feature])
    return bins


def unbin_thresholds(tree: np.ndarray, edges: BinEdges) -> np.ndarray:
    """Return a copy of the tree with thresholds converted from bin indices to feature values."""
    offsets = np.cumsum([0, *map(len, edges)])
    unbinned = tree.copy()
    is_internal = tree["left"] > 0
    indices = offsets[tree["feature"][is_internal]] + tree["threshold"][
        is_internal
    ].astype(int)
    unbinned["threshold"][is_internal] = np.concatenate(edges)[indices]
    return unbinned


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without a bounds check. The indices must be valid."""
    return values.take(indices, axis=0, mode="wrap")


def sum_by_group(
    group_ids: np.ndarray, num_groups: int, stats: np.ndarray
) -> np.ndarray:
    """Sum the row statistics by group id."""
    totals = np.zeros(num_groups, complex)
    np.add.at(totals, group_ids.astype(np.intp, copy=False), stats)
    return totals


def compute_cell_indices(
    columns: Sequence[np.ndarray], node_ids: np.ndarray
) -> list[np.ndarray]:
    """For each binned column, return the rows' flat indices into a (node, column, bin) array."""
    node_offsets = node_ids * (len(columns) * MAX_BINS)
    cell_indices = [node_offsets + column for column in columns]
    for column_id, indices in enumerate(cell_indices[1:], start=1):
        indices += column_id * MAX_BINS
    return cell_indices


def find_best_splits(
    histograms: np.ndarray,
    totals: np.ndarray,
    features: np.ndarray,
    min_weight: float = 1,
) -> np.ndarray:
    """Return each node's best split as ``SPLIT_DTYPE``, given its histograms. The first wins ties.

    ``features`` maps histogram columns to feature indices, either for all nodes or per node.
    Columns mapped to -1 are skipped.
    """
    num_nodes, num_columns, num_bins = histograms.shape
    features = np.broadcast_to(features, (num_nodes, num_columns))
    nonempty = np.flatnonzero(
        (histograms.real > _NO_WEIGHT) & (features >= 0)[:, :, None]
    )
    return _find_best_sparse_splits(
        nonempty,
        histograms.reshape(-1).take(nonempty),
        num_bins,
        totals,
        features,
        min_weight,
    )


def find_best_splits_from_rows(
    cell_indices: Sequence[np.ndarray],
    stats: np.ndarray,
    num_bins: int,
    totals: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Find splits like :func:`find_best_splits`, given arrays of per-row histogram cell indices.

    The many small nodes deep in a tree have sparse histograms, so only non-empty cells are summed.
    """
    features = np.broadcast_to(features, (len(totals), features.shape[-1]))
    num_cells = features.size * num_bins
    if len(cell_indices) * len(stats) > num_cells:
        sums = np.zeros(num_cells, complex)
        for indices in cell_indices:
            np.add.at(sums, indices, stats)
        return find_best_splits(
            sums.reshape(*features.shape, num_bins), totals, features
        )
    seen = np.zeros(num_cells, bool)
    ranks = np.empty(num_cells, np.int32)
    for indices in cell_indices:
        seen[indices] = True
    seen.reshape(*features.shape, num_bins)[features < 0] = False
    nonempty = np.flatnonzero(seen)
    ranks.reshape(*features.shape, num_bins)[features < 0] = len(nonempty)
    ranks[nonempty], sums = np.arange(len(nonempty)), np.zeros(
        len(nonempty) + 1, complex
    )
    for indices in cell_indices:
        np.add.at(sums, ranks.take(indices).astype(np.intp), stats)
    return _find_best_sparse_splits(nonempty, sums[:-1], num_bins, totals, features, 1)


def _find_best_sparse_splits(
    cell_indices: np.ndarray,
    cell_sums: np.ndarray,
    num_bins: int,
    totals: np.ndarray,
    features: np.ndarray,
    min_weight: float,
) -> np.ndarray:
    """Select the best splits from the indices and sums of the non-empty histogram cells."""
    (num_nodes, num_columns), column_ids = features.shape, cell_indices // num_bins
    node_ids = column_ids // num_columns
    means = totals.imag / np.maximum(totals.real, _NO_WEIGHT)
    # Centered on its node's mean, each column sums to zero, so one cumulative sum covers them all.
    cell_sums.imag -= cell_sums.real * means.take(node_ids)
    left = np.cumsum(cell_sums)
    starts = _find_run_starts(column_ids)
    left -= np.repeat(
        left.take(starts) - cell_sums.take(starts), np.diff(starts, append=len(left))
    )
    right_weight = totals.real.take(node_ids) - left.real
    is_valid = np.minimum(left.real, right_weight) >= max(
        min_weight * (1 - 1e-6), _NO_WEIGHT
    )
    gains = is_valid * left.imag**2 / np.maximum(left.real * right_weight, _NO_WEIGHT)

    max_gains = np.zeros(num_nodes)
    np.maximum.at(max_gains, node_ids, gains)
    gain_cutoffs = np.maximum(max_gains * (1 - SAME_GAIN), _NO_GAIN * means**2)
    candidates = np.flatnonzero(gains > gain_cutoffs.take(node_ids))
    best = candidates[_find_run_starts(node_ids[candidates])]
    splits = np.zeros(num_nodes, SPLIT_DTYPE)
    split_nodes = node_ids[best]
    splits["all"] = totals
    splits["feature"][split_nodes] = features[
        split_nodes, column_ids[best] % num_columns
    ]
    splits["cut"][split_nodes], splits["gain"][split_nodes] = (
        cell_indices[best] % num_bins,
        gains[best],
    )
    splits["left"][split_nodes] = left[best] + 1j * left[best].real * means[split_nodes]
    return splits


def merge_best_splits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the higher-gain split for each node, preferring ``first`` on ties."""
    return np.where(second["gain"] * (1 - SAME_GAIN) > first["gain"], second, first)


def init_tree() -> np.ndarray:
    """Return a tree with only a root node."""
    return np.zeros(1, NODE_DTYPE)


def extend_tree(
    tree: np.ndarray, leaf_ids: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Set the given leaves' weights and values, and append two children per split with gain."""
    has_gain = splits["gain"] > 0
    parents = leaf_ids[has_gain]
    left = splits["left"][has_gain]
    new_tree = np.zeros(len(tree) + 2 * len(parents), NODE_DTYPE)
    new_tree.view(np.uint8)[: tree.nbytes] = tree.view(np.uint8)
    child_totals = np.column_stack([left, splits["all"][has_gain] - left]).ravel()
    for indices, totals in (
        (leaf_ids, splits["all"]),
        (slice(len(tree), None), child_totals),
    ):
        new_tree["weight"][indices] = totals.real
        new_tree["value"][indices] = totals.imag / np.maximum(totals.real, _NO_WEIGHT)
    new_tree["left"][parents] = np.arange(len(tree), len(new_tree), 2)
    for node_field, split_field in (
        ("feature", "feature"),
        ("threshold", "cut"),
        ("gain", "gain"),
    ):
        new_tree[node_field][parents] = splits[split_field][has_gain]
    return new_tree


def flatten_with_strides(matrix: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return the flattened matrix and its row and column strides, in elements."""
    if matrix.flags.c_contiguous:
        return matrix.ravel(), matrix.shape[1], 1
    return matrix.T.ravel(), 1, len(matrix)


def entries(
    matrix: np.ndarray, row_ids: np.ndarray, node_ids: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return ``matrix[row_ids, columns[node_ids]]``, optimised for a contiguous matrix."""
    flat, row_stride, column_stride = flatten_with_strides(matrix)
    indices = (columns.astype(np.intp) * column_stride).take(node_ids)
    indices += row_ids if row_stride == 1 else row_ids * row_stride
    return flat.take(indices)


def compute_child_indices(
    bins: np.ndarray, row_ids: np.ndarray, node_ids: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return each row's index among the children :func:`extend_tree` adds; negative if none."""
    has_gain = splits["gain"] > 0
    left_children = np.where(has_gain, 2 * np.cumsum(has_gain) - 2, -2)
    row_bins = entries(bins, row_ids, node_ids, splits["feature"])
    return left_children.take(node_ids) + (
        row_bins > splits["cut"].astype(np.uint8).take(node_ids)
    )


def leaves(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    is_internal, (flat, row_stride, column_stride) = tree[
        "left"
    ] > 0, flatten_with_strides(values)
    feature_offsets = tree["feature"].astype(np.intp) * column_stride
    # Leaves point to themselves, so finished rows only need to be filtered out every few levels.
    left_children = np.where(is_internal, tree["left"], np.arange(len(tree)))
    thresholds = np.where(is_internal, tree["threshold"], np.inf)
    if values.dtype == np.uint8:
        thresholds = np.minimum(thresholds, 255).astype(np.uint8)
    leaf_ids = np.zeros(len(values), np.intp)
    for start in range(0, len(values), _ROWS_PER_BATCH):
        row_ids = np.arange(start, min(start + _ROWS_PER_BATCH, len(values)))
        node_ids = np.zeros_like(row_ids)
        while len(active := np.flatnonzero(take_unchecked(is_internal, node_ids))):
            row_ids = take_unchecked(row_ids, active)
            node_ids = take_unchecked(node_ids, active)
            row_offsets = row_ids * row_stride
            for _ in range(4):
                row_values = take_unchecked(
                    flat, take_unchecked(feature_offsets, node_ids) + row_offsets
                )
                node_ids = take_unchecked(left_children, node_ids) + (
                    row_values > take_unchecked(thresholds, node_ids)
                )
            leaf_ids[row_ids] = node_ids
    return leaf_ids


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)
