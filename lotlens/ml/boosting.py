"""Multiclass histogram-based gradient-boosted trees, with histograms aggregated across Spark partitions.

MLlib supports only binary boosting and scans the data once per tree level, which takes 6,750 scans for nine classes
and 150 rounds of depth 5. Here one scan covers a level for all classes, so the same model takes 750. Every split
considers all features and uses the gradients from the preceding rounds. Histograms are built only for the smaller
of two siblings; the other is derived by subtracting it from the parent.

Histograms stay on the executors. They are shuffled by feature to tasks that merge them and search for splits, and only
each node's best split is collected to the driver.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, percentile_approx, posexplode
from pyspark.sql.types import ArrayType, DoubleType

from lotlens.ml.training_set import TrainingSet
from lotlens.sources import filesystem
from lotlens.vectors import softmax, to_matrix, to_vectors

BINS = 32

_NO_SPLIT = BINS - 1
_MIN_GAIN = 1e-9
_QUANTIZATION_STEP = 2.0**-24
_ROUNDS_PER_CHECKPOINT = 8
_COUNTING_TASKS_PER_SEARCH = 8
_MOST_UNSHARED_VALUES = 500_000
_MIN_VALUES_PER_TASK = 2_000_000
_MAX_GC_TRACKED_OBJECTS = 20_000

# Row counts are packed into the high bits of the Hessian sum. At this batch size, both stay exact in one double.
_ENTRY_BATCH_SIZE = 30_000
_ROW_COUNT_UNIT = 2.0**13


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, indexed by round, class and node. Node `i` has children `2i + 1` and `2i + 2`.

    A row goes right if its bin for `feature` is above `threshold`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def __getitem__(self, rounds: slice) -> Trees:
        return Trees(self.feature[rounds], self.threshold[rounds], self.leaf[rounds])

    @property
    def depth(self) -> int:
        return self.feature.shape[2].bit_length()

    def descend(self, bins: np.ndarray, n_levels: int) -> np.ndarray:
        """Return the within-level index of the node reached after `n_levels` splits, per round, class and row.

        `bins` is features x rows. Node membership is stored as a bitmask, so one operation routes eight rows.
        """
        above_mask = np.packbits(
            bins[:, None] > np.arange(BINS, dtype=np.uint8)[:, None], axis=-1
        )
        node_mask = np.full(
            (*self.feature.shape[:2], 1, above_mask.shape[-1]), 0xFF, np.uint8
        )
        node_idx = np.zeros(
            (*self.feature.shape[:2], bins.shape[1]), np.min_scalar_type(2**n_levels)
        )
        for level in range(n_levels):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            right_mask = (
                node_mask
                & above_mask[self.feature[..., nodes], self.threshold[..., nodes]]
            )
            node_idx = 2 * node_idx + np.unpackbits(
                np.bitwise_or.reduce(right_mask, axis=2), axis=-1, count=bins.shape[1]
            )
            node_mask = np.repeat(node_mask ^ right_mask, 2, axis=2)
            node_mask[:, :, 1::2] = right_mask
        return node_idx

    def add_to(self, margins: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return self.add_leaves(margins, self.descend(bins, self.depth))

    def add_leaves(self, margins: np.ndarray, leaf_indices: np.ndarray) -> np.ndarray:
        class_offsets = np.arange(self.leaf.shape[1])[:, None] * self.leaf.shape[2]
        for leaf_values, leaf_idx in zip(self.leaf, leaf_indices, strict=True):
            margins = margins + leaf_values.take(class_offsets + leaf_idx)
        return margins


# A block of training rows: bins (features x rows), targets, and current margins (classes x rows).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# The start index of a feature range, and its gradient sums, Hessian sums and row counts by feature, bin and node.
Histograms = tuple[int, np.ndarray]

# One task's partial histograms for a feature range: (shard index, (tree level, histograms)).
HistogramShard = tuple[int, tuple[int, Histograms]]


def _to_bins(features: pa.Array, edges: np.ndarray) -> np.ndarray:
    columns = to_matrix(features, len(edges)).T
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, columns)
        ],
        np.uint8,
    )


def compute_gradients_and_hessians(
    margins: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the loss gradients and Hessians by class and row, quantized so their sums are exact in any order."""
    probs = softmax(margins)
    derivatives = np.array(
        [probs - (np.arange(len(probs))[:, None] == target), probs * (1 - probs)]
    )
    return np.round(derivatives / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _freeze_worker_gc() -> None:
    """Exclude imported libraries from Python's garbage collector, which otherwise scans them all after every task."""
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _build_histograms(
    trees: Trees, level: int, nodes: np.ndarray, blocks: Iterator[Block]
) -> Iterator[Histograms]:
    """Build one partition's histograms over all features, for `nodes` (class, node) of the last round."""
    _freeze_worker_gc()
    node_to_slot = np.full((trees.feature.shape[1], 2 ** (level + 1)), -1)
    node_to_slot[tuple(nodes)] = np.arange(n_nodes := nodes.shape[1])
    offsets = (
        np.arange(len(node_to_slot))[:, None] * node_to_slot.shape[1] + 2**level - 1
    )
    sums = None
    for bins, target, margins in blocks:
        sums = np.zeros((3, len(bins), n_nodes * BINS)) if sums is None else sums
        # Rows always go left at levels that are not split yet, so the leaf index identifies the current node.
        leaf_indices = trees.descend(bins, trees.depth)
        slots = node_to_slot.take(
            offsets + (leaf_indices[-1] >> (trees.depth - level))
        ).ravel()
        active_idx = np.flatnonzero(slots >= 0)
        weights = compute_gradients_and_hessians(
            trees[:-1].add_leaves(margins, leaf_indices[:-1]), target
        ).reshape(2, -1)
        for batch in np.split(
            active_idx, range(_ENTRY_BATCH_SIZE, len(active_idx), _ENTRY_BATCH_SIZE)
        ):
            _accumulate_histograms(
                sums, bins, batch % len(target), slots[batch] * BINS, weights[:, batch]
            )
    if sums is not None:
        yield 0, np.ascontiguousarray(sums.reshape(3, -1, n_nodes, BINS).swapaxes(2, 3))


def _accumulate_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add `weights` and row counts to `sums` in place, indexed per feature by `offsets` plus each row's bin."""
    gradients = np.ascontiguousarray(weights[0])
    packed_hessians = weights[1] + _ROW_COUNT_UNIT
    for feature, column in enumerate(bins):
        index = offsets + column.take(row_idx)
        packed_sums = np.bincount(index, packed_hessians, sums.shape[2])
        sums[0, feature] += np.bincount(index, gradients, sums.shape[2])
        sums[2, feature] += (row_counts := np.floor(packed_sums / _ROW_COUNT_UNIT))
        sums[1, feature] += packed_sums - row_counts * _ROW_COUNT_UNIT


def _shard_by_features(
    n_runs: int, level: int, histograms: Histograms
) -> Iterator[HistogramShard]:
    _, sums = histograms
    step = math.ceil(sums.shape[1] / n_runs)
    return enumerate(
        (level, (start, sums[:, start : start + step]))
        for start in range(0, sums.shape[1], step)
    )


def _merge_histograms(
    parents: list[np.ndarray], shares: Iterator[HistogramShard]
) -> Iterator[Histograms]:
    """Merge the partial histograms from every level into histograms for all nodes at the deepest level.

    `parents` lists the nodes that were split at each level. Directly computed children come first, followed by their
    siblings, which are derived by subtraction.
    """
    _freeze_worker_gc()
    sums_by_shard = defaultdict(lambda: defaultdict(int))
    for _, (level, (first_feature, sums)) in shares:
        sums_by_shard[first_feature][level] += sums
    for first_feature, level_sums in sums_by_shard.items():
        sums = level_sums[0]
        for level, split_idx in enumerate(parents, 1):
            sums = np.concatenate(
                [level_sums[level], sums.take(split_idx, axis=-1) - level_sums[level]],
                axis=-1,
            )
        yield first_feature, sums


@dataclass(frozen=True)
class Boosting:
    """Softmax gradient boosting with one tree per class and round."""

    rounds: int = 150
    depth: int = 5
    rate: float = 0.1
    l2: float = 1.0
    name: ClassVar[str] = "gb"

    def fit(self, training_set: TrainingSet) -> BoostedTrees:
        prior = np.log(training_set.class_sizes)[:, None]
        edges = _bin_edges(training_set.rows)
        is_small = (
            training_set.n_rows * training_set.n_features <= _MOST_UNSHARED_VALUES
        )
        train_df = (
            training_set.rows.coalesce(1)
            if is_small
            else training_set.in_tasks_of(_MIN_VALUES_PER_TASK)
        )
        blocks = _training_blocks(train_df, edges, prior)

        shape = (self.rounds, len(prior), 2**self.depth - 1)
        leaves = np.zeros((*shape[:2], 2**self.depth))
        trees = Trees(
            np.zeros(shape, np.uint16), np.full(shape, _NO_SPLIT, np.uint8), leaves
        )
        gains = np.zeros(len(edges))
        for start in range(0, self.rounds, _ROUNDS_PER_CHECKPOINT):
            previous_blocks = blocks
            if start:
                blocks = _cache_and_checkpoint(
                    blocks.map(
                        partial(
                            _update_margins,
                            trees[start - _ROUNDS_PER_CHECKPOINT : start],
                        )
                    )
                )
            for round_idx in range(
                start, min(start + _ROUNDS_PER_CHECKPOINT, self.rounds)
            ):
                self._grow(trees[start : round_idx + 1], blocks, gains)
            if start:
                previous_blocks.unpersist()
        blocks.unpersist()
        return BoostedTrees(edges, prior, trees, gains)

    def _grow(self, trees: Trees, blocks: RDD, gains: np.ndarray) -> None:
        """Grow the last round of `trees` in place, level by level, and accumulate split gains by feature in `gains`."""
        classes = np.arange(trees.feature.shape[1])
        nodes = np.zeros_like(classes)
        n_partitions = blocks.getNumPartitions()
        shards = None
        parents = []
        n_shards = math.ceil(n_partitions / _COUNTING_TASKS_PER_SEARCH)
        for level in range(self.depth):
            nodes_to_build = np.array([classes, nodes])
            if n_partitions == 1:
                histograms = blocks.mapPartitions(
                    partial(_build_histograms, trees, level, nodes_to_build)
                )
            else:
                nodes_to_build = (
                    nodes_to_build[:, : len(parents[-1])] if level else nodes_to_build
                )
                partials = blocks.mapPartitions(
                    partial(_build_histograms, trees, level, nodes_to_build)
                )
                partials = partials.flatMap(
                    partial(_shard_by_features, n_shards, level)
                ).partitionBy(n_shards)
                # Co-partitioning keeps all levels of a feature together, and Spark reuses the earlier levels' shuffles.
                shards = shards.union(partials) if level else partials
                histograms = shards.mapPartitions(partial(_merge_histograms, parents))
            feature, threshold, gain, child_sums = _merge_best_splits(
                histograms.map(partial(_best_splits, self.l2)).collect()
            )
            trees.feature[-1, classes, nodes], trees.threshold[-1, classes, nodes] = (
                feature,
                threshold,
            )
            gains += np.bincount(feature, gain, len(gains))

            # Rows go left at unsplit nodes, so a child's value is stored in its leftmost leaf.
            children = 2 * nodes + np.array([[1], [2]])
            leftmost_leaves = (
                (children + 1) << (self.depth - level - 1)
            ) - 2**self.depth
            trees.leaf[-1, classes, leftmost_leaves] = (
                -self.rate * child_sums[0] / (child_sums[1] + self.l2)
            )

            split_idx = np.flatnonzero(gain)
            if level + 1 == self.depth or not len(split_idx):
                return
            smaller_child = child_sums[2][:, split_idx].argmin(axis=0)
            parents.append(split_idx)
            classes = np.tile(classes[split_idx], 2)
            nodes = np.append(
                children[smaller_child, split_idx],
                children[1 - smaller_child, split_idx],
            )


def _best_splits(l2: float, histograms: Histograms) -> tuple[np.ndarray, ...]:
    """Return the score, feature, threshold, gain and child sums of each node's best split. Ties go to the first."""

    def leaf_score(node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] * node_sums[0] / (node_sums[1] + l2)

    first_feature, sums = histograms
    nodes = np.arange(sums.shape[-1])
    left_sums = np.cumsum(sums, axis=2).reshape(len(sums), -1, len(nodes))
    parent_sums = left_sums[:, -1:]
    scores = leaf_score(left_sums) + leaf_score(parent_sums[:2] - left_sums[:2])
    best = scores.argmax(axis=0)
    gain = scores[best, nodes] - leaf_score(parent_sums)[0]
    is_split = gain > _MIN_GAIN
    best = np.where(is_split, best, _NO_SPLIT)
    best_left_sums = left_sums[:, best, nodes]
    child_sums = np.stack([best_left_sums, parent_sums[:, 0] - best_left_sums], axis=1)
    return (
        scores.max(axis=0),
        (first_feature + best // BINS) * is_split,
        best % BINS,
        gain * is_split,
        child_sums,
    )


def _merge_best_splits(candidates: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Select each node's best split from `_best_splits` results ordered by feature range. Ties go to the first."""
    scores, *fields = (np.stack(field, axis=-1) for field in zip(*candidates))
    return [
        field[..., np.arange(len(scores)), scores.argmax(axis=1)] for field in fields
    ]


def _bin_edges(df: DataFrame) -> np.ndarray:
    """Compute the approximate quantiles that divide each feature into `BINS` bins."""
    quantiles = percentile_approx(
        "value", [step / BINS for step in range(1, BINS)], 1000
    )
    quantiles_df = (
        df.select(posexplode("features").alias("position", "value"))
        .groupBy("position")
        .agg(quantiles)
    )
    return np.array([edges for _, edges in sorted(quantiles_df.collect())])


def _training_blocks(df: DataFrame, edges: np.ndarray, prior: np.ndarray) -> RDD:
    """Bin the rows into cached NumPy blocks. Using an RDD avoids query planning and conversion on every scan."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                _to_bins(batch["features"], edges),
                batch["target"].to_numpy().astype(np.int32),
            ]
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], names=["bins", "target"]
            )

    def deserialize(row) -> Block:
        target = np.frombuffer(row.target, np.int32)
        return (
            np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1),
            target,
            np.repeat(prior, len(target), axis=1),
        )

    return _cache_and_checkpoint(
        df.select("features", "target")
        .mapInArrow(serialize, "bins binary, target binary")
        .rdd.map(deserialize)
    )


def _update_margins(trees: Trees, block: Block) -> Block:
    bins, target, margins = block
    return bins, target, trees.add_to(margins, bins)


def _cache_and_checkpoint(blocks: RDD) -> RDD:
    """Cache for speed, and checkpoint to shared storage so that a lost executor costs only a reload."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return blocks


@dataclass(frozen=True)
class BoostedTrees:
    edges: np.ndarray
    prior: np.ndarray
    trees: Trees
    gains: np.ndarray

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain."""
        return (self.gains / (self.gains.sum() or 1)).tolist()

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        @arrow_udf(ArrayType(DoubleType()))
        def predict_proba(features: pa.Array) -> pa.Array:
            return to_vectors(
                softmax(self.trees.add_to(self.prior, _to_bins(features, self.edges))).T
            )

        return df.withColumn(output_col, predict_proba("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            "edges": self.edges,
            "prior": self.prior,
            "gains": self.gains,
            **vars(self.trees),
        }
        payload = {name: array.tolist() for name, array in arrays.items()}
        filesystem.write_json(spark, f"{path}/trees.json", payload, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        arrays = {
            name: np.array(values)
            for name, values in filesystem.read_json(
                spark, f"{path}/trees.json"
            ).items()
        }
        trees = Trees(
            arrays["feature"].astype(np.uint16),
            arrays["threshold"].astype(np.uint8),
            arrays["leaf"],
        )
        return cls(arrays["edges"], arrays["prior"], trees, arrays["gains"])
