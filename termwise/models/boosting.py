"""Train multiple gradient-boosted tree ensembles in shared passes over the data.

``GBTClassifier`` runs a job for every level of every tree of every fit, over one object per row. Here the
examples are binned once into cached blocks of about 12 bytes per row. A single job then builds the residual
histograms for the current tree level across all folds and hyperparameter settings, and only those are collected
to the driver. The thresholds, splits and leaves match ``GBTClassifier``, and each result is a
``GBTClassificationModel``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from termwise.models.tree_models import Node, Tree, build_gbt_model
from termwise.session import map_concurrently, pickle_module_by_value
from termwise.sources.scratch import enable_checkpoints

pickle_module_by_value(__name__)

BINS = 16
# A larger-than-expected sample can give a feature one extra bin.
SLOTS_PER_FEATURE = BINS + 1
# One code packs the bins of three continuous or twelve binary features, so a single bincount covers them all.
NUM_CODE_VALUES = SLOTS_PER_FEATURE**3
THRESHOLD_SAMPLE_SIZE = 10_000
MAX_DEPTH = 6
SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "stepSize",
    "maxBins",
    "minInstancesPerNode",
    "seed",
}

BATCHES_PER_BLOCK = 8
# Bounds on the workload per task, measured as rows times fits.
LEAST_PER_TASK, MOST_PER_TASK = 200_000, 4_000_000
ODDS_REFRESH_INTERVAL = 8
# Periodically recompute the odds from the blocks to keep the RDD lineage short.
PASSES_PER_LINEAGE = 96
# Every pass reads every block, and a serialized cache would be decompressed each time.
UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

# A smaller relative loss reduction triggers early stopping, regardless of the row count.
MIN_RELATIVE_GAIN = 1e-4
ROUNDING_TOLERANCE = 1e-14

# For each packed code, a map from feature index to bin count, most significant digit first.
Layout = list[dict[int, int]]
# Each split is (node ID, feature index, highest bin sent to the left child).
Splits = tuple[tuple[int, int, int], ...]
# A completed tree's splits and each node's contribution to the margin.
BoostingStep = tuple[Splits, tuple[float, ...]]


def can_share_passes(estimator: GBTClassifier) -> bool:
    """Return whether :func:`fit_boosted_trees` supports the estimator's parameters."""
    explicit_params = {
        param.name for param in estimator.params if estimator.isSet(param)
    }
    return (
        explicit_params <= SUPPORTED_PARAMS
        and estimator.getMaxBins() == BINS
        and 1 <= estimator.getMaxDepth() <= MAX_DEPTH
    )


def compute_noise_tolerance(estimator: GBTClassifier, num_rows: int) -> float:
    """Return the relative loss reduction a tree could achieve by chance, assuming 2 per leaf in summed log loss."""
    return max(
        2 * 2 ** estimator.getMaxDepth() / (num_rows * math.log(2)), MIN_RELATIVE_GAIN
    )


@dataclass(frozen=True)
class BinnedExamples:
    """Cached ``blocks`` of packed codes, labels and per-bin row counts, with each feature's bin ``thresholds``."""

    blocks: RDD
    thresholds: list[list[float]]
    rows: int
    tasks: int

    @classmethod
    def of(
        cls, examples_df: DataFrame, seed: int, num_fits: int, num_cores: int
    ) -> BinnedExamples:
        """Bin the cached examples, sizing tasks by fit and core count. The caller must unpersist the blocks."""
        num_rows = examples_df.count()
        sample = (
            _sample_for_thresholds(examples_df, num_rows, seed)
            .select(vector_to_array("features"))
            .toArrow()
        )
        thresholds = [
            _compute_bin_thresholds(values, num_rows)
            for values in _to_matrix(sample[0].combine_chunks()).T
        ]
        num_tasks = max(
            min(math.ceil(num_rows * num_fits / LEAST_PER_TASK), num_cores),
            math.ceil(num_rows * num_fits / MOST_PER_TASK),
        )
        arrays_df = examples_df.select(vector_to_array("features"), "label")
        arrays_df = arrays_df.coalesce(
            num_tasks * math.ceil(num_rows / num_tasks / LEAST_PER_TASK)
        )
        encoded_df = arrays_df.mapInArrow(
            partial(_encode_blocks, thresholds=thresholds),
            "codes binary, labels binary",
        )
        blocks = encoded_df.rdd.map(
            partial(_load_block, layout=_build_layout(thresholds))
        ).persist(UNCOMPRESSED)
        # Checkpoint to truncate the lineage, which would otherwise be shipped with every task of every pass.
        enable_checkpoints(examples_df.sparkSession)
        blocks.checkpoint()
        blocks.count()
        return cls(blocks, thresholds, num_rows, num_tasks)


def fit_boosted_trees(
    spark: SparkSession,
    sets: Sequence[BinnedExamples],
    settings: Sequence[tuple[GBTClassifier, bool]],
) -> list[list[GBTClassificationModel]]:
    """Fit one model per setting for each dataset. A setting is an ``(estimator, early_stopping)`` pair."""
    ensembles = [
        _EnsembleState(
            set_number,
            binned.thresholds,
            estimator,
            compute_noise_tolerance(estimator, binned.rows) if early_stopping else None,
        )
        for set_number, binned in enumerate(sets)
        for estimator, early_stopping in settings
    ]
    indexed_rdds = [
        binned.blocks.coalesce(binned.tasks).map(
            lambda block, set_number=set_number: (set_number, block, {})
        )
        for set_number, binned in enumerate(sets)
    ]
    # Task startup can outweigh the aggregation, so coalesce small datasets rather than have them queue for a core.
    workload = sum(binned.rows for binned in sets) * len(settings)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(workload / MOST_PER_TASK)
    )
    state_rdd = initial_rdd = spark.sparkContext.union(indexed_rdds).coalesce(num_tasks)
    cached_rdds: list[RDD] = []
    try:
        for pass_index in count():
            active_ensembles = [ensemble for ensemble in ensembles if not ensemble.done]
            if not active_ensembles:
                break
            if pass_index % PASSES_PER_LINEAGE == 0:
                state_rdd = initial_rdd
                for ensemble in active_ensembles:
                    ensemble.cache_slot, ensemble.cached_trees = None, 0
            if pass_index % ODDS_REFRESH_INTERVAL == 0:
                cache_updates = _group_fits_by_request(
                    active_ensembles, _EnsembleState.news
                )
                state_rdd = state_rdd.map(
                    partial(_update_block_state, news=list(cache_updates))
                ).persist(UNCOMPRESSED)
                cached_rdds.append(state_rdd)
                for slot, group in enumerate(cache_updates.values()):
                    for ensemble in group:
                        ensemble.cache_slot, ensemble.cached_trees = slot, len(
                            ensemble.steps
                        )
            requests = _group_fits_by_request(active_ensembles, _EnsembleState.question)
            stats = state_rdd.map(
                partial(_compute_block_stats, asked=list(requests))
            ).reduce(_merge_stats)
            for request_index, group in enumerate(requests.values()):
                for ensemble in group:
                    ensemble.learn(*stats[request_index])
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()
    models = map_concurrently(
        spark,
        lambda ensemble: build_gbt_model(
            spark, ensemble.estimator, ensemble.trees, len(ensemble.thresholds)
        ),
        ensembles,
    )
    return [list(dataset_models) for dataset_models in batched(models, len(settings))]


def _group_fits_by_request(
    ensembles: Iterable[_EnsembleState], get_request: Callable[[_EnsembleState], tuple]
) -> dict[tuple, list[_EnsembleState]]:
    """Group ensembles by request. Those differing only in minimum leaf size share one until their splits diverge."""
    groups = defaultdict(list)
    for ensemble in ensembles:
        groups[get_request(ensemble)].append(ensemble)
    return groups


@dataclass
class _EnsembleState:
    """Driver-side training state of one ensemble.

    Attributes:
        steps: The completed ``trees``, in the form applied on executors.
        splits: The splits made so far in the current ``tree``.
        cache_slot: The key of this ensemble's cached odds, which cover its first ``cached_trees`` trees.
        parents: The histograms of the nodes whose children will be split next.
    """

    set_number: int
    thresholds: list[list[float]]
    estimator: GBTClassifier
    tolerance: float | None
    trees: list[Tree] = field(default_factory=list)
    steps: list[BoostingStep] = field(default_factory=list)
    tree: Tree = field(default_factory=dict)
    splits: Splits = ()
    cache_slot: int | None = None
    cached_trees: int = 0
    parents: dict[int, np.ndarray] = field(default_factory=dict)
    loss: float = math.inf
    done: bool = False

    def news(self) -> tuple:
        """Return the pending update to the cached odds: dataset number, cache slot and unapplied trees."""
        return self.set_number, self.cache_slot, tuple(self.steps[self.cached_trees :])

    def question(self) -> tuple:
        """Return the request for the next pass: pending cache update, current splits and nodes to aggregate."""
        return *self.news(), self.splits, tuple(self._wanted())

    def learn(self, total_loss: float, sums: np.ndarray) -> None:
        """Grow one level from the stats for :meth:`question`, or drop a low-gain last tree and stop early."""
        histograms = dict(zip(self._wanted(), sums, strict=True))
        if self.parents:
            histograms |= {
                node ^ 1: self.parents[node // 2] - histogram
                for node, histogram in histograms.items()
            }
        else:
            self.tree[1] = Node(*histograms[1][:, 0].sum(axis=1))
            previous_loss, self.loss = self.loss, total_loss / self.tree[1].rows
            if (
                self.tolerance
                and len(self.trees) > 1
                and previous_loss - self.loss < self.tolerance * max(self.loss, 0.01)
            ):
                self.trees.pop()
                self.done = True
                return
        split_nodes = {
            node: histogram
            for node, histogram in histograms.items()
            if self._split(node, histogram)
        }
        self.parents = {
            node: histogram
            for node, histogram in split_nodes.items()
            if node.bit_length() < self.estimator.getMaxDepth()
        }
        if not self.parents:
            self._finish_tree()

    def _wanted(self) -> list[int]:
        """Return the root, or each parent's smaller child. Siblings are derived by histogram subtraction."""
        return [
            min(2 * node, 2 * node + 1, key=lambda child: self.tree[child].rows)
            for node in self.parents
        ] or [1]

    def _split(self, node: int, sums: np.ndarray) -> bool:
        """Apply the split that most reduces the residuals' squared error, if any does. Ties go to the first."""
        left = sums.cumsum(axis=2)
        right = left[:, :, -1:] - left
        is_valid = (
            np.minimum(left[0], right[0]) >= self.estimator.getMinInstancesPerNode()
        )
        parent = self.tree[node]
        mean_diff = left[1] / left[0].clip(1) - right[1] / right[0].clip(1)
        gains = np.where(
            is_valid, left[0] * right[0] * np.square(mean_diff / parent.rows), 0
        )
        if gains.max() <= ROUNDING_TOLERANCE:
            return False
        feature, split_bin = divmod(
            int((gains >= gains.max() - ROUNDING_TOLERANCE).argmax()), SLOTS_PER_FEATURE
        )
        self.tree[node] = Node(
            parent.rows,
            parent.total,
            feature,
            self.thresholds[feature][split_bin],
            gains[feature, split_bin],
        )
        self.tree[2 * node], self.tree[2 * node + 1] = Node(
            *left[:, feature, split_bin]
        ), Node(*right[:, feature, split_bin])
        self.splits += ((node, feature, split_bin),)
        return True

    def _finish_tree(self) -> None:
        weight = self.estimator.getStepSize() if self.trees else 1.0
        values = [
            float(weight * self.tree[n].mean) if n in self.tree else 0.0
            for n in range(max(self.tree) + 1)
        ]
        self.steps.append((self.splits, tuple(values)))
        self.trees.append(self.tree)
        self.tree, self.splits = {}, ()
        self.done = len(self.trees) >= self.estimator.getMaxIter()


def _sample_for_thresholds(
    examples_df: DataFrame, num_rows: int, seed: int
) -> DataFrame:
    """Sample the same rows that Spark ML's trees use to compute bin thresholds for this seed."""
    if num_rows <= THRESHOLD_SAMPLE_SIZE:
        return examples_df
    spark = examples_df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = examples_df._jdf.javaRDD().sample(
        False, THRESHOLD_SAMPLE_SIZE / num_rows, sample_seed
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, examples_df._jdf.schema()),
        spark,
    )


def _compute_bin_thresholds(sample: np.ndarray, num_rows: int) -> list[float]:
    """Return midpoints that form roughly equal-frequency bins. Nonzero values are zero-padded to the expected size."""
    expected_size = min(THRESHOLD_SAMPLE_SIZE / num_rows, 1.0) * num_rows
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    cumulative_counts = counts.cumsum().tolist()
    if len(midpoints) < BINS:
        return midpoints
    thresholds = []
    target_count = expected_size / BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:], strict=False
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / BINS
    return thresholds[: SLOTS_PER_FEATURE - 1]


def _to_matrix(arrays: pa.ListArray) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _build_layout(thresholds: list[list[float]]) -> Layout:
    """Pack features into codes using first-fit decreasing on their bin counts."""
    layout: Layout = [{} for _ in thresholds]
    for feature, feature_thresholds in sorted(
        enumerate(thresholds), key=lambda pair: -len(pair[1])
    ):
        num_bins = len(feature_thresholds) + 1
        next(
            feature_group
            for feature_group in layout
            if math.prod(feature_group.values()) * num_bins <= NUM_CODE_VALUES
        )[feature] = num_bins
    return [feature_group for feature_group in layout if feature_group]


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], thresholds: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    layout = _build_layout(thresholds)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codes = np.zeros((len(layout), batch.num_rows), np.uint16)
        values = np.ascontiguousarray(_to_matrix(batch[0]).T)
        for code, feature_group in zip(codes, layout, strict=True):
            for feature, num_bins in feature_group.items():
                code *= num_bins
                code += (values[feature] > np.array(thresholds[feature])[:, None]).sum(
                    axis=0, dtype=np.uint16
                )
        return codes, batch[1].to_numpy().astype(np.uint8)

    for encoded_batches in batched(
        (encode_batch(batch) for batch in batches if batch.num_rows), BATCHES_PER_BLOCK
    ):
        yield pa.record_batch(
            [
                [np.hstack(column_chunks).tobytes()]
                for column_chunks in zip(*encoded_batches, strict=True)
            ],
            ["codes", "labels"],
        )


def _load_block(
    encoded: Sequence[bytes], layout: Layout
) -> tuple[Layout, np.ndarray, np.ndarray, np.ndarray]:
    labels = np.frombuffer(encoded[1], np.uint8)
    codes = np.frombuffer(encoded[0], np.uint16).reshape(-1, len(labels))
    return layout, codes, labels, _compute_histograms(layout, codes, [None])


def _compute_histograms(
    layout: Layout, codes: np.ndarray, weight_arrays: Sequence[np.ndarray | None]
) -> np.ndarray:
    """Sum row weights by weight array, feature and bin. A ``None`` weight array gives row counts."""
    histograms = np.zeros(
        (len(weight_arrays), sum(map(len, layout)), SLOTS_PER_FEATURE)
    )
    for code, feature_group in zip(codes, layout, strict=True):
        indices = code.astype(np.intp)
        joint_histogram = np.array(
            [
                np.bincount(indices, weights, math.prod(feature_group.values()))
                for weights in weight_arrays
            ]
        )
        for feature, num_bins in feature_group.items():
            joint_histogram = joint_histogram.reshape(len(weight_arrays), num_bins, -1)
            histograms[:, feature, :num_bins], joint_histogram = joint_histogram.sum(
                axis=2
            ), joint_histogram.sum(axis=1)
    return histograms


def _make_bin_decoder(layout: Layout, codes: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that decodes a feature's bin per row. It is memoized because many trees reuse features."""

    @cache
    def decode_bins(feature: int) -> np.ndarray:
        code, feature_group = next(
            pair for pair in zip(codes, layout, strict=True) if feature in pair[1]
        )
        leading_digits = code // math.prod(
            list(feature_group.values())[list(feature_group).index(feature) + 1 :]
        )
        return (
            leading_digits
            - leading_digits // feature_group[feature] * feature_group[feature]
        ).astype(np.uint8)

    return decode_bins


def _assign_nodes(
    bins_of: Callable[[int], np.ndarray], num_rows: int, splits: Splits
) -> np.ndarray:
    """Return the ID of the node that each row reaches after applying the splits."""
    nodes = np.ones(num_rows, np.uint8)
    for node, feature, split_bin in splits:
        nodes += (nodes == node).view(np.uint8) * (
            (bins_of(feature) > split_bin).view(np.uint8) + np.uint8(node)
        )
    return nodes


def _update_odds(
    bins_of: Callable[[int], np.ndarray],
    labels: np.ndarray,
    odds: np.ndarray | None,
    steps: Iterable[BoostingStep],
) -> np.ndarray | None:
    """Apply new trees to the odds against each row's true label. The odds are ``None`` before the first tree.

    Each tree multiplies the odds by one factor per leaf and label, which avoids an exponential per row.
    """
    for splits, values in steps:
        factors = np.exp(np.outer(values, (2, -2))).take(
            2 * _assign_nodes(bins_of, len(labels), splits) + labels
        )
        odds = factors if odds is None else np.multiply(odds, factors, out=factors)
    return odds


def _update_block_state(state: tuple, news: Sequence[tuple]) -> tuple:
    set_number, block, cached_odds = state
    layout, codes, labels, _ = block
    apply_steps = partial(_update_odds, _make_bin_decoder(layout, codes), labels)
    odds = {
        new_slot: apply_steps(cached_odds.get(old_slot), steps)
        for new_slot, (target_set, old_slot, steps) in enumerate(news)
        if target_set == set_number
    }
    return set_number, block, odds


def _compute_block_stats(
    state: tuple, asked: Sequence[tuple]
) -> dict[int, tuple[float, np.ndarray]]:
    """Compute deviance (root only) and per-node count and residual histograms for requests on the block's dataset."""
    set_number, (layout, codes, labels, counts), cached_odds = state
    decode_bins = _make_bin_decoder(layout, codes)
    stats = {}
    for request_index, (target_set, slot, steps, splits, requested_nodes) in enumerate(
        asked
    ):
        if target_set != set_number:
            continue
        odds = _update_odds(decode_bins, labels, cached_odds[slot], steps)
        if splits:
            nodes = _assign_nodes(decode_bins, len(labels), splits)
            loss = 0.0
            histograms = []
            for node in requested_nodes:
                row_indices = np.flatnonzero(nodes == node)
                histograms.append(
                    _compute_histograms(
                        layout,
                        codes.take(row_indices, axis=1),
                        [None, _compute_residuals(labels, odds, row_indices)],
                    )
                )
        else:
            loss = 0.0 if odds is None else 2 * float(np.log(1 + odds).sum())
            histograms = [
                np.vstack(
                    [
                        counts,
                        _compute_histograms(
                            layout,
                            codes,
                            [_compute_residuals(labels, odds, slice(None))],
                        ),
                    ]
                )
            ]
        stats[request_index] = loss, np.array(histograms)
    return stats


def _compute_residuals(
    labels: np.ndarray, odds: np.ndarray | None, row_indices: np.ndarray | slice
) -> np.ndarray:
    """Return the next tree's targets: -1/+1 labels for the first tree, then the negative gradient of the deviance."""
    signs = 2 * labels[row_indices].view(np.int8) - 1
    if odds is None:
        return signs.astype(float)
    odds_against = odds[row_indices]
    return odds_against / (1 + odds_against) * (4 * signs)


def _merge_stats(first: dict[int, tuple], second: dict[int, tuple]) -> dict[int, tuple]:
    return (
        first
        | second
        | {
            key: tuple(map(np.add, first[key], second[key]))
            for key in first.keys() & second.keys()
        }
    )
