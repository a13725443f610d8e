"""Build training sets from feature rows and fit classifiers on them."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL
from termwise.models.boosting import (
    MOST_PER_TASK,
    BinnedExamples,
    fit_boosted_trees,
    can_share_passes,
    compute_noise_tolerance,
)
from termwise.models.families import Candidate
from termwise.models.fold_neighbours import fold_neighbours
from termwise.models.oversampling import generate_smote_samples
from termwise.models.preparation import FeaturePreprocessor, PlacementScaler
from termwise.models.scoring import RetentionModel
from termwise.operators.neighbours import nearest_neighbours
from termwise.operators.sampling import SEED
from termwise.seasons import Season
from termwise.session import MAX_CONCURRENT_JOBS, map_concurrently, run_concurrently
from termwise.sources.scratch import enable_checkpoints, materialize

# Declaring two classes saves a pass over the data in every fit, and stays correct if a fold has only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

ROWS_PER_PARTITION = 25_000
# For linear models, task launch overhead exceeds the time needed to process a single partition.
PARTITIONS_PER_LINEAR_TASK = 10
TASKS_PER_CORE = 4


class EmptyTrainingSetError(ValueError):
    """Raised when a training set has no rows."""


@dataclass(frozen=True)
class TrainingSet:
    """Training examples (``features`` and ``label``) and the preprocessor fitted on the same rows."""

    preparer: FeaturePreprocessor
    examples: DataFrame
    partitions: int
    has_both_outcomes: bool

    @contextmanager
    def cached(self) -> Iterator[DataFrame]:
        """Cache the examples for the duration of the context. Lost partitions are recomputed from materialized rows."""
        if self.examples.is_cached:
            yield self.examples
            return
        try:
            yield self.examples.persist()
        finally:
            self.examples.unpersist()

    def tasks(self, candidate: Candidate) -> int:
        """Return the candidate's task count per training pass. Partitions can be coalesced for deterministic estimators."""
        if candidate.estimator().hasParam("seed"):
            return self.partitions
        return math.ceil(self.partitions / PARTITIONS_PER_LINEAR_TASK)

    def fit(self, candidate: Candidate, seed: int = SEED) -> ClassificationModel:
        """Fit one classifier. Boosting uses early stopping unless the candidate sets ``maxIter``."""
        if (
            candidate.family in ("logistic", "naive_bayes")
            and not self.has_both_outcomes
        ):
            # On single-class data, these models lose track of which class was present. A single-leaf tree predicts it.
            candidate = Candidate("decision_tree")
        if supports_joint_boosting(candidate):
            return fit_boosted_models([self], [candidate], seed)[0][0]
        estimator = candidate.estimator(seed)
        with self.cached() as examples_df:
            if (
                isinstance(estimator, GBTClassifier)
                and "maxIter" not in candidate.settings
            ):
                return _boost_with_early_stopping(estimator, examples_df)
            num_tasks = self.tasks(candidate)
            return estimator.fit(
                examples_df.coalesce(num_tasks)
                if num_tasks < self.partitions
                else examples_df
            )


def supports_joint_boosting(candidate: Candidate) -> bool:
    """Return whether :func:`fit_boosted_models` can fit the candidate."""
    estimator = candidate.estimator()
    return isinstance(estimator, GBTClassifier) and can_share_passes(estimator)


def max_concurrent_jobs(spark: SparkSession, tasks_per_job: int) -> int:
    """Return the number of concurrent jobs needed to saturate the cluster, capped at ``MAX_CONCURRENT_JOBS``."""
    return min(
        math.ceil(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism / tasks_per_job
        ),
        MAX_CONCURRENT_JOBS,
    )


class JointBoostingTrainer(ExitStack):
    """Fits gradient-boosted candidates on multiple training sets and unpersists any remaining binned examples on exit.

    Each batch of ``batch_size`` sets shares its passes over the data. By default, batches are as large as capacity allows.
    """

    def __init__(
        self,
        training_sets: Sequence[TrainingSet],
        candidates: Sequence[Candidate],
        seed: int = SEED,
        batch_size: int | None = None,
    ) -> None:
        super().__init__()
        self._spark = training_sets[0].examples.sparkSession
        self._sets = training_sets
        self._seed = seed
        self._settings = [
            (candidate.estimator(seed), "maxIter" not in candidate.settings)
            for candidate in candidates
        ]
        self._cores = self._spark.sparkContext.defaultParallelism
        self._largest = max(dataset.partitions for dataset in training_sets)
        default_batch_size = max(
            1,
            self._cores
            * MOST_PER_TASK
            // (self._largest * ROWS_PER_PARTITION * len(candidates)),
        )
        self._waves = list(
            batched(range(len(training_sets)), batch_size or default_batch_size)
        )
        self._binned: dict[int, BinnedExamples] = {}

    def binned(self, set_index: int) -> BinnedExamples:
        """Return a training set's binned examples. Call this while the set is already cached to avoid recomputing it."""
        if set_index not in self._binned:
            cores_per_set = self._cores // next(
                len(batch) for batch in self._waves if set_index in batch
            )
            with self._sets[set_index].cached() as examples_df:
                self._binned[set_index] = BinnedExamples.of(
                    examples_df, self._seed, len(self._settings), cores_per_set
                )
            self.callback(self._binned[set_index].blocks.unpersist)
        return self._binned[set_index]

    def models(self) -> list[list[GBTClassificationModel]]:
        """Fit all models and return them indexed by training set, then by candidate."""
        models = []
        for batch in self._waves:
            binned_sets = map_concurrently(
                self._spark,
                self.binned,
                batch,
                max(2, max_concurrent_jobs(self._spark, self._largest)),
            )
            models += fit_boosted_trees(self._spark, binned_sets, self._settings)
            for binned_set in binned_sets:
                binned_set.blocks.unpersist()
        return models


def fit_boosted_models(
    training_sets: Sequence[TrainingSet],
    candidates: Sequence[Candidate],
    seed: int = SEED,
    batch_size: int | None = None,
) -> list[list[GBTClassificationModel]]:
    """Fit every candidate with :class:`JointBoostingTrainer` and return one list of models per training set."""
    with JointBoostingTrainer(training_sets, candidates, seed, batch_size) as trainer:
        return trainer.models()


def to_examples(
    df: DataFrame, preprocessor: FeaturePreprocessor, search: int = 0
) -> DataFrame:
    """Convert feature rows to the schema used for oversampling."""
    return df.select(
        lit(search).alias("search"),
        struct(*KEY_COLUMNS).alias("id"),
        col(LABEL).alias("label"),
        preprocessor.numeric_array().alias("vector"),
        "home_college",
    )


def build_training_sets(
    df: DataFrame,
    season: Season,
    subset_filters: Sequence[Column],
    seed: int = SEED,
    share_neighbour_search: bool = False,
) -> list[TrainingSet]:
    """Build one training set per filter from materialized, scaled feature rows.

    Each set's imputation values, scales and synthetic samples are computed from its own rows only,
    which prevents leakage from its validation rows. All sets are computed in shared Spark jobs.

    If the later sets are folds of the first, set ``share_neighbour_search`` to reuse its nearest-neighbour search.
    That search only supplies candidates: each fold still selects from its own rows using its own imputation values.
    """
    subset_ids = array(
        *[when(condition, i) for i, condition in enumerate(subset_filters)]
    )
    subsets_df = df.withColumn("subset", explode(subset_ids)).filter(
        "subset IS NOT NULL"
    )
    subset_counts, preprocessors = run_concurrently(
        df.sparkSession,
        lambda: sorted(
            subsets_df.groupBy("subset").agg(count("*"), F.sum(LABEL)).collect()
        ),
        lambda: FeaturePreprocessor.fitted_per_subset(
            subsets_df, season, len(subset_filters)
        ),
    )
    if len(subset_counts) < len(subset_filters):
        raise EmptyTrainingSetError(
            f"too few training rows in {', '.join(season.training_terms) or 'no term'}"
        )

    original_dfs = [
        to_examples(df.filter(condition), preprocessors[i], i)
        for i, condition in enumerate(subset_filters)
    ]
    example_dfs = [
        subset_df.withColumn("copy_number", lit(0)) for subset_df in original_dfs
    ]
    if season.balance_classes:
        find_neighbours = nearest_neighbours
        if share_neighbour_search:
            find_neighbours = partial(
                fold_neighbours,
                students=df.withColumn("id", struct(*KEY_COLUMNS)),
                preparers=preprocessors,
            )
        smote_df = generate_smote_samples(
            reduce(DataFrame.union, original_dfs),
            seed=seed,
            find_neighbours=find_neighbours,
        )
        synthetic_df = materialize(smote_df.select(*example_dfs[0].columns))
        example_dfs = [
            subset_df.union(synthetic_df.filter(col("search") == i))
            for i, subset_df in enumerate(example_dfs)
        ]
    return [
        _partition_training_set(example_dfs[i], preprocessors[i], size, positives)
        for i, size, positives in subset_counts
    ]


def build_training_set(df: DataFrame, season: Season, seed: int = SEED) -> TrainingSet:
    """Build a single training set from all rows."""
    return build_training_sets(df, season, [lit(True)], seed)[0]


def fit_model(
    df: DataFrame,
    scaler: PlacementScaler,
    season: Season,
    candidate: Candidate | None = None,
    seed: int = SEED,
) -> RetentionModel:
    """Fit a candidate (by default, the season's first model family) on all rows, already transformed by ``scaler``."""
    training_set = build_training_set(df, season, seed)
    return RetentionModel(
        scaler,
        training_set.preparer,
        training_set.fit(candidate or Candidate(season.families[0]), seed),
    )


def _boost_with_early_stopping(
    estimator: GBTClassifier, examples_df: DataFrame
) -> GBTClassificationModel:
    """Add trees until one reduces the total log loss by less than 2 per leaf, a gain that noise could explain.

    Spark stops at the first iteration that fails to improve the validation loss. A holdout set would make that
    stopping point noisy, so the training rows are reused for validation and the tolerance guards against overfitting.
    """
    enable_checkpoints(examples_df.sparkSession)
    tolerance = compute_noise_tolerance(estimator, examples_df.count())
    train_val_df = examples_df.withColumn("watched", explode(lit([False, True])))
    return estimator.fit(
        train_val_df,
        {
            estimator.validationIndicatorCol: "watched",
            estimator.validationTol: tolerance,
        },
    )


def _partition_training_set(
    examples_df: DataFrame,
    preprocessor: FeaturePreprocessor,
    num_rows: int,
    num_positives: int,
) -> TrainingSet:
    """Partition and sort examples by key only, because tree learners sample by partition and row position.

    This ensures the same rows produce the same model on any cluster.
    """
    num_partitions = math.ceil(num_rows / ROWS_PER_PARTITION)
    partitioned_df = examples_df.repartition(num_partitions, "id", "copy_number")
    sorted_df = partitioned_df.sortWithinPartitions(
        xxhash64("id"), "id", "copy_number"
    ).select(
        preprocessor.vector(col("vector")),
        col("label").cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
    )
    return TrainingSet(
        preprocessor,
        sorted_df,
        num_partitions,
        has_both_outcomes=0 < num_positives < num_rows,
    )
