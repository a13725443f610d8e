"""Fitted preprocessing steps that turn the feature table into classifier input. Both are saved with the model.

These steps use plain column expressions because Spark's ``StandardScaler`` divides by the sample
standard deviation and cannot skip nulls, and its ``Imputer`` fails on all-null columns.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, count, desc, expr, lit

from termwise.features.cohort import KEY_COLUMNS
from termwise.features.panel import LABEL, build_feature_panel, get_panel_columns
from termwise.features.placement import (
    BEST_SCORE,
    SCALED_COLUMNS,
    PLACEMENT_TESTS,
    with_z_scores,
)
from termwise.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
)
from termwise.operators.ranking import with_running_totals, top_n_per_group
from termwise.operators.skew import lookup_join
from termwise.seasons import Season
from termwise.sources.scratch import materialize
from termwise.sources.storage import Location
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

FEATURES = "features"
SCALER_FILE = "scaler.json"
PREPARER_FILE = "preparer.json"

# Columns excluded from the numeric features. Placement tests are represented by their highest z-score.
NON_INPUT_COLUMNS = (
    *KEY_COLUMNS,
    "home_college",
    "gateway_bridge",
    *PLACEMENT_TESTS,
    *SCALED_COLUMNS,
)
# Numeric features that are not binary flags.
CONTINUOUS_COLUMNS = (
    "gpa_at_start",
    "gpa_cumulative",
    "count_tests",
    "first_reg",
    "age",
    BEST_SCORE,
)

EMPTY_MOMENTS = Moments(mean=0.0, std=0.0, filled_share=0.0)


def input_columns(season: Season) -> list[str]:
    """Return the numeric feature columns of a season's model, in order."""
    return [
        name
        for name in (*get_panel_columns(season), BEST_SCORE)
        if name not in (LABEL, *NON_INPUT_COLUMNS)
    ]


def model_columns(season: Season) -> list[str]:
    """Return the feature table columns required for training."""
    return [name for name in get_panel_columns(season) if name != "gateway_bridge"]


class _JsonPersistable:
    """Mixin that saves and loads a small dataclass of fitted parameters as a single JSON file."""

    def save(self, file: Location) -> None:
        """Write the fitted parameters as JSON."""
        file.write(json.dumps(asdict(self)))

    @classmethod
    def load(cls, file: Location) -> Self:
        """Load an instance written by :meth:`save`."""
        return cls(**json.loads(file.first_line()))


@dataclass(frozen=True)
class PlacementScaler(_JsonPersistable):
    """Scaler holding the mean and population standard deviation of each placement test with at least one score."""

    means: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fitted_to(cls, df: DataFrame) -> PlacementScaler:
        """Fit a scaler on the given feature rows."""
        moments = compute_moments(df, list(PLACEMENT_TESTS))
        return cls(
            {test: moments[test].mean for test in moments},
            {test: moments[test].std for test in moments},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a z-score column for each test, and their maximum as ``max_placement_score``."""
        means, stddevs = (
            [_double_literal(stats.get(test)) for test in PLACEMENT_TESTS]
            for stats in (self.means, self.spreads)
        )
        return with_z_scores(df, means, stddevs)


@dataclass(frozen=True)
class FeaturePreprocessor(_JsonPersistable):
    """Imputes, standardises and encodes scaled feature rows into a classifier's ``features`` vector.

    Attributes:
        fills: The imputation value of each numeric feature, in order: its training mean, or 0 if it was all null.
        scales: The standard deviation of each feature to standardise. Zero-variance features are set to 0.
        colleges: The training row count of each one-hot encoded college, in :func:`build_college_index`
            order. Rare and unseen colleges share a final indicator. Often empty.
    """

    fills: dict[str, float]
    scales: dict[str, float]
    colleges: dict[str, int]

    @classmethod
    def fitted_to(
        cls, df: DataFrame, season: Season, college_index_df: DataFrame | None = None
    ) -> FeaturePreprocessor:
        """Fit a preprocessor on training rows using the season's settings, reusing their college index if provided."""
        subset_index_df = (
            None
            if college_index_df is None
            else college_index_df.withColumn("subset", lit(0))
        )
        return cls.fitted_per_subset(
            df.withColumn("subset", lit(0)), season, 1, subset_index_df
        )[0]

    @classmethod
    def fitted_per_subset(
        cls,
        df: DataFrame,
        season: Season,
        num_subsets: int,
        college_index_df: DataFrame | None = None,
    ) -> list[FeaturePreprocessor]:
        """Fit one preprocessor per value of the zero-based ``subset`` column, all in a single pass."""
        feature_cols = input_columns(season)
        cols_to_scale = [
            name
            for name in feature_cols
            if season.standardise_inputs and name in CONTINUOUS_COLUMNS
        ]
        moments_by_subset = compute_moments_by_group(df, feature_cols, col("subset"))
        colleges_by_subset = defaultdict(dict)
        if season.college_input:
            college_index_df = (
                build_college_index(df, ["subset"])
                if college_index_df is None
                else college_index_df
            )
            colleges_by_subset = _select_frequent_colleges(
                college_index_df, season.rare_college_share
            )

        def build_preprocessor(subset: int) -> FeaturePreprocessor:
            moments = {
                name: moments_by_subset[subset].get(name, EMPTY_MOMENTS)
                for name in feature_cols
            }
            # Mean imputation reduces the variance in proportion to the fraction of imputed rows.
            scales = {
                name: moments[name].std * math.sqrt(moments[name].filled_share)
                for name in cols_to_scale
            }
            return cls(
                {name: moments[name].mean for name in feature_cols},
                scales,
                colleges_by_subset[subset],
            )

        return [build_preprocessor(subset) for subset in range(num_subsets)]

    @property
    def feature_names(self) -> list[str]:
        """The name of each element of the ``features`` vector, in order."""
        colleges = [*self.colleges, "other"] if self.colleges else []
        return [*self.fills, *[f"home_college={college}" for college in colleges]]

    def numeric_inputs(self) -> dict[str, str]:
        """Return the SQL expression that preprocesses each numeric feature, keyed by column name."""

        def build_feature_sql(name: str) -> str:
            mean_literal = _double_literal(self.fills[name])
            imputed_sql = f"coalesce(CAST({name} AS DOUBLE), {mean_literal})"
            if name not in self.scales:
                return imputed_sql
            return (
                f"({imputed_sql} - {mean_literal}) / {_double_literal(self.scales[name])}"
                if self.scales[name]
                else "0D"
            )

        return {name: build_feature_sql(name) for name in self.fills}

    def numeric_array(self) -> Column:
        """Return the preprocessed numeric features as an array column."""
        return expr(f"array({', '.join(self.numeric_inputs().values())})")

    def filled_college(self) -> Column:
        """Return ``home_college`` with nulls replaced by the most frequent college."""
        return coalesce(
            "home_college", lit(max(self.colleges, key=self.colleges.get, default=None))
        )

    def vector(self, feature_array: Column) -> Column:
        """Assemble the ``features`` vector from a numeric array and any one-hot college indicators."""
        if self.colleges:
            college = self.filled_college()
            indicators = [
                *[college == name for name in self.colleges],
                ~college.isin(*self.colleges),
            ]
            feature_array = concat(
                feature_array, array(*indicators).cast("array<double>")
            )
        return array_to_vector(feature_array).alias(
            FEATURES, metadata={"ml_attr": {"num_attrs": len(self.feature_names)}}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector."""
        return df.select("*", self.vector(self.numeric_array()))


@dataclass(frozen=True)
class ScaledPanel:
    """A season's materialized feature table and the scaler used to train its model."""

    features: DataFrame
    scaler: PlacementScaler
    season: Season

    @classmethod
    def build(
        cls,
        sources: Sources,
        season: Season,
        columns: Sequence[str] | None = None,
        quarantine: Workspace | None = None,
    ) -> ScaledPanel:
        """Build and materialize the feature table, then fit the scaler."""
        features_df = materialize(
            build_feature_panel(sources, season, columns=columns, quarantine=quarantine)
        )
        scaler_terms = (
            season.terms if season.scale_with_current_term else season.training_terms
        )
        return cls(
            features_df,
            PlacementScaler.fitted_to(filter_by_terms(features_df, scaler_terms)),
            season,
        )

    def training_rows(self) -> DataFrame:
        """Return the training terms' rows with z-scores added."""
        return self.scaler.transform(
            filter_by_terms(self.features, self.season.training_terms)
        )

    def current_features(self) -> DataFrame:
        """Return the current term's unscaled rows."""
        return filter_by_terms(self.features, [self.season.current_term])

    def current_rows(self) -> DataFrame:
        """Return the current term's rows with z-scores added."""
        current_df = self.current_features()
        scaler = (
            self.scaler
            if self.season.scale_with_current_term
            else PlacementScaler.fitted_to(current_df)
        )
        return scaler.transform(current_df)


def filter_by_terms(df: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return the rows whose ``start_term`` is in ``terms``."""
    return df.filter(col("start_term").isin(*terms))


def build_college_index(
    train_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each college's zero-based ``college_index`` in code point order, its ``students`` count and their ``share``.

    Free text in the college column makes its cardinality grow with the data, so the index stays a DataFrame.
    """
    grouped = train_df.filter("home_college IS NOT NULL").groupBy(
        *group_cols, "home_college"
    )
    counts_df = grouped.agg(count("*").alias("students"), lit(1).alias("colleges"))
    return with_running_totals(
        counts_df, group_cols, ["home_college"], ["students", "colleges"]
    ).selectExpr(
        *group_cols,
        "home_college",
        "int(colleges_before) AS college_index",
        "students",
        "students / students_total AS share",
    )


def with_college_index(df: DataFrame, college_index_df: DataFrame) -> DataFrame:
    """Add ``college_index`` from a :func:`build_college_index` table. Unmatched colleges get the next unused index."""
    lookup_df = college_index_df.select("home_college", "college_index")
    return lookup_join(df, lookup_df, ["home_college"], spread_by=KEY_COLUMNS).fillna(
        college_index_df.count(), "college_index"
    )


def _select_frequent_colleges(
    college_index_df: DataFrame, min_share: float
) -> dict[int, dict[str, int]]:
    """Return row counts per subset for the colleges whose share is at least ``min_share``.

    The most frequent college is always included, and each subset has at most 1 / ``min_share`` entries.
    """
    most_frequent_df = top_n_per_group(
        college_index_df, ["subset"], [desc("students"), "college_index"], 1, "place"
    ).drop("place")
    selected_df = college_index_df.filter(col("share") >= min_share).union(
        most_frequent_df
    )
    colleges_by_subset = defaultdict(dict)
    for row in sorted(selected_df.collect(), key=lambda row: row.college_index):
        colleges_by_subset[row.subset][row.home_college] = row.students
    return colleges_by_subset


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"
