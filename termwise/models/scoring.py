"""Scoring, persistence and version lookup for a fitted model and its preprocessing steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.classification import (
    ClassificationModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from termwise.functions.scores import SCORE_DECIMALS, predicted_label
from termwise.models.preparation import (
    FEATURES,
    PREPARER_FILE,
    SCALER_FILE,
    FeaturePreprocessor,
    PlacementScaler,
)
from termwise.seasons import Season
from termwise.sources.commits import CommitLog
from termwise.sources.storage import Location
from termwise.sources.workspace import Workspace

CLASSIFIER_TYPE_FILE = "classifier_type.txt"


def with_probability(
    df: DataFrame, classifier: ClassificationModel, output_col: str
) -> DataFrame:
    """Add the classifier's retention probability to a DataFrame with a ``features`` column.

    A support vector machine does not output probabilities, so a sigmoid is applied to its margin instead.
    This preserves its ranking and predictions, which is sufficient for a leaderboard but not for publishing.
    """
    if isinstance(classifier, ProbabilisticClassificationModel):
        probability = vector_to_array("probability")[1]
    else:
        probability = 1 / (1 + exp(-vector_to_array("rawPrediction")[1]))
    return (
        classifier.transform(df)
        .withColumn(output_col, probability)
        .drop("rawPrediction", "probability", "prediction")
    )


@dataclass(frozen=True)
class RetentionModel:
    """The fitted scaler, preprocessor and classifier used to score rows of the feature table."""

    scaler: PlacementScaler
    preparer: FeaturePreprocessor
    classifier: ClassificationModel

    def with_probability(
        self, df: DataFrame, output_col: str, rescale: bool = False
    ) -> DataFrame:
        """Add the placement test z-scores and the unrounded retention probability.

        With ``rescale``, the scaler is refitted on ``df`` instead of using the saved statistics,
        so a student's score also depends on the other rows in the batch.
        """
        return self._with_probability(self._scaled(df, rescale), output_col)

    def score(self, df: DataFrame, rescale: bool = False) -> DataFrame:
        """Add ``score_1`` (the probability rounded to four decimals), its complement ``score_0`` and the predicted ``label``."""
        return self.score_scaled(self._scaled(df, rescale))

    def score_scaled(self, scaled_df: DataFrame) -> DataFrame:
        """Add the same scores as :meth:`score` to rows that already have z-scores, such as snapshot rows."""
        score = F.round("_probability", SCORE_DECIMALS)
        scored_df = self._with_probability(scaled_df, "_probability").withColumns(
            {
                "label": predicted_label(score),
                "score_0": F.round(1 - score, SCORE_DECIMALS),
                "score_1": score,
            }
        )
        return scored_df.drop("_probability")

    def save(self, model_dir: Location) -> None:
        """Save the classifier, scaler and preprocessor to a new directory."""
        self.classifier.save(model_dir.path)
        self.scaler.save(model_dir / SCALER_FILE)
        self.preparer.save(model_dir / PREPARER_FILE)
        (model_dir / CLASSIFIER_TYPE_FILE).write(type(self.classifier).__name__)

    @classmethod
    def load(cls, model_dir: Location) -> RetentionModel:
        """Load a model written by :meth:`save`."""
        classifier = getattr(
            classification, (model_dir / CLASSIFIER_TYPE_FILE).first_line()
        ).load(model_dir.path)
        return cls(
            PlacementScaler.load(model_dir / SCALER_FILE),
            FeaturePreprocessor.load(model_dir / PREPARER_FILE),
            classifier,
        )

    def _scaled(self, df: DataFrame, rescale: bool) -> DataFrame:
        return (PlacementScaler.fitted_to(df) if rescale else self.scaler).transform(df)

    def _with_probability(self, scaled_df: DataFrame, output_col: str) -> DataFrame:
        return with_probability(
            self.preparer.transform(scaled_df), self.classifier, output_col
        ).drop(FEATURES)


def save_model(
    model: RetentionModel,
    workspace: Workspace,
    season: Season,
    trial: str | None = None,
) -> RetentionModel:
    """Save a model for the season's current term under the run date, and return the reloaded model.

    A model with a ``trial`` name is saved to a separate directory that scoring jobs do not read.
    """
    commit_log = CommitLog(
        _model_folder(workspace, season, trial) / workspace.run_date.isoformat()
    )
    version_dir = commit_log.next_folder()
    model.save(version_dir)
    commit_log.seal(
        version_dir,
        {"training_terms": season.training_terms, "hindsight": season.hindsight},
    )
    return RetentionModel.load(version_dir)


def find_latest_version(
    workspace: Workspace, season: Season, trial: str | None = None
) -> Location | None:
    """Return the directory of the latest committed model trained on the season's training terms, as of the run date."""
    for date_dir in reversed(_model_folder(workspace, season, trial).children()):
        for version in (
            CommitLog(date_dir).newest_first()
            if date_dir.name <= workspace.run_date.isoformat()
            else ()
        ):
            if set(version.note["training_terms"]) == set(season.training_terms):
                if version.note["hindsight"] != season.hindsight:
                    raise ValueError(
                        f"{version.folder.path} was trained with hindsight={version.note['hindsight']}"
                    )
                return version.folder
    return None


def load_latest_model(
    workspace: Workspace, season: Season, trial: str | None = None
) -> RetentionModel | None:
    """Load the model located by :func:`find_latest_version`, or return ``None`` if there is none."""
    version_dir = find_latest_version(workspace, season, trial)
    return version_dir and RetentionModel.load(version_dir)


def _model_folder(workspace: Workspace, season: Season, trial: str | None) -> Location:
    return (
        workspace.folder
        / (f"trial_models/{trial}" if trial else "models")
        / season.current_term
    )
