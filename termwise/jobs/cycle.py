"""End-to-end pipeline for one term, from raw tables to published tiers and their evaluation."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from termwise.features.panel import LABEL
from termwise.functions.tiers import TIER_1, TIER_2, TIER_3
from termwise.jobs import publish, snapshot
from termwise.jobs.evaluate import (
    WAITING,
    load_actual_outcomes,
    get_outcome_status,
    with_actuals,
)
from termwise.jobs.score import score_and_tier
from termwise.jobs.train import Search, train, train_starter_from_snapshot
from termwise.models.preparation import ScaledPanel
from termwise.models.scoring import RetentionModel, find_latest_version
from termwise.operators.metrics import Tally
from termwise.seasons import Season
from termwise.sources.schemas import RECORD_SCHEMAS
from termwise.sources.scratch import materialize
from termwise.sources.storage import Location
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace


@dataclass(frozen=True)
class TermCycle:
    """Resumable pipeline for one term and run date.

    Stages share data only through the workspace, and each writes a completion marker. Rerunning
    after an interruption skips completed stages and gives the same result as an uninterrupted run.
    Evaluation is not marked complete until the next term has enrolments, so a later run retries it.
    Without a ``search``, the season's first classifier family is fitted once.
    """

    sources: Sources
    season: Season
    workspace: Workspace
    search: Search | None = None

    def run(self) -> DataFrame:
        """Run the incomplete stages and return tier and outcome counts per college."""
        self.sources.check(RECORD_SCHEMAS)
        self._check_settings()
        for stage in (
            self.build_features,
            self.train_model,
            self.score_students,
            self.publish_tiers,
            self.evaluate,
        ):
            completion_marker = self._folder / f"_{stage.__name__}.done"
            if not completion_marker.exists():
                stage()
                if stage != self.evaluate or not self._is_waiting():
                    completion_marker.create()
        return self.workspace.report(f"{self._topic}/colleges")

    def build_features(self) -> None:
        """Write the training snapshot and save the current term's features."""
        columns = snapshot.scoring_columns(self.season)
        panel = ScaledPanel.build(
            self.sources, self.season, columns, quarantine=self.workspace
        )
        snapshot.write_training_snapshot(panel, self.workspace)
        self._store("features", panel.current_features())

    def train_model(self) -> None:
        """Train from the snapshot, save the model and record its version for this run."""
        if self.search:
            train(self.workspace, self.season, self.search)
        else:
            train_starter_from_snapshot(self.workspace, self.season)
        version = find_latest_version(self.workspace, self.season)
        self._model_note.write(
            version.path.removeprefix(self.workspace.folder.path).lstrip("/")
        )

    def score_students(self) -> None:
        """Score and tier the current term with this run's model version, and write the scored snapshot."""
        model = RetentionModel.load(
            self.workspace.folder / self._model_note.first_line()
        )
        rescale = not self.season.scale_with_current_term
        self._store(
            "tiers",
            score_and_tier(self._stored("features"), model, self.season, rescale),
        )
        snapshot.scored_snapshots(self.workspace, self.season).write(
            self._stored("tiers"), self.workspace.run_date
        )

    def publish_tiers(self) -> None:
        """Overwrite the term's published rows, unless an earlier attempt of this run already did."""
        term = self.season.current_term
        run_id = f"cycle {term} {self.workspace.run_date}"
        self.workspace.published.start_from(self.sources["published_scores"])
        if not self.workspace.published.was_replaced_by(run_id):
            publish.replace_terms(
                self._stored("tiers"), [term], self.workspace, term, run=run_id
            )

    def evaluate(self) -> None:
        """Write evaluation reports using the latest outcomes. Metrics are skipped while the term is ``waiting``."""
        outcomes_df = load_actual_outcomes(
            self.sources, [self.season], terms=[self.season.current_term]
        )
        tiered_df = materialize(with_actuals(self._stored("tiers"), outcomes_df))
        reports = {
            "colleges": _summarize_by_college(tiered_df),
            "status": get_outcome_status(tiered_df, self.sources),
        }
        self.workspace.write_reports(self._topic, reports)
        if not self._is_waiting():
            score_counts = Tally.of(tiered_df, ["start_term"])
            self.workspace.write_reports(
                self._topic,
                {
                    "metrics": score_counts.metrics(),
                    "calibration": score_counts.calibration(),
                },
            )

    def _is_waiting(self) -> bool:
        return any(
            row.status == WAITING
            for row in self.workspace.report(f"{self._topic}/status").collect()
        )

    @property
    def _model_note(self) -> Location:
        return self._folder / "_model.txt"

    @property
    def _folder(self) -> Location:
        return self.workspace.dated("cycles", f"{self.season.current_term}/progress")

    @property
    def _topic(self) -> str:
        return f"cycle/{self.season.current_term}"

    def _check_settings(self) -> None:
        """Refuse to finish a run with other settings than it was started with."""
        settings = json.dumps(
            [asdict(self.season), self.search and asdict(self.search)], sort_keys=True
        )
        settings_file = self._folder / "_settings.json"
        if not settings_file.exists():
            settings_file.create(settings)
        elif settings_file.first_line() != settings:
            raise ValueError(
                f"{self._folder.path} was started with other settings; use another run date or workspace"
            )

    def _store(self, name: str, df: DataFrame) -> None:
        self.workspace.store("cycles", f"{self.season.current_term}/{name}", df)

    def _stored(self, name: str) -> DataFrame:
        return self.workspace.stored("cycles", f"{self.season.current_term}/{name}")


def _summarize_by_college(tiered_df: DataFrame) -> DataFrame:
    is_retained = col(LABEL) == 1
    tier = col("tier")
    conditions = {
        "forced": col("gateway_bridge") == 1,
        "retained_count": is_retained,
        "tier_1": tier == TIER_1,
        "tier_2": tier == TIER_2,
        "tier_3": tier == TIER_3,
        "tier_1_retained": (tier == TIER_1) & is_retained,
        "tier_3_retained": (tier == TIER_3) & is_retained,
    }
    return tiered_df.groupBy("home_college").agg(
        count("*").alias("students"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
