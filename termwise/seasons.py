"""Season-specific configuration for the spring and fall pipelines."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from termwise.functions.codes import code_of
from termwise.functions.terms import normalize_terms
from termwise.functions.tiers import MIXED_POLICY, PERCENTILE_POLICY, TierPolicy


@dataclass(frozen=True)
class Season:
    """Configuration of one season's terms, feature engineering, training and tier assignment.

    Attributes:
        name: Prefix of the season's snapshots, models and reports.
        training_terms: Completed terms with known outcomes. Blank entries are ignored.
        current_term: The term to score.
        gpa_column: ``gpa_at_start`` for the previous term's GPA, or
            ``gpa_cumulative`` for the term's own GPA, which is final only once the term has ended.
        families: Classifier families on the leaderboard. The first is the default.
        policy: Tier cutoffs for each college.
        eve: The (month, day) of the as-of date in a term's year, before any of its classes start.
        excluded_plans: Academic plans excluded from the cohort. If non-empty, null plans are also excluded.
        gateway_bridge_feature: Whether the feature table includes the Gateway/Bridge programme flag.
        scale_with_current_term: Whether test scores are scaled across all terms together.
            Otherwise the training terms and the current term are scaled separately.
        standardise_inputs: Whether numeric features are standardised to z-scores.
        college_input: Whether the home college is included as a categorical feature.
        rare_college_share: Colleges below this fraction of the training rows, mostly free-text
            noise, share one indicator column. Every other college has its own.
        balance_classes: Whether training oversamples the minority class with synthetic rows.
        tuned_family: The family to tune, or ``None`` for the best one on the leaderboard.
        tuning_folds: Number of cross-validation folds for hyperparameter tuning.
        hindsight: Whether features use current records rather than point-in-time records
            from each term's as-of date.
    """

    name: str
    training_terms: tuple[str, ...]
    current_term: str
    gpa_column: str
    families: tuple[str, ...]
    policy: TierPolicy
    eve: tuple[int, int]
    excluded_plans: tuple[str, ...] = ()
    gateway_bridge_feature: bool = False
    scale_with_current_term: bool = False
    standardise_inputs: bool = False
    college_input: bool = False
    rare_college_share: float = 0.001
    balance_classes: bool = False
    tuned_family: str | None = None
    tuning_folds: int = 10
    hindsight: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "training_terms", normalize_terms(self.training_terms))
        object.__setattr__(self, "current_term", code_of(self.current_term))
        if self.current_term in self.training_terms:
            raise ValueError(
                f"{self.current_term} cannot be both the current term and a training term"
            )

    @property
    def terms(self) -> tuple[str, ...]:
        """The training terms and the current term."""
        return normalize_terms([*self.training_terms, self.current_term])

    def eve_of(self, term: str) -> date:
        """Return the term's as-of date: the last day whose records count as available at term start."""
        return date(int(term[:4]), *self.eve)

    def with_terms(
        self,
        training_terms: Iterable[str] | None = None,
        current_term: str | None = None,
    ) -> Season:
        """Return a copy of this configuration with different terms, such as next year's."""
        return replace(
            self,
            training_terms=(
                self.training_terms if training_terms is None else tuple(training_terms)
            ),
            current_term=self.current_term if current_term is None else current_term,
        )

    def without_hindsight(self) -> Season:
        """Return a copy that builds point-in-time features from only the data available at each term's start."""
        return replace(self, hindsight=False, gpa_column="gpa_at_start")


SPRING = Season(
    name="spring",
    training_terms=("2020SP", "2021SP", "2022SP"),
    current_term="2023SP",
    gpa_column="gpa_at_start",
    families=(
        "logistic",
        "naive_bayes",
        "decision_tree",
        "random_forest",
        "boosted_trees",
    ),
    policy=PERCENTILE_POLICY,
    eve=(1, 10),
    excluded_plans=("Communications Technology-AAS", "Electric Construction Tech-AAS"),
    gateway_bridge_feature=True,
    scale_with_current_term=True,
    standardise_inputs=True,
)

FALL = Season(
    name="fall",
    training_terms=("2018FA", "2019FA", "2020FA", "2021FA"),
    current_term="2022FA",
    gpa_column="gpa_cumulative",
    families=("boosted_trees", "random_forest"),
    policy=MIXED_POLICY,
    eve=(8, 19),
    college_input=True,
    balance_classes=True,
    tuned_family="boosted_trees",
    tuning_folds=5,
)

SEASONS = (SPRING, FALL)
