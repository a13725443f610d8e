"""Build the feature table: one row per cohort student and term, with the next-term retention label."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    lit,
    when,
)

from termwise.features import enrolment, placement, registration, support
from termwise.features.attributes import (
    DEMOGRAPHIC_FEATURES,
    COLLEGE_FLAGS,
    PROGRAMME_FLAGS,
    with_flags,
)
from termwise.features.cohort import (
    KEY_COLUMNS,
    award_facts,
    build_cohort,
    find_conflicting_records,
    aggregate_credit_records,
    filter_eligible_rows,
    graduated,
)
from termwise.functions.codes import normalize_columns
from termwise.functions.terms import in_aid_years, in_terms, normalize_terms
from termwise.operators.timeline import along_timeline, current_row_col
from termwise.seasons import SEASONS, Season
from termwise.sources.history import PointInTimeSources
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

LABEL = "retained"
COHORT_TABLES = ("student_terms", "student_degrees")
REGISTRATION_TABLES = ("registrations", "class_sections")


@dataclass(frozen=True)
class _HistorySource:
    """A timeline source: its table, how it is aggregated into facts, and the features derived from them.

    ``bears_on`` optionally builds a predicate that prefilters the table to the rows relevant to the given terms.
    ``facts`` is called with those rows, followed by the ``side_tables``.
    """

    name: str
    table: str
    facts: Callable[..., DataFrame]
    features: Mapping[str, Callable[[], Column]]
    bears_on: Callable[[Sequence[str]], Column] | None = None
    side_tables: tuple[str, ...] = ()

    def facts_for(self, sources: Sources, terms: Sequence[str] | None) -> DataFrame:
        df = sources[self.table]
        df = (
            df.filter(self.bears_on(terms))
            if self.bears_on and terms is not None
            else df
        )
        return self.facts(df, *[sources[name] for name in self.side_tables])


def get_panel_columns(season: Season) -> list[str]:
    """Return the columns of a season's feature table, in order."""
    return [
        *KEY_COLUMNS,
        season.gpa_column,
        LABEL,
        "new_student",
        "ptest_exists",
        *placement.PLACEMENT_TESTS,
        "count_tests",
        "test_waiver",
        "home_college",
        *COLLEGE_FLAGS,
        "first_reg",
        *DEMOGRAPHIC_FEATURES,
        *PROGRAMME_FLAGS,
        "ever_early_college",
        "athletic_indicator",
        "pell_eligible",
        *(["gateway_bridge"] if season.gateway_bridge_feature else []),
    ]


def load_cohort_rows(
    sources: Sources,
    seasons: Sequence[Season] = SEASONS,
    terms: Iterable[str] | None = None,
    quarantine: Workspace | None = None,
) -> DataFrame:
    """Load the cohort, with its credit row columns, for ``terms`` (by default, all of the seasons' terms).

    Student-terms with conflicting rows are always excluded. If a workspace is given, they are also
    written to its ``conflicts`` quarantine.
    """
    sources.check(COHORT_TABLES)
    terms = (
        [term for season in seasons for term in season.terms]
        if terms is None
        else terms
    )
    return build_cohort(
        _load_credit_records(sources, seasons, terms, quarantine),
        sources["student_degrees"],
        seasons,
    )


def with_history_features(
    df: DataFrame,
    sources: Sources,
    names: Collection[str],
    seasons: Sequence[Season] = SEASONS,
    terms: Sequence[str] | None = None,
) -> DataFrame:
    """Add the features in ``names`` that derive from student history, reading only the tables they need.

    Passing the ``terms`` that the rows belong to lets some scans skip other years.
    """
    history_sources = _get_history_sources(sources, names, seasons)
    if not history_sources:
        return df
    sources.check(
        name
        for source in history_sources
        for name in (source.table, *source.side_tables)
    )
    facts = {
        source.name: source.facts_for(sources, terms) for source in history_sources
    }
    builders = {
        name: builder
        for source in history_sources
        for name, builder in source.features.items()
    }
    return along_timeline(
        df, facts, {name: builders[name]() for name in names if name in builders}
    )


def build_feature_panel(
    sources: Sources,
    season: Season,
    terms: Iterable[str] | None = None,
    columns: Sequence[str] | None = None,
    quarantine: Workspace | None = None,
) -> DataFrame:
    """Build a season's feature table.

    Args:
        sources: The student records. Only the tables needed for the requested columns are read.
        season: The terms and settings. If hindsight is disabled, the cohort and features use point-in-time data
            from just before each term starts, so its graduates are kept. Only the label uses current data.
        terms: A subset of the season's terms; all by default. History from other terms is still used.
        columns: The columns to return; :func:`get_panel_columns` by default.
        quarantine: Optional workspace in which to quarantine conflicting student-terms.
    """
    terms = season.terms if terms is None else normalize_terms(terms)
    columns = columns or get_panel_columns(season)
    if season.hindsight:
        return _build_panel(sources, season, terms, columns, quarantine)

    def explode_by_term(df: DataFrame, id_col: str, available_at: Column) -> DataFrame:
        """Create a point-in-time copy of the rows for each term, prefixing the student id with the term."""

        def is_visible_in(term: str) -> Column:
            # A registration affects only its own term, so it is not replicated to other terms.
            is_relevant = (
                in_terms("term", [term]) if id_col == "colleague_id" else lit(True)
            )
            return is_relevant & (available_at <= season.eve_of(term))

        prefixed_ids = [
            when(is_visible_in(term), concat(lit(term), id_col)) for term in terms
        ]
        return df.withColumn(
            id_col, explode(array_compact(array(*prefixed_ids).cast("array<string>")))
        )

    feature_cols = list(
        dict.fromkeys(
            name for name in (*KEY_COLUMNS, "term_order", *columns) if name != LABEL
        )
    )
    prefix_matches_term = col("student_id").startswith(col("start_term"))
    prefixed_df = _build_panel(
        PointInTimeSources(sources, explode_by_term),
        season,
        terms,
        feature_cols,
        quarantine,
        prefix_matches_term,
    )
    panel_df = prefixed_df.withColumn(
        "student_id", expr("substring(student_id, length(start_term) + 1)")
    )
    return with_history_features(
        panel_df, sources, {LABEL} & set(columns), [season]
    ).select(*columns)


def _build_panel(
    sources: Sources,
    season: Season,
    terms: Sequence[str],
    columns: Sequence[str],
    quarantine: Workspace | None,
    row_filter: Column | bool = True,
) -> DataFrame:
    """Build the panel. Everything but the credit row comes from the timeline, so wide rows are shuffled only there."""
    eligible_df = with_flags(
        filter_eligible_rows(
            _load_credit_records(sources, [season], terms, quarantine).filter(
                lit(row_filter)
            ),
            [season],
        )
    )
    required_cols = {
        *KEY_COLUMNS,
        "term_order",
        "home_college",
        "new_student",
        *columns,
    }
    projected_df = eligible_df.select(
        *[name for name in eligible_df.columns if name in required_cols]
    )
    enriched_df = with_history_features(
        projected_df, sources, [*columns, "graduated"], [season], terms
    )
    return enriched_df.filter("NOT graduated").select(*columns)


def _load_credit_records(
    sources: Sources,
    seasons: Sequence[Season],
    terms: Iterable[str],
    quarantine: Workspace | None,
) -> DataFrame:
    records = aggregate_credit_records(sources.student_terms_to_group(), terms)
    if quarantine:
        records = materialize(records)
        name = "_".join(season.name for season in seasons)
        quarantine.quarantine(f"conflicts/{name}", find_conflicting_records(records))
    return records


def _get_history_sources(
    sources: Sources, names: Collection[str], seasons: Sequence[Season]
) -> list[_HistorySource]:
    hindsight = all(season.hindsight for season in seasons)

    def gateway_bridge_in_term() -> Column:
        return support.gateway_bridge_flag(current_row_col("start_term"))

    def gateway_bridge_in_current_term() -> Column:
        return support.gateway_bridge_flag(support.current_term_of(seasons))

    def in_requested_or_current_terms(terms: Sequence[str]) -> Column:
        return in_terms("term", [*terms, *[season.current_term for season in seasons]])

    def build_enrolment_filter(terms: Sequence[str]) -> Column:
        """Build the source row filter. GPA can come from any earlier term; other features need far fewer rows."""
        if "gpa_at_start" in names:
            return lit(True)
        affects_label = (
            enrolment.affects_retention(sources["student_terms"], terms)
            if LABEL in names
            else lit(False)
        )
        if {"early_college_to_date", "ever_early_college"}.isdisjoint(names):
            return affects_label
        return affects_label | enrolment.is_early_college_row()

    def build_registration_facts(log_df: DataFrame, sections: DataFrame) -> DataFrame:
        # Hot section keys in the credit entries are also hot in the full log, which is cheaper to sample.
        offsets = registration.compute_registration_offsets(
            registration.get_credit_registrations(log_df),
            sections,
            normalize_columns(log_df),
        )
        return registration.get_first_registrations(offsets)

    enrolment_features = {
        LABEL: enrolment.retained,
        "gpa_at_start": enrolment.gpa_at_start,
        "early_college_to_date": enrolment.early_college_to_date,
        "ever_early_college": (
            enrolment.ever_early_college
            if hindsight
            else enrolment.early_college_to_date
        ),
    }
    placement_features = {
        **{
            test: partial(placement.best_score_to_date, test)
            for test in placement.PLACEMENT_TESTS
        },
        "ptest_exists": placement.tested_to_date,
        "count_tests": placement.sittings_to_date,
        "test_waiver": placement.waived_to_date,
    }
    aid_features = {"pell_eligible": support.pell_eligible}
    programme_features = {
        "gateway_bridge_in_term": gateway_bridge_in_term,
        "gateway_bridge": (
            gateway_bridge_in_current_term if hindsight else gateway_bridge_in_term
        ),
    }
    registration_features = {"first_reg": registration.first_registration_in_term}
    history_sources = [
        _HistorySource(
            "award", "student_degrees", award_facts, {"graduated": graduated}
        ),
        _HistorySource(
            "registration",
            "registrations",
            build_registration_facts,
            registration_features,
            partial(in_terms, "term"),
            ("class_sections",),
        ),
        _HistorySource(
            "enrolment",
            "student_terms",
            enrolment.enrolment_facts,
            enrolment_features,
            build_enrolment_filter,
        ),
        _HistorySource(
            "placement", "student_tests", placement.placement_facts, placement_features
        ),
        _HistorySource(
            "aid",
            "financial_aid",
            support.aid_facts,
            aid_features,
            partial(in_aid_years, "aid_year"),
        ),
        _HistorySource(
            "programme",
            "service_indicators",
            support.programme_facts,
            programme_features,
            in_requested_or_current_terms,
        ),
    ]
    return [
        source
        for source in history_sources
        if any(name in source.features for name in names)
    ]
