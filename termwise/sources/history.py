"""Point-in-time views of student records, reconstructed from the load logs.

A view includes log rows loaded and registrations entered on or before its as-of date. Degrees,
class sections and programme indicators have no load timestamp, so they always reflect current data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rank, to_date, when

from termwise.functions.codes import normalize_code
from termwise.operators.skew import lookup_join
from termwise.sources.schemas import LOAD_LOGS, SCHEMAS
from termwise.sources.scratch import materialize
from termwise.sources.tables import Sources

LOADS_PER_TASK = 200_000
RECORD_KEY = ("student_id", "_term", "_area")

# Filters a table to a point in time, given its student ID column name and each row's arrival date.
AsOfFilter = Callable[[DataFrame, str, Column], DataFrame]


class PointInTimeSources(Sources):
    """A view of the sources restricted by ``as_of_filter``. Degrees are excluded unless ``with_degrees`` is set.

    Degrees are awarded at the end of a term, so a mid-term view must still include that term's graduates.
    """

    def __init__(
        self, sources: Sources, as_of_filter: AsOfFilter, with_degrees: bool = False
    ) -> None:
        super().__init__(sources.spark, sources.folder.path)
        self._today = sources
        self._known = as_of_filter
        self._with_degrees = with_degrees

    @classmethod
    def on(
        cls, sources: Sources, as_of: date, with_degrees: bool = False
    ) -> PointInTimeSources:
        """Return a view of all students as of the given date."""
        return cls(
            sources,
            lambda df, _, arrival_date: df.filter(arrival_date <= as_of),
            with_degrees,
        )

    @classmethod
    def on_each(
        cls, sources: Sources, days: Sequence[date], with_degrees: bool = False
    ) -> dict[date, PointInTimeSources]:
        """Return an :meth:`on` view for each of a few dates, sorting the ``student_terms`` log only once."""
        views = {day: cls.on(sources, day, with_degrees) for day in days}
        flags = {day: f"_latest_{index}" for index, day in enumerate(views)}
        versions_df = materialize(
            _versions_as_of(sources[LOAD_LOGS["student_terms"]], flags)
        )
        for day, view in views.items():
            view._opened["student_terms"] = versions_df.filter(flags[day]).select(
                *SCHEMAS["student_terms"].names
            )
        return views

    @classmethod
    def on_own_days(cls, sources: Sources, days: DataFrame) -> PointInTimeSources:
        """Return a view of the students in ``days``, a materialized table of one as-of ``day`` per ``student_id``."""

        def filter_as_of(
            df: DataFrame, id_column: str, arrival_date: Column
        ) -> DataFrame:
            as_of_df = days.select(col("student_id").alias(id_column), "day")
            return lookup_join(df, as_of_df, [id_column], df.columns).filter(
                arrival_date <= col("day")
            )

        return cls(sources, filter_as_of)

    def student_terms_to_group(self) -> DataFrame:
        """Repartition ``student_terms`` by student and term, deriving the partition count from the row count."""
        df = self["student_terms"]
        return df.repartition(
            _target_partition_count(df), "student_id", normalize_code("term")
        )

    def _read(self, name: str) -> DataFrame:
        if name in LOAD_LOGS:
            df = self._known(
                self._today[LOAD_LOGS[name]], "student_id", to_date("loaded_at")
            )
        elif name == "registrations":
            df = self._known(self._today[name], "colleague_id", to_date("status_date"))
        elif (
            name == "service_indicators"
            or name == "student_degrees"
            and self._with_degrees
        ):
            df = self._known(self._today[name], "student_id", expr("DATE '0001-01-01'"))
        else:
            df = self._today[name].filter(lit(name != "student_degrees"))
        if name == "student_terms":
            df = materialize(_latest_versions(df))
        return df.select(*SCHEMAS[name].names)


def _latest_versions(log_df: DataFrame) -> DataFrame:
    """Return all rows from the latest load of each record key."""
    newest_first = Window.partitionBy(*RECORD_KEY).orderBy(desc("loaded_at"))
    return (
        _repartition_by_record(log_df)
        .withColumn("age", rank().over(newest_first))
        .filter("age = 1")
    )


def _versions_as_of(log_df: DataFrame, flags: dict[date, str]) -> DataFrame:
    """Return each record's latest rows as of each date in ``flags``, with one flag column per date."""
    loaded_at = col("loaded_at")
    load_date = to_date("loaded_at")
    window = Window.partitionBy(*RECORD_KEY)
    latest = {
        name: loaded_at == F.max(when(load_date <= day, loaded_at)).over(window)
        for day, name in flags.items()
    }
    flagged_df = _repartition_by_record(
        log_df.filter(load_date <= max(flags))
    ).withColumns(latest)
    return flagged_df.filter(" OR ".join(latest)).select(*log_df.columns, *latest)


def _repartition_by_record(log_df: DataFrame) -> DataFrame:
    """Repartition the load log by record key.

    The log is so highly compressed that sorting one file split takes gigabytes. The rows are
    therefore shuffled before sorting, with a partition count derived from the row count.
    """
    keyed_df = log_df.withColumns(
        {"_term": normalize_code("term"), "_area": normalize_code("instructional_area")}
    )
    return keyed_df.repartition(_target_partition_count(log_df), *RECORD_KEY)


def _target_partition_count(df: DataFrame) -> int:
    return max(
        math.ceil(df.count() / LOADS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
