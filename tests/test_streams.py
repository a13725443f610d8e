"""Tests that streaming results match batch results regardless of file arrival order or restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from termwise.plans import features_sql, streams, streams_sql
from termwise.sources.commits import BatchLog, CommitLog
from termwise.sources.schemas import SCHEMAS
from termwise.streaming.runner import Pace
from tests.support import (
    Stopped,
    append_rows,
    assert_matches_sql,
    make_enrolment,
    to_load_log_row,
    read_rows,
    write_tables,
)


@pytest.fixture
def run_with_a_stop(spark, messy_dir, tmp_path, workspace, monkeypatch):
    """Stream a table in three parts, inject a failure between a batch's write and its checkpoint, then restart."""

    def run(query, streamed_table):
        data_dir = str(tmp_path / "data")
        rows = read_rows(messy_dir, streamed_table)[::-1]
        for name in SCHEMAS:
            append_rows(
                data_dir,
                name,
                rows[0::3] if name == streamed_table else read_rows(messy_dir, name),
            )
        options = {"workspace": workspace, "pace": Pace(files_per_batch=1)}
        query(spark, data_dir, **options)

        append_rows(data_dir, streamed_table, rows[1::3])
        append_rows(data_dir, streamed_table, rows[2::3])
        original_write = CommitLog.write

        def write_then_fail(*args):
            original_write(*args)
            raise Stopped

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(CommitLog, "write", write_then_fail)
            query(spark, data_dir, **options)
        return query(spark, data_dir, **options)

    return run


@pytest.mark.parametrize(
    ("query", "streamed", "sql"),
    [
        (
            streams.stream_first_registration,
            "registrations",
            features_sql.FIRST_REGISTRATION,
        ),
        (
            streams.stream_unscored_registrants,
            "registrations",
            streams_sql.UNSCORED_REGISTRANTS,
        ),
        (
            streams.stream_best_test_scores,
            "student_tests",
            streams_sql.BEST_TEST_SCORES,
        ),
        (
            streams.stream_first_scores,
            "score_snapshots",
            streams_sql.FIRST_AND_LAST_SCORES,
        ),
        (streams.stream_outcome_monitor, "student_terms", streams_sql.RETURNS_BY_TIER),
        (
            streams.stream_cohort_roster,
            "student_term_loads",
            streams_sql.CURRENT_ROSTER,
        ),
    ],
    ids=[
        "first_registration",
        "unscored_registrants",
        "best_test_scores",
        "first_scores",
        "outcome_monitor",
        "roster",
    ],
)
def test_restarted_stream_matches_batch_result(
    run_with_a_stop, messy_dir, query, streamed, sql
):
    assert_matches_sql(run_with_a_stop(query, streamed), sql, messy_dir)


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, tiny_dir):
    original_conf = spark.conf.getAll
    streams.stream_first_scores(spark, tiny_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_outcome_monitor_micro_batch_reads_only_newly_returned_students_and_previous_counts(
    spark, tmp_path, workspace, monkeypatch
):
    student_ids = [str(i) for i in range(30)]
    scores = [
        (student_id, "2022FA", workspace.run_date, None, 0.5)
        for student_id in student_ids
    ]
    data_dir = write_tables(tmp_path / "data", score_snapshots=scores)
    rows_read = {}
    original_add = BatchLog.add

    def spy_add(log, df, batch_id):
        rows_read[batch_id] = sum(
            spark.read.parquet(file).count() for file in df.inputFiles()
        )
        original_add(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "add", spy_add)
    for returned_count in (20, 23):
        append_rows(
            data_dir,
            "student_terms",
            [
                make_enrolment(student_id, "2023SP")
                for student_id in ["other", *student_ids[:returned_count]]
            ],
        )
        assert (
            streams.stream_outcome_monitor(spark, data_dir, workspace=workspace)
            .first()
            .returned
            == returned_count
        )
    assert rows_read[1] == 3 + 1


def test_roster_applies_inserts_updates_and_deletes_and_ignores_stale_versions(
    spark, tmp_path, workspace
):
    data_dir = write_tables(tmp_path / "data")

    def get_roster_after(*versions):
        rows = [
            to_load_log_row(
                make_enrolment(student_id, "2023SP", **overrides),
                datetime(2023, 1, day),
            )
            for student_id, day, overrides in versions
        ]
        append_rows(data_dir, "student_term_loads", rows)
        roster_df = streams.stream_cohort_roster(spark, data_dir, workspace=workspace)
        return {
            row.student_id: (row.home_college, row.loaded_on)
            for row in roster_df.collect()
        }

    assert (
        len(get_roster_after(("moves", 5, {}), ("leaves", 5, {}), ("conflicts", 5, {})))
        == 3
    )
    after_updates = get_roster_after(
        ("moves", 9, {"home_college": "da"}), ("leaves", 9, {"enrolled": "No"})
    )
    assert after_updates == {
        "moves": ("DA", date(2023, 1, 9)),
        "conflicts": ("HW", date(2023, 1, 5)),
    }
    after_late_data = get_roster_after(
        ("moves", 7, {}), ("leaves", 7, {}), ("conflicts", 5, {"gender": "Male"})
    )
    assert after_late_data == {"moves": after_updates["moves"]}
