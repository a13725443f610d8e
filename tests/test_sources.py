"""Tests for source readers and the tables, snapshots and databases that jobs write."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from termwise import Sources, Workspace
from termwise.plans import records
from termwise.sources.commits import CommitLog, KeyedTable
from termwise.sources.schemas import (
    DOUBLE,
    INT,
    SCHEMAS,
    TEXT,
    SchemaMismatchError,
    build_schema,
)
from termwise.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    create_literal_table,
)
from termwise.sources.snapshots import IncompleteSnapshotError
from tests.support import Stopped, assert_same_rows, make_enrolment, stop, write_tables

NOTES_SCHEMA = build_schema(note=TEXT, score=DOUBLE, remark=TEXT)
JANUARY = date(2023, 1, 13)
FEBRUARY = date(2023, 2, 3)


def make_published_scores_df(spark, *keys):
    rows = [(student_id, term, "50.00", "Tier 2", None) for student_id, term in keys]
    return create_literal_table(spark, rows, SCHEMAS["published_scores"].toDDL())


class TestSources:
    def test_schema_error_reports_missing_and_mistyped_columns(self, spark, tmp_path):
        pq.write_table(
            pa.table({"student_id": [1]}), tmp_path / "student_degrees.parquet"
        )
        with pytest.raises(
            SchemaMismatchError,
            match="student_id is bigint, expected string; column term_order is missing",
        ):
            Sources(spark, tmp_path).check(["student_degrees"])

    def test_table_overrides_are_validated_and_projected_to_schema(
        self, spark, tmp_path
    ):
        degrees_df = create_literal_table(
            spark, [(1, 202203, "01")], "extra int, term_order int, student_id string"
        )
        assert Sources(spark, tmp_path, {"student_degrees": degrees_df})[
            "student_degrees"
        ].collect() == [("01", 202203)]
        with pytest.raises(SchemaMismatchError):
            Sources(spark, tmp_path, {"student_degrees": degrees_df.drop("term_order")})

    def test_missing_published_table_reads_as_empty(self, spark, tmp_path):
        assert Sources(spark, tmp_path)["published_scores"].isEmpty()

    def test_sql_file_parameters_are_safe_from_injection(self, spark, tmp_path):
        rows = [
            make_enrolment("1", "2022FA"),
            make_enrolment("2", "", term_order=0),
            make_enrolment("3", "o'clock", term_order=0),
        ]
        # The SQL injection payload is synthetic test data.
        runs = {
            "twice": ["2022fa", "2022FA "],
            "quoted": ["O'Clock", "x') OR ('1' = '1"],
            "blank": [],
        }
        actual_df = records.sql_file_params(
            spark, write_tables(tmp_path, student_terms=rows), runs=runs
        )
        assert_same_rows(
            actual_df, [("twice", "2022FA", "HW", 1), ("quoted", "O'CLOCK", "HW", 1)]
        )


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in file for file in files
        )

    def test_cluster_without_checkpoint_dir_raises(self):
        mock_spark = Mock()
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(mock_spark)


class TestSnapshots:
    awkward_text = strategies.none() | strategies.text(
        alphabet=' ,"\\\r\n\t#0é課\x00N', max_size=6
    )
    rows = strategies.tuples(
        awkward_text,
        strategies.none() | strategies.floats(allow_nan=False),
        awkward_text,
    )

    @hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
    @given(strategies.lists(rows, min_size=40, max_size=80))
    def test_round_trip_preserves_strings_and_floats(self, spark, rows):
        archive = Workspace(spark).snapshots("notes")
        archive.write(create_literal_table(spark, rows, NOTES_SCHEMA.toDDL()), JANUARY)
        actual_rows = archive.read(NOTES_SCHEMA).drop("run_date").collect()
        assert sorted(map(repr, map(tuple, actual_rows))) == sorted(map(repr, rows))

    def test_overwriting_one_date_preserves_other_dates(self, spark, workspace):
        archive = workspace.snapshots("notes")
        schema_ddl = f"{NOTES_SCHEMA.toDDL()}, run_date date"
        archive.write_runs(
            create_literal_table(
                spark, [("a", 1.0, "", JANUARY), ("b", 2.0, "", FEBRUARY)], schema_ddl
            )
        )
        archive.write_runs(
            create_literal_table(spark, [("c", 3.0, None, FEBRUARY)], schema_ddl)
        )
        assert_same_rows(
            archive.read(NOTES_SCHEMA),
            [("a", 1.0, "", JANUARY), ("c", 3.0, None, FEBRUARY)],
        )
        archive.write(
            create_literal_table(spark, [("d", 4.0, "")], NOTES_SCHEMA.toDDL()), JANUARY
        )
        assert_same_rows(
            archive.read(NOTES_SCHEMA, [JANUARY]), [("d", 4.0, "", JANUARY)]
        )
        assert archive.dates() == [JANUARY, FEBRUARY]

    def test_failed_overwrite_preserves_rows_and_incomplete_snapshot_raises(
        self, spark, workspace
    ):
        archive = workspace.snapshots("notes")
        old_df = create_literal_table(spark, [("a", 1.0, "x")], NOTES_SCHEMA.toDDL())
        archive.write(old_df, JANUARY, details="old")
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('lost')) AS note", "1D AS score", "'' AS remark"
        )
        for run_date in (JANUARY, FEBRUARY):
            with pytest.raises(Exception, match="lost"):
                archive.write(failing_df, run_date, details="new")
        assert_same_rows(
            archive.read(NOTES_SCHEMA, [JANUARY]), [("a", 1.0, "x", JANUARY)]
        )
        assert archive.dates() == [JANUARY] and archive.details(JANUARY) == "old"
        for run_dates in ([FEBRUARY], None):
            with pytest.raises(IncompleteSnapshotError, match="2023-02-03"):
                archive.read(NOTES_SCHEMA, run_dates)

    def test_overwriting_date_preserves_its_earlier_batches(self, spark, workspace):
        archive = workspace.snapshots("notes")
        for note, part in (("batch", "first"), ("replaced", None), ("whole", None)):
            archive.write(
                create_literal_table(spark, [(note, 1.0, "")], NOTES_SCHEMA.toDDL()),
                JANUARY,
                part,
            )
        assert_same_rows(
            archive.read(NOTES_SCHEMA).select("note"), [("batch",), ("whole",)]
        )

    def test_drops_leading_index_column_and_rejects_mismatched_headers(
        self, spark, workspace
    ):
        archive = workspace.snapshots("notes")
        archive.write(
            create_literal_table(spark, [("a", 1.0, "x")], NOTES_SCHEMA.toDDL()),
            JANUARY,
        )
        Path(archive.folder.path, "notes_2023-02-03.csv").write_text(
            ",note,score,remark\n0,007,0.5,\n"
        )
        assert_same_rows(
            archive.read(NOTES_SCHEMA),
            [("a", 1.0, "x", JANUARY), ("007", 0.5, None, FEBRUARY)],
        )
        with pytest.raises(SchemaMismatchError, match="header"):
            archive.read(build_schema(score=DOUBLE, note=TEXT, remark=TEXT))

    def test_reads_files_with_crlf_line_endings(self, workspace):
        archive = workspace.snapshots("notes")
        (archive.folder / "notes_2023-02-03.csv").write(
            ',note,score,remark\r\n0,"a\nb",0.5,last\r\n'
        )
        assert_same_rows(archive.read(NOTES_SCHEMA), [("a\nb", 0.5, "last", FEBRUARY)])


class TestKeyedTable:
    def test_upsert_keeps_latest_row_per_key_across_compaction(self, spark, workspace):
        schema = build_schema(key=TEXT, value=INT)
        table = KeyedTable(workspace.folder / "table", schema, ["key"], compact_after=3)
        expected = {}
        assert table.is_new() and table.read().isEmpty()
        for value, keys in enumerate([["a", None], ["b"], ["a"], [], [None, "c"]]):
            table.upsert(
                create_literal_table(
                    spark, [(key, value) for key in keys], schema.toDDL()
                )
            )
            expected |= dict.fromkeys(keys, value)
            assert_same_rows(table.read(), expected.items())

    def test_deletes_persist_across_compaction(self, spark, workspace):
        table = KeyedTable(
            workspace.folder / "table", build_schema(key=TEXT), ["key"], compact_after=3
        )
        for keys, deleted, expected_keys in (
            ("ab", False, "ab"),
            ("az", True, "b"),
            ("c", False, "bc"),
            ("a", False, "abc"),
        ):
            table.upsert(create_literal_table(spark, keys, "key string"), deleted)
            assert_same_rows(table.read(), expected_keys)


class TestPublishedScores:
    def test_malformed_terms_share_one_partition_but_are_replaced_individually(
        self, spark, workspace
    ):
        published = workspace.published
        malformed_keys = [(str(i), f"term {i}") for i in range(200)]
        published.append(
            make_published_scores_df(
                spark, *malformed_keys, ("x", None), ("y", "2023SP")
            )
        )
        published.replace(
            create_literal_table(spark, [("TERM 0 ",)], "term string"),
            make_published_scores_df(spark, ("new", "Term 0")),
        )
        assert (
            len(list(Path(workspace.folder.path).glob("published/*/term_key=*"))) == 3
        )
        expected = [
            ("new", "Term 0"),
            *malformed_keys[1:],
            ("x", None),
            ("y", "2023SP"),
        ]
        assert_same_rows(published.read().select("student_id", "term"), expected)
        assert_same_rows(
            published.read(["term 0", "term 1"]).select("student_id", "term"),
            expected[:2],
        )

    def test_replace_removes_only_rows_matching_normalized_terms(
        self, spark, workspace
    ):
        published = workspace.published
        published.append(
            make_published_scores_df(
                spark, ("1", "2023sp "), ("2", "2022fa"), ("3", "a/b"), ("4", "2021FA")
            )
        )
        published.replace(
            ["2023SP", "2021FA"], make_published_scores_df(spark, ("5", "2023SP"))
        )
        published.append(make_published_scores_df(spark, ("6", "2023SP")))
        expected = [("2", "2022fa"), ("3", "a/b"), ("5", "2023SP"), ("6", "2023SP")]
        assert_same_rows(published.read().select("student_id", "term"), expected)
        assert_same_rows(
            published.read(["2023sp"]).select("student_id", "term"), expected[2:]
        )

    def test_uncommitted_replace_is_not_visible_to_readers(
        self, spark, workspace, monkeypatch
    ):
        old_df = make_published_scores_df(spark, ("1", "2023SP"))
        new_df = make_published_scores_df(spark, ("2", "2023SP"))
        workspace.published.start_from(old_df)
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(CommitLog, "seal", stop)
            workspace.published.replace(["2023SP"], new_df)
        assert_same_rows(workspace.published.read(), old_df)
        workspace.published.replace(["2023SP"], new_df)
        workspace.published.start_from(old_df)
        assert_same_rows(workspace.published.read(), new_df)
