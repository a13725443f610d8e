"""Tests for the CLI commands run during an academic term."""

import json
import re

import pytest
from termwise.cli import main
from termwise.plans.tiers import first_scores
from tests.support import assert_same_rows


@pytest.fixture
def command(spark, tiny_dir, workspace):
    def run_command(*args, data=tiny_dir):
        main(
            [
                *args,
                "--data",
                data,
                "--workspace",
                workspace.folder.path,
                "--run-date",
                str(workspace.run_date),
            ]
        )

    return run_command


def test_sql_command_binds_term_parameters(command, tmp_path, capsys):
    sql_file = tmp_path / "orders.sql"
    sql_file.write_text(
        "SELECT DISTINCT term_order FROM {student_terms} WHERE term IN (:term1, :term2)"
    )
    command("sql", str(sql_file), "--terms", "2022FA")
    assert re.findall("[0-9]+", capsys.readouterr().out) == ["202302"]


def test_query_command_writes_result_to_parquet(spark, command, tiny_dir, tmp_path):
    command("query", "first_scores", "--output", str(tmp_path / "result"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), first_scores(spark, tiny_dir)
    )
