"""Data quality checks for source rows that would corrupt joins or features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from termwise.functions.codes import ID_COLUMNS, normalize_code, flag
from termwise.functions.terms import is_well_formed
from termwise.operators.profiling import count_row_nulls
from termwise.sources.schemas import RECORD_SCHEMAS
from termwise.sources.scratch import create_literal_table
from termwise.sources.tables import Sources

COUNT_COLUMNS = (
    "row_count",
    "repeated_rows",
    "null_cells",
    "bad_terms",
    "orphan_rows",
    "unknown_sections",
)


def validate_sources(sources: Sources) -> DataFrame:
    """Validate the schemas of the seven record tables and return one row of issue counts per table.

    ``repeated_rows`` counts exact duplicates. ``orphan_rows`` counts rows whose student is missing from
    ``student_terms``, and ``unknown_sections`` counts rows whose section is missing from ``class_sections``.
    """
    sources.check(RECORD_SCHEMAS)
    count_dfs = [
        create_literal_table(
            sources.spark, [(name,) for name in RECORD_SCHEMAS], "table_name string"
        ),
        *[_count_row_issues(name, sources[name]) for name in RECORD_SCHEMAS],
        _count_orphan_rows(sources),
        _count_unknown_sections(sources),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    return combined_df.groupBy("table_name").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS]
    )


def _count_row_issues(table_name: str, df: DataFrame) -> DataFrame:
    row_count = col("count")
    invalid_term_flag = (
        1 - flag(is_well_formed(normalize_code("term")))
        if "term" in df.columns
        else lit(0)
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .select(
            lit(table_name).alias("table_name"),
            row_count.alias("row_count"),
            (row_count - 1).alias("repeated_rows"),
            (row_count * count_row_nulls(df)).alias("null_cells"),
            (row_count * invalid_term_flag).alias("bad_terms"),
        )
    )


def _count_orphan_rows(sources: Sources) -> DataFrame:
    foreign_key_dfs = [
        sources[name].select(lit(name).alias("table_name"), col(column).alias("key"))
        for name, schema in RECORD_SCHEMAS.items()
        for column in ID_COLUMNS
        if column in schema.names and name != "student_terms"
    ]
    parent_keys_df = sources["student_terms"].select(col("student_id").alias("key"))
    return _count_unmatched_keys(
        reduce(DataFrame.union, foreign_key_dfs), parent_keys_df, "orphan_rows"
    )


def _count_unknown_sections(sources: Sources) -> DataFrame:
    section_key = normalize_code("class_section").alias("key")
    foreign_keys_df = sources["registrations"].select(
        lit("registrations").alias("table_name"), section_key
    )
    return _count_unmatched_keys(
        foreign_keys_df,
        sources["class_sections"].select(section_key),
        "unknown_sections",
    )


def _count_unmatched_keys(
    foreign_keys_df: DataFrame, parent_keys_df: DataFrame, count_column: str
) -> DataFrame:
    """Count rows per unmatched foreign key. Aggregating before the join avoids skew from hot keys."""
    key_counts_df = foreign_keys_df.groupBy("table_name", "key").agg(
        count("*").alias(count_column)
    )
    return key_counts_df.join(parent_keys_df.distinct(), "key", "left_anti").drop("key")
