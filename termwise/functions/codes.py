"""Compare text codes as the source database does, ignoring case and trailing spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rtrim, upper, when

# Student identifier columns, which must match exactly and are not normalized.
ID_COLUMNS = ("student_id", "colleague_id")


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def normalize_code(column: Column | str) -> Column:
    """Uppercase a code and trim trailing spaces. Leading spaces and other whitespace are preserved."""
    return upper(rtrim(column))


def code_of(text: str) -> str:
    """Normalize a Python string the same way as :func:`normalize_code`."""
    return text.rstrip(" ").upper()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize non-ID string columns and replace NaN with null. Unused columns are pruned, so they add no cost."""

    def build_select_expr(name: str, dtype: str) -> str:
        if dtype == "string" and name not in ID_COLUMNS:
            return f"upper(rtrim({quoted(name)})) AS {quoted(name)}"
        if dtype == "double":
            return f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
        return quoted(name)

    return df.selectExpr(*[build_select_expr(name, dtype) for name, dtype in df.dtypes])


def is_any(name: str, codes: Iterable[str]) -> Column:
    """Return whether a normalized column matches any of the codes, or null if the column is null."""
    return col(name).isin([code_of(value) for value in codes])


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
