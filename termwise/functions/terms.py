"""Column expressions for the academic calendar.

A term code is a year plus ``SP``, ``SU`` or ``FA``. A term order is a chronological sort key: the
academic year times 100, plus 1 for summer, 2 for fall and 3 for spring.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, format_string, lit, substring, when

from termwise.functions.codes import normalize_code, code_of

# Term order offset from one main term to the next.
SPRING_TO_FALL = 99
FALL_TO_SPRING = 1


def normalize_terms(terms: Iterable[str]) -> tuple[str, ...]:
    """Normalize term codes and drop blanks and duplicates, preserving order."""
    return tuple(dict.fromkeys(filter(None, map(code_of, terms))))


def in_terms(name: str, terms: Iterable[str]) -> Column:
    """Return whether a raw term column matches any of the terms after normalization.

    A predicate on the normalized value cannot be pushed down to the scan. Normalization does not change
    the year prefix, so an extra filter on it lets Parquet skip the row groups of other years.
    """
    normalized_terms = normalize_terms(terms)
    years = sorted({re.match(r"[0-9]*", term).group() for term in normalized_terms})
    year_filter = reduce(
        operator.or_, [col(name).startswith(year) for year in years], lit(False)
    )
    return year_filter & normalize_code(name).isin(*normalized_terms)


def is_well_formed(term: Column) -> Column:
    """Return whether a normalized term is four digits followed by a season code."""
    return term.rlike(r"\A[0-9]{4}(SP|SU|FA)\z")


def by_season(term: Column, spring: Column, fall: Column) -> Column:
    """Return ``spring`` for spring terms, ``fall`` for fall terms and null otherwise."""
    return when(term.endswith("SP"), spring).when(term.endswith("FA"), fall)


def is_main_term(term: Column) -> Column:
    """Return whether a normalized term is a spring or fall term."""
    return term.endswith("SP") | term.endswith("FA")


def term_year(term: Column) -> Column:
    """Return the calendar year of a term, or null if it does not start with four digits."""
    return when(term.rlike(r"\A[0-9]{4}"), substring(term, 1, 4).try_cast("int"))


def aid_year(term: Column) -> Column:
    """Return the financial aid year of a main term. Fall terms use the following spring's year."""
    year = term_year(term)
    return by_season(term, spring=year, fall=year + 1)


def in_aid_years(name: str, terms: Iterable[str]) -> Column:
    """Return whether an aid year column matches any term's calendar year or the year after."""
    years = {int(term[:4]) for term in terms if re.match(r"[0-9]{4}", term)}
    return col(name).isin(sorted(years | {year + 1 for year in years}))


def next_main_term(term: Column) -> Column:
    """Return the code of the fall after a spring or the spring after a fall, or null for any other term."""
    year = term_year(term)
    next_term = by_season(
        term,
        spring=format_string("%04dFA", year),
        fall=format_string("%04dSP", year + 1),
    )
    return when(is_well_formed(term), next_term)


def main_term_number(term_order: Column) -> Column:
    """Return a consecutive index for fall and spring terms, or null for summer terms and invalid term orders."""
    season = term_order % 100
    return when(
        (term_order > 0) & season.isin(2, 3), 2 * floor(term_order / 100) + season
    )
