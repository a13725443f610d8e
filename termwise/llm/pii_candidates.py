"""Column expressions for PII candidate generation and feature extraction.

Each generator returns its own leftmost non-overlapping matches, so spans from different generators may overlap.
The patterns avoid recursion and catastrophic backtracking, even on very long texts or digit sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    flatten,
    forall,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    translate,
    when,
)

from termwise.llm.columns import let, named_struct, exclusive_scan, text_or_empty

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "birthdate")
BASE_PII_TYPES = PII_TYPES[:4]
CONTEXT_CHARS = 32
# Shorter matches cannot identify anyone and never pass a base rule.
MIN_CHARS = 5

# Context patterns: preceding keywords that suggest PII or non-PII, and currency or unit markers.
PII_KEYWORDS = (
    "account|api|bearer|birth|born|call|card|client|contact|dob|fax|iban|key|login|mail|mobile|passport|password"
    "|phone|secret|security|ssn|tel|token|visa"
)
NON_PII_KEYWORDS = (
    "build|checksum|commit|doi|invoice|isbn|item|md5|order|part|published|release|serial|sha|sku|timestamp"
    "|total|tracking|updated|uuid|version"
)
AMOUNT_BEFORE = r"(\A|\s)[$€£] ?\z"
AMOUNT_AFTER = r"(?i)\A ?(bytes|dollars|eur|km|ms|people|units|usd)\b"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and a valid Luhn check digit."""
    # Lookup table for the digit sum of 2 * d, for d from 0 to 9.
    doubled_digit_sums = "0246813579"

    def is_valid(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                when(index % 2 == 1, translate(digit, "0123456789", doubled_digit_sums))
                .otherwise(digit)
                .cast("int")
            )

        checksum = aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


class CandidateGenerator(NamedTuple):
    """A regex-based candidate generator. Matches that pass ``base_rule`` are PII regardless of the model score.

    As a prefilter, only texts containing ``clue`` (or a digit, if it is unset) are searched. No others can match.
    """

    kind: str
    pattern: str
    base_rule: Callable[[Column], Column] = lambda value: lit(False)
    clue: str | None = None


_SPELLED_AT = r"(?: ?[\[(]at[\])] ?| at )"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        clue="@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        clue="+",
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.])[\w.]++{_SPELLED_AT}[\w-]++(?:{_SPELLED_DOT}[\w-]++){{1,4}}",
        clue="dot",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+", clue=":"
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3} )?\(?\d{2,5}+\)?[ ./-]\d{2,4}+(?:[ .-]\d{2,4}+){1,3}(?!\d)",
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"),
    CandidateGenerator("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
    CandidateGenerator(
        "birthdate", r"(?<![0-9])[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+"
    ),
)


def candidates(text: Column | str) -> Column:
    """Run every generator on the full text and return an array of candidate spans; empty for null.

    Each candidate has ``generator`` and ``kind`` indices, ``start`` and ``end`` code point offsets, the matched
    ``value``, ``before`` and ``after`` context (cut off at that generator's adjacent matches) and ``is_base``.
    """
    text = text_or_empty(text)

    def run_generator(index: int, has_digit: Column) -> Column:
        kind, pattern, base_rule, prefilter = CANDIDATE_GENERATORS[index]
        matches = when(
            text.contains(prefilter) if prefilter else has_digit,
            regexp_extract_all(text, lit(pattern), 0),
        )

        def build_search_result(values: Column) -> Column:
            fields = {
                "generator": lit(index),
                "kind": lit(PII_TYPES.index(kind)),
                "values": values,
                "gaps": split(text, pattern),
                "is_base": transform(values, base_rule),
            }
            return when(size(values) > 0, named_struct(fields))

        return let(matches, build_search_result)

    indices = range(len(CANDIDATE_GENERATORS))
    search_results = let(
        text.rlike("[0-9]"),
        lambda has_digit: array(
            *[run_generator(index, has_digit) for index in indices]
        ),
    )
    all_candidates = flatten(transform(array_compact(search_results), _locate_matches))
    return F.filter(
        all_candidates,
        lambda candidate: candidate["end"] - candidate["start"] >= MIN_CHARS,
    )


def features(candidate: Column) -> Column:
    """Return an array of numeric features describing a candidate's format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    length = candidate["end"] - candidate["start"]
    keyword_pattern = r"(?i)(?<!\p{{L}})(?:{})\w*+\W*+(?:\w++\W*+){{0,2}}\z"
    feature_cols = [
        *[
            candidate["generator"] == index
            for index in range(len(CANDIDATE_GENERATORS))
        ],
        length,
        *[
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", ":", "[(+]")
        ],
        size(array_distinct(split(value, ""))),
        passes_luhn(value),
        before.rlike(keyword_pattern.format(PII_KEYWORDS)),
        before.rlike(keyword_pattern.format(NON_PII_KEYWORDS)),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w#/][.,-]?\z"),
        after.rlike(r"\A[.,:-]?\w"),
        before.rlike(AMOUNT_BEFORE) | after.rlike(AMOUNT_AFTER),
    ]
    return array(*[feature.cast("double") for feature in feature_cols])


def _locate_matches(search: Column) -> Column:
    """Build candidate structs, deriving offsets from the cumulative lengths of alternating gaps and matches."""
    gaps = search["gaps"]

    def build_candidate(gap_start: Column, index: Column) -> Column:
        value = search["values"][index]
        start = gap_start + F.length(gaps[index])
        return named_struct(
            {
                "generator": search["generator"],
                "kind": search["kind"],
                "start": start,
                "end": start + F.length(value),
                "value": value,
                "before": right(gaps[index], lit(CONTEXT_CHARS)),
                "after": left(gaps[index + 1], lit(CONTEXT_CHARS)),
                "is_base": search["is_base"][index],
            }
        )

    segment_lengths = transform(
        search["values"], lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return transform(
        exclusive_scan(segment_lengths, lambda acc, x: acc + x), build_candidate
    )
