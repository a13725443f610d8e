"""Homomorphic multiset fingerprints of documents, as column expressions that require no shuffle.

SHA-512 maps each paragraph to a vector of 128 small odd integers, one per hex digit. A fingerprint is the
hex-encoded, lane-wise sum of these vectors modulo 2^32. It is independent of paragraph order, counts duplicate
paragraphs, and can be updated incrementally by adding and subtracting only the paragraphs that changed
(Bellare and Micciancio, 1997). Because the values are centred on zero, the angle between two fingerprints
also estimates their paragraph overlap (Alon, Matias and Szegedy, 1996).

A paragraph is a non-empty run of text between line breaks. Null and empty texts have no paragraphs and produce
the all-zero fingerprint. Combining or comparing a null fingerprint returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    conv,
    flatten,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from termwise.llm.columns import let, text_or_empty

LANES = 128
LANE_DIGITS = 8
MODULUS = 16**LANE_DIGITS
PARAGRAPH_BREAK = r"[\r\n]+"


def fingerprint(text: Column | str, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Compute the fingerprint of a text, splitting it into paragraphs on the ``paragraph_break`` regex."""
    return fingerprint_paragraphs(split(text_or_empty(text), paragraph_break))


def fingerprint_paragraphs(paragraphs: Column) -> Column:
    """Compute the fingerprint of an array of paragraphs, ignoring null and empty elements."""
    non_empty = F.filter(
        coalesce(paragraphs, array()), lambda paragraph: paragraph != ""
    )
    return _encode_lanes(
        let(transform(non_empty, lambda paragraph: sha2(paragraph, 512)), _lane_sums)
    )


def merge_fingerprints(base: Column, delta: Column) -> Column:
    """Update fingerprint ``base`` by adding the paragraphs whose fingerprint is ``delta``."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(base), _decode_lanes(delta), lambda lane, added: lane + added
        )
    )


def delete(base: Column, delta: Column) -> Column:
    """Update fingerprint ``base`` by removing the paragraphs whose fingerprint is ``delta``."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(base),
            _decode_lanes(delta),
            lambda lane, removed: lane - removed,
        )
    )


def estimate_cosine_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints, clamped to [0, 1].

    Equal fingerprints return exactly 1. Otherwise the standard error is at most 0.09, regardless of text length.
    """

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    def cosine(pair: Column) -> Column:
        return try_divide(
            dot(pair[0], pair[1]), sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        )

    estimate = least(
        greatest(
            let(array(_decode_lanes(first), _decode_lanes(second)), cosine), lit(0.0)
        ),
        lit(1.0),
    )
    return when(first == second, 1.0).when(first != second, estimate)


def _lane_sums(digests: Column) -> Column:
    """Sum 2d - 15 across the digests for the hex digit d at each position. Digits are parsed eight at a time."""

    def sum_lane(words: Column, shift: int) -> Column:
        digit_sum = aggregate(
            words,
            lit(0).cast("long"),
            lambda acc, x: acc + shiftright(x, shift).bitwiseAND(15),
        )
        return 2 * digit_sum - 15 * size(words).cast("long")

    def sum_eight_lanes(start: Column) -> Column:
        parsed = transform(digests, lambda digest: _parse_hex(digest, start, 8))
        return let(
            parsed,
            lambda words: array(
                *[sum_lane(words, shift) for shift in range(28, -1, -4)]
            ),
        )

    return flatten(transform(sequence(lit(1), lit(LANES), lit(8)), sum_eight_lanes))


def _encode_lanes(lanes: Column) -> Column:
    hex_lanes = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(MODULUS))), LANE_DIGITS, "0")
    )
    return array_join(hex_lanes, "")


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""
    starts = sequence(lit(1), lit(LANES * LANE_DIGITS), lit(LANE_DIGITS))
    half = MODULUS // 2
    lanes = let(
        encoded,
        lambda text: transform(
            starts, lambda start: _parse_hex(text, start, LANE_DIGITS)
        ),
    )
    return transform(lanes, lambda lane: (lane + half) % MODULUS - half)


def _parse_hex(hex_text: Column, start: Column, length: int) -> Column:
    # Cast to binary for a constant-time substring; a string would be scanned from the start.
    return conv(
        substring(hex_text.cast("binary"), start, length).cast("string"), 16, 10
    ).cast("long")
