"""Synthetic annotated texts for training a PII detector without storing real personal data.

PII formats and similar non-PII formats are filled with seeded random characters and embedded in typical and
neutral contexts. Ambiguous formats, such as sixteen digits, can only be distinguished by context.
Without context they are labeled as PII, because a mistyped card number can still identify its owner.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from termwise.sources.scratch import create_literal_table

PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
NEUTRAL_CONTEXTS = (
    "{}",
    "~~~~ ~~ {} ~~~~~",
    "~~~~~~.\n{}, ~~~",
    "~~~, ({})",
    "^^^^! {}! ^^",
    "~~~~~ {}.\n^~~",
    '"{}" ~~~',
)


class FormatFamily(NamedTuple):
    """The formats of one value type and the contexts in which it appears."""

    is_personal: bool
    formats: tuple[str, ...]
    surroundings: tuple[str, ...]


_CARDS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "+## (###) ###-####",
)
_OBFUSCATED_EMAILS = (
    "~~~~ [at] ~~~~~ [dot] ~~~",
    "~~.~~~~(at)~~~~(dot)~~",
    "~~~~# at ~~~~ dot ~~~",
)
_PLAIN_NUMBERS = ("#########", "##########", "############")
_DATES = ("19##-0#-1#", "1#/0#/19##", "2#.0#.20##")
_DIGESTS = ("%" * 32, "%" * 40, "%" * 64)
_REFERENCE_CONTEXTS = (
    "order {} ~~~",
    "Invoice no. {}",
    "tracking number: {}",
    "serial {}, ~~",
    "part {}",
    "timestamp={}",
)

FORMAT_FAMILIES = (
    FormatFamily(True, _CARDS, (*NEUTRAL_CONTEXTS, "card number {}", "Visa: {} ~~~")),
    FormatFamily(True, _PHONES, (*NEUTRAL_CONTEXTS, "call {} ~~", "Tel.: {}")),
    FormatFamily(
        True,
        _PLAIN_NUMBERS,
        ("phone {}", "account number {} ~~", "SSN: {}", "passport no. {}."),
    ),
    FormatFamily(
        True,
        ("###-##-####",),
        (*NEUTRAL_CONTEXTS, "SSN {}", "social security number: {}"),
    ),
    FormatFamily(
        True,
        ("^^## #### #### #### #### ##", "^^##^^^^##############"),
        (*NEUTRAL_CONTEXTS, "IBAN {}"),
    ),
    FormatFamily(True, _OBFUSCATED_EMAILS, (*NEUTRAL_CONTEXTS, "mail {}")),
    FormatFamily(
        True,
        ("2###:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%", "2###:%%%:%%%%::%%%%:%%"),
        (*NEUTRAL_CONTEXTS, "client {}"),
    ),
    FormatFamily(
        True,
        ("~~_#" + "*" * 30, "^^^^#^^^#^^^^^#^^^^^", "~~~-#" + "*" * 40),
        (*NEUTRAL_CONTEXTS, "api_key={}"),
    ),
    FormatFamily(
        True,
        _DIGESTS,
        (
            'token = "{}"',
            "secret: {}",
            "Bearer {}",
            "~~~ password={} ~~",
            "API key '{}'",
        ),
    ),
    FormatFamily(
        True, _DATES, ("born {} ~~", "date of birth: {}", "DOB {}", "born on {}.")
    ),
    FormatFamily(
        False,
        (*_CARDS[:3], *_PHONES[1:2], *_PLAIN_NUMBERS, "###-##-####"),
        _REFERENCE_CONTEXTS,
    ),
    FormatFamily(
        False,
        (
            *_PLAIN_NUMBERS,
            "#####",
            "#######",
            "19##-20##",
            "# ### ###",
            "1000000000000000",
        ),
        NEUTRAL_CONTEXTS,
    ),
    FormatFamily(
        False,
        ("### ### ###", "##.###.###", "################"),
        ("$ {}", "~~ {} people", "{} bytes", "total {}"),
    ),
    FormatFamily(
        False,
        ("#.###############", "0.################", "## ## ## ## ## ## ## ## ## ## ##"),
        NEUTRAL_CONTEXTS,
    ),
    FormatFamily(
        False,
        ("978-#-###-#####-#", "978##########"),
        (*NEUTRAL_CONTEXTS[:3], "ISBN {}"),
    ),
    FormatFamily(
        False,
        ("##.#.####.###", "#.#.9##.#", "#.##.###"),
        (*NEUTRAL_CONTEXTS[:3], "version {}", "build {} ~~"),
    ),
    FormatFamily(
        False,
        (*_DATES, "1#:2#:3#", "20##-0#-1# 1#:2#:3#"),
        (*NEUTRAL_CONTEXTS, "published {}", "updated: {}"),
    ),
    FormatFamily(
        False,
        (*_DIGESTS, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
        (*NEUTRAL_CONTEXTS[:4], "commit {}", 'sha256 = "{}"'),
    ),
    FormatFamily(
        False,
        ("~~~~-~~-~~~~~~-~~~~~-20##", "~~~~~~~_~~~~~~~~_~~~~_#"),
        (*NEUTRAL_CONTEXTS, "/~~~~/{}.html"),
    ),
)


def generate_surrogate_examples(
    spark: SparkSession, variants: int = 12, seed: int = 0
) -> DataFrame:
    """Generate ``variants`` examples per format and context, each with a ``text`` and its PII ``spans``."""
    patterns = [
        (context.format(fmt), context.index("{}"), len(fmt), family.is_personal)
        for family in FORMAT_FAMILIES
        for fmt in family.formats
        for context in family.surroundings
    ]
    df = create_literal_table(
        spark, patterns, "pattern string, start int, length int, is_personal boolean"
    )
    df = df.withColumn("variant", explode(sequence(lit(1), lit(variants))))
    alphabets = map_from_arrays(
        lit(list(PLACEHOLDERS)), lit(list(PLACEHOLDERS.values()))
    )

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        choices = coalesce(try_element_at(alphabets, symbol), symbol)
        seeded_hash = xxhash64(lit(seed), "pattern", "variant", position)
        return substring(choices, pmod(seeded_hash, length(choices)).cast("int") + 1, 1)

    text = array_join(transform(split("pattern", ""), fill_placeholder), "")
    span = struct("start", (col("start") + col("length")).alias("end"))
    return df.select(
        text.alias("text"),
        array_compact(array(when(col("is_personal"), span))).alias("spans"),
    )
