"""Cheap, noisy labeling functions (LFs) for toxicity: lexicons, regex patterns, and lexicons mined from labeled texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from termwise.llm.columns import let, text_or_empty

TOXIC, CLEAN = 1, 0
LETTER_PATTERN = r"[\p{L}\p{M}]"
STEM_LENGTHS = range(3, 9)
STEM_MARKER = "-"
# A mined term is assigned to the first lexicon whose threshold is met by the Wilson lower bound of its toxic rate.
LEXICON_THRESHOLDS = {"sure": 0.8, "likely": 0.6, "possible": 0.4}
# With so many terms tested, dozens would pass by chance at two standard errors.
WILSON_Z_SCORE = 3
MIN_TOXIC_TEXTS = 3


class LabelingFunction(NamedTuple):
    """A rule that fires if a text matches ``pattern`` or contains at least ``min_hits`` of the space-separated ``terms``."""

    name: str
    votes_for: int
    terms: str = ""
    min_hits: int = 1
    pattern: str | None = None


# Common abusive and polite words and phrases.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity",
        TOXIC,
        "dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile moron morons stupid",
    ),
    LabelingFunction(
        "contempt",
        TOXIC,
        "clown coward creep freak jerk loser losers lowlife pathetic scumbag useless worthless",
    ),
    LabelingFunction(
        "disgust",
        TOXIC,
        "disgusting filth filthy garbage parasite repulsive scum subhuman trash vermin vile",
    ),
    LabelingFunction(
        "profanity",
        TOXIC,
        "asshole bastard bitch bullshit crap dickhead fuck fucked fucking prick shit wanker",
    ),
    LabelingFunction(
        "german_abuse",
        TOXIC,
        "abschaum arschloch depp drecksau dummkopf scheiße trottel vollidiot wichser",
    ),
    LabelingFunction(
        "french_abuse",
        TOXIC,
        "abruti connard connasse crétin imbécile merde ordure salaud salope",
    ),
    LabelingFunction(
        "spanish_abuse",
        TOXIC,
        "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
    ),
    LabelingFunction(
        "attack",
        TOXIC,
        pattern=r"you(?:'re| are) (?:such an?|nothing but|a waste|a disgrace)\b",
    ),
    LabelingFunction("threat", TOXIC, pattern=r"kill (?:you|yourself|yourselves)\b"),
    LabelingFunction("dismissal", TOXIC, pattern=r"shut (?:up|your mouth)\b"),
    LabelingFunction(
        "masked_word", TOXIC, pattern=r"\*(?<=\b[a-z]{1,2}\*)\*{0,2}[a-z]{1,4}\b"
    ),
    LabelingFunction(
        "courtesy",
        CLEAN,
        "appreciate grateful kindly please regards sincerely thank thanks welcome",
    ),
)


def lowercase_text(text: Column | str) -> Column:
    """Lowercase the text for the labeling functions, treating null as empty."""
    return lower(text_or_empty(text))


def extract_terms(lower_text: Column) -> Column:
    """Return the distinct words of a lowercased text in order, followed by their stems of every length."""
    return array_distinct(_with_stems(_extract_words(lower_text)))


def find_matching_terms(lower_text: Column, lexicon: Sequence[str]) -> Column:
    """Return the lexicon terms found in a lowercased text. Only words that start with a term's prefix are extracted."""
    if not lexicon:
        return array().cast("array<string>")
    prefix_regex = _build_trie_pattern(
        sorted(
            {term.removesuffix(STEM_MARKER)[: max(STEM_LENGTHS)] for term in lexicon}
        )
    )
    return array_intersect(
        _array_literal(lexicon),
        _with_stems(
            _extract_words(
                lower_text, f"(?<!{LETTER_PATTERN}){prefix_regex}{LETTER_PATTERN}*"
            )
        ),
    )


def compute_vote_bitmask(
    lower_text: Column, lfs: Sequence[LabelingFunction], terms: Column | None = None
) -> Column:
    """Return a bitmask with bit i set if labeling function i fires. Pass precomputed ``terms`` to skip the lexicon search."""

    def matches(lf: LabelingFunction, matched_terms: Column) -> Column:
        if lf.pattern:
            return lower_text.rlike(lf.pattern)
        return (
            size(array_intersect(_array_literal(lf.terms.split()), matched_terms))
            >= lf.min_hits
        )

    def build_bitmask(matched_terms: Column) -> Column:
        return sum(
            (
                when(matches(lf, matched_terms), 1 << bit).otherwise(0)
                for bit, lf in enumerate(lfs)
            ),
            lit(0),
        )

    return let(
        (
            find_matching_terms(lower_text, get_lexicon_terms(lfs))
            if terms is None
            else terms
        ),
        build_bitmask,
    )


def get_lexicon_terms(lfs: Iterable[LabelingFunction]) -> list[str]:
    """Return the sorted, distinct terms used by the labeling functions."""
    return sorted({term for lf in lfs for term in lf.terms.split()})


def mine_labeling_functions(
    labeled_df: DataFrame, max_terms: int = 1_000
) -> list[LabelingFunction]:
    """Mine lexicons of words and of stems associated with toxicity from rows of lowercased ``text`` and ``label``.

    This detects abuse in languages and jargon that the built-in lexicons don't cover. A stem pools the evidence
    of related words that are individually too rare. Near-duplicates usually share a MinHash of their word
    trigrams and are deduplicated on it, so a single heavily duplicated text cannot produce a lexicon.
    """
    words = col("words")
    tokenized_df = labeled_df.select(
        _extract_words(col("text")).alias("words"), "label"
    )
    trigram_hashes = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    deduped_df = tokenized_df.groupBy(array_min(trigram_hashes), "label").agg(
        min_by(words, xxhash64(words)).alias("words")
    )
    by_term = deduped_df.select(
        explode(_with_stems(words)).alias("term"), "label"
    ).groupBy("term")
    toxic_rates_df = by_term.agg(
        wilson_lower_bound(F.sum("label"), count("*")).alias("share")
    )
    toxic_terms_df = deduped_df.filter("label = 1").select(
        explode(array_distinct(_with_stems(words))).alias("term")
    )
    frequent_df = (
        toxic_terms_df.groupBy("term").count().filter(col("count") >= MIN_TOXIC_TEXTS)
    )
    candidates_df = toxic_rates_df.filter(
        col("share") >= min(LEXICON_THRESHOLDS.values())
    ).join(frequent_df, "term", "left_semi")
    lexicons: dict[str, list[str]] = {}
    for term, toxic_rate in (
        candidates_df.orderBy(desc("share"), "term").limit(max_terms).collect()
    ):
        tier = next(
            tier
            for tier, threshold in LEXICON_THRESHOLDS.items()
            if toxic_rate >= threshold
        )
        lexicons.setdefault(
            f"{tier}_stems" if term.endswith(STEM_MARKER) else f"{tier}_words", []
        ).append(term)
    mined_lfs = [
        LabelingFunction(name, TOXIC, " ".join(terms))
        for name, terms in lexicons.items()
    ]
    all_words = " ".join(lf.terms for lf in mined_lfs if lf.name.endswith("_words"))
    return (
        [*mined_lfs, LabelingFunction("several_words", TOXIC, all_words, min_hits=2)]
        if all_words
        else mined_lfs
    )


def wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the success rate, at ``WILSON_Z_SCORE``."""
    z = WILSON_Z_SCORE
    return (
        successes
        + z**2 / 2
        - z * sqrt(successes * (trials - successes) / trials + z**2 / 4)
    ) / (trials + z**2)


def _extract_words(lower_text: Column, pattern: str = f"{LETTER_PATTERN}+") -> Column:
    return array_distinct(regexp_extract_all(lower_text, lit(pattern), 0))


def _with_stems(words: Column) -> Column:
    """Append the words' prefix stems. A shared stem appears once per word."""

    def extract_stems(words: Column, length: int) -> Column:
        longer_words = F.filter(words, lambda word: F.length(word) > length)
        return transform(
            longer_words, lambda word: concat(word.substr(1, length), lit(STEM_MARKER))
        )

    return let(
        words,
        lambda tokens: concat(
            tokens, *[extract_stems(tokens, length) for length in STEM_LENGTHS]
        ),
    )


def _build_trie_pattern(sorted_prefixes: Sequence[str]) -> str:
    """Build a regex that matches any of the prefixes, nested as a trie so that no character is tested twice."""
    if not sorted_prefixes[0]:
        return ""
    by_first_char = groupby(sorted_prefixes, key=lambda prefix: prefix[0])
    branches = [
        re.escape(char) + _build_trie_pattern([prefix[1:] for prefix in group])
        for char, group in by_first_char
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _array_literal(terms: Iterable[str]) -> Column:
    return split(lit(" ".join(terms)), " ")
