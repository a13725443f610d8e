"""Licence detection using a generalised suffix automaton.

All templates share one word-level automaton. Streaming a text through it gives the longest exact template
match ending at each word. Sufficiently long matches are chained in template order, tolerating small edits,
into spans that cover part of a template. Each text is scanned once, with no shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so punctuation,
comment markers and line wrapping do not affect matching.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from termwise.llm.licence_templates import TEMPLATES, Template
from termwise.llm.suffix_automaton import ROOT, SuffixAutomaton
from termwise.llm.tokens import (
    PUNCTUATION_TABLE,
    RaggedArray,
    slice_by_bytes,
    hash_words,
)
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

SPAN_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)})


def scan_licences(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> Column:
    """Scan the full text for licences and return a struct of ``n_words`` and ``spans``, sorted by start.

    Each span has ``template`` (an index into ``templates``), ``label``, ``start`` and ``end`` (zero-based word
    offsets, end exclusive) and ``coverage``, the fraction of template words matched. Every occurrence of a
    phrase is reported. Where notices overlap, the best match is kept, with ties going to the first listed.
    Null and empty texts have no words and no spans.

    Args:
        text: Text column or column name.
        templates: Licence templates to search for.
        min_match: Minimum number of consecutive matching words that counts towards a notice.
        max_gap: Maximum number of words inserted or deleted between two consecutive matches in a span.
        min_coverage: Minimum fraction of a notice that must match for a span to be reported.
    """
    scanner = _Scanner(templates, min_match, max_gap, min_coverage)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for batch_slice in slice_by_bytes(texts)
                for row in scanner.scan(texts[batch_slice])
            ],
            SCAN_RESULT_TYPE,
        )

    return arrow_udf(scan, from_arrow_type(SCAN_RESULT_TYPE))(text)


class _MatchChain(NamedTuple):
    """An ordered chain of exact matches against one template, spanning word offsets ``start`` to ``end`` in a text."""

    template: int
    start: int
    end: int
    template_end: int
    covered: int


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = hash_words(
            pa.array([template.text for template in templates], pa.string()),
            PUNCTUATION_TABLE,
        )
        self.automaton = SuffixAutomaton(
            [words.of(index).tolist() for index in range(len(templates))]
        )
        self.vocabulary = pa.array(words.values).unique()
        self.sizes = words.lengths.tolist()
        self.labels = [template.label for template in templates]
        self.phrases = {
            index for index, template in enumerate(templates) if template.is_phrase
        }
        self.shortest = min([min_match, *(self.sizes[index] for index in self.phrases)])
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage

    def scan(self, texts: pa.Array) -> list[dict[str, object]]:
        words = hash_words(texts, PUNCTUATION_TABLE)
        matches_by_text = defaultdict(list)
        for text_index, start, tokens in self._stretches(words):
            for match in self._runs(tokens, start):
                matches_by_text[text_index].append(match)
        return [
            {
                "n_words": count,
                "spans": (
                    self._spans(matches_by_text[text_index])
                    if text_index in matches_by_text
                    else []
                ),
            }
            for text_index, count in enumerate(words.lengths.tolist())
        ]

    def _stretches(self, words: RaggedArray) -> Iterator[tuple[int, int, list[int]]]:
        """Yield contiguous segments of in-vocabulary words. Any other word would reset the automaton to its root."""
        in_vocabulary = pc.is_in(pa.array(words.values), self.vocabulary).to_numpy(
            zero_copy_only=False
        )
        boundaries = np.union1d(
            np.flatnonzero(in_vocabulary[1:] != in_vocabulary[:-1]) + 1, words.offsets
        )
        is_candidate = in_vocabulary[boundaries[:-1]] & (
            np.diff(boundaries) >= self.shortest
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            yield text_index, start - int(words.offsets[text_index]), words.values[
                start:end
            ].tolist()

    def _runs(self, tokens: list[int], start: int) -> Iterator[_MatchChain]:
        """Yield complete phrase matches, and notice matches of at least ``min_match`` words that extend no further."""
        statistics = [*self.automaton.matching_statistics(tokens), (ROOT, 0)]
        for end, ((state, length), (_, next_length)) in enumerate(
            pairwise(statistics), start + 1
        ):
            if length < self.shortest:
                continue
            for template in self.automaton.whole_sequences(state, length):
                if template in self.phrases:
                    size = self.sizes[template]
                    yield _MatchChain(template, end - size, end, size, size)
            if length >= max(self.min_match, next_length):
                for template, template_end in self.automaton.places[state]:
                    if template not in self.phrases:
                        yield _MatchChain(
                            template, end - length, end, template_end, length
                        )

    def _spans(
        self, matches: list[_MatchChain]
    ) -> list[tuple[int, str, int, int, float]]:
        matches_by_notice = defaultdict(list)
        for match in matches:
            if match.template not in self.phrases:
                matches_by_notice[match.template].append(match)
        chains = [
            chain
            for template, notice_matches in matches_by_notice.items()
            for chain in self._chains(notice_matches)
            if chain.covered >= self.min_coverage * self.sizes[template]
        ]
        selected = [match for match in matches if match.template in self.phrases]
        occupied_mask = np.zeros(matches[-1].end, bool)
        # Resolve overlaps greedily, scoring each chain as matched words minus unmatched template words.
        for chain in sorted(
            chains,
            key=lambda chain: (self.sizes[chain.template] - 2 * chain.covered, chain),
        ):
            if not occupied_mask[chain.start : chain.end].any():
                occupied_mask[chain.start : chain.end] = True
                selected.append(chain)
        return [
            (
                template,
                self.labels[template],
                start,
                end,
                covered / self.sizes[template],
            )
            for template, start, end, _, covered in sorted(
                selected, key=lambda chain: (chain.start, chain.template)
            )
        ]

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match. Expects one template's matches, sorted by end."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            for previous in reversed(chains):
                if previous.end < match.start - self.max_gap:
                    break
                advance = match.template_end - previous.template_end
                gain = min(match.covered, advance, match.end - previous.end)
                if (
                    gain > 0
                    and advance - match.covered <= self.max_gap
                    and previous.covered + gain > best.covered
                ):
                    best = match._replace(
                        start=previous.start, covered=previous.covered + gain
                    )
            chains.append(best)
        return chains
