"""Tests for the suffix automaton against brute force, and for licence span detection in synthetic texts."""

from hypothesis import given, settings, strategies

from termwise.llm.licence_templates import NOTICES, TEMPLATES, Template
from termwise.llm.licences import scan_licences
from termwise.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import tokenize_alphanumeric
from tests.llm.corpus import make_documents_df, generate_text

TOKEN_LISTS = strategies.lists(strategies.integers(0, 2), max_size=10)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(TOKEN_LISTS, max_size=4),
    strategies.lists(strategies.integers(0, 3), max_size=20),
)
def test_suffix_automaton_matches_brute_force(sequences, text):
    def find_occurrences(pattern):
        candidates = [
            (seq_id, end)
            for seq_id, tokens in enumerate(sequences)
            for end in range(len(pattern), len(tokens) + 1)
        ]
        return [
            (seq_id, end)
            for seq_id, end in candidates
            if pattern and sequences[seq_id][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            [
                size
                for size in range(1, end + 1)
                if find_occurrences(text[end - size : end])
            ],
            default=0,
        )
        assert automaton.places[state] == find_occurrences(text[end - length : end])
        full_matches = [
            seq_id
            for seq_id, tokens in enumerate(sequences)
            if tokens and text[:end][-len(tokens) :] == tokens
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_matches


def spans(spark, texts, templates=TEMPLATES):
    scanned = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", scan_licences("text", templates))
        .collect()
    )
    return [scan.spans for _, scan in sorted(scanned)]


def test_distinguishes_similar_notices_inside_code_comments(spark):
    texts = [
        f"{generate_text(1, 10)} /* {notice.text.upper().replace(' ', '\n * ')} */ {generate_text(2)}"
        for notice in NOTICES
    ]
    for notice, doc_spans in zip(NOTICES, spans(spark, texts), strict=True):
        notice_spans = [
            span[1:] for span in doc_spans if not TEMPLATES[span.template].is_phrase
        ]
        assert notice_spans == [
            (notice.label, 10, 10 + len(tokenize_alphanumeric(notice.text)), 1.0)
        ]


def test_chains_matches_across_edits_but_not_gaps_reordering_or_documents(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [
        [
            *words[:10],
            "changed",
            *words[11:20],
            "some",
            "more",
            *words[20:30],
            *words[34:],
        ],
        [*words, *words],
        [*words[:15], *["filler"] * 21, *words[15:30]],
        [*words[30:], *words[20:30], *words[10:20], *words[:10]],
        words[10:25],
    ]
    spans_per_doc = spans(
        spark, map(" ".join, texts), [Template("made-up", " ".join(words))]
    )
    assert [[span[2:] for span in doc_spans] for doc_spans in spans_per_doc] == [
        [(0, 38, 35 / 40)],
        [(0, 40, 1), (40, 80, 1)],
        [],
        [],
        [],
    ]
