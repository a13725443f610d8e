"""Data directory fixtures for the corpus tests. All texts, addresses and numbers are synthetic."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://EXAMPLE.com/en/1?to=http://a.net/es/",
    "http://a.WWW.example.com/en/#x",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com",
    "http://example.com:80/en/",
    "ftp://É.net/fr/a\r\nb",
    "http://net/es/",
    "http://a.net?/es/",
]


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """A corpus with nulls in every nullable column, empty and very long texts, duplicates and spelling variants."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_text(seed) for seed in range(20)],
        "UNDER the\nMIT_license; cc-by-nc cc by nc, Apache License, Version 2.0, apache license version 20, cc by",
        "nc écc by nc",
    ]
    sources = ["a", "a", "B", "é", "", None, "😀", "￿"]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (7 * n - 40, text, ["xx", "xx", None][n % 3], sources[n % 8])
            for n, text in enumerate(texts)
        ],
        pages=[
            (n - 3, url, html)
            for n, (url, html) in enumerate(
                zip(EDGE_CASE_URLS * 3, texts, strict=False)
            )
        ],
        benchmark=[
            (1, None),
            (2, ""),
            (None, generate_text(3, 20)),
            (4, generate_text(4, 20)),
            (4, generate_text(4, 20)),
        ],
        labels=[(-40, 1), (-33, None), (2, 0), (9, 0), (999, 1)],
    )
