"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(words: list[str], width: int = 5) -> frozenset[tuple[str, ...]]:
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def jaccard_join(
    texts: dict[int, str | None], width: int = 5, threshold_percent: int = 75
) -> list[tuple[int, int, int, int]]:
    shingle_sets = {
        doc_id: shingles(tokenize_on_whitespace(text), width)
        for doc_id, text in texts.items()
    }
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(doc_shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    )


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ip_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


BASE_PII_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip_address),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern, is_valid) in enumerate(BASE_PII_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]


def leaks(
    texts: dict[int, str | None], items: Iterable[tuple[int, str | None]]
) -> dict[int, list[tuple[int, float]]]:
    def get_shingles(text: str | None) -> frozenset[tuple[str, ...]]:
        return shingles(tokenize_alphanumeric((text or "").casefold()))

    benchmark_shingles = sorted(
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    )
    shingles_by_doc = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    return {
        doc_id: [
            (item_id, containment)
            for item_id, item_shingles in benchmark_shingles
            if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
            >= 0.75
        ]
        for doc_id, doc_shingles in shingles_by_doc.items()
    }


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        targets = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped
