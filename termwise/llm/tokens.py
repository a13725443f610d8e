"""Tokenization of Arrow text batches into 64-bit word and shingle hashes, computed in NumPy on the executors."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Text is processed in slices of about this size to bound a task's working memory.
SLICE_BYTES = 1 << 20
SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = build_translation_table(string.whitespace)
PUNCTUATION_TABLE = build_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)


class RaggedArray(NamedTuple):
    """One sequence of values per text, stored in a flat array. Text i has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values per text."""
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        """Return the values of the text at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sets(self) -> list[np.ndarray]:
        """Return each text's distinct values in ascending order."""
        return [
            distinct(self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``target_bytes``. An oversized text is never split."""
    starts = _byte_offsets(texts)[:-1]
    boundaries = [
        *run_starts((starts - starts[:1]) // target_bytes).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def hash_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    """Tokenize each text with a table from ``build_translation_table`` and hash its words. Null texts have no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(buffer, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Words are read in eight-byte chunks, and most fit in a single chunk.
    chunks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    tail_offsets = 8 * (concat_ranges(tail_counts) + 1)
    tail_chunks = (
        chunks[starts[word_idx] + tail_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(tail_chunks + tail_offsets.astype(np.uint64) * GOLDEN_RATIO),
    )

    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles in order. A shorter text yields one shingle, or none if it has no words."""
    lengths = words.lengths
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return RaggedArray(
        mix64(hashes[concat_ranges(counts, starts)]), lengths_to_offsets(counts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    if len(texts) == 0:
        return np.zeros(1, np.int64)
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
