"""Detect short benchmark items in long documents using size-partitioned MinHash search.

An item's containment in a document is the fraction of its word shingles found in that document. MinHash estimates
Jaccard similarity instead, which tends to zero as the sizes diverge. Items are therefore partitioned by size in
powers of two (Zhu et al., 2016), and for each partition a document is split into overlapping windows of twice that
size. This gives a lower bound on a contained item's similarity to some window, which determines how many MinHashes
are needed for a low false negative rate. Every candidate is verified exactly against the whole document's shingles.

Case and ASCII punctuation are ignored. The index is sent to the tasks, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from termwise.llm.tables import stored, unique_column_name
from termwise.llm.tokens import (
    PUNCTUATION_TABLE,
    RaggedArray,
    concat_ranges,
    distinct,
    lengths_to_offsets,
    slice_by_bytes,
    mix64,
    hash_shingles,
    hash_words,
)
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

LEAKS = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))


def with_contamination(
    documents: DataFrame,
    items: DataFrame,
    name: str = "leaks",
    width: int = 5,
    min_containment: float = 0.75,
    miss_rate: float = 1e-4,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace column ``name`` with the ``item_id`` and ``containment`` of each item found, sorted by id.

    Null or empty documents and items never match. An item with fewer than ``width`` words only matches a
    document consisting of exactly those words. Items are deduplicated, and each document row is evaluated
    independently.

    Args:
        documents: DataFrame with a ``text`` column. All input columns are preserved.
        items: Benchmark items with ``item_id`` and ``text`` columns.
        name: Name of the output column.
        width: Number of words per shingle.
        min_containment: Minimum fraction of an item's shingles that a document must contain to match.
        miss_rate: Maximum false negative probability at ``min_containment``. It is lower for closer matches.
        index_bytes: Approximate limit on the bytes of item text indexed and sent to the tasks at once. Larger
            benchmarks are searched in multiple passes.
    """
    items = (
        items.select(col("item_id").cast("long"), "text")
        .where(col("text").isNotNull())
        .distinct()
    )
    num_passes = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0) / index_bytes
    )
    result = documents.withColumn(name, array().cast(from_arrow_type(LEAKS)))
    for pass_idx in range(num_passes):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), num_passes) == pass_idx
        ).toArrow()
        matches = _ContainmentIndex(shard, width, min_containment, miss_rate).search(
            "text"
        )
        result = (stored(result) if pass_idx else result).withColumn(
            name, sort_array(concat(col(name), matches))
        )
    return result


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Drop documents in which ``with_contamination`` finds an item with these options. Other rows are unchanged."""
    temp_col = unique_column_name(documents, "leaks")
    return (
        with_contamination(documents, items, temp_col, **options)
        .where(F.size(temp_col) == 0)
        .drop(temp_col)
    )


class _SizePartition:
    """MinHash signatures of the items with more than ``size / 2`` and at most ``size`` shingles."""

    def __init__(
        self,
        size: int,
        item_indices: np.ndarray,
        sets: list[np.ndarray],
        containment: float,
        miss_rate: float,
    ):
        min_size = min(map(len, sets))
        min_similarity = (
            containment * min_size / (2 * size + (1 - containment) * min_size)
        )
        num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-min_similarity))
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(np.array([*map(len, sets)]))[:-1]
        self.size = size
        self.multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        signatures = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in self.multipliers
            ]
        )
        self.items = item_indices.astype(np.int32)[np.argsort(signatures)]
        self.signatures = np.sort(signatures)

    def candidates(self, documents: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs that share a MinHash in any window. A window spans two strides."""
        stride_counts = -(-documents.lengths // self.size)
        doc_indices = np.repeat(np.arange(len(stride_counts)), stride_counts)
        starts = (
            documents.offsets[doc_indices] + concat_ranges(stride_counts) * self.size
        )
        next_strides = np.minimum(
            np.arange(1, len(starts) + 1),
            lengths_to_offsets(stride_counts)[doc_indices + 1] - 1,
        )
        shingles = documents.values.astype(np.uint32)
        for multiplier, signatures, items in zip(
            self.multipliers, self.signatures, self.items, strict=True
        ):
            minhashes = np.minimum.reduceat(shingles * multiplier, starts)
            minhashes = np.minimum(minhashes, minhashes[next_strides])
            match_starts = np.searchsorted(signatures, minhashes)
            hits = np.flatnonzero(
                signatures.take(match_starts, mode="clip") == minhashes
            )
            if len(hits):
                match_counts = (
                    np.searchsorted(signatures, minhashes[hits], side="right")
                    - match_starts[hits]
                )
                matched_items = items[concat_ranges(match_counts, match_starts[hits])]
                yield from zip(
                    np.repeat(doc_indices[hits], match_counts).tolist(),
                    matched_items.tolist(),
                    strict=True,
                )


class _ContainmentIndex:
    def __init__(
        self, items: pa.Table, width: int, min_containment: float, miss_rate: float
    ) -> None:
        self.width = width
        self.min_containment = min_containment
        self.ids = items["item_id"].to_pylist()
        self.sets = self._shingles(items["text"].combine_chunks()).sets()
        indices_by_size = defaultdict(list)
        for item_idx, shingles in enumerate(self.sets):
            if len(shingles):
                indices_by_size[1 << (len(shingles) - 1).bit_length()].append(item_idx)
        self.partitions = [
            _SizePartition(
                size,
                np.array(indices),
                [self.sets[i] for i in indices],
                min_containment,
                miss_rate,
            )
            for size, indices in indices_by_size.items()
        ]

    def search(self, text_col: str) -> Column:
        def search_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    matches
                    for span in slice_by_bytes(texts)
                    for matches in self._leaks(texts[span])
                ],
                LEAKS,
            )

        return arrow_udf(search_batch, from_arrow_type(LEAKS))(text_col)

    def _leaks(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        documents = self._shingles(texts)
        candidates = defaultdict(set)
        for partition in self.partitions:
            for doc_idx, item_idx in partition.candidates(documents):
                candidates[doc_idx].add(item_idx)
        matches = [[] for _ in range(len(texts))]
        for doc_idx, item_indices in candidates.items():
            doc_shingles = distinct(documents.of(doc_idx))
            for item_idx in item_indices:
                item_shingles = self.sets[item_idx]
                containment = np.mean(
                    doc_shingles.take(
                        np.searchsorted(doc_shingles, item_shingles), mode="clip"
                    )
                    == item_shingles
                )
                if containment >= self.min_containment:
                    matches[doc_idx].append((self.ids[item_idx], containment))
        return matches

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        casefolded = [
            text and text.decode(errors="replace").casefold().encode()
            for text in encoded
        ]
        return hash_shingles(
            hash_words(pa.array(casefolded, pa.large_binary()), PUNCTUATION_TABLE),
            self.width,
        )
