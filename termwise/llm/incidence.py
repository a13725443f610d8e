"""Build the document-by-shingle incidence matrix, excluding columns that occur in only one document.

These columns make up most of the matrix but never contribute to an intersection. To find them, the document
frequency of each shingle is computed in one round trip of packed messages:

1. Each chunk of documents hash-partitions its distinct shingles into buckets. Shingles repeated within a chunk
   are pre-aggregated to a count, so even the most frequent shingle adds only one entry per chunk to its bucket.
2. Each bucket sums its counts and replies to the chunks with their shared shingles and frequency levels.
3. Each chunk assembles the matrix rows for its documents from the responses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from termwise.llm.tokens import (
    WHITESPACE_TABLE,
    distinct,
    lengths_to_offsets,
    slice_by_bytes,
    run_starts,
    hash_shingles,
    hash_words,
)
from termwise.operators.skew import shuffle_partitions
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Target bytes of input text per chunk and per bucket.
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
# A column id stores the shingle hash below this bit and the frequency level (log4 of the document count) above it.
LEVEL_SHIFT = 58

# A tag is the chunk-local index of the row containing the shingle, or the negated row count if there are several.
# A message with ``documents`` set carries the chunk's own metadata, including the rows of those repeated shingles.
MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "shingles": pa.binary(),
        "tags": pa.binary(),
        "levels": pa.binary(),
        "documents": pa.binary(),
    }
)
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("size", "<i8"), ("digest", "V16")]
)
INCIDENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "columns": pa.list_(pa.int64()),
    }
)


def build_incidence_matrix(
    documents: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and ``digest``, and shared ``columns``.

    ``columns`` is sorted ascending, which puts the rarest first. It is null if less than ``min_percent`` of
    the set is shared, and may be null for all but one of the documents with the same digest.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(shuffle_partitions(texts), text_bytes // BUCKET_BYTES)
    # Sort so that chunking is deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    counts = sorted_texts.mapInArrow(
        partial(_emit_shingle_counts, width=width, buckets=num_buckets), message_schema
    )
    responses = counts.groupBy("bucket").applyInArrow(_reduce_bucket, message_schema)
    return responses.groupBy("chunk").applyInArrow(
        lambda group: _assemble_incidence_rows(group, min_percent),
        from_arrow_schema(INCIDENCE_SCHEMA),
    )


def _emit_shingle_counts(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    chunk_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for span in slice_by_bytes(batch["text"], CHUNK_BYTES):
            yield from _build_chunk_messages(
                batch[span], next(chunk_ids), width, buckets
            )


def _build_chunk_messages(
    batch: pa.RecordBatch, chunk: int, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    sets = hash_shingles(hash_words(batch["text"], WHITESPACE_TABLE), width).sets()
    documents = np.array(
        [
            (
                doc_id or 0,
                doc_id is not None,
                len(shingle_set),
                hashlib.blake2b(shingle_set, digest_size=16).digest(),
            )
            for doc_id, shingle_set in zip(
                batch["doc_id"].to_pylist(), sets, strict=True
            )
        ],
        DOCUMENT_DTYPE,
    )
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), documents["size"])
    duplicates, duplicate_counts = np.unique(
        _find_duplicates(shingles), return_counts=True
    )
    is_duplicate = pc.is_in(pa.array(shingles), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )
    metadata = {
        "shingles": shingles[is_duplicate],
        "tags": rows[is_duplicate],
        "documents": documents,
    }
    yield _build_message_batch(
        [-1 - chunk],
        [chunk],
        **{name: [values.tobytes()] for name, values in metadata.items()},
    )

    shingles = np.concatenate([shingles[~is_duplicate], duplicates])
    tags = np.concatenate([rows[~is_duplicate], -1 - duplicate_counts.astype(np.int32)])
    bucket_ids = (shingles % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        "shingles": _pack(shingles[order], offsets),
        "tags": _pack(tags[order], offsets),
    }
    yield _build_message_batch(
        bucket_ids[order[starts]].astype(np.int64),
        np.full(len(starts), chunk),
        **packed,
    )


def _reduce_bucket(messages: pa.Table) -> pa.Table:
    if messages["documents"][0].is_valid:
        return messages
    shingles = _unpack(messages["shingles"], np.uint64)
    tags = _unpack(messages["tags"], np.int32)
    shared_shingles = distinct(
        np.concatenate([_find_duplicates(shingles), shingles[tags < 0]])
    )
    positions = (
        pc.index_in(pa.array(shingles), pa.array(shared_shingles))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(positions >= 0)
    doc_frequencies = np.bincount(positions[hits], np.maximum(-tags[hits], 1))
    levels = (np.log2(doc_frequencies) // 2).astype(np.uint8)[positions[hits]]
    offsets = np.searchsorted(
        hits,
        lengths_to_offsets(
            pc.binary_length(messages["tags"]).to_numpy() // tags.itemsize
        ),
    )
    responses = {"shingles": shingles[hits], "tags": tags[hits], "levels": levels}
    packed = {name: _pack(values, offsets) for name, values in responses.items()}
    batch = _build_message_batch(
        messages["bucket"].to_numpy(), messages["chunk"].to_numpy(), **packed
    )
    return pa.Table.from_batches([batch.filter(np.diff(offsets) > 0)])


def _assemble_incidence_rows(messages: pa.Table, min_percent: int) -> pa.Table:
    metadata = messages.filter(messages["documents"].is_valid())
    responses = messages.filter(messages["documents"].is_null())
    documents = _unpack(metadata["documents"], DOCUMENT_DTYPE)
    shingles = _unpack(responses["shingles"], np.uint64)
    tags = _unpack(responses["tags"], np.int32)
    levels = _unpack(responses["levels"], np.uint8).astype(np.int64)
    columns = levels << LEVEL_SHIFT | (shingles >> np.uint64(64 - LEVEL_SHIFT)).astype(
        np.int64
    )

    is_duplicate = tags < 0
    positions = pc.index_in(
        pa.array(_unpack(metadata["shingles"], np.uint64)),
        pa.array(shingles[is_duplicate]),
    ).to_numpy()
    columns = np.concatenate([columns[~is_duplicate], columns[is_duplicate][positions]])
    rows = np.concatenate([tags[~is_duplicate], _unpack(metadata["tags"], np.int32)])

    shared_counts = np.bincount(rows, minlength=len(documents))
    keep = np.zeros(len(documents), bool)
    rows_with_id = np.flatnonzero(documents["has_id"])
    keep[
        rows_with_id[np.unique(documents["digest"][rows_with_id], return_index=True)[1]]
    ] = True
    keep &= (shared_counts > 0) & (
        100 * shared_counts >= min_percent * documents["size"]
    )
    columns = columns[keep[rows]]
    rows = rows[keep[rows]]
    column_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(shared_counts * keep).astype(np.int32),
        columns[np.lexsort((columns, rows))],
        mask=pa.array(~keep),
    )
    ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    return pa.table(
        [ids, documents["size"].copy(), documents["digest"].tolist(), column_lists],
        schema=INCIDENCE_SCHEMA,
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the sorted values, excluding the first occurrence of each."""
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _build_message_batch(
    buckets: object, chunks: object, **payload: object
) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(len(buckets), pa.binary()) for name in MESSAGE_SCHEMA.names
    }
    return pa.RecordBatch.from_pydict(
        null_columns | {"bucket": buckets, "chunk": chunks} | payload, MESSAGE_SCHEMA
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into a binary array with one element per pair of consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack(packed: pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)
