"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    crc32,
    element_at,
    flatten,
    lit,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

from termwise.functions.codes import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark does not guarantee inside array functions."""
    return transform(array(value), body)[0]


def named_struct(fields: dict[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct to avoid name collisions with temporary columns."""
    return struct(*[col(quoted(name)) for name in df.columns])


def held_out(key: Column | str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key, cast to a string, assigns it to ``fold``. False for a null key."""
    key_col = col(key) if isinstance(key, str) else key
    return coalesce(crc32(key_col.cast("string")) % folds == fold, lit(False))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column], block_size: int = 128
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0. ``combine`` must be associative.

    Appending to an array copies it, so long arrays are scanned in blocks, each seeded from a scan of the block totals.
    """

    def append_prefix(acc: Column, item: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), item))

    def scan(items: Column, initial: Column) -> Column:
        return F.slice(aggregate(items, array(initial), append_prefix), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        return transform(
            sequence(lit(0), size(items), lit(block_size)),
            lambda i: F.slice(items, i + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda items: aggregate(items, lit(0), combine)
        )
        return flatten(zip_with(blocks, scan(block_totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)
