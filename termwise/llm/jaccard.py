"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse matrix product.

Multiplying the document-by-shingle incidence matrix by its transpose gives the intersection size of every pair.
Rows are grouped into blocks, and the tile for two blocks is computed only if it can contain a match:

* Prefix filtering: sets of sizes m and n match at threshold t only if they share at least t(m + n) / (1 + t)
  shingles. With the rarest columns first, their first common column must lie in a prefix of both rows, and its
  position bounds the size of the other set.
* Blocking: a row's blocking key is one of its prefix columns, which groups a cluster of near-duplicates into a
  few blocks. Rows are joined to blocks, rather than to other rows, on their prefix columns, and are assigned
  only to tiles that satisfy the size bounds.
* Skew handling: blocks are split into slices of bounded size, so a large cluster becomes many balanced tiles.
* Local aggregation: a tile returns one record per matched row, with its match count and the smallest id in its
  local component. Pairs are never shuffled, and each pair belongs to only one tile.

Documents with identical shingle sets are deduplicated to one row. Shingles are compared by hashes of at least 58 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from termwise.llm.columns import let, row_struct
from termwise.llm.components import connected_components
from termwise.llm.incidence import LEVEL_SHIFT, build_incidence_matrix
from termwise.llm.tables import stored
from termwise.llm.tokens import distinct
from termwise.operators.skew import lookup_join
from termwise.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A slice holds about ``slice_rows`` rows. Rows with more than this many columns are weighted proportionally.
COLUMNS_PER_ROW = 512
PANEL_COLUMNS = 4096
# Columns above this frequency level (those in at least 4^6 documents) are salted.
LAST_UNSALTED_LEVEL = 5
MATCH_SCHEMA = "doc_id long, relative long, links long"


def jaccard_join(
    documents: DataFrame, width: int = 5, min_percent: int = 75, slice_rows: int = 512
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms a single
    shingle. Texts that are null or have no words never match.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component, including its own) and ``n_links`` (the number of other rows it matches directly). Duplicate rows
    match each other, an id shared by several texts merges their components, and a row with a null id has no
    component or matches. Other columns are ignored. ``slice_rows`` only affects how the work is partitioned.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    incidence = stored(build_incidence_matrix(documents, width, min_percent))
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    set_aggs = F.max("size").alias("size"), first("columns", ignorenulls=True).alias(
        "columns"
    )
    by_digest = incidence.filter(is_matchable).groupBy("digest")
    distinct_sets = stored(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *set_aggs
        )
    )

    matrix = distinct_sets.filter(col("columns").isNotNull())
    tiles = _assign_tiles(
        matrix, stored(_find_candidate_blocks(matrix, min_percent)), slice_rows
    ).groupBy("tile")
    matches = stored(
        tiles.applyInArrow(
            lambda tile: _find_tile_matches(tile, min_percent), MATCH_SCHEMA
        )
    )
    components = connected_components(matches, "doc_id", "relative").withColumnRenamed(
        "node", "doc_id"
    )
    match_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
    digest_lookup = distinct_sets.join(match_counts, "doc_id", "left").join(
        components, "doc_id", "left"
    )
    digest_lookup = digest_lookup.filter("copies > 1 OR links > 0").selectExpr(
        "digest",
        "coalesce(component, doc_id) AS component",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    joined = lookup_join(
        incidence.drop("columns"), stored(digest_lookup), ["digest"], ["doc_id"]
    )
    return joined.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce(when(is_matchable, col("component")), "doc_id").alias("component_id"),
        coalesce(when(is_matchable, col("links")), lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Rows with a null id are all kept."""
    matched = jaccard_join(documents, width, min_percent).filter("n_links > 0")
    id_stats = matched.groupBy("doc_id").agg(
        expr("bool_and(doc_id = component_id) AS leads"), count("*").alias("rows")
    )
    duplicate_ids = stored(
        id_stats.filter("NOT leads OR rows > 1").select("doc_id", "leads")
    )
    packed = documents.select(
        col("doc_id").cast("long"), row_struct(documents).alias("row")
    )
    unique_docs = (
        lookup_join(packed, duplicate_ids, ["doc_id"], ["row.text"])
        .filter(col("leads").isNull())
        .select("row.*")
    )
    duplicate_roots = duplicate_ids.filter("leads")
    if duplicate_roots.isEmpty():
        return unique_docs
    deduplicated = (
        packed.join(duplicate_roots, "doc_id")
        .groupBy("doc_id")
        .agg(min_by("row", "row.text").alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_candidate_blocks(matrix: DataFrame, min_percent: int) -> DataFrame:
    """Return each row's ``block`` and number of ``entries``, once per ``other`` block that may contain a match."""
    num_entries = size("columns").cast("long")
    min_overlap = expr(f"(size * {min_percent} + 99) div 100")
    prefix = F.slice("columns", 1, (num_entries - min_overlap + 1).cast("int"))
    prefixes = matrix.select(
        "doc_id", "size", num_entries.alias("entries"), prefix.alias("early")
    )
    postings = prefixes.withColumn("block", _blocking_key(col("early"))).select(
        "doc_id",
        "size",
        "entries",
        "block",
        posexplode("early").alias("place", "column"),
    )
    # Positional filter: the largest set size that can match if this is the first common column and all later ones match.
    postings = postings.withColumn(
        "reach",
        expr(f"(entries - place) * {100 + min_percent} div {min_percent} - size"),
    )

    block_stats = postings.groupBy("column", col("block").alias("other")).agg(
        F.min("size").alias("other_size"),
        F.max("reach").alias("other_reach"),
        count("*").alias("other_rows"),
    )
    num_salts = F.pow(
        4, greatest(_frequency_level(col("column")) - LAST_UNSALTED_LEVEL, lit(0))
    ).cast("long")
    joined = postings.withColumn("salt", pmod(xxhash64("doc_id"), num_salts)).join(
        block_stats.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
        ["column", "salt"],
    )
    candidates = joined.filter(
        "other_size <= reach AND size <= other_reach AND (other != block OR other_rows > 1)"
    )
    return candidates.select("doc_id", "block", "entries", "other").distinct()


def _frequency_level(column: Column) -> Column:
    return shiftright(column, LEVEL_SHIFT)


def _blocking_key(prefix: Column) -> Column:
    """Return the first column at the prefix's highest frequency level, which similar rows tend to share."""
    return let(
        _frequency_level(element_at(prefix, -1)),
        lambda max_level: F.filter(
            prefix, lambda column: _frequency_level(column) == max_level
        )[0],
    )


def _assign_tiles(
    matrix: DataFrame, candidates: DataFrame, slice_rows: int
) -> DataFrame:
    """Replicate each row to every ``tile`` that needs it, flagged ``on_left``, ``on_right`` or both (diagonal tiles)."""
    candidates = candidates.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    weight = greatest(col("entries") / COLUMNS_PER_ROW, lit(1)) / slice_rows
    slice_counts = [
        ceil(F.sum(when(expr(f"block = {side}"), weight))).alias(f"{side}_slices")
        for side in ("low", "high")
    ]
    skewed_pairs = stored(
        candidates.groupBy("low", "high")
        .agg(*slice_counts)
        .filter("low_slices > 1 OR high_slices > 1")
    )
    joined = lookup_join(candidates, skewed_pairs, ["low", "high"], ["doc_id"]).join(
        matrix, "doc_id"
    )

    def get_slice_count(block_col: str) -> Column:
        return expr(f"coalesce(IF({block_col} = low, low_slices, high_slices), 1)")

    joined = joined.withColumn(
        "other_slice", explode(sequence(lit(0), get_slice_count("other") - 1))
    )
    key = array("block", pmod(xxhash64("doc_id"), get_slice_count("block")))
    other_key = array("other", "other_slice")
    tile = concat(least(key, other_key), greatest(key, other_key)).alias("tile")
    return joined.select(
        tile,
        (key <= other_key).alias("on_left"),
        (key >= other_key).alias("on_right"),
        *matrix.drop("digest"),
    )


def _find_tile_matches(tile: pa.Table, min_percent: int) -> pa.Table:
    left = tile.filter(tile["on_left"])
    right = tile.filter(tile["on_right"])
    intersection_sizes = _compute_intersection_sizes(left["columns"], right["columns"])
    union_sizes = (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
        - intersection_sizes
    )
    adjacency = 100 * intersection_sizes >= min_percent * union_sizes
    left_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    left_copies = left["copies"].to_numpy()
    right_copies = right["copies"].to_numpy()
    if len(left) + len(right) > len(tile):
        np.fill_diagonal(adjacency, True)
        ids = left_ids
        match_counts = adjacency @ right_copies - left_copies
    else:
        ids = np.append(left_ids, right_ids)
        match_counts = np.append(adjacency @ right_copies, left_copies @ adjacency)
    component_ids = _find_local_components(adjacency, left_ids, right_ids)[: len(ids)]
    return pa.table(
        {"doc_id": ids, "relative": component_ids, "links": match_counts}
    ).filter(match_counts > 0)


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes of two slices by multiplying dense panels of their common columns."""
    columns = [distinct(pc.list_flatten(side).to_numpy()) for side in (left, right)]
    common = pa.array(np.intersect1d(*columns, assume_unique=True))
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for left_panel, right_panel in zip(
        _iter_dense_panels(left, common), _iter_dense_panels(right, common), strict=True
    ):
        intersection_sizes += (left_panel @ right_panel.T).astype(np.int64)
    return intersection_sizes


def _iter_dense_panels(
    side: pa.ChunkedArray, columns: pa.Array
) -> Iterator[np.ndarray]:
    row_indices = pc.list_parent_indices(side).to_numpy()
    col_indices = pc.index_in(pc.list_flatten(side), columns).fill_null(-1).to_numpy()
    for start in range(0, len(columns), PANEL_COLUMNS):
        in_panel = (col_indices >= start) & (col_indices < start + PANEL_COLUMNS)
        panel = np.zeros(
            (len(side), min(PANEL_COLUMNS, len(columns) - start)), np.float32
        )
        panel[row_indices[in_panel], col_indices[in_panel] - start] = 1
        yield panel


def _find_local_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id reachable within the tile for each left id, followed by each right id."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(next_left, left):
            return np.concatenate([left, right])
        left = next_left
