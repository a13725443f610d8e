"""Exact k-nearest-neighbour search without an all-pairs comparison.

K-d trees built on samples partition the space, level by level, into cells of a few thousand points,
so no task ever holds more than one cell or one tree. Each query point first searches its own cell,
which gives an upper bound on its search radius. It then searches only the other cells whose
bounding box is within that radius. The partitioning affects only performance, never the result.

Distances are compared in single precision. This halves the shuffle size and prevents noise in the
input's least significant digits from changing the result. Ties are broken by the lowest point ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    substring_index,
    xxhash64,
)

from termwise.operators.ranking import top_n_per_group
from termwise.operators.sampling import hash_uniform
from termwise.operators.skew import lookup_join, shuffle_partitions
from termwise.session import pickle_module_by_value
from termwise.sources.scratch import materialize

pickle_module_by_value(__name__)

POINTS_PER_CELL = 4_096
CELLS_PER_TREE = 512
SAMPLE_PER_CELL = 64
POINTS_PER_SHARD = 100_000
QUERIES_PER_BATCH = 4_096
QUERIES_PER_BLOCK = 32
GROUPS_PER_NEIGHBOUR = 16
ROUNDING_TOLERANCE = 1e-12

POINT_KEY = ("search", "point")
DUPLICATE_KEY = ("search", "digest", "second_digest")


def nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_points: int = POINTS_PER_CELL,
    cells_per_tree: int = CELLS_PER_TREE,
    asking: Column | bool = True,
) -> DataFrame:
    """Find each point's ``k`` nearest other points by Euclidean distance, or all others if there are fewer.

    Args:
        points: A materialized DataFrame with ``search``, an integer identifying one of a few independent
            point sets; ``point``, a numeric ID unique within a search; and ``vector``, which must be finite.
        k: The number of neighbours to find.
        cell_points: The approximate maximum number of points per cell.
        cells_per_tree: The approximate maximum number of child cells a cell is split into at each level.
        asking: A condition selecting the query points. Any point can be a neighbour.

    Returns:
        One row per ``search`` and query ``point``, with the IDs of its ``neighbours``, nearest first.
    """
    points = points.withColumn("asks", lit(asking))
    points = points.selectExpr(
        "search",
        "bigint(point) AS point",
        "CAST(vector AS ARRAY<FLOAT>) AS vector",
        "asks",
    )
    points = points.withColumns(
        {"digest": xxhash64("vector"), "second_digest": F.hash("vector")}
    )
    # Cap duplicate vectors: no split can separate them, and no query needs more than k + 1.
    capped_df = materialize(
        top_n_per_group(points, DUPLICATE_KEY, ["point"], k + 1, "twin")
    )
    stats = (
        capped_df.groupBy("search")
        .agg(count("*"), F.max("twin"), F.max(size("vector")))
        .collect()
    )
    max_points, max_duplicates, dimensions = (
        max((row[column] for row in stats), default=0) for column in (1, 2, 3)
    )

    cell_sizes = _cell_sizes(max_points, cell_points, cells_per_tree)
    assigned_df = capped_df.select(
        col("search").cast("string").alias("cell"), "point", "vector", "asks"
    )
    assigned_df = assigned_df.withColumn("draw", hash_uniform(["point"], 0, "cell"))
    for parent_size, child_size in zip(cell_sizes, cell_sizes[1:], strict=False):
        assigned_df = materialize(_split_cells(assigned_df, parent_size, child_size, k))

    candidates_df = _search_cells(assigned_df, cell_sizes, dimensions, k).selectExpr(
        "int(substring_index(cell, '.', 1)) AS search", "point", "found"
    )
    # Rank cells by their nearest candidate: the overall k nearest must come from the top k cells.
    top_cells_df = top_n_per_group(
        candidates_df, POINT_KEY, [array_min("found").asc_nulls_last()], k, "_place"
    )
    knn_df = top_cells_df.groupBy(*POINT_KEY).agg(
        expr(
            f"slice(sort_array(flatten(collect_list(found))), 1, {k:d}).neighbour AS neighbours"
        )
    )
    return (
        knn_df.union(_assign_duplicate_neighbours(points.filter("asks"), capped_df, k))
        if max_duplicates > k
        else knn_df
    )


def _cell_sizes(points: int, cell_points: int, cells_per_tree: int) -> list[float]:
    """Return the target cell size at each level, from the full point set down to ``cell_points``."""
    if points <= cell_points:
        return [points]
    num_levels = math.ceil(math.log(points / cell_points, cells_per_tree))
    return [
        points * (cell_points / points) ** (level / num_levels)
        for level in range(num_levels + 1)
    ]


def _split_cells(
    points: DataFrame, parent_size: float, child_size: float, k: int
) -> DataFrame:
    """Assign each point to a child cell. A cell's ID is its path, such as ``0.17.4``."""
    sample_per_cell = min(max(SAMPLE_PER_CELL, 4 * (k + 1)), child_size)
    sample_df = points.filter(col("draw") < sample_per_cell / child_size).select(
        "cell", "point", "vector"
    )
    trees_df = sample_df.groupBy("cell").applyInArrow(
        lambda table: _build_kd_tree(table, sample_per_cell, k + 1),
        "cell string, node int, axis int, cut float, right int",
    )
    return _explode_to_cells(
        _route_points(points, trees_df, parent_size, _assign_leaves)
    )


def _search_cells(
    points: DataFrame, cell_sizes: list[float], dimensions: int, k: int
) -> DataFrame:
    """Return the candidates ``found`` per ``cell`` and query ``point``, a superset of the true neighbours."""
    found_ddl = "found array<struct<squared_distance double, neighbour bigint>>"
    num_partitions = shuffle_partitions(points)
    # This stage is compute-heavy per byte, so fix the partition count instead of deriving it from data size.
    cells_df = points.repartition(num_partitions, "cell")
    own_cell_df = cells_df.groupBy("cell").applyInArrow(
        lambda table: _search_own_cell(table, k), f"{_schema_ddl(points)}, {found_ddl}"
    )
    if len(cell_sizes) == 1:
        return own_cell_df
    own_cell_df = materialize(own_cell_df)

    queries_df = own_cell_df.selectExpr(
        "substring_index(cell, '.', 1) AS cell",
        "cell AS home",
        "point",
        "draw",
        "vector",
        f"coalesce(get(found, {k - 1}).squared_distance, double('inf')) AS reach",
    ).filter("reach > 0")
    leaves_df = materialize(
        cells_df.groupBy("cell").applyInArrow(
            _bounding_box, "cell string, low array<float>, high array<float>"
        )
    )
    corner_exprs = [
        expr(
            f"array({', '.join(f'{agg}({name}[{axis}])' for axis in range(dimensions))}) AS {name}"
        )
        for agg, name in (("min", "low"), ("max", "high"))
    ]
    for level, parent_size in enumerate(cell_sizes[:-1], start=1):
        boxes_df = leaves_df.groupBy(
            substring_index("cell", ".", level + 1).alias("path")
        ).agg(*corner_exprs)
        boxes_df = boxes_df.selectExpr(
            f"substring_index(path, '.', {level}) AS cell",
            "int(substring_index(path, '.', -1)) AS node",
            "low",
            "high",
        )
        # Fan-out grows with the number of cells, so materialize before exploding to store each point once.
        queries_df = _explode_to_cells(
            materialize(
                _route_points(
                    queries_df, boxes_df, parent_size, _find_boxes_within_radius
                )
            )
        )

    cross_cell_df = queries_df.filter("cell != home").drop("home")
    hot_cells_df = cross_cell_df.groupBy("cell").agg(
        ceil(count("*") / POINTS_PER_SHARD).cast("int").alias("shards")
    )
    hot_cells_df, num_shards = materialize(hot_cells_df.filter("shards > 1")), coalesce(
        "shards", lit(1)
    )

    def group_by_shard(df: DataFrame, shard: Column) -> GroupedData:
        """Group by cell and shard. A hot cell's queries are split across shards and its members are replicated."""
        sharded_df = (
            lookup_join(df, hot_cells_df, ["cell"], ["point"])
            .withColumn("shard", shard)
            .drop("shards")
        )
        return sharded_df.repartition(num_partitions, "cell", "shard").groupBy(
            "cell", "shard"
        )

    query_groups = group_by_shard(
        cross_cell_df, floor(col("draw") * num_shards).cast("int")
    )
    other_cells_df = query_groups.cogroup(
        group_by_shard(points, explode(sequence(lit(0), num_shards - 1)))
    ).applyInArrow(
        lambda queries, members: _search_other_cell(queries, members, k),
        f"cell string, point bigint, {found_ddl}",
    )
    return own_cell_df.select("cell", "point", "found").union(other_cells_df)


def _route_points(
    points: DataFrame,
    routing_df: DataFrame,
    cell_size: float,
    select_nodes: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Add each point's ``nodes``: the child cells that ``select_nodes`` picks from its cell's routing table.

    Large cells are sharded, with the routing table replicated to each shard. Vectors are returned packed as binary,
    which Spark stores and shuffles as a single value instead of element by element.
    """
    num_shards = math.ceil(cell_size / POINTS_PER_SHARD)
    num_partitions = shuffle_partitions(points)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "cell", "shard").groupBy("cell", "shard")

    sharded_df = points.withColumn("shard", floor(col("draw") * num_shards).cast("int"))
    replicated_df = routing_df.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    packed_ddl = _schema_ddl(sharded_df.withColumn("vector", lit(b"")))
    routed_df = (
        group_by_shard(sharded_df)
        .cogroup(group_by_shard(replicated_df))
        .applyInArrow(
            lambda table, routes: _with_nodes(
                _pack_vectors(table), routes, select_nodes
            ),
            f"{packed_ddl}, nodes array<int>",
        )
    )
    return routed_df.drop("shard")


def _explode_to_cells(routed_df: DataFrame) -> DataFrame:
    """Explode ``nodes`` to one row per point and child cell. Spark streams the rows regardless of fan-out."""
    exploded_df = routed_df.withColumn("node", explode("nodes"))
    return exploded_df.withColumn("cell", concat_ws(".", "cell", "node")).drop(
        "nodes", "node"
    )


def _with_nodes(
    table: pa.Table,
    routes: pa.Table,
    select_nodes: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Append a ``nodes`` column listing the nodes selected for each row."""
    routes, chunks = routes.sort_by("node"), []
    for batch in _iter_batches(table):
        row_idx, nodes = select_nodes(batch, routes)
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(batch.num_rows + 1))
        chunks.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), nodes[order].astype(np.int32)
            )
        )
    return table.append_column(
        "nodes", pa.chunked_array(chunks, pa.list_(pa.int32()))
    ).combine_chunks()


def _iter_batches(table: pa.Table) -> Iterator[pa.Table]:
    return (
        table.slice(start, QUERIES_PER_BATCH)
        for start in range(0, table.num_rows, QUERIES_PER_BATCH)
    )


def _assign_duplicate_neighbours(
    points: DataFrame, capped_df: DataFrame, k: int
) -> DataFrame:
    """Assign ``k`` identical points as the neighbours of each duplicate that was excluded from the search."""
    duplicates_df = (
        capped_df.groupBy(*DUPLICATE_KEY)
        .agg(sort_array(collect_list("point")).alias("twins"))
        .filter(size("twins") > k)
    )
    joined_df = lookup_join(
        points.drop("vector"),
        materialize(duplicates_df),
        DUPLICATE_KEY,
        spread_by=["point"],
    )
    excluded_df = joined_df.filter(~array_contains("twins", col("point")))
    return excluded_df.select(*POINT_KEY, F.slice("twins", 1, k).alias("neighbours"))


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _to_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    vectors = table[column].combine_chunks()
    if isinstance(vectors, pa.ListArray | pa.LargeListArray):
        values = vectors.flatten().to_numpy()
    else:
        values = np.frombuffer(
            b"".join(vectors.to_numpy(zero_copy_only=False)), np.float32
        )
    return values.reshape(table.num_rows, -1).astype(np.float64)


def _pack_vectors(table: pa.Table) -> pa.Table:
    """Encode the ``vector`` column as binary, unless it is already packed."""
    vectors = table["vector"].combine_chunks()
    if not isinstance(vectors, pa.ListArray | pa.LargeListArray):
        return table
    values = vectors.flatten().to_numpy()
    offsets = np.append(0, vectors.value_lengths().to_numpy().cumsum())
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
    return table.set_column(table.column_names.index("vector"), "vector", packed)


def _bounding_box(members: pa.Table) -> pa.Table:
    """Return a cell's ID with the minimum and maximum corners of its bounding box."""
    vectors = _to_matrix(members).astype(np.float32)
    return pa.table(
        {
            "cell": members["cell"][:1],
            "low": [vectors.min(axis=0)],
            "high": [vectors.max(axis=0)],
        }
    )


def _build_kd_tree(sample: pa.Table, leaf_size: float, min_leaf_size: int) -> pa.Table:
    """Build a k-d tree on a cell's sample by median splits. A node's left child is the next node; leaves have axis -1."""
    nodes: list[dict[str, object]] = []

    def build_subtree(vectors: np.ndarray) -> None:
        node = {
            "cell": sample["cell"][0].as_py(),
            "node": len(nodes),
            "axis": -1,
            "cut": 0.0,
            "right": 0,
        }
        nodes.append(node)
        split = (
            _find_median_split(vectors, min_leaf_size)
            if len(vectors) > leaf_size
            else None
        )
        if split:
            node["axis"], node["cut"] = split
            left_mask = vectors[:, node["axis"]] <= node["cut"]
            build_subtree(vectors[left_mask])
            node["right"] = len(nodes)
            build_subtree(vectors[~left_mask])

    # Sort so that a retried task builds the same tree regardless of input row order.
    build_subtree(_to_matrix(sample.sort_by("point")))
    types = {
        "cell": pa.string(),
        "node": pa.int32(),
        "axis": pa.int32(),
        "cut": pa.float32(),
        "right": pa.int32(),
    }
    return pa.Table.from_pylist(nodes, pa.schema(types))


def _find_median_split(
    vectors: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find the most balanced split on the highest-variance axis that leaves at least ``min_leaf_size`` points per side."""
    for axis in np.argsort(-vectors.var(axis=0), kind="stable"):
        values, counts = np.unique(vectors[:, axis], return_counts=True)
        smaller_side = np.minimum(counts.cumsum(), len(vectors) - counts.cumsum())
        if smaller_side.max() >= min_leaf_size:
            return int(axis), float(values[smaller_side.argmax()])
    return None


def _assign_leaves(points: pa.Table, tree: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's row index and the leaf node that contains it."""
    vectors = _to_matrix(points)
    row_idx = np.arange(points.num_rows)
    axis, threshold, right = (
        tree[name].to_numpy() for name in ("axis", "cut", "right")
    )
    node = np.zeros(points.num_rows, dtype=np.int32)
    while tree.num_rows and (is_internal := axis[node] >= 0).any():
        child = np.where(
            vectors[row_idx, axis[node]] <= threshold[node], node + 1, right[node]
        )
        node = np.where(is_internal, child, node)
    return row_idx, node


def _find_boxes_within_radius(
    points: pa.Table, boxes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with every box within its search radius. Distant ranges of boxes are pruned together."""
    vectors = _to_matrix(points)
    squared_radius = points["reach"].to_numpy() * (1 + ROUNDING_TOLERANCE)
    low = _to_matrix(boxes, "low")
    high = _to_matrix(boxes, "high")
    nodes = boxes["node"].to_numpy()

    matched_rows = []
    matched_nodes = []
    stack = [(np.arange(points.num_rows), 0, boxes.num_rows)]
    while stack:
        query_idx, start, end = stack.pop()
        delta = vectors[query_idx]
        delta -= delta.clip(low[start:end].min(axis=0), high[start:end].max(axis=0))
        query_idx = query_idx[
            np.einsum("ij,ij->i", delta, delta) <= squared_radius[query_idx]
        ]
        if end - start == 1 or not len(query_idx):
            matched_rows.append(query_idx)
            matched_nodes.append(np.full(len(query_idx), nodes[start]))
        else:
            stack += [
                (query_idx, (start + end) // 2, end),
                (query_idx, start, (start + end) // 2),
            ]
    return np.concatenate(matched_rows), np.concatenate(matched_nodes)


def _search_own_cell(members: pa.Table, k: int) -> pa.Table:
    queries = members.filter(members["asks"])
    return queries.append_column(
        "found", _find_k_nearest(queries, members, np.full(queries.num_rows, np.inf), k)
    )


def _search_other_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    batches = list(_iter_batches(queries)) or [queries]
    candidates = pa.concat_arrays(
        [
            _find_k_nearest(batch, members, batch["reach"].to_numpy(), k)
            for batch in batches
        ]
    )
    results = queries.select(["cell", "point"]).append_column("found", candidates)
    return results.filter(candidates.value_lengths().to_numpy() > 0)


def _find_k_nearest(
    queries: pa.Table, members: pa.Table, reach: np.ndarray, k: int
) -> pa.ListArray:
    """Find each query's ``k`` nearest other members within squared radius ``reach``, ordered by distance, then ID."""
    member_vecs = _to_matrix(members)
    query_vecs = _to_matrix(queries) if queries.num_rows else member_vecs[:0]
    query_idx, member_idx = _find_candidate_pairs(query_vecs, member_vecs, reach, k + 1)
    sq_dist = np.square(query_vecs[query_idx] - member_vecs[member_idx]).sum(axis=1)
    neighbour_ids = members["point"].to_numpy()[member_idx]

    pair_idx = np.flatnonzero(
        (sq_dist <= reach[query_idx])
        & (neighbour_ids != queries["point"].to_numpy()[query_idx])
    )
    pair_idx = pair_idx[
        np.lexsort((neighbour_ids[pair_idx], sq_dist[pair_idx], query_idx[pair_idx]))
    ]
    rank = np.arange(len(pair_idx)) - np.searchsorted(
        query_idx[pair_idx], query_idx[pair_idx]
    )
    pair_idx = pair_idx[rank < k]
    entries = pa.StructArray.from_arrays(
        [sq_dist[pair_idx], neighbour_ids[pair_idx]], ["squared_distance", "neighbour"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx[pair_idx], np.arange(len(query_vecs) + 1)).astype(
            np.int32
        ),
        entries,
    )


def _find_candidate_pairs(
    query_vecs: np.ndarray, member_vecs: np.ndarray, reach: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs guaranteed to include each query's ``k`` nearest members within squared radius ``reach``.

    One matrix product gives all squared distances, but with rounding error, so comparisons use a tolerance.
    """
    centroid = member_vecs.mean(axis=0)
    query_vecs = query_vecs - centroid
    member_vecs = member_vecs - centroid
    query_sq_norms = np.square(query_vecs).sum(axis=1)
    member_sq_norms = np.square(member_vecs).sum(axis=1)
    left = np.column_stack([query_vecs, query_sq_norms, np.ones(len(query_vecs))])
    right = np.vstack([-2 * member_vecs.T, np.ones(len(member_vecs)), member_sq_norms])
    tolerance = ROUNDING_TOLERANCE * (query_sq_norms + member_sq_norms.max())

    flat_indices = [np.empty(0, dtype=np.int64)]
    for start in range(0, len(query_vecs), QUERIES_PER_BLOCK):
        block = slice(start, start + QUERIES_PER_BLOCK)
        approx_sq_dist = left[block] @ right
        is_candidate = approx_sq_dist <= (reach[block] + tolerance[block])[:, None]
        # For cross-cell queries, the radius rarely leaves enough candidates to need a tighter bound.
        if np.count_nonzero(is_candidate) > 4 * k * len(approx_sq_dist):
            is_candidate &= (
                approx_sq_dist
                <= (_kth_distance_upper_bound(approx_sq_dist, k) + tolerance[block])[
                    :, None
                ]
            )
        flat_indices.append(start * len(member_vecs) + np.flatnonzero(is_candidate))
    return np.divmod(np.concatenate(flat_indices), len(member_vecs))


def _kth_distance_upper_bound(distances: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound, usually tight, on each row's ``k``-th smallest distance.

    Ranking a full row costs more than computing it. Group minima are a small subset of the row, so they give a valid bound.
    """
    num_groups = GROUPS_PER_NEIGHBOUR * k
    if group_size := distances.shape[1] // num_groups:
        distances = (
            distances[:, : group_size * num_groups]
            .reshape(len(distances), group_size, num_groups)
            .min(axis=1)
        )
    kth = min(k, distances.shape[1]) - 1
    return np.partition(distances, kth, axis=1)[:, kth]
