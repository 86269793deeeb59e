"""Exact near-duplicate detection for embeddings, using a distributed dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Points are sorted for locality and partitioned into cover
trees of bounded size, regardless of local density. Spark groups the tree roots into a hierarchy of enclosing balls and
traverses it pairwise from the top, pruning pairs that are too far apart. The remaining tree pairs are grouped into
tiles, one per pair of bands of consecutive trees, and traversed within tasks. This way a tree is shuffled once for all
the trees it is paired with in a band.

The search never misses a link. The trade-off is that pruning depends on structure in the data: for uniformly
distributed high-dimensional vectors, no tree pair can be pruned and the runtime is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from tallyweir.llm.batches import to_list_array, sizes_to_offsets
from tallyweir.llm.components import EDGE_SCHEMA, star_edges, with_component_ids
from tallyweir.llm.cover_tree import (
    EPSILON,
    CoverTree,
    build_cover_tree,
    cosine_to_distance,
    find_linked_node_pairs,
    rescale_vectors,
)
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.vectors import as_matrix
from tallyweir.runtime import materialize

_FAN_OUT = 16
_NODE_ARRAYS = ("first", "size", "radius", "n_children")
_TREE_SCHEMA = """
    length int, ball bigint, centre array<double>, radius double,
    tree struct<node array<bigint>, copies array<bigint>, points {vector_type},
                first array<bigint>, size array<bigint>, radius array<double>, n_children array<bigint>>
"""


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    tree_size: int = 4096,
    band_size: int = 8,
) -> DataFrame:
    """Group near-duplicate vectors and return each row's key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity, computed in double precision, is at least ``min_cosine``.
    ``n_links`` counts the other rows directly linked to a row, including exact duplicates. ``component_id`` is the
    smallest key in the row's connected component, and ``kept`` is true if that is the row's own key.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked. Vectors of
    different lengths are never linked to each other. Rows with a null key are linked normally but never kept. Other
    columns are ignored, and empty input produces empty output.

    Each task holds two bands at a time, each with at most ``band_size`` trees of ``tree_size`` vectors.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vectors_df = df.select(
        col(key).alias("id"),
        when(_is_finite_nonzero(col(vector)), col(vector)).alias("vector"),
    )
    distinct_vectors = vectors_df.filter("vector IS NOT NULL").groupBy("vector")
    distinct_vectors = distinct_vectors.agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    with_sort_keys_df = distinct_vectors.withColumns(
        {"length": size("vector"), "orthant": _orthant(col("vector"))}
    )
    points_df = materialize(
        with_row_numbers(
            with_sort_keys_df,
            [col("length"), col("orthant"), col("vector")],
            place="node",
        )
    )

    members_df = points_df.select(
        "length",
        expr(f"(node - 1) div {tree_size:d}").alias("ball"),
        "node",
        "copies",
        "vector",
    )
    tree_schema = _TREE_SCHEMA.format(
        vector_type=members_df.schema["vector"].dataType.simpleString()
    )
    trees_df = materialize(
        members_df.groupBy("length", "ball").applyInArrow(_build_tree, tree_schema)
    )

    def traverse(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_traverse_tile(tile, min_cosine))

    edges_df = materialize(
        _group_into_tiles(trees_df, min_cosine, band_size).applyInArrow(
            traverse, f"{EDGE_SCHEMA}, n_rows bigint"
        )
    )

    link_counts_df = (
        edges_df.groupBy("node")
        .agg((F.sum("n_rows") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    linked_df = points_df.select("node", "first_id", "vector").join(
        link_counts_df, "node"
    )
    components_df = with_component_ids(
        linked_df, edges_df.filter("parent < node").drop("n_rows")
    ).drop("node", "first_id")
    component_id = coalesce("component_id", "id")
    return join_skew_aware(vectors_df, components_df, ["vector"], "left").select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero. Spark orders NaN above infinity, and null elements propagate null."""
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _orthant(vector: Column) -> Column:
    """Pack the signs of the leading components into an integer. Used only as a sort key to make trees compact."""
    sign_bits = transform(F.slice(vector, 1, 62), lambda value: (value > 0).cast("int"))
    return aggregate(sign_bits, lit(0).cast("long"), lambda acc, bit: 2 * acc + bit)


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _group_into_tiles(
    trees_df: DataFrame, min_cosine: float, band_size: int
) -> GroupedData:
    """Group trees by tile. ``partners`` lists the trees each may link to, restricted to itself and later trees."""
    pairs_df = _candidate_ball_pairs(
        trees_df.drop("tree"), float(cosine_to_distance(min_cosine))
    )
    tile = expr(f"struct(a div {band_size:d}, b div {band_size:d})").alias("tile")
    exploded_df = pairs_df.select(
        "length", tile, "a", "b", explode(array("a", "b")).alias("ball")
    )
    partners = collect_set(when(col("ball") == col("a"), col("b"))).alias("partners")
    assignments_df = materialize(
        exploded_df.groupBy("length", "tile", "ball").agg(partners)
    )
    return assignments_df.join(
        trees_df.select("length", "ball", "tree"), ["length", "ball"]
    ).groupBy("length", "tile")


def _candidate_ball_pairs(balls_df: DataFrame, max_distance: float) -> DataFrame:
    """Find ball pairs ``a <= b`` that may contain points within ``max_distance``, recursing on their parent balls."""
    if not balls_df.agg(F.max("ball")).first()[0]:
        return balls_df.select("length", col("ball").alias("a"), col("ball").alias("b"))
    balls_df = materialize(balls_df.withColumn("around", expr(f"ball div {_FAN_OUT}")))
    with_parent_centre_df = balls_df.withColumn(
        "middle",
        first("centre").over(Window.partitionBy("length", "around").orderBy("ball")),
    )
    parents_df = with_parent_centre_df.groupBy(
        "length", col("around").alias("ball")
    ).agg(
        first("middle").alias("centre"),
        F.max(_euclidean_distance("centre", "middle") + col("radius")).alias("radius"),
    )
    pairs_df = _candidate_ball_pairs(parents_df, max_distance).toDF(
        "length", "around_a", "around_b"
    )
    for side in "ab":
        children_df = balls_df.toDF(
            "length", side, f"centre_{side}", f"radius_{side}", f"around_{side}"
        )
        pairs_df = pairs_df.join(children_df, ["length", f"around_{side}"])
    min_distance = (
        _euclidean_distance("centre_a", "centre_b") - col("radius_a") - col("radius_b")
    )
    return pairs_df.filter(
        (col("a") <= col("b")) & (min_distance <= max_distance + EPSILON)
    ).select("length", "a", "b")


def _build_tree(members: pa.Table) -> pa.Table:
    """Build a cover tree and serialise it as one row. Points keep their input precision to minimise shuffle size."""
    members = members.sort_by("node")
    vectors = members["vector"].combine_chunks()
    tree, order = build_cover_tree(as_matrix(vectors))
    arrays = {name: members[name].to_numpy()[order] for name in ("node", "copies")}
    arrays |= {"points": vectors.take(order).flatten()} | {
        name: getattr(tree, name) for name in _NODE_ARRAYS
    }
    fields = [to_list_array(values, [0, len(values)]) for values in arrays.values()]
    centre = tree.points[0] / np.sqrt(tree.squares[0])
    columns = {name: members[name][:1] for name in ("length", "ball")}
    columns |= {
        "centre": to_list_array(centre, [0, len(centre)]),
        "radius": tree.radius[:1],
    }
    return pa.table(
        columns | {"tree": pa.StructArray.from_arrays(fields, list(arrays))}
    )


def _traverse_tile(tile: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    trees = dict(zip(tile["ball"].to_pylist(), tile["tree"]))
    for ball, partners in zip(trees, tile["partners"].to_pylist()):
        for partner in partners:
            left_batch, right_batch = _traverse_tree_pair(
                _Side(trees[ball]), _Side(trees[partner]), min_cosine
            )
            # A tree paired with itself visits each pair in both directions, so emit only one side.
            yield from [left_batch] if ball == partner else [left_batch, right_batch]


def _traverse_tree_pair(
    left: "_Side", right: "_Side", min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's linked points, with their linked row count in the other tree and lowest connected point ID."""
    edges = np.empty((2, 0), np.int64)
    for left_nodes, right_nodes in find_linked_node_pairs(
        left.tree, right.tree, min_cosine
    ):
        if len(left_nodes):
            left.record(left_nodes, right.n_rows[right_nodes])
            right.record(right_nodes, left.n_rows[left_nodes])
            edges = np.array(
                star_edges(
                    *np.hstack(
                        [edges, [left.centres(left_nodes), right.centres(right_nodes)]]
                    )
                )
            )
    parent_by_node = dict(
        zip(*star_edges(*np.hstack([edges, left.inner_links(), right.inner_links()])))
    )
    for side in left, right:
        nodes, n_rows = side.linked_points()
        parents = np.array([parent_by_node.get(node, node) for node in nodes], np.int64)
        yield pa.record_batch({"node": nodes, "parent": parents, "n_rows": n_rows})


class _Side:
    """One tree of a traversed pair, with its link counts.

    A node is a contiguous range of points, so linking a whole node updates just two entries per difference array.
    """

    def __init__(self, serialized_tree: pa.StructScalar):
        arrays = {
            name: values.values.to_numpy() for name, values in serialized_tree.items()
        }
        self._ids = arrays["node"]
        points = rescale_vectors(arrays["points"].reshape(len(self._ids), -1))
        self.tree = CoverTree(points, *(arrays[name] for name in _NODE_ARRAYS))
        row_offsets = sizes_to_offsets(arrays["copies"])
        self.n_rows = (
            row_offsets[self.tree.first + self.tree.size] - row_offsets[self.tree.first]
        )
        self._count_steps, self._bond_steps = np.zeros(
            (2, len(self._ids) + 1), np.int64
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self._ids[self.tree.first[nodes]]

    def record(self, nodes: np.ndarray, n_rows: np.ndarray) -> None:
        starts = self.tree.first[nodes]
        stops = self.tree.first[nodes] + self.tree.size[nodes]
        np.add.at(self._count_steps, starts, n_rows)
        np.add.at(self._count_steps, stops, -n_rows)
        np.add.at(self._bond_steps, starts + 1, 1)
        np.add.at(self._bond_steps, stops, -1)

    def inner_links(self) -> np.ndarray:
        """Return edges between consecutive points of fully linked nodes, which are connected via the paired node."""
        connected_indices = np.flatnonzero(np.cumsum(self._bond_steps))
        return np.array(
            [self._ids[connected_indices], self._ids[connected_indices - 1]]
        )

    def linked_points(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.cumsum(self._count_steps)[:-1]
        return self._ids[counts > 0], counts[counts > 0]
