"""Exact or approximate k-nearest-neighbour graphs, refined until the measured recall reaches a target.

Vectors are assigned to the cell of their nearest centroid in an inverted file index (Sivic and Zisserman 2003). The
first round searches each vector's own cell. Later rounds search further cells, pruning those that cannot contain a
closer neighbour. A fixed-size sample of probe vectors is compared with all vectors to get ground truth. Half of the
probes tune how many cells the second round searches, and the other half measure recall after each round. Difficult data
therefore increases run time instead of reducing recall.

Nearby vectors are stored in blocks of bounded size. Each task holds one block of query vectors (``visitors``) and
streams the index blocks it needs (``residents``) from one partition of the index. Blocks are paired by a Cartesian join
of materialized rows, so a round shuffles each vector once, however many cells it searches. Identical vectors are
deduplicated before the search.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    dense_rank,
    element_at,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from tallyweir.functions.columns import named
from tallyweir.operators.cells import Cells, Visitors, nearest_centres, row_slices
from tallyweir.operators.joins import join_skew_aware
from tallyweir.operators.ranking import top_rows
from tallyweir.operators.reshaping import create_local_df, union_all
from tallyweir.operators.vectors import (
    as_matrix,
    as_vectors,
    sum_over_batches,
    truncate_precision,
)
from tallyweir.runtime import materialize, planner_settings, spread

log = logging.getLogger(__name__)

_NEIGHBOUR_LISTS_SCHEMA = (
    "node bigint, spot double, nearest array<struct<distance double, other bigint>>"
)

# Centroids are sent to every task, so their total number of values is capped. Past the cap, cells get larger instead.
_MAX_CENTROID_VALUES = 1 << 22
_MIN_MEAN_CELL_SIZE = 64
_CENTROID_ITERATIONS = 2
# Number of tasks that split the index scan for one query block. Each emits at most one neighbour list per query.
_NUM_LANES = 4
# By default, Spark would send many index blocks to Python in one Arrow batch. This makes a large block end its batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1MB"}
# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_IDS_PER_TASK = 1 << 33
# The measured recall has to exceed its target by this many standard errors.
_MARGIN = 3
_CANDIDATES_SCHEMA = "node bigint, other bigint, distance double, cell bigint"
_BLOCKS_SCHEMA = "content binary, cells array<bigint>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-nearest-neighbour graph stored as adjacency lists.

    ``lists`` has one row per ``node``, with its ``nearest`` neighbours as sorted (``distance``, ``other``) structs.
    ``spot`` is a locality key spread uniformly over [0, 1), on which neighbours tend to have similar values.
    ``recalls`` holds the estimated recall after each round. An edge counts as correct if it is no longer than the
    distance to the node's true k-th neighbour.
    """

    lists: DataFrame
    recalls: tuple[float, ...] = (1.0,)

    @property
    def edges(self) -> DataFrame:
        """One row per edge from ``node`` to ``other``, with its ``distance`` and its 1-based rank as ``place``."""
        edges = self.lists.select("node", posexplode("nearest").alias("place", "edge"))
        return edges.selectExpr(
            "node", "place + 1 AS place", "edge.other", "edge.distance"
        )

    @property
    def recall(self) -> float:
        """The estimated recall of the final graph."""
        return self.recalls[-1]


def find_nearest_neighbours(
    df: DataFrame,
    k: int,
    key: str = "node",
    vector: str = "vector",
    min_recall: float = 0.9,
    n_probes: int = 1000,
    task_bytes: int = 32 << 20,
    seed: int = 0,
) -> NeighbourGraph:
    """Find up to ``k`` nearest neighbours of each row by Euclidean distance, breaking ties by the lower key.

    Keys must be distinct integers, and vectors finite, non-null and of equal length. Identical vectors are neighbours
    at distance 0. With a ``min_recall`` of 1, every cell that cannot be pruned is searched, and the graph is exact.
    ``task_bytes`` limits the size of a block, and each task holds two blocks. Pruning is ineffective on uniformly
    distributed high-dimensional data, where run time, but not space, grows quadratically with the number of vectors.
    """
    if k < 1 or n_probes < 2 or not 0 < min_recall <= 1:
        raise ValueError(
            "There must be a neighbour to find, two probes, and a recall above 0 and up to 1."
        )
    dtype = np.dtype(
        "<f4"
        if isinstance(df.schema[vector].dataType.elementType, FloatType)
        else "<f8"
    )
    packed_df = df.select(
        named(key).cast("long").alias("key"),
        _pack_vector(named(vector), dtype).alias("vector"),
    )
    packed_df = packed_df.withColumn("digest", unhex(sha2("vector", 256)))
    probes = (
        packed_df.orderBy(xxhash64(lit(seed), "key"), "key")
        .select("digest", "vector")
        .limit(n_probes)
        .toArrow()
    )
    if probes.num_rows < 2:
        return NeighbourGraph(
            create_local_df(df.sparkSession, [], _NEIGHBOUR_LISTS_SCHEMA)
        )

    # Each vector counts as its own neighbour until the final step, so that its duplicates can share one list.
    search = _NeighbourSearch(
        _deduplicate_vectors(packed_df, k + 1), probes, dtype, k + 1, task_bytes, seed
    )
    graph, depths, recalls = None, range(1), []
    while depths:
        graph = search.refined(graph, depths)
        recall, std_error = search.measure(graph)
        recalls.append(recall)
        log.info(
            "Within %d of %d cells, recall is %.3f ± %.3f.",
            depths.stop,
            search.n_cells,
            recall,
            std_error,
        )
        if min_recall < 1 and recall - _MARGIN * std_error >= min_recall:
            break
        target_depth = (
            search.depth_for((1 + min_recall) / 2) if min_recall < 1 else search.n_cells
        )
        depths = range(
            depths.stop,
            min(search.n_cells, max(target_depth, math.ceil(1.5 * depths.stop))),
        )

    lists = join_skew_aware(
        packed_df.select("key", "digest"),
        graph.select("digest", "spot", "nearest"),
        ["digest"],
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.other != col("key")), 1, k
    )
    return NeighbourGraph(
        lists.select(col("key").alias("node"), "spot", neighbours.alias("nearest")),
        tuple(recalls),
    )


def _pack_vector(vector: Column, dtype: np.dtype) -> Column:
    """Encode a vector as binary, which Spark moves without per-element work. Negative zero is normalized to zero."""

    def pack(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors).astype(dtype) + 0
        fixed_width = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
        )
        return fixed_width.cast(pa.binary())

    return arrow_udf(pack, "binary")(vector)


def _view_as_matrix(vectors: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return a zero-copy matrix view of packed vectors."""
    fixed_width = vectors.cast(pa.binary(len(vectors[0].as_py())))
    width = fixed_width.type.byte_width
    buffer = fixed_width.buffers()[1].slice(
        fixed_width.offset * width, len(fixed_width) * width
    )
    return np.frombuffer(buffer, dtype).reshape(len(fixed_width), -1)


def _unpack_vectors(vectors: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), dtype)
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )


def _serialize_block(table: pa.Table, cells: Iterable[int]) -> pa.RecordBatch:
    """Serialize a table into one row, with the Arrow IPC bytes as ``content`` and the ``cells`` to join on."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    buffer = sink.getvalue()
    content = pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(np.int32([0, buffer.size])), buffer]
    )
    return pa.record_batch(
        {"content": content, "cells": pa.array([cells], pa.list_(pa.int64()))}
    )


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _deduplicate_vectors(df: DataFrame, n_neighbours: int) -> DataFrame:
    """Return one ``node`` per distinct vector, with as many of its lowest ``keys`` as fit in a neighbour list."""
    grouped = top_rows(df, [col("key")], n_neighbours, keys=["digest"]).groupBy(
        "digest"
    )
    keys = sort_array(collect_list("key")).alias("keys")
    points = grouped.agg(
        F.min("key").alias("node"), keys, first("vector").alias("vector")
    )
    return materialize(spread(points, "node", scan=df))


def _fit_centroids(
    points: DataFrame, dtype: np.dtype, dimensions: int, seed: int
) -> np.ndarray:
    """Fit centroids with a few k-means iterations, initialized from a hash-based sample of the vectors."""
    n_points = points.count()
    n_cells = max(
        1,
        min(
            n_points // _MIN_MEAN_CELL_SIZE,
            2 * math.isqrt(n_points),
            _MAX_CENTROID_VALUES // dimensions,
        ),
    )
    sample_df = (
        points.orderBy(xxhash64(lit(seed), "digest"), "node")
        .select("vector")
        .limit(n_cells)
    )
    centroids = _unpack_vectors(sample_df.toArrow()["vector"], dtype)

    def sum_residuals(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _unpack_vectors(batch["vector"], dtype)
        sums = np.zeros((n_cells, 1 + dimensions))
        cells = nearest_centres(vectors, centroids)
        np.add.at(
            sums,
            cells,
            np.column_stack([np.ones(len(cells)), vectors - centroids[cells]]),
        )
        return sums

    for _ in range(_CENTROID_ITERATIONS if n_cells > 1 else 0):
        totals = sum_over_batches(
            points.select("vector"),
            sum_residuals,
            is_large=centroids.size > _MAX_CENTROID_VALUES // 16,
        )
        centroids = centroids + truncate_precision(
            totals[:, 1:] / np.maximum(totals[:, :1], 1)
        )
    return centroids


def _find_probe_candidates(
    batches: Iterator[pa.RecordBatch],
    probes: np.ndarray,
    dtype: np.dtype,
    n_neighbours: int,
) -> Iterator[pa.RecordBatch]:
    """Yield only the points of each batch that enter a probe's running top-k list, regardless of how many tie."""
    queries = Visitors(probes, np.full(len(probes), np.inf), n_neighbours)
    for batch in filter(len, batches):
        queries.meet(
            np.arange(len(probes)),
            _unpack_vectors(batch["vector"], dtype),
            batch["keys"],
        )
        query_indices, neighbour_keys, distances = queries.nearest()
        row_indices = pc.list_parent_indices(batch["keys"]).take(
            pc.index_in(neighbour_keys, batch["keys"].flatten())
        )
        candidates = {
            "node": query_indices,
            "other": neighbour_keys,
            "distance": distances,
            "cell": batch["cell"].take(row_indices),
        }
        yield pa.record_batch(candidates).drop_null()


class _NeighbourSearch:
    """Search state: the indexed points and the ground-truth neighbours of the probes."""

    def __init__(
        self,
        points: DataFrame,
        probes: pa.Table,
        dtype: np.dtype,
        n_neighbours: int,
        task_bytes: int,
        seed: int,
    ):
        self._precision = dtype
        self._n_wanted = n_neighbours
        self._digests = probes["digest"].to_pylist()
        self._probes = _unpack_vectors(probes["vector"], dtype)
        centroids = _fit_centroids(points, dtype, self._probes.shape[1], seed)
        assign_cell = arrow_udf(
            lambda packed: pa.array(
                nearest_centres(_unpack_vectors(packed, dtype), centroids)
            ),
            "bigint",
        )
        self._points = materialize(points.withColumn("cell", assign_cell("vector")))
        sizes = dict(self._points.groupBy("cell").count().collect())
        self.n_cells = len(centroids)
        self._cells = Cells(
            centroids, np.array([sizes.get(cell, 0) for cell in range(self.n_cells)])
        )
        self._truth = self._compare_probes_with_all()

        # Each query stores its vector, one bit per cell, and a key and a distance per neighbour.
        block_capacity = max(
            1,
            task_bytes
            // (
                centroids.shape[1] * dtype.itemsize
                + self.n_cells // 8
                + 16 * n_neighbours
            ),
        )
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(
            min(n_cores, self.n_cells),
            math.ceil(self._cells.sizes.sum() / block_capacity),
        )
        self._points = self._with_spots(self._points)
        self._index = self._stored_residents()

    def depth_for(self, recall: float) -> int:
        """Estimate how many of its nearest cells a vector must search to reach ``recall``, using even-indexed probes."""
        tuning_truth = self._truth[self._truth.node % 2 == 0]
        depths = []
        for rows in row_slices(len(self._probes), self.n_cells):
            batch_truth = tuning_truth[
                tuning_truth.node.between(rows.start, rows.stop - 1)
            ]
            depths.append(
                self._cells.depths(self._probes[rows], self._n_wanted)[
                    batch_truth.node - rows.start, batch_truth.cell
                ]
            )
        return int(np.quantile(np.concatenate(depths), recall, method="higher")) + 1

    def measure(self, graph: DataFrame) -> tuple[float, float]:
        """Return the recall of ``graph`` on the odd-indexed probes, and its standard error."""
        digests = self._digests[1::2]
        limits = self._truth.groupby("node").distance.max().to_numpy()[1::2]
        digests_df = broadcast(
            create_local_df(graph.sparkSession, zip(digests), "digest binary")
        )
        distances = dict(
            graph.join(digests_df, "digest", "left_semi")
            .select(F.hex("digest"), "nearest.distance")
            .collect()
        )
        recalls = [
            np.mean(np.array(distances[digest.hex().upper()][1:]) <= limit)
            for digest, limit in zip(digests, limits)
        ]
        return float(np.mean(recalls)), float(np.std(recalls) / math.sqrt(len(recalls)))

    def refined(self, graph: DataFrame | None, depths: range) -> DataFrame:
        """Return each node's ``nearest`` neighbours after also searching the cells at ``depths``."""
        if graph is None:
            candidates = self._visit(self._stored_visitors(None, depths))
        else:
            radii_df = graph.select(
                "node", "spot", element_at("nearest", -1).distance.alias("reach")
            )
            current_edges = graph.select("node", inline("nearest"))
            candidates = union_all(
                [current_edges, self._visit(self._stored_visitors(radii_df, depths))]
            )
        nearest = sort_array(collect_set(struct("distance", "other"))).alias("nearest")
        lists = self._best(candidates).groupBy("node").agg(nearest)
        with planner_settings(lists.sparkSession, _SMALL_BATCH_CONF):
            return materialize(
                lists.join(self._points.select("node", "digest", "spot"), "node")
            )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Keep the nearest candidates for each node. Duplicate candidates share one rank."""
        rank = dense_rank().over(
            Window.partitionBy("node").orderBy("distance", "other")
        )
        return candidates.withColumn("place", rank).where(
            col("place") <= self._n_wanted
        )

    def _compare_probes_with_all(self) -> pd.DataFrame:
        probes = self._probes
        dtype = self._precision
        n_neighbours = self._n_wanted
        points = self._points.select("keys", "vector", "cell")
        candidates = points.mapInArrow(
            lambda batches: _find_probe_candidates(
                batches, probes, dtype, n_neighbours
            ),
            _CANDIDATES_SCHEMA,
        )
        return self._best(candidates).toArrow().to_pandas()

    def _with_spots(self, points: DataFrame) -> DataFrame:
        """Add the locality key ``spot``, uniform over [0, 1) and ordered by cell, with nearby cells kept together."""
        sizes = self._cells.sizes
        n_points = int(self._cells.sizes.sum())
        order = np.argsort(self._cells.regions(capacity=1), kind="stable")
        cell_ranges = zip(
            order.tolist(),
            (sizes[order].cumsum() - sizes[order]).tolist(),
            sizes[order].tolist(),
        )
        ranges_df = create_local_df(
            points.sparkSession, cell_ranges, "cell bigint, start bigint, size bigint"
        )
        locality_key = (col("start") + pmod(xxhash64("node"), col("size"))) / n_points
        return points.join(broadcast(ranges_df), "cell").select(
            *points.columns, locality_key.alias("spot")
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Repartition by ``spot`` into one partition per block."""
        return df.repartitionById(
            self._n_blocks, (col("spot") * self._n_blocks).cast("int")
        ).drop("spot")

    def _stored_residents(self) -> DataFrame:
        """Materialize the index as one row per block, with the cells it contains listed in ``holds``."""

        def build_index_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(filter(len, batches)):
                block = pa.Table.from_batches(batches)
                yield _serialize_block(block, np.unique(block["cell"]))

        blocks = self._in_blocks(self._points.select("keys", "vector", "cell", "spot"))
        return materialize(blocks.mapInArrow(build_index_block, _BLOCKS_SCHEMA)).toDF(
            "residents", "holds"
        )

    def _stored_visitors(self, radii_df: DataFrame | None, depths: range) -> DataFrame:
        """Materialize one query block per partition. ``wants`` lists the cells at ``depths`` within its search radii."""
        cells = self._cells
        dtype = self._precision
        n_neighbours = self._n_wanted

        def build_query_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(filter(len, batches)):
                table = pa.Table.from_batches(batches).sort_by("node")
                block = table.select(["node", "vector"]).drop_null()
                known_radii = table["reach"].drop_null()
                radii = (
                    known_radii.to_numpy()
                    if len(known_radii)
                    else np.full(len(block), np.inf)
                )
                cell_bitmap = np.empty(
                    (len(block), math.ceil(len(cells.sizes) / 8)), np.uint8
                )
                for rows in row_slices(len(block), len(cells.sizes)):
                    vectors = _unpack_vectors(block["vector"][rows], dtype)
                    cell_bitmap[rows] = np.packbits(
                        cells.due(vectors, radii[rows], depths, n_neighbours), axis=1
                    )
                block = block.append_column("reach", pa.array(radii)).append_column(
                    "due", as_vectors(cell_bitmap)
                )
                yield _serialize_block(
                    block,
                    np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(cell_bitmap))),
                )

        vectors = self._points.select(
            "node", "vector", "spot", lit(None).cast("double").alias("reach")
        )
        blocks = self._in_blocks(
            vectors if radii_df is None else union_all([vectors, radii_df])
        )
        return materialize(blocks.mapInArrow(build_query_block, _BLOCKS_SCHEMA)).toDF(
            "visitors", "wants"
        )

    def _visit(self, query_blocks: DataFrame) -> DataFrame:
        """Search each query's requested cells, returning its nearest candidates within its radius per index partition."""
        dtype = self._precision
        n_neighbours = self._n_wanted

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = None
            for batch in filter(len, batches):
                if queries is None:
                    block = _deserialize_block(batch["visitors"][0])
                    nodes = block["node"]
                    cell_bitmap = (
                        block["due"].flatten().to_numpy().reshape(len(block), -1)
                    )
                    queries = Visitors(
                        _view_as_matrix(block["vector"], dtype),
                        block["reach"].to_numpy(),
                        n_neighbours,
                    )
                for block in map(_deserialize_block, batch["residents"]):
                    for cell in np.unique(block["cell"]).tolist():
                        if len(
                            query_indices := np.flatnonzero(
                                cell_bitmap[:, cell // 8] & (0x80 >> cell % 8)
                            )
                        ):
                            cell_points = block.filter(pc.equal(block["cell"], cell))
                            queries.meet(
                                query_indices,
                                _unpack_vectors(cell_points["vector"], dtype),
                                cell_points["keys"],
                            )
            if queries is not None:
                query_indices, neighbour_keys, distances = queries.nearest()
                yield pa.record_batch(
                    {
                        "node": nodes.take(query_indices),
                        "other": neighbour_keys,
                        "distance": distances,
                    }
                )

        index_blocks = self._index.coalesce(_NUM_LANES).hint("shuffle_replicate_nl")
        block_pairs = index_blocks.join(query_blocks, arrays_overlap("holds", "wants"))
        # All rows of a task share the same query block, so send it to Python only with the first row.
        query_block = when(
            monotonically_increasing_id() % _IDS_PER_TASK == 0, col("visitors")
        ).alias("visitors")
        return block_pairs.select(query_block, "residents").mapInArrow(
            search_partition, "node bigint, other bigint, distance double"
        )
