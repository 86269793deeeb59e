"""Force-directed 2D layout that models the edges of a nearest-neighbour graph as springs.

The graph is partitioned into patches of nearby nodes, and each patch's springs are stored once, as a single row. Each
iteration joins those rows to the positions they need with a co-partitioned join, so only positions are shuffled, once
for each patch that uses them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, collect_list, explode, struct

from tallyweir.operators.vectors import as_vectors
from tallyweir.runtime import materialize, planner_settings

# Weight of a node's current position in its next one. This damping stops pairs of nodes from oscillating forever.
_INERTIA = 0.2
# The distance to the neighbour of this rank sets the scale over which spring weights decay.
_REFERENCE_NEIGHBOUR_RANK = 3
_SPRINGS_PER_PATCH = 1 << 20
_POSITION_DTYPE = np.dtype([("node", "<i8"), ("x", "<f8"), ("y", "<f8")])
_PATCHES_SCHEMA = """
    patch int, nodes array<bigint>, known array<bigint>, ends array<int>, pulls array<double>, lengths array<double>
"""
_MESSAGES_SCHEMA = "patch int, positions binary"
_MOVES_SCHEMA = "patch int, node bigint, x double, y double, move double"
# Checkpointing an adaptive (AQE) plan loses its output partitioning.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


class SpringLayout:
    """Spring layout for a graph with about ``n_edges`` edges. ``homes`` maps each node to its patch."""

    def __init__(self, adjacency_lists: DataFrame, n_edges: int, spacing: float):
        spark = adjacency_lists.sparkSession
        self._n_patches = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_edges / _SPRINGS_PER_PATCH),
        )
        patch = (col("spot") * self._n_patches).cast("int").alias("patch")
        partitioned = adjacency_lists.select(
            patch, "node", "nearest.other", "nearest.distance"
        ).repartition(self._n_patches, "patch")
        with planner_settings(spark, _DISABLE_AQE_CONF):
            springs = materialize(
                partitioned.groupBy("patch").applyInArrow(
                    lambda table: _build_patch(table, spacing), _PATCHES_SCHEMA
                )
            )
            self.homes = springs.select("patch", explode("nodes").alias("node"))
            remote_node = explode(array_except("known", "nodes")).alias("node")
            requests = springs.select(col("patch").alias("reader"), remote_node).join(
                self.homes.hint("merge"), "node"
            )
            routes = self._per_patch(requests, struct("reader", "node"), "routes")
            self._patches = materialize(springs.join(routes, "patch", "left"))

    def relaxed(self, positions: DataFrame, rate: float, n_steps: int) -> DataFrame:
        """Run ``n_steps`` iterations and return ``patch``, ``node``, ``x``, ``y`` and the last ``move`` distance."""
        local_positions = self._per_patch(
            positions, struct(*_POSITION_DTYPE.names), "own"
        )
        messages = (
            self._patches.select("patch", "routes")
            .join(local_positions, "patch")
            .mapInArrow(_emit_initial_positions, _MESSAGES_SCHEMA)
        )
        for _ in range(n_steps - 1):
            messages = self._delivered(messages).mapInArrow(
                partial(_run_step, rate=rate), _MESSAGES_SCHEMA
            )
        return materialize(
            self._delivered(messages).mapInArrow(
                partial(_run_final_step, rate=rate), _MOVES_SCHEMA
            )
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        return self._patches.join(
            self._per_patch(messages, col("positions"), "parcels"), "patch"
        )

    def _per_patch(self, df: DataFrame, item: Column, output_col: str) -> DataFrame:
        """Collect ``item`` into one list per patch, co-partitioned with that patch's springs."""
        grouped = df.repartition(self._n_patches, "patch").groupBy("patch")
        return grouped.agg(collect_list(item).alias(output_col)).hint("merge")


def _build_patch(adjacency: pa.Table, spacing: float) -> pa.Table:
    """Build a patch row of sorted ``nodes`` and their springs. ``ends`` indexes ``known``, all referenced nodes."""
    adjacency = adjacency.sort_by("node")
    nodes = adjacency["node"].to_numpy()
    neighbours, distances = (
        adjacency[name].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        for name in ("other", "distance")
    )
    scaled_distances = _safe_divide(
        distances, distances[:, :_REFERENCE_NEIGHBOUR_RANK].max(axis=1, keepdims=True)
    )
    affinities = np.exp(-2 * scaled_distances**2)
    known_nodes = np.union1d(nodes, neighbours)
    arrays = {
        "nodes": nodes,
        "known": known_nodes,
        "ends": np.searchsorted(known_nodes, neighbours).astype(np.int32),
        "pulls": (1 - _INERTIA) * affinities / affinities.sum(axis=1, keepdims=True),
        "lengths": spacing * scaled_distances,
    }
    columns = {
        name: as_vectors(values.reshape(1, -1)) for name, values in arrays.items()
    }
    return pa.table({"patch": adjacency["patch"][:1], **columns})


def _emit_initial_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for patch in _rows(batches):
        fields = patch["own"].values.sort(by="node").flatten()
        yield _build_position_messages(
            patch,
            np.rec.fromarrays(
                [field.to_numpy() for field in fields], dtype=_POSITION_DTYPE
            ),
        )


def _run_step(
    batches: Iterator[pa.RecordBatch], rate: float
) -> Iterator[pa.RecordBatch]:
    for patch in _rows(batches):
        yield _build_position_messages(patch, _apply_spring_forces(patch, rate)[1])


def _run_final_step(
    batches: Iterator[pa.RecordBatch], rate: float
) -> Iterator[pa.RecordBatch]:
    for patch in _rows(batches):
        before, after = _apply_spring_forces(patch, rate)
        yield pa.record_batch(
            {
                "patch": pa.repeat(patch["patch"], len(after)),
                **{name: after[name].copy() for name in _POSITION_DTYPE.names},
                "move": np.hypot(after["x"] - before["x"], after["y"] - before["y"]),
            }
        )


def _apply_spring_forces(
    patch: pa.StructScalar, rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a patch's node positions before and after one step. Its messages must contain each known node once."""
    positions = np.frombuffer(b"".join(patch["parcels"].as_py()), _POSITION_DTYPE)
    positions = positions[np.argsort(positions["node"], kind="stable")]
    before = positions[
        np.searchsorted(positions["node"], patch["nodes"].values.to_numpy())
    ]
    neighbour_indices, weights, rest_lengths = (
        patch[name].values.to_numpy().reshape(len(before), -1)
        for name in ("ends", "pulls", "lengths")
    )
    offsets = {
        axis: before[axis][:, None] - positions[axis][neighbour_indices]
        for axis in "xy"
    }
    distances = np.hypot(*offsets.values())
    after = before.copy()
    for axis, offset in offsets.items():
        after[axis] += rate * (
            weights * (rest_lengths * _safe_divide(offset, distances) - offset)
        ).sum(axis=1)
    return before, after


def _build_position_messages(
    patch: pa.StructScalar, positions: np.ndarray
) -> pa.RecordBatch:
    """Send a patch's ``positions``, sorted by node, to the patch itself, and each other patch the subset it reads."""
    messages = {patch["patch"].as_py(): positions.tobytes()}
    if patch["routes"].is_valid:
        readers, nodes = (
            field.to_numpy()
            for field in patch["routes"].values.sort(by="reader").flatten()
        )
        unique_readers, starts = np.unique(readers, return_index=True)
        chunks = np.split(
            positions[np.searchsorted(positions["node"], nodes)], starts[1:]
        )
        messages |= {
            reader: chunk.tobytes()
            for reader, chunk in zip(unique_readers.tolist(), chunks)
        }
    return pa.record_batch(
        {
            "patch": pa.array(list(messages), pa.int32()),
            "positions": list(messages.values()),
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors > 0)
