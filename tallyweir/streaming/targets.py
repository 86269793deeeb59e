"""Parquet sink tables that are updated atomically by micro-batches.

Each update commits a new version, as in :mod:`tallyweir.sources.versions`. Readers therefore never see a partial
batch, and uncommitted files from a failed run are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64

from tallyweir.operators.joins import split_by_key_hash
from tallyweir.operators.reshaping import create_local_df, union_all
from tallyweir.runtime import materialize
from tallyweir.sources.versions import VersionStore

# Batch ID for a table's initial load, which precedes the stream's batch 0.
INITIAL_BATCH = -1
_NUM_PARTITIONS = 1024
# Each layer of a partition has at least this many times as many rows as the next newer layer.
_LAYER_GROWTH_FACTOR = 2

# Maps each partition to its layers, oldest first, as (version that wrote the layer, input row count).
Layers = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class MergedTable:
    """An LSM-style table, hash-partitioned by the SQL expressions ``part_by``. Merge cost scales with batch size.

    Each batch adds a layer to the partitions it affects and compacts only the earlier layers that aren't much larger.
    The layer count per partition and the rewrites per row are therefore logarithmic. ``combine`` reduces rows with the
    same ``keys`` during compaction and on read; without it, the table is append-only. The manifest records the layers
    and the last batch ID, so replayed batches are skipped.
    """

    spark: SparkSession
    root: str
    schema: str
    part_by: Sequence[str]
    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the partitions that its rows hash to."""
        partitions = self._state()["parts"]
        if near is not None:
            partitions = {
                partition: partitions[partition]
                for partition in self._rows_per_part(near)
                if partition in partitions
            }
        delta_layers = {
            partition: layers[1:]
            for partition, layers in partitions.items()
            if layers[1:]
        }
        if not (self.combine and delta_layers):
            return self._scan(partitions)
        base_df = self._scan(
            {partition: layers[:1] for partition, layers in partitions.items()}
        )
        changes_df = self._scan(delta_layers)
        affected_df, unaffected_df = split_by_key_hash(base_df, changes_df, self.keys)
        return union_all(
            [unaffected_df, self.combine(union_all([affected_df, changes_df]))]
        )

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge a batch into the table, skipping it if it has already been committed."""
        state = self._state()
        if batch_id <= state["batch"]:
            return
        if batch_id != INITIAL_BATCH:
            # Changes are scanned several times. The initial load is already stored, and cheaper to rescan than to copy.
            changes_df = materialize(changes_df)
        versions = self._versions
        version = versions.next()
        partitions = state["parts"]
        layers_to_compact = {}
        for partition, n_rows in self._rows_per_part(changes_df).items():
            layers, layers_to_compact[partition] = (
                partitions.setdefault(partition, []),
                [],
            )
            while layers and layers[-1][1] < _LAYER_GROWTH_FACTOR * n_rows:
                n_rows += layers[-1][1]
                layers_to_compact[partition].append(layers.pop())
            layers.append((version, n_rows))
        if not layers_to_compact:
            return
        merged_df = union_all([self._scan(layers_to_compact), changes_df])
        merged_df = (self.combine(merged_df) if self.combine else merged_df).withColumn(
            "_layer", _layer_number(version, self._part())
        )
        # Cluster by layer so that reads can skip other layers using Parquet file and page statistics.
        merged_df.hint("rebalance", "_layer").sortWithinPartitions(
            "_layer"
        ).write.parquet(f"{versions.folder(version)}/rows")
        versions.commit(version, {"batch": batch_id, "parts": partitions})

    @cached_property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root)

    def _part(self) -> Column:
        return pmod(xxhash64(*map(expr, self.part_by)), _NUM_PARTITIONS)

    def _rows_per_part(self, df: DataFrame) -> dict[str, int]:
        return {
            str(partition): n_rows
            for partition, n_rows in df.groupBy(self._part()).count().collect()
        }

    def _state(self) -> dict:
        return self._versions.latest_manifest() or {
            "batch": INITIAL_BATCH - 1,
            "parts": {},
        }

    def _scan(self, partitions: Layers) -> DataFrame:
        layers = [
            (version, int(partition))
            for partition, partition_layers in partitions.items()
            for version, _ in partition_layers
        ]
        if not layers:
            return create_local_df(self.spark, [], self.schema)
        paths = sorted(
            {f"{self._versions.folder(version)}/rows" for version, _ in layers}
        )
        layer_numbers = ", ".join(
            f"{_layer_number(version, partition)}L" for version, partition in layers
        )
        stored_df = self.spark.read.schema(f"{self.schema}, _layer bigint").parquet(
            *paths
        )
        return stored_df.filter(f"_layer IN ({layer_numbers})").drop("_layer")


def _layer_number(version: str, partition: Column | int) -> Column | int:
    return partition + int(version.removeprefix("v")) * _NUM_PARTITIONS
