"""Consistent sharding with a lookup table populated round-robin (Maglev hashing, Eisenbud et al. 2016)."""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from tallyweir.functions.columns import ColumnOrName, as_column

# Maximum size of the broadcast lookup table: 100 slots per shard for 10,000 shards.
MAX_SLOTS = 1_000_003


@dataclass(frozen=True)
class ShardTable:
    """A slot-to-shard lookup table. ``owners`` holds each slot's index into ``shards``."""

    shards: tuple[str, ...]
    owners: tuple[int, ...]

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of slots, and therefore keys, that are reassigned when ``other`` replaces this table."""
        owner_pairs = zip(self.owners, other.owners, strict=True)
        return sum(
            self.shards[old] != other.shards[new] for old, new in owner_pairs
        ) / len(self.owners)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame of ``slot`` and ``shard``, built from two literals in the query plan."""
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        slots = spark.range(0, 1, 1, 1).select(
            posexplode(owners).alias("slot", "owner")
        )
        return slots.select("slot", lit(list(self.shards))[col("owner")].alias("shard"))


def numbered_shards(count: int) -> list[str]:
    """Return numbered shard names that remain stable when more shards are added."""
    return [f"shard-{number:05d}" for number in range(count)]


def build_shard_table(
    shards: Iterable[str] | Mapping[str, float], n_slots: int = 65_537
) -> ShardTable:
    """Build the lookup table round-robin, assigning each shard the next free slot in its preference list.

    A preference list is a permutation derived only from the shard name, so most slots keep their shard when shards are
    added or removed. Shards of equal weight differ by at most one slot. Given a mapping from names to weights,
    lower-weight shards skip some rounds. ``n_slots`` must be prime, and should be 100 times the number of shards.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}.")
    if not 0 < len(weights) <= n_slots or not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "There must be between one shard and one per slot, each with a positive weight."
        )

    names = sorted(weights)
    preferences = [_preferred_slots(name, n_slots) for name in names]
    owners = [None] * n_slots
    for shard in itertools.islice(_turns([weights[name] for name in names]), n_slots):
        owners[next(slot for slot in preferences[shard] if owners[slot] is None)] = (
            shard
        )
    return ShardTable(tuple(names), tuple(owners))


def assign_shards(
    df: DataFrame, table: ShardTable, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing the key and broadcast joining the lookup table, without a shuffle.

    Keys are hashed as strings, so integer width does not affect the result. Rows with equal keys go to the same shard,
    as do all rows with a null key. Only the key affects the assignment. Existing ``slot`` and ``shard`` columns are
    replaced. Empty input gives empty output.
    """
    slot = pmod(xxhash64(as_column(key).cast("string")), lit(len(table.owners))).cast(
        "int"
    )
    rows_df = df.withColumn("slot", slot).drop("shard")
    slots_df = table.to_frame(df.sparkSession)
    return rows_df.join(
        broadcast(slots_df), rows_df["slot"] == slots_df["slot"], "left"
    ).drop(slots_df["slot"])


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: ColumnOrName = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard. Spark splits large shards across multiple tasks.

    Null keys, duplicate keys and column name collisions are handled as in :func:`assign_shards`. Empty input produces
    a directory with no partitions.
    """
    assign_shards(df, table, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _preferred_slots(name: str, n_slots: int) -> Iterator[int]:
    """Generate a shard's slots in preference order. Because ``n_slots`` is prime, any step size visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % n_slots
    step = int.from_bytes(digest[8:16]) % (n_slots - 1) + 1
    return (position % n_slots for position in itertools.count(offset, step))


def _turns(weights: list[float]) -> Iterator[int]:
    """Yield shard indices indefinitely in weighted round-robin order. Maximum-weight shards appear in every round."""
    max_weight = max(weights)
    rates = [weight / max_weight for weight in weights]
    for i in itertools.count():
        yield from (
            shard
            for shard, rate in enumerate(rates)
            if math.ceil((i + 1) * rate) > math.ceil(i * rate)
        )
