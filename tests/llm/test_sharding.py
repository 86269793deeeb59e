import hashlib
from collections import Counter

import pytest
import xxhash

from tallyweir.llm.reports import shard_placements
from tallyweir.llm.sharding import (
    assign_shards,
    build_shard_table,
    numbered_shards,
    write_shards,
)
from tallyweir.llm.tables import read_documents
from tests.comparison import rows
from tests.llm.corpora import EDGE_CASE_ROWS


def test_slots_are_balanced_and_independent_of_shard_order():
    table = build_shard_table(numbered_shards(7), 1009)
    assert set(Counter(table.owners).values()) == {144, 145}
    assert table == build_shard_table(reversed(numbered_shards(7)), 1009)


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_shard_table({"a": 1, "b": 3}, 401).owners) == {0: 101, 1: 300}


def test_adding_shard_reassigns_near_minimal_fraction_of_slots():
    before, after = (
        build_shard_table(numbered_shards(n_shards)) for n_shards in (49, 50)
    )
    assert 1 / 51 < before.moved_share(after) < 0.03


@pytest.mark.parametrize(
    "shards, n_slots",
    [(["a"], 100), ([], 101), ("abcd", 3), ({"a": 0}, 101), (["a"], 2_000_003)],
)
def test_build_shard_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_shard_table(shards, n_slots)


def test_assign_shards_uses_broadcast_join(odd_docs, no_docs):
    table = build_shard_table(numbered_shards(5), 101)
    sharded_df = assign_shards(odd_docs, table)
    actual = sharded_df.collect()
    assert len(actual) == len(EDGE_CASE_ROWS) and sorted(sharded_df.columns) == sorted(
        odd_docs.columns
    )
    for row in actual:
        key_hash = (
            42
            if row.doc_id is None
            else int.from_bytes(
                xxhash.xxh64_digest(b"%d" % row.doc_id, 42), signed=True
            )
        )
        assert (row.slot, row.shard) == (
            key_hash % 101,
            table.shards[table.owners[key_hash % 101]],
        )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in plan
        and "Exchange hash" not in plan
        and "Python" not in plan
    )
    assert assign_shards(no_docs, table).isEmpty()


def test_written_partitions_match_shard_assignments(spark, tmp_path):
    table = build_shard_table(numbered_shards(3), 101)
    ids_df = spark.range(200)
    write_shards(ids_df, table, str(tmp_path / "shards"), "id")
    assert rows(spark.read.parquet(str(tmp_path / "shards"))) == rows(
        assign_shards(ids_df, table, "id")
    )


def test_shard_table_matches_reference_built_from_full_preference_lists():
    shard_names = numbered_shards(5)
    n_slots = 101
    preferences = []
    owners = {}
    for name in shard_names:
        digest = hashlib.sha256(name.encode()).digest()
        offset, step = (
            int.from_bytes(digest[:8]),
            int.from_bytes(digest[8:16]) % (n_slots - 1) + 1,
        )
        preferences.append(
            [(offset + step * rank) % n_slots for rank in range(n_slots)]
        )
        assert sorted(preferences[-1]) == list(range(n_slots))
    for i in range(n_slots):
        owners[next(slot for slot in preferences[i % 5] if slot not in owners)] = i % 5
    assert dict(enumerate(build_shard_table(shard_names, n_slots).owners)) == owners


def test_report_assigns_every_document_to_one_of_256_shards(spark, small_dir):
    table = build_shard_table(numbered_shards(256))
    keys = rows(read_documents(spark, small_dir).select("doc_id"))
    slots = [
        int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True) % 65_537
        for (key,) in keys
    ]
    expected = [
        (key, slot, table.shards[table.owners[slot]])
        for (key,), slot in zip(keys, slots)
    ]
    assert (
        rows(shard_placements(spark, small_dir).select("doc_id", "slot", "shard"))
        == expected
    )


def test_empty_input_writes_no_shard_partitions(no_docs, tmp_path):
    write_shards(
        no_docs, build_shard_table(numbered_shards(2), 7), f"{tmp_path}/shards"
    )
    assert (tmp_path / "shards/_SUCCESS").exists() and not list(
        tmp_path.glob("shards/shard=*")
    )
