import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.components import connected_components, star_edges, with_roots
from tallyweir.llm.reports import simhash_groups
from tallyweir.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    simhash,
)
from tallyweir.llm.tables import read_documents
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    prose,
    with_clashing_columns,
)

NEAR_DUPLICATES = [(100 + i, f"{prose(1, 400)} {prose(i, i % 9)}") for i in range(30)]


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(input_rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in input_rows]
    groups = brute_force_components(
        len(input_rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    min_ids = [
        min({input_rows[i][0] for i in group} - {None}, default=None)
        for group in groups
    ]
    return list(
        zip(
            [row[0] for row in input_rows],
            [f"{fp:016x}" for fp in fingerprints],
            min_ids,
            map(min, groups),
        )
    )


@pytest.mark.parametrize("width", [1, 4])
def test_simhash_matches_reference(spark, width):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aB É\u00a0\t\n\x1c ", k=rng.randrange(30)))
        for _ in range(300)
    ]
    actual = (
        documents(spark, list(enumerate(texts)))
        .select("text", simhash("text", width))
        .collect()
    )
    assert [fp % 2**64 for _, fp in actual] == [
        reference_simhash(text, width) for text, _ in actual
    ]


@pytest.mark.parametrize("distance", [1, 4])
def test_connects_fingerprints_within_hamming_distance_at_any_bit_positions(
    spark, distance
):
    rng, hashes = random.Random(distance), {0, 2**64 - 1}
    while len(hashes) < 300:
        flipped_bits = rng.sample(
            range(rng.choice([21, 64, 64])), rng.randint(1, distance + 2)
        )
        hashes.add(rng.choice(sorted(hashes)) ^ sum(1 << bit for bit in flipped_bits))
    hashes = sorted(hashes)
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    edges = fingerprint_links(
        spark.createDataFrame(zip(signed), "node bigint"), distance, block_size=3
    ).toArrow()

    groups = brute_force_components(
        len(hashes), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= distance
    )
    root_by_node = dict(
        zip(*star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy()))
    )
    assert [root_by_node.get(node, node) for node in signed] == [
        min(signed[i] for i in group) for group in groups
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    input_rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    actual = near_duplicate_groups(
        with_clashing_columns(documents(spark, input_rows))
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (row[:3] for row in reference_groups(input_rows)), key=repr
    )
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    key_in_two_groups = [
        (200, prose(7, 60)),
        (201, prose(7, 60)),
        (201, prose(8, 60)),
        (None, prose(8, 60)),
    ]
    input_rows = EDGE_CASE_ROWS + NEAR_DUPLICATES + key_in_two_groups
    docs = with_clashing_columns(documents(spark, input_rows))
    deduped_df = drop_near_duplicates(docs)
    min_id_by_group = {
        group: min_id for _, _, min_id, group in reference_groups(input_rows)
    }
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=repr) == sorted(
        min_id_by_group.values(), key=repr
    )


def test_empty_input_yields_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_star_edges_preserve_connected_components(edges):
    groups = brute_force_components(20, lambda a, b: (a, b) in edges or (b, a) in edges)
    actual = dict(zip(*star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)))
    assert actual == {
        node: min(group) for node, group in enumerate(groups) if node != min(group)
    }


def test_connected_components_handles_long_chains_and_nodes_spanning_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (200, leaf) for leaf in range(100, 120)
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(100, 120), 200], 100
    )


def test_skewed_segment_values_match_brute_force(spark):
    rng = np.random.default_rng(7)
    hashes = np.unique(
        rng.integers(1 << 26, size=700) << 30 | rng.integers(2, size=700)
    ).tolist()
    groups = brute_force_components(
        len(hashes), lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 4
    )
    expected = [(node, hashes[min(group)]) for node, group in zip(hashes, groups)]
    nodes_df = spark.createDataFrame([(node,) for node in hashes], "node bigint")
    assert 100 < len({root for _, root in expected}) < len(hashes)
    assert rows(with_roots(nodes_df, fingerprint_links(nodes_df, 4))) == expected


def test_report_matches_brute_force(spark, small_dir):
    expected = [
        row[:3] for row in reference_groups(rows(read_documents(spark, small_dir)))
    ]
    assert rows(simhash_groups(spark, small_dir)) == expected


def test_high_degree_node_merges_all_parents_into_one_component(spark):
    edges_df = spark.range(60_000).selectExpr("100000L AS node", "id % 30000 AS parent")
    assert rows(connected_components(edges_df).groupBy("root").count()) == [(0, 30_001)]
