"""Tests for conversation repair against reference implementations. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, when

from tallyweir.llm.conversations import (
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from tallyweir.llm.turn_search import (
    EditCosts,
    Phase,
    RepairSearch,
    audit,
    find_segment_paths,
    resolve_boundary_phases,
)
from tallyweir.operators.reshaping import create_local_df
from tests.comparison import rows
from tests.llm.corpora import with_clashing_columns
from tests.llm.repairs_by_hand import brute_force_min_cost_audit, reference_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN_STRATEGY = st.tuples(
    st.sampled_from("suuaat"),
    st.sampled_from([None, None, None, "blank", "duplicate", "truncated"]),
)
COSTS_STRATEGY = st.builds(EditCosts, *[st.integers(1, 6)] * 3, st.integers(0, 6))


def random_turns(seed: int, n_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "tool",
        "admin",
        "",
        None,
        "\U0001f600",
    ]
    edge_case_texts = [
        None,
        "",
        " \t\v",
        "Cut off",
        "Again.",
        "Again.",
        "Really? \n",
        "\u00a0",
    ]
    return [
        (
            conv_id,
            None if rng.random() < 0.05 else rng.randrange(2 * max_turns),
            rng.choice(roles),
            text,
        )
        for conv_id in [None, *range(n_conversations)]
        for i in range(rng.randint(1, max_turns))
        for text in [
            rng.choice(edge_case_texts) if rng.random() < 0.3 else f"Line {i}!"
        ]
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(TURN_STRATEGY, max_size=4))
def test_search_finds_lexicographically_first_min_cost_audit(turns):
    initials = "".join(turn[0] for turn in turns)
    faults = [turn[1] for turn in turns]
    edits = RepairSearch(initials, faults, EditCosts()).cheapest()
    assert (
        sum(edit.price for edit in edits),
        audit(edits),
    ) == brute_force_min_cost_audit(initials, faults)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TURN_STRATEGY, min_size=1, max_size=14), st.integers(1, 5), COSTS_STRATEGY
)
def test_segmented_audit_matches_unsegmented_audit_for_any_costs(turns, size, costs):
    segments = [
        (*zip(*turns[start : start + size]), start + size < len(turns))
        for start in range(0, len(turns), size)
    ]
    phases = resolve_boundary_phases(
        [
            find_segment_paths(initials, faults, costs, has_next)
            for initials, faults, has_next in segments
        ]
    )
    audits = [
        audit(
            RepairSearch(
                initials, faults, costs, [Phase(end_phase)], has_next
            ).cheapest(Phase(start_phase))
        )
        for (initials, faults, has_next), start_phase, end_phase in zip(
            segments, phases, phases[1:]
        )
    ]
    assert "".join(audits) == audit(RepairSearch(*zip(*turns), costs).cheapest())


def test_search_does_not_hit_recursion_limit():
    assert (
        audit(RepairSearch("ua" * 5000 + "u", [None] * 10_001, EditCosts()).cheapest())
        == "K" * 10_000 + "D"
    )


@pytest.mark.parametrize(
    ("segment_turns", "broadcast_limit"), [(64, "10m"), (4, "10m"), (1, "-1")]
)
def test_report_matches_reference_for_any_segment_size(
    spark, configure, segment_turns, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    turns = random_turns(segment_turns, 60, 25)
    turns += turns[::9]
    turns_by_conv = defaultdict(list)
    for conv_id, turn_number, role, text in turns:
        turns_by_conv[conv_id].append((turn_number, role or "", text or ""))
    df = with_clashing_columns(create_local_df(spark, turns, SCHEMA)).withColumn(
        "conversation", lit(1)
    )
    report_df = repair_report(
        repair_conversations(df.repartition(3), segment_turns=segment_turns)
    )
    assert {conv_id: tuple(values) for conv_id, *values in report_df.collect()} == {
        conv_id: reference_report(conv_turns)
        for conv_id, conv_turns in turns_by_conv.items()
    }


@pytest.mark.parametrize("segment_turns", [64, 2])
def test_repairs_example_conversations(spark, segment_turns):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hello! " + "Ha. " * 500_000),
        (1, 5, "user", "And what ab"),
        (2, 0, "assistant", " "),
    ]
    repairs_df = repair_conversations(
        create_local_df(spark, turns, SCHEMA), segment_turns=segment_turns
    )
    assert rows(repair_report(repairs_df).drop("repaired_sha256")) == [
        (1, 2, 0, 1, 1, 3, 5, "KKDRD"),
        (2, 0, 1, 0, 0, 0, 2, "D"),
    ]
    assert rows(explode_repaired_turns(repairs_df)) == [
        turns[0],
        turns[1],
        (1, 2, "assistant", turns[3][3]),
    ]


def test_inserts_turns_when_insertion_is_cheapest(spark):
    turns_df = create_local_df(
        spark, [(1, 0, "assistant", "Welcome."), (1, 1, "user", "Thanks.")], SCHEMA
    )
    repairs_df = repair_conversations(turns_df, EditCosts(rerole=9, delete=9, insert=1))
    assert [row[2:] for row in rows(explode_repaired_turns(repairs_df))] == [
        ("user", ""),
        ("assistant", "Welcome."),
        ("user", "Thanks."),
        ("assistant", ""),
    ]


def test_skewed_conversation_is_repaired_in_bounded_segments(spark):
    role = when((col("id") % 2 == 0) | (col("id") % 1000 == 501), "user").otherwise(
        "assistant"
    )
    text = format_string("Line %d.", "id")
    df = spark.range(20_000).select(
        lit(7).alias("conv_id"), col("id").alias("turn"), role.alias("role"), text
    )
    repairs_df = repair_conversations(df.toDF("conv_id", "turn", "role", "text"))
    assert tuple(
        repairs_df.agg(count("*"), F.max(F.size("repaired")), F.sum("cost")).first()
    ) == (313, 64, 20)


def test_short_conversations_are_repaired_in_one_shuffle(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    repairs_df = repair_conversations(
        create_local_df(spark, random_turns(0, 5, 5), SCHEMA)
    )
    assert (
        repairs_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(create_local_df(spark, [], SCHEMA))
    assert (
        repair_report(repairs_df).collect()
        == explode_repaired_turns(repairs_df).collect()
        == []
    )
