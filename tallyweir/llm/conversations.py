"""Detect structural faults in conversations and repair them with a minimum-cost edit sequence.

Fault detection and edits run as Spark expressions. Only a compact outline of each conversation's roles and faults is
passed to the search in :mod:`tallyweir.llm.turn_search`, and results are cached by outline within each batch.
"""

import functools
import hashlib
import itertools
import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    every,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tallyweir.functions.columns import named
from tallyweir.llm import turn_search
from tallyweir.llm.turn_search import (
    BLANK,
    COMPLETE_PHASES,
    DUPLICATE,
    FAULTS,
    TRUNCATED,
    EditCosts,
    Phase,
    RepairSearch,
)
from tallyweir.operators.joins import join_null_safe, join_skew_aware
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.reshaping import union_all
from tallyweir.runtime import materialize

REPAIR_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE_CHARS = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_NO_FAULT = "-"
_REPAIR_SCHEMA = (
    "cost bigint, audit string, steps array<struct<source int, role string>>"
)
_ROWS_PER_BATCH = 4096


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts | None = None,
    segment_turns: int = 64,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Repair conversations, returning one row per ``segment`` of at most ``segment_turns`` turns.

    Turns are ordered by turn number (nulls first), with ties broken by role and text. Each turn is assigned the first
    fault that applies: ``blank`` if it is empty or only ASCII whitespace, ``duplicate`` if an earlier turn has the same
    role and text, or ``truncated`` if it does not end in ``.``, ``!`` or ``?``. ``gaps`` counts missing turn numbers,
    and ``illegal`` counts invalid role transitions between adjacent turns.

    Blank and duplicate turns are always removed. ``cost`` and ``audit`` describe the minimum-cost edits that produce a
    valid role sequence, with ties broken by audit string. ``repaired`` lists the ``role`` and ``text`` of each
    resulting turn. Inserted turns have empty text.

    The segments of a long conversation are searched in parallel, and the combined result is identical to repairing the
    conversation as a whole. ``goes_on`` is true for every segment except the last.

    Null roles and texts are treated as empty strings, and rows with a null key form one conversation. Repeated rows
    after the first count as duplicates. A turn's text is never split. Other columns are ignored, and empty input
    produces empty output.
    """
    costs = costs or EditCosts()
    turns_df = turns.select(
        named(key).alias("conversation"),
        named(turn).cast("long").alias("turn"),
        coalesce(named(role), lit("")).alias("role"),
        coalesce(named(text), lit("")).alias("text"),
    )
    long_keys_df = materialize(
        turns_df.groupBy("conversation")
        .count()
        .where(col("count") > segment_turns)
        .drop("count")
    )
    if long_keys_df.isEmpty():
        segments = _segment_short_conversations(turns_df)
    else:
        short_df, long_df = (
            join_skew_aware(turns_df, long_keys_df, ["conversation"], how)
            for how in ("left_anti", "left_semi")
        )
        segments = union_all(
            [
                _segment_short_conversations(short_df),
                _segment_long_conversations(long_df, segment_turns, costs),
            ]
        )
    return _apply_repairs(segments, costs).withColumnRenamed("conversation", key)


def explode_repaired_turns(repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """Explode the output of :func:`repair_conversations` into one row per turn, numbered consecutively from 0."""
    preceding_window = (
        Window.partitionBy(named(key))
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_turn = coalesce(F.sum("n_turns").over(preceding_window), lit(0)).alias(
        "first_turn"
    )
    repairs = materialize(
        repairs.select(
            named(key), "segment", "repaired", size("repaired").alias("n_turns")
        )
    )
    with_offsets_df = join_null_safe(
        repairs, repairs.select(named(key), "segment", first_turn), [key, "segment"]
    )
    exploded_df = with_offsets_df.select(
        named(key), "first_turn", posexplode("repaired").alias("place", "said")
    )
    return exploded_df.select(
        named(key), (col("first_turn") + col("place")).alias("turn"), "said.*"
    )


def repair_report(repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """Aggregate the segment metrics and ``audit`` per conversation, and add ``repaired_sha256``.

    The hash covers the repaired turns, formatted as ``role:text`` and joined with newlines. Single-segment
    conversations are hashed before the shuffle. Hashing is sequential, so the segments of a longer conversation are
    streamed in order through one task, which buffers only the audit.
    """
    lines = array_join(
        transform("repaired", lambda turn: concat(turn.role, lit(":"), turn.text)), "\n"
    )
    is_single_segment = (col("segment") == 0) & ~col("goes_on")
    digest = when(is_single_segment, sha2(lines, 256))
    unhashed_lines = when(~is_single_segment, lines.cast("binary"))
    content_cols = [digest.alias("digest"), unhashed_lines.alias("lines")]
    serialized_df = repairs.select(
        named(key), *REPAIR_METRICS, "audit", *content_cols, "segment"
    )
    schema = StructType(
        serialized_df.drop("digest", "lines", "segment").schema.fields
    ).add("repaired_sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        summaries = itertools.starmap(
            _summarise_conversation, itertools.groupby(segments, operator.itemgetter(0))
        )
        while chunk := list(itertools.islice(summaries, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    sorted_df = (
        serialized_df.repartition(named(key))
        .sortWithinPartitions(named(key), "segment")
        .drop("segment")
    )
    return sorted_df.mapInArrow(summarise_partition, schema)


def _summarise_conversation(conversation: object, segments: Iterator[tuple]) -> tuple:
    totals = [0] * len(REPAIR_METRICS)
    audits = []
    hasher = hashlib.sha256()
    separator = b""
    for _, *metrics, audit, precomputed_digest, lines in segments:
        totals = list(map(operator.add, totals, metrics))
        audits.append(audit)
        if lines:
            hasher.update(separator + lines)
            separator = b"\n"
    return (
        conversation,
        *totals,
        "".join(audits),
        precomputed_digest or hasher.hexdigest(),
    )


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITESPACE_CHARS)), lit(1))
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), TRUNCATED)
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "role", "text", "fault"))).alias(
        "turns"
    )


def _segment_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect each short conversation into one segment, using a single shuffle."""
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    classified_df = turns_df.repartition("conversation").withColumn(
        "fault", _classify_fault(is_duplicate)
    )
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "goes_on": lit(False),
        "phases": lit(None).cast("array<int>"),
        "previous": lit(None).cast("struct<turn bigint, role string>"),
    }
    return (
        classified_df.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .withColumns(single_segment_cols)
    )


def _segment_long_conversations(
    turns_df: DataFrame, segment_turns: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into segments, each with its ``previous`` turn and start and end repair ``phases``.

    Text is only aggregated per segment. The per-conversation aggregation collects at most 16 costs per segment.
    """
    dedup_keys = ["conversation", "role", "digest"]
    numbered_df = with_row_numbers(
        turns_df, [col("turn"), col("role"), col("text")], ["conversation"]
    )
    numbered_df = materialize(numbered_df.withColumn("digest", sha2("text", 256)))
    first_seen_df = numbered_df.groupBy(*dedup_keys).agg(
        F.min("place").alias("first_place")
    )
    classified_df = join_skew_aware(numbered_df, first_seen_df, dedup_keys).withColumn(
        "fault", _classify_fault(col("place") > col("first_place"))
    )
    grouped = classified_df.groupBy(
        "conversation", expr(f"(place - 1) div {segment_turns:d}").alias("segment")
    )
    segments = materialize(
        grouped.agg(
            _collect_sorted_turns(),
            every(col("place") < col("place_total")).alias("goes_on"),
        )
    )

    @arrow_udf("array<array<bigint>>")
    def find_paths_udf(outlines: pa.Array, goes_on: pa.Array) -> pa.Array:
        find_paths = functools.cache(
            lambda outline, has_next: turn_search.find_segment_paths(
                *_decode_outline(outline), costs, has_next
            )
        )
        return pa.array(
            map(find_paths, outlines.to_pylist(), goes_on.to_pylist()),
            pa.list_(pa.list_(pa.int64())),
        )

    @arrow_udf("array<int>")
    def resolve_phases_udf(conversation_paths: pa.Array) -> pa.Array:
        return pa.array(
            (
                turn_search.resolve_boundary_phases(paths.as_py())
                for paths in conversation_paths
            ),
            pa.list_(pa.int32()),
        )

    last_turn = element_at("turns", -1)
    segment_end = struct(
        last_turn.turn.alias("turn"), last_turn.role.alias("role")
    ).alias("ending")
    paths_df = segments.select(
        "conversation",
        "segment",
        segment_end,
        find_paths_udf(_encode_outline(), "goes_on").alias("ways"),
    )
    sorted_options = sort_array(
        collect_list(struct("segment", "ending", "ways"))
    ).alias("options")
    plans_df = (
        paths_df.groupBy("conversation")
        .agg(sorted_options)
        .withColumn("plan", resolve_phases_udf(col("options.ways")))
    )

    def build_boundary(option: Column, index: Column) -> Column:
        previous = get("options", index - 1).ending.alias("previous")
        return struct(
            option.segment.alias("segment"),
            F.slice("plan", index + 1, 2).alias("phases"),
            previous,
        )

    boundaries_df = plans_df.select(
        "conversation", inline(transform("options", build_boundary))
    )
    return join_null_safe(
        segments, materialize(boundaries_df), ["conversation", "segment"]
    )


def _role_initial(turn: Column) -> Column:
    return rpad(turn.role, 1, " ")


def _encode_outline() -> Column:
    """Encode each turn as two characters: its role initial and its fault initial."""
    codes = transform(
        "turns",
        lambda turn: concat_ws("", _role_initial(turn), left(turn.fault, lit(1))),
    )
    return array_join(transform(codes, lambda code: rpad(code, 2, _NO_FAULT)), "")


def _decode_outline(outline: str) -> tuple[str, list[str | None]]:
    fault_by_initial = {fault[0]: fault for fault in FAULTS}
    return outline[::2], [fault_by_initial.get(initial) for initial in outline[1::2]]


def _repair_segment(
    outline: str, goes_on: bool, first: int | None, last: int | None, costs: EditCosts
) -> dict:
    """Find a segment's minimum-cost repair. ``steps`` holds each output turn's source index and new role, if any."""
    search = RepairSearch(
        *_decode_outline(outline),
        costs,
        COMPLETE_PHASES if last is None else [Phase(last)],
        goes_on,
    )
    edits = search.cheapest(Phase(first or Phase.START))
    steps = [
        {
            "source": None if op_code == "I" else position - 1,
            "role": None if op_code == "K" else phase.name.lower(),
        }
        for op_code, _, (position, phase) in edits
        if op_code != "D"
    ]
    return {
        "cost": sum(edit.price for edit in edits),
        "audit": turn_search.audit(edits),
        "steps": steps,
    }


def _apply_repairs(segments: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = to_arrow_type(StructType.fromDDL(_REPAIR_SCHEMA))

    @arrow_udf(_REPAIR_SCHEMA)
    def repair_udf(
        outlines: pa.Array, goes_on: pa.Array, first: pa.Array, last: pa.Array
    ) -> pa.Array:
        cached_repair = functools.cache(functools.partial(_repair_segment, costs=costs))
        return pa.array(
            map(
                cached_repair,
                *(column.to_pylist() for column in (outlines, goes_on, first, last)),
            ),
            arrow_type,
        )

    def sum_over_adjacent_turns(
        metric_fn: Callable[[Column, Column, Column], Column],
    ) -> Column:
        values = transform(
            "turns",
            lambda turn, index: metric_fn(turn, get("turns", index - 1), index == 0),
        )
        return aggregate(
            values, lit(0).cast("long"), lambda acc, x: acc + coalesce(x, lit(0))
        )

    def count_missing_turns(
        current: Column, previous: Column, is_first: Column
    ) -> Column:
        return greatest(
            current.turn
            - when(is_first, col("previous.turn")).otherwise(previous.turn)
            - 1,
            lit(0),
        )

    def is_invalid_transition(
        current: Column, previous: Column, is_first: Column
    ) -> Column:
        previous_role = when(is_first, _role_initial(col("previous"))).otherwise(
            _role_initial(previous)
        )
        return (
            ~concat(previous_role, _role_initial(current)).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("long")

    def apply_step(step: Column) -> Column:
        source_turn = get("turns", step.source)
        role = coalesce(step.role, source_turn.role)
        text = coalesce(source_turn.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))

    faults = col("turns.fault")
    return segments.withColumn(
        "repair",
        repair_udf(_encode_outline(), "goes_on", col("phases")[0], col("phases")[1]),
    ).select(
        "conversation",
        "segment",
        "goes_on",
        sum_over_adjacent_turns(count_missing_turns).alias("gaps"),
        *[
            (size(faults) - size(array_remove(faults, fault))).cast("long").alias(fault)
            for fault in FAULTS
        ],
        sum_over_adjacent_turns(is_invalid_transition).alias("illegal"),
        "repair.cost",
        "repair.audit",
        transform("repair.steps", apply_step).alias("repaired"),
    )
