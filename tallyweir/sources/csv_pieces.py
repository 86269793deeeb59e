"""Parallel record splitting for large CSV files with multiline quoted values.

A line feed ends a record only outside quotes, and a task that starts mid-file cannot tell whether it is inside a quoted
value. However, every quote toggles that state, including escaped (doubled) quotes. A first pass therefore counts each
split's quotes and record terminators for both possible starting states. A prefix sum over these counts gives each
split's actual starting state (Ge et al. 2019). Tasks then assemble records locally, and only records that cross a split
or Arrow batch boundary are shuffled.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from tallyweir.runtime import get_conf_bytes, materialize, scan_with_settings
from tallyweir.sources.files import list_data_files

LOCATION_FIELDS = ("file", "record_no", "byte_offset", "n_bytes", "first_line")

_FRAGMENT_SCHEMA = "file string, record_no bigint, byte_offset bigint, n_bytes bigint, first_line bigint, record binary"
_SPLIT_STATS_SCHEMA = "file string, piece bigint, file_size bigint, n_bytes bigint, n_lines bigint, n_quotes bigint, n_ends bigint"
_MIN_SPLIT_BYTES = 16 << 10
_BYTE_ORDER_MARK_BYTES = 3


class _SplitStart(NamedTuple):
    """Cumulative counts preceding a split in its file, plus the file's end offset."""

    n_bytes: int
    n_lines: int
    n_quotes: int
    n_records: int
    file_end: int


def locate_records(
    spark: SparkSession, path: str, piece_bytes: int | None = None
) -> DataFrame:
    """Return each ``record`` in a file or directory as bytes, without the trailing line feed, along with its location.

    ``record_no`` is 0-based within each ``file``, ``byte_offset`` is the record's start offset, ``n_bytes`` is its
    length including the line terminator, and ``first_line`` is 1-based. The split size, ``piece_bytes``, defaults to
    Spark's maximum partition size, reduced if needed to use every core. It does not affect the result. Raises
    ``ValueError`` if a file has an unclosed quote.
    """
    if piece_bytes is None:
        total_bytes = sum(file.n_bytes for file in list_data_files(spark, path))
        per_core = math.ceil(total_bytes / spark.sparkContext.defaultParallelism)
        piece_bytes = min(
            max(per_core, _MIN_SPLIT_BYTES),
            get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
        )
    lines = _read_lines(spark, path, piece_bytes)
    # Safe to collect: there is only one stats row per task.
    starts = spark.sparkContext.broadcast(
        _compute_split_starts(
            lines.mapInArrow(_compute_split_stats, _SPLIT_STATS_SCHEMA).collect()
        )
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split_key, split_batches in itertools.groupby(
            filter(len, batches), _get_split_key
        ):
            yield from _assemble_fragments(
                split_batches, _SplitStart(*starts.value[split_key])
            )

    fragments = lines.mapInArrow(
        assemble_partition, f"{_FRAGMENT_SCHEMA}, is_whole boolean"
    )
    ordered = sort_array(
        collect_list(struct("byte_offset", col("record").cast("string").alias("text")))
    )
    aggs = [
        F.min("byte_offset"),
        F.sum("n_bytes"),
        F.min("first_line"),
        array_join(ordered.text, "\n"),
    ]
    merged = (
        fragments.filter("NOT is_whole")
        .groupBy("file", "record_no")
        .agg(*aggs)
        .toDF(*LOCATION_FIELDS, "record")
    )
    merged = materialize(merged.withColumn("record", col("record").cast("binary")))
    return fragments.filter("is_whole").drop("is_whole").union(merged)


def _read_lines(spark: SparkSession, path: str, piece_bytes: int) -> DataFrame:
    """Read lines as bytes, with their file and split metadata.

    Setting both size configs to the same value gives each task one split, and keeps split boundaries identical across
    passes regardless of the number of executors.
    """

    def read(session: SparkSession) -> DataFrame:
        return session.read.text(path, lineSep="\n").select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_block_start").alias("piece"),
            "_metadata.file_size",
            col("value").cast("binary").alias("line"),
        )

    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    return scan_with_settings(spark, dict.fromkeys(conf_keys, piece_bytes), read)


def _get_split_key(batch: pa.RecordBatch) -> tuple[str, int]:
    return batch["file"][0].as_py(), batch["piece"][0].as_py()


def _cumulative_line_counts(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative byte and quote counts at the end of each line."""
    sizes = pc.binary_length(lines).to_numpy() + 1
    quotes = pc.count_substring(lines, '"').to_numpy()
    return sizes.cumsum(dtype=np.int64), quotes.cumsum(dtype=np.int64)


def _compute_split_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of byte, line, quote and record terminator counts per split.

    ``n_ends`` is the number of lines that end a record if the split starts outside quotes. If it starts inside quotes,
    the other ``n_lines - n_ends`` lines do.
    """
    for (file, split_offset), split_batches in itertools.groupby(
        filter(len, batches), _get_split_key
    ):
        n_bytes = n_lines = n_quotes = n_ends = 0
        for batch in split_batches:
            cum_bytes, cum_quotes = _cumulative_line_counts(batch["line"])
            n_ends += np.count_nonzero((n_quotes + cum_quotes) % 2 == 0)
            n_bytes = n_bytes + cum_bytes[-1]
            n_lines = n_lines + len(batch)
            n_quotes = n_quotes + cum_quotes[-1]
        stats = [
            file,
            split_offset,
            batch["file_size"][0].as_py(),
            n_bytes,
            n_lines,
            n_quotes,
            n_ends,
        ]
        yield pa.record_batch(
            [[value] for value in stats], _SPLIT_STATS_SCHEMA.split()[::2]
        )


def _compute_split_starts(split_stats: list[Row]) -> dict[tuple[str, int], tuple]:
    """Return each split's :class:`_SplitStart` as a plain tuple, so tasks can unpickle it without this package."""
    starts = {}
    for file, (*file_splits,) in itertools.groupby(
        sorted(split_stats), lambda split: split.file
    ):
        # The reader hides the BOM and whether the last line ends in a line feed. Infer both from the file size.
        counted_bytes = sum(split.n_bytes for split in file_splits)
        size_diff = file_splits[0].file_size - counted_bytes
        bom_bytes = (
            _BYTE_ORDER_MARK_BYTES
            if size_diff in (_BYTE_ORDER_MARK_BYTES - 1, _BYTE_ORDER_MARK_BYTES)
            else 0
        )
        start = _SplitStart(
            bom_bytes,
            0,
            0,
            0,
            file_end=bom_bytes + counted_bytes - (size_diff == bom_bytes - 1),
        )
        for split in file_splits:
            starts[file, split.piece] = tuple(start)
            start = start._replace(
                n_bytes=start.n_bytes + split.n_bytes,
                n_lines=start.n_lines + split.n_lines,
                n_quotes=start.n_quotes + split.n_quotes,
                n_records=start.n_records
                + (
                    split.n_lines - split.n_ends if start.n_quotes % 2 else split.n_ends
                ),
            )
        if start.n_quotes % 2:
            raise ValueError(f"A quote in {file} is never closed.")
    return starts


def _assemble_fragments(
    batches: Iterator[pa.RecordBatch], start: _SplitStart
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a batch. ``is_whole`` is false for records that span batches."""
    n_bytes, n_lines, n_quotes, n_records, file_end = start
    for batch in batches:
        cum_bytes, cum_quotes = _cumulative_line_counts(batch["line"])
        outside_quotes = (n_quotes + np.append(0, cum_quotes)) % 2 == 0
        bounds = np.union1d(np.flatnonzero(outside_quotes), [0, len(batch)])
        offsets = np.minimum(n_bytes + np.append(0, cum_bytes)[bounds], file_end)
        record_lines = pa.ListArray.from_arrays(bounds.astype(np.int32), batch["line"])
        yield pa.record_batch(
            {
                "file": batch["file"][: len(record_lines)],
                "record_no": n_records + np.arange(len(record_lines)),
                "byte_offset": offsets[:-1],
                "n_bytes": np.diff(offsets),
                "first_line": n_lines + bounds[:-1] + 1,
                "record": pc.binary_join(record_lines, b"\n"),
                "is_whole": outside_quotes[bounds[:-1]] & outside_quotes[bounds[1:]],
            }
        )
        n_bytes = n_bytes + cum_bytes[-1]
        n_lines = n_lines + len(batch)
        n_quotes = n_quotes + cum_quotes[-1]
        n_records += np.count_nonzero(outside_quotes[1:])
