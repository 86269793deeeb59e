"""Helpers for processing Arrow batches of texts with NumPy, in chunks of bounded size."""

import ctypes
import math
import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyweir.functions.columns import ColumnOrName, as_column


def sanitize_text(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF of type ``return_type`` to chunks of whole texts, about ``chunk_bytes`` each."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = concat_chunks(
            [
                func(texts[start:stop])
                for start, stop in text_chunk_ranges(texts, chunk_bytes)
            ]
        )
        release_memory()
        return values

    # The UDF is deterministic, but without this flag Spark would evaluate it twice when its result is filtered on.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def concat_chunks(arrays: list[pa.Array]) -> pa.Array:
    """Concatenate arrays, releasing unused memory first to make room for the copy. A single array is not copied."""
    if len(arrays) == 1:
        return arrays[0]
    release_memory()
    return pa.concat_arrays(arrays)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise hold their peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, not through Arrow's pool.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def text_chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges covering about ``chunk_bytes`` of text each. Texts are never split."""
    return chunk_ranges(np.diff(flatten_strings(texts)[1]), chunk_bytes)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into balanced, consecutive ranges. A range may exceed ``limit`` by less than its last item's size."""
    total = int(sizes.sum())
    n_chunks = max(1, math.ceil(total / limit))
    split_points = np.searchsorted(
        sizes_to_offsets(sizes)[:-1], np.arange(n_chunks) * (total / n_chunks)
    )
    bounds = np.unique(np.append(split_points, len(sizes))).tolist()
    return zip(bounds, bounds[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string array's bytes and the offsets of its strings. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array without copying it. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(np.multiply(offsets, data.itemsize, dtype=np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list array's flattened values and the offsets of its lists. The array must not contain nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)
