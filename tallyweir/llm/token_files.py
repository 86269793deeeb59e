"""Binary storage for token ids: fixed-size chunks, split into byte or bit planes and compressed with Zstandard.

The high bytes of token ids vary far less than the low bytes, so they are compressed separately. Directory layout:

* ``layout.json``: the fields of :class:`StorageLayout`.
* ``planes/*.zst``: one Zstandard frame per plane for each chunk, least significant plane first. Documents never span
  files, and only the last chunk of a file may be partial.
* ``index``: Parquet with one row per file: its ``name``, the global offset ``start`` of its first id, ``n_ids``, the
  ``frame_offsets`` that delimit its frames, and the ``keys`` and ``lengths`` of its documents.

Each task attempt writes uniquely named files. The index is committed last and lists only files from successful
attempts, so partial output from a lost executor is never visible to readers.
"""

import array
import dataclasses
import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tallyweir.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_strings,
    flatten_lists,
    sizes_to_offsets,
    chunk_ranges,
    text_chunk_ranges,
    sanitize_text,
)
from tallyweir.llm.pretokens import (
    PreTokenizer,
    read_tokenizer_file,
    bytes_to_token_string,
)
from tallyweir.runtime import materialize, get_shuffle_parallelism
from tallyweir.sources.files import exists, read_json, resolve_uri, write_json

_INDEX_SCHEMA = """
    name string, start bigint, n_ids bigint, frame_offsets array<bigint>, keys array<bigint>, lengths array<bigint>
"""
_BATCH_BYTES = 24 << 20
_MAX_DOCUMENTS_PER_FILE = 1 << 18
_READ_BATCH_IDS = 1 << 21

# (document keys, concatenated token ids, token count per document)
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclasses.dataclass(frozen=True)
class StorageLayout:
    """Storage format for ``id_bits``-bit ids: chunks of ``chunk_ids`` ids, split into ``"byte"`` or ``"bit"`` planes."""

    id_bits: int
    planes: str = "byte"
    chunk_ids: int = 1 << 18

    def __post_init__(self):
        if (
            self.planes not in ("byte", "bit")
            or self.chunk_ids < 1
            or not 1 <= self.id_bits <= 31
        ):
            raise ValueError(
                "Planes must be 'byte' or 'bit', chunks not empty, and ids between 0 and 2^31 - 1."
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each plane."""
        return range(0, self.id_bits, 8 if self.planes == "byte" else 1)

    def transpose(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a chunk of ids into planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.planes == "byte"
            else [np.packbits(plane & 1) for plane in planes]
        )

    def restore(self, planes: Iterable[bytes], n_ids: int) -> np.ndarray:
        """Reassemble a chunk of ids from its planes."""
        ids = np.zeros(n_ids, "<i4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = np.frombuffer(plane, np.uint8)
            ids |= (
                values if self.planes == "byte" else np.unpackbits(values, count=n_ids)
            ).astype("<i4") << shift
        return ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    planes: str = "byte",
    chunk_ids: int = 1 << 18,
    file_ids: int = 1 << 27,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text with the ``tokenizers`` library, append ``end_id``, and write the ids sorted by integer key.

    ``path`` must not exist and must be accessible to Arrow on every executor. Files roll over shortly after reaching
    ``file_ids`` ids. A null or empty text is written as just ``end_id``. Null keys sort last, rows with duplicate keys
    are all written, ordered by text hash, and other columns are ignored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pre_tokenizer = PreTokenizer(read_tokenizer_file(tokenizer_file))
    if end_id < 0:
        raise ValueError("The end id must not be negative.")
    layout = StorageLayout(
        max(end_id, *tokenizer.get_vocab().values()).bit_length(), planes, chunk_ids
    )
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    write_json(spark, f"{path}/layout.json", dataclasses.asdict(layout))
    data_dir = f"{resolve_uri(spark, path)}/planes"
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        encoded = _encode_batches(
            batches, pre_tokenizer, broadcast_tokenizer.value, end_id
        )
        for first_batch in encoded:
            name = f"{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}.zst"
            entry = _write_file(
                f"{data_dir}/{name}",
                itertools.chain([first_batch], encoded),
                layout,
                file_ids,
            )
            yield pa.record_batch(
                {"part": [partition_id], "name": [name], "start": [start], **entry}
            )
            start += entry["n_ids"][0]

    df = docs.select(
        col(key).cast("long").alias("key"), sanitize_text(text).alias("text")
    )
    df = df.withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
    sort_cols = [asc_nulls_last("key"), "digest"]
    # Use the input partition id as the last range key to avoid skew when many rows are identical.
    partitioned_df = df.repartitionByRange(*sort_cols, "origin")
    files_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
            write_partition, f"part bigint, {_INDEX_SCHEMA}"
        )
    )

    sizes = dict(files_df.groupBy("part").agg(F.sum("n_ids")).collect())
    partition_offsets = sizes_to_offsets(
        np.array(
            [sizes.get(part, 0) for part in range(max(sizes, default=0))], np.int64
        )
    )
    global_start = col("start") + lit(partition_offsets)[col("part").cast("int")]
    files_df.withColumn("start", global_start).drop("part").hint(
        "rebalance"
    ).write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    stop: int | None = None,
    as_bytes: bool = False,
    key: str = "doc_id",
) -> DataFrame:
    """Read documents starting at a token offset in ``[start, stop)``, as key, ``start``, ``n_tokens`` and ``token_ids``.

    The index is used to prune files and chunks outside the range. With ``as_bytes``, each document's ids are returned
    as one binary value of little-endian 32-bit integers. A corrupt chunk causes a checksum error that fails the job.
    """
    layout = StorageLayout(**read_json(spark, f"{path}/layout.json"))
    data_dir = f"{resolve_uri(spark, path)}/planes"
    stop = np.iinfo(np.int64).max if stop is None else stop

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_struct_array()):
            for keys, starts, ids, offsets in _read_file(
                f"{data_dir}/{entry['name']}", entry, layout, start, stop
            ):
                values = (
                    to_binary_array(ids, offsets)
                    if as_bytes
                    else to_list_array(ids, offsets)
                )
                yield pa.record_batch(
                    {
                        "key": keys,
                        "start": starts,
                        "n_tokens": np.diff(offsets),
                        "token_ids": values,
                    }
                )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    pruned_df = index_df.filter(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    schema = f"key bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return (
        pruned_df.repartition(get_shuffle_parallelism(spark))
        .mapInArrow(read_files, schema)
        .withColumnRenamed("key", key)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    pre_tokenizer: PreTokenizer,
    tokenizer: Tokenizer,
    end_id: int,
) -> Iterator[EncodedBatch]:
    """Tokenize record batches in slices, running the tokenizer model once per distinct pre-token in each slice."""
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"], _BATCH_BYTES):
            pretokens = pre_tokenizer.split(batch["text"][start:stop])
            ids, offsets = flatten_lists(
                pretokens.ids_per_text(_encode_words(pretokens.words, tokenizer))
            )
            yield batch["key"][start:stop], np.insert(
                ids, offsets[1:], end_id
            ), np.diff(offsets) + 1


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return each word's token ids. Each byte maps to one character, so the buffer is converted once and then sliced."""
    data, bounds = flatten_strings(words)
    token_strings = map(
        bytes_to_token_string(data.tobytes()).__getitem__,
        map(slice, bounds[:-1].tolist(), bounds[1:].tolist()),
    )
    ids = array.array("i")
    offsets = array.array("i", [0])
    get_id = operator.attrgetter("id")
    for tokens in map(tokenizer.model.tokenize, token_strings):
        ids.extend(map(get_id, tokens))
        offsets.append(len(ids))
    return to_list_array(np.asarray(ids, np.int32), offsets)


def _write_file(
    uri: str, encoded: Iterator[EncodedBatch], layout: StorageLayout, file_ids: int
) -> dict:
    """Write documents until the file is full or the input is exhausted, and return the file's index columns."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    keys = []
    lengths = []
    frame_sizes = []
    buffer = np.empty(0, np.int32)
    with filesystem.open_output_stream(path, compression=None) as file:

        def write_chunk(ids: np.ndarray) -> None:
            frame_sizes.extend(
                file.write(compressor.compress(plane))
                for plane in layout.transpose(ids)
            )

        for batch_keys, ids, batch_lengths in encoded:
            keys += batch_keys.to_pylist()
            lengths += batch_lengths.tolist()
            buffer = np.concatenate([buffer, ids])
            while len(buffer) >= layout.chunk_ids:
                write_chunk(buffer[: layout.chunk_ids])
                buffer = buffer[layout.chunk_ids :]
            if sum(lengths) >= file_ids or len(keys) >= _MAX_DOCUMENTS_PER_FILE:
                break
        if len(buffer):
            write_chunk(buffer)
    list_columns = {
        "frame_offsets": sizes_to_offsets(np.array(frame_sizes)),
        "keys": keys,
        "lengths": lengths,
    }
    return {"n_ids": [sum(lengths)]} | {
        name: pa.array([items], pa.list_(pa.int64()))
        for name, items in list_columns.items()
    }


def _read_file(
    uri: str, entry: pa.StructScalar, layout: StorageLayout, start: int, stop: int
) -> Iterator[tuple]:
    """Yield batches of (keys, global positions, ids, offsets) for the file's documents that start in the range."""
    lengths = entry["lengths"].values.to_numpy()
    frame_offsets = entry["frame_offsets"].values.to_numpy()
    offsets = sizes_to_offsets(lengths)
    n_planes = len(layout.shifts)
    positions = entry["start"].as_py() + offsets[:-1]
    start_doc, stop_doc = np.searchsorted(positions, [start, stop])
    filesystem, path = _resolve_filesystem(uri)
    decompressor = zstandard.ZstdDecompressor()
    with filesystem.open_input_file(path) as file:

        def read_chunk(chunk_idx: int) -> np.ndarray:
            bounds = frame_offsets[
                chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1
            ]
            compressed = memoryview(file.read_at(bounds[-1] - bounds[0], bounds[0]))
            planes = [
                decompressor.decompress(compressed[a:b])
                for a, b in itertools.pairwise(bounds - bounds[0])
            ]
            return layout.restore(
                planes,
                min(layout.chunk_ids, offsets[-1] - chunk_idx * layout.chunk_ids),
            )

        for begin, end in (
            start_doc + np.array(span)
            for span in chunk_ranges(lengths[start_doc:stop_doc], _READ_BATCH_IDS)
        ):
            first_chunk, n_skipped = divmod(offsets[begin], layout.chunk_ids)
            chunks = range(first_chunk, (offsets[end] - 1) // layout.chunk_ids + 1)
            ids = np.concatenate([read_chunk(chunk_idx) for chunk_idx in chunks])
            batch_offsets = offsets[begin : end + 1] - offsets[begin]
            yield entry["keys"].values[begin:end], positions[begin:end], ids[
                n_skipped:
            ][: batch_offsets[-1]], batch_offsets


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
