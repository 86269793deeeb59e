"""Streaming source for an API paginated by date cursor, with requests sent from the executors.

A series' next cursor is only known after its page has been read, and there may be too many series to list in a stream
offset. Tasks therefore store the cursors in a journal, and the offset is just a step number in that journal. In each
step, every shard loads its cursors from the previous step, fetches some pages, and persists them with the updated
cursors. Only persisted pages are emitted, so replaying a step returns the same pages without sending any requests.
"""

import itertools
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.sources import files
from tallyweir.sources.lanes import Lanes, resolve_arrow_path, register_source
from tallyweir.sources.paging import CursorProtocol
from tallyweir.sources.recording import (
    DEFAULT_CONNECTIONS,
    CURSOR_PAGE_SIZE,
    Transport,
    paginate_by_cursor,
)

_PAGE_SCHEMA = (
    "page_id bigint, cursor_date date, page_size int, http_status int, body string"
)
_CURSOR_STATE_SCHEMA = "cursor_date date, outcome string, run string, run_date date"


@dataclass(frozen=True)
class CursorService:
    """Request settings for a cursor-paginated API.

    A run's first micro-batch fetches up to ``first_batch_pages`` pages per series. The limit doubles with each later
    micro-batch, up to ``most_batch_pages``.
    """

    protocol: CursorProtocol
    transport: Transport
    page_size: int = CURSOR_PAGE_SIZE
    connections: int = DEFAULT_CONNECTIONS
    first_batch_pages: int = 2
    most_batch_pages: int = 64


def stream_cursor_pages(
    series: DataFrame,
    service: CursorService,
    journal_dir: str,
    start: date,
    run_date: date,
) -> DataFrame:
    """Stream the pages of all ``series`` up to the day before ``run_date``, using the page table schema.

    Series not yet in the journal begin at ``start``. A failed page does not advance its cursor and is retried by the
    next stream that uses this journal. A completed series resumes when the run date advances. Once no series is due,
    the stream produces no new offsets, so ``processAllAvailable`` returns.

    The number of connections is fixed when the journal is created. Only one stream may use a journal at a time, and
    speculative execution must be disabled.
    """
    spark = series.sparkSession
    keys = series.select(*service.protocol.keys).distinct()
    if not files.exists(spark, f"{journal_dir}/lanes.json"):
        files.write_json(
            spark, f"{journal_dir}/lanes.json", {"count": service.connections}
        )
    journal = _open_journal(spark, journal_dir)
    page_schema, state_schema = (
        StructType([*keys.schema, *StructType.fromDDL(ddl)])
        for ddl in (_PAGE_SCHEMA, _CURSOR_STATE_SCHEMA)
    )
    shards = Lanes.deal(keys, xxhash64(*keys.columns), journal.n_lanes)
    run = _StreamRun(
        uuid.uuid4().hex,
        start,
        run_date,
        service,
        shards,
        to_arrow_schema(page_schema),
        to_arrow_schema(state_schema),
    )
    return spark.readStream.format(
        register_source(spark, page_schema, _StepReader(journal, run))
    ).load()


def read_cursors(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Return each series' ``cursor_date`` and ``outcome`` (open, complete or failed) as of the last complete step."""
    journal = _open_journal(spark, journal_dir)
    entries = journal.entries(journal.last_complete_step())
    return spark.read.parquet(
        *[f"{journal.address}/{entry['marks']}" for entry in entries]
    ).drop("run", "run_date")


@dataclass(frozen=True)
class _Journal:
    """Commit log with one directory per step, numbered from 1.

    Each shard's entry lists its data files and is written after them.
    """

    address: str
    n_lanes: int

    def entry(self, step: int, shard: int) -> dict | None:
        filesystem, path = self.locate(self._entry_name(step, shard))
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with filesystem.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def entries(self, step: int) -> list[dict | None]:
        return [self.entry(step, shard) for shard in range(self.n_lanes)]

    def last_complete_step(self) -> int:
        filesystem, root = self.locate("")
        names = (
            child.base_name for child in filesystem.get_file_info(fs.FileSelector(root))
        )
        latest = max((int(name) for name in names if name.isdigit()), default=0)
        return latest if not latest or all(self.entries(latest)) else latest - 1

    def new_file(self, step: int, suffix: str) -> str:
        filesystem, step_dir = self.locate(f"{step:08d}")
        filesystem.create_dir(step_dir)
        return f"{step:08d}/{uuid.uuid4().hex}-{suffix}"

    def commit(self, step: int, shard: int, entry: dict) -> dict:
        """Commit ``entry`` unless an earlier attempt already committed one, and return the committed entry."""
        filesystem, temp_path = self.locate(self.new_file(step, "draft.json"))
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(entry).encode())
        if not self.entry(step, shard):
            filesystem.move(temp_path, self.locate(self._entry_name(step, shard))[1])
        return self.entry(step, shard)

    def batches(self, name: str) -> Iterator[pa.RecordBatch]:
        filesystem, path = self.locate(name)
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            for row_group in range(file.num_row_groups):
                yield from file.read_row_group(row_group).to_batches()

    def locate(self, name: str) -> tuple[fs.FileSystem, str]:
        return resolve_arrow_path(f"{self.address}/{name}")

    def _entry_name(self, step: int, shard: int) -> str:
        return f"{step:08d}/lane-{shard}.json"


def _open_journal(spark: SparkSession, journal_dir: str) -> _Journal:
    return _Journal(
        files.resolve_uri(spark, journal_dir),
        files.read_json(spark, f"{journal_dir}/lanes.json")["count"],
    )


@dataclass(frozen=True)
class _StreamRun:
    """Configuration and fetch logic for a single run of the stream.

    The ``marks`` files hold the cursor state: each series' cursor and the run that last fetched it.
    """

    name: str
    start: date
    run_date: date
    service: CursorService
    series: Lanes
    page_schema: pa.Schema
    mark_schema: pa.Schema

    def take_step(self, journal: _Journal, step: int, shard: int) -> dict:
        prev_entry = journal.entry(step - 1, shard) or {}
        service = self.service
        quota = (
            2 * prev_entry["quota"]
            if prev_entry.get("run") == self.name
            else service.first_batch_pages
        )
        entry = {"run": self.name, "quota": min(quota, service.most_batch_pages)}
        entry |= {
            kind: journal.new_file(step, f"{kind}.parquet")
            for kind in ("pages", "marks")
        }

        states = self._marks(journal, prev_entry, shard)
        filesystem, path = journal.locate(entry["pages"])
        with pq.ParquetWriter(path, self.page_schema, filesystem=filesystem) as writer:
            for state in filter(self._is_due, states):
                request = {
                    key: state[key] for key in (*service.protocol.keys, "cursor_date")
                }
                pager = paginate_by_cursor(
                    request,
                    service.protocol,
                    service.transport,
                    self.run_date,
                    service.page_size,
                )
                for page, outcome, cursor in itertools.islice(pager, entry["quota"]):
                    writer.write_batch(
                        pa.RecordBatch.from_pylist([page], self.page_schema)
                    )
                    state.update(
                        cursor_date=cursor,
                        outcome=outcome,
                        run=self.name,
                        run_date=self.run_date,
                    )
        filesystem, path = journal.locate(entry["marks"])
        pq.write_table(
            pa.Table.from_pylist(states, self.mark_schema), path, filesystem=filesystem
        )
        return journal.commit(
            step, shard, entry | {"has_more": any(map(self._is_due, states))}
        )

    def _marks(self, journal: _Journal, prev_entry: dict, shard: int) -> list[dict]:
        initial = [
            series | {"cursor_date": self.start, "outcome": "open"}
            for series in self.series.rows(shard)
        ]
        saved = (
            [
                row
                for batch in journal.batches(prev_entry["marks"])
                for row in batch.to_pylist()
            ]
            if prev_entry
            else []
        )
        return list(
            {
                tuple(row[key] for key in self.service.protocol.keys): row
                for row in initial + saved
            }.values()
        )

    def _is_due(self, state: dict) -> bool:
        if state["outcome"] == "complete":
            return state["run_date"] < self.run_date
        return state["outcome"] == "open" or state["run"] != self.name


class _StepReader(DataSourceStreamReader):
    def __init__(self, journal: _Journal, run: _StreamRun):
        self._journal, self._run = journal, run

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        step = self._journal.last_complete_step()
        entries = self._journal.entries(step)
        is_done = all(
            entry and entry["run"] == self._run.name and not entry["has_more"]
            for entry in entries
        )
        return {"step": step if is_done else step + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        steps = range(start["step"] + 1, end["step"] + 1)
        return [
            InputPartition((steps, shard)) for shard in range(self._journal.n_lanes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        steps, shard = partition.value
        for step in steps:
            entry = self._journal.entry(step, shard) or self._run.take_step(
                self._journal, step, shard
            )
            yield from self._journal.batches(entry["pages"])
