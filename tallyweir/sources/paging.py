"""Extract records from a table of paginated JSON API responses.

A page table has one row per request: ``page_id``, the request columns, ``http_status`` and ``body``. It can be an
archive or the output of :mod:`tallyweir.sources.recording`. It may contain errors, retries, truncated bodies and
unrelated requests; these functions select the pages that a client following the pagination protocol would reach.

Bodies are parsed in place and never aggregated. Each download collects only a link of a few bytes per position (cursor
or offset), and the number of positions is bounded by the date range or the API's offset limit.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    explode,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from tallyweir.functions.parsing import parse_day, parse_number
from tallyweir.runtime import materialize, new_scratch_path

log = logging.getLogger(__name__)

HTTP_OK, HTTP_NOT_FOUND = 200, 404
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class CursorProtocol:
    """Date cursor pagination: the API returns up to ``page_size`` records of a series, starting at ``cursor_date``."""

    keys: Sequence[str]
    record_schema: str
    date_field: str
    list_field: str = "data"

    def answer(self) -> Column:
        """Parse only the record dates from the response; null if the response is invalid."""
        return _parse_response(
            f"{self.list_field} array<struct<{self.date_field} string>>"
        )


@dataclass(frozen=True)
class OffsetProtocol:
    """Offset pagination: the API returns records from ``page_offset`` and rejects pages that reach ``ceiling``."""

    keys: Sequence[str]
    record_schema: str
    list_field: str = "results"
    total_field: str = "total_count"
    page_size: int = 100
    ceiling: int = 10_000

    @property
    def offsets(self) -> range:
        """The page offsets that the API accepts."""
        return range(0, self.ceiling - self.page_size, self.page_size)

    def answer(self) -> Column:
        """Parse the total count and the records, as empty structs; null if the response is invalid."""
        return _parse_response(
            f"{self.total_field} string, {self.list_field} array<struct<>>"
        )

    def announced(self, response: Column) -> Column:
        """Return the total count reported in a response parsed by :meth:`answer`, or 0 if missing or non-numeric."""
        return when(
            response.isNotNull(),
            coalesce(parse_number(response[self.total_field]), lit(0)),
        )


@dataclass(frozen=True)
class Download:
    """What a set of downloads brought, and which of them stopped early.

    ``records`` has the page's columns, ``record_no``, the ``record`` and the download's ``outcome``. ``unfinished`` has
    the keys of each download whose outcome isn't ``complete``, also if it brought nothing, and where to ``resume_at``.
    """

    records: DataFrame
    unfinished: DataFrame

    def check(self, allow_partial: bool = False) -> None:
        """Write any unfinished downloads to the scratch directory, then raise, or only warn if ``allow_partial``.

        Raising is the default because persisting a partial download hides the gap from later refreshes.
        """
        if self.unfinished.isEmpty():
            return
        path = new_scratch_path(self.unfinished.sparkSession, "unfinished-downloads")
        self.unfinished.write.json(path)
        message = f"Some downloads stopped early. {path} lists them, with the positions to resume at."
        if not allow_partial:
            raise RuntimeError(message)
        log.warning(message)


def read_cursor_pages(
    pages: DataFrame, protocol: CursorProtocol, start: date | Column, run_date: date
) -> Download:
    """Read each series by following its cursors from ``start``. The next cursor is the day after a page's latest date.

    A download is complete when a page is not full, does not advance the cursor, or reaches the day before ``run_date``.
    It fails when a cursor has no valid response. ``start`` may be one of the protocol's key columns.
    """
    yesterday = run_date - timedelta(days=1)
    responses = pages.withColumn("answer", protocol.answer())
    records = col("answer")[protocol.list_field]
    latest = array_max(
        transform(
            records,
            lambda record: parse_day(record[protocol.date_field], allow_time=False),
        )
    )
    has_next = (
        (size(records) >= col("page_size"))
        & (latest >= col("cursor_date"))
        & (latest < yesterday)
    )
    links = _first_valid_responses(
        responses,
        protocol.keys,
        position=col("cursor_date"),
        reachable=col("cursor_date").between(
            start, greatest(lit(start), lit(yesterday))
        ),
        next_position=when(has_next, date_add(latest, 1)),
    )
    outcome = when(col("resume_at").isNull(), "complete").otherwise("failed")
    return _build_download(
        pages,
        protocol,
        _follow_page_chains(links, protocol.keys, lit(start)).withColumn(
            "outcome", outcome
        ),
    )


def read_offset_pages(pages: DataFrame, protocol: OffsetProtocol) -> Download:
    """Read each result set by following its pages from offset 0.

    A download is complete when a page is empty or the record count reaches the total that a page reports. It fails when
    an offset has no valid response, and is capped if it hits the API's offset limit.
    """
    offset = col("page_offset")
    last_offset = protocol.offsets[-1]
    responses = _first_valid_responses(
        pages.withColumn("answer", protocol.answer()),
        protocol.keys,
        position=offset,
        reachable=array_contains(
            sequence(lit(0), lit(last_offset), lit(protocol.page_size)), offset
        ),
        n_records=coalesce(array_size(col("answer")[protocol.list_field]), lit(0)),
        announced=protocol.announced(col("answer")),
    )
    running_count = F.sum("n_records").over(
        Window.partitionBy(*protocol.keys).orderBy("position")
    )
    has_next = (col("n_records") > 0) & (running_count < col("announced"))
    links = responses.withColumn(
        "next_position", when(has_next, col("position") + protocol.page_size)
    )
    outcome = (
        when(col("resume_at").isNull(), "complete")
        .when(col("resume_at") > last_offset, "capped")
        .otherwise("failed")
    )
    return _build_download(
        pages,
        protocol,
        _follow_page_chains(links, protocol.keys, lit(0)).withColumn(
            "outcome", outcome
        ),
    )


def explode_page_records(
    pages: DataFrame, protocol: CursorProtocol | OffsetProtocol
) -> DataFrame:
    """Explode valid pages into one row per ``record``, with a 1-based ``record_no``.

    All page columns are retained except ``http_status`` and ``body``.
    """
    record_array = _parse_response(
        f"{protocol.list_field} array<struct<{protocol.record_schema}>>"
    )[protocol.list_field]
    records = pages.select(
        "*", posexplode(record_array).alias("record_no", "record")
    ).drop("http_status", "body")
    return records.withColumn("record_no", col("record_no") + 1)


def _parse_response(fields: str) -> Column:
    """Parse ``fields`` from the body; null unless the status is 200 and the body is one well-formed JSON object."""
    # Spark ignores trailing content after the first JSON value. Inside a wrapper, trailing content becomes a syntax
    # error or a second array element. If it closes the wrapper instead, the sentinel field at the end is never read.
    sentinel = f"seal_{uuid.uuid4().hex}"
    wrapped = concat(lit('{"body":['), "body", lit(f'],"{sentinel}":true}}'))
    parsed = from_json(
        wrapped,
        f"body array<struct<{fields}>>, {sentinel} boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def is_well_formed(document: Column) -> Column:
        return (
            document.damage.isNull() & document[sentinel] & (size(document.body) == 1)
        )

    # Filter a single-element array so the result can be validated and used while parsing the JSON only once.
    validated = get(F.filter(array(parsed), is_well_formed), 0)
    return when(col("http_status") == HTTP_OK, get(validated.body, 0))


def _first_valid_responses(
    responses: DataFrame,
    keys: Sequence[str],
    position: Column,
    reachable: Column,
    **extra_cols: Column,
) -> DataFrame:
    """Return the ``page_id`` and ``extra_cols`` of the earliest valid response per download and ``position``.

    A download's invalid and unreachable pages collapse into one row of nulls, so its keys always appear in the result.
    """
    is_valid = reachable & col("answer").isNotNull()
    page = struct(
        "page_id", *[column.alias(name) for name, column in extra_cols.items()]
    )
    projected = responses.select(
        *keys,
        when(is_valid, position).alias("position"),
        when(is_valid, page).alias("page"),
    )
    return (
        projected.groupBy(*keys, "position")
        .agg(F.min("page").alias("page"))
        .select(*keys, "position", "page.*")
    )


def _follow_page_chains(
    links: DataFrame, keys: Sequence[str], start: Column
) -> DataFrame:
    """Return each download's ``page_ids`` reachable from ``start``, and its first missing position as ``resume_at``.

    This step uses a Python UDF because Spark's ``aggregate`` copies the accumulated array at each link, which takes
    quadratic time.
    """
    schema = (
        StructType()
        .add("resume_at", links.schema["position"].dataType)
        .add("page_ids", ArrayType(LongType()))
    )
    arrow_type = to_arrow_type(schema)

    def walk_chains(link_lists: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array(
            map(_walk_page_chain, link_lists.to_pylist(), starts.to_pylist()),
            arrow_type,
        )

    return (
        links.groupBy(*keys)
        .agg(
            collect_list(struct("position", "page_id", "next_position")).alias("links")
        )
        .withColumn("walk", arrow_udf(walk_chains, schema)("links", start))
        .select(*keys, "walk.*")
    )


def _walk_page_chain(links: list[dict], position: date | int | None) -> dict:
    by_position = {
        link["position"]: link for link in links if link["position"] is not None
    }
    page_ids = []
    while link := by_position.get(position):
        page_ids.append(link["page_id"])
        position = link["next_position"]
    return {"resume_at": position, "page_ids": page_ids}


def _build_download(
    pages: DataFrame, protocol: CursorProtocol | OffsetProtocol, chains: DataFrame
) -> Download:
    chains = materialize(chains)
    visited = pages.join(
        chains.select(explode("page_ids").alias("page_id"), "outcome"), "page_id"
    )
    return Download(
        explode_page_records(visited, protocol),
        chains.where(col("outcome") != "complete").drop("page_ids"),
    )
