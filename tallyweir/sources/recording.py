"""Fetch a live paginated API from the executors and record the responses as a page table.

Downloads run in parallel, each fetching its pages sequentially. They inspect a response only to determine the next
request; :mod:`tallyweir.sources.paging` then extracts the records from the table, as it would from an archive.
"""

import itertools
import json
import math
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.runtime import materialize
from tallyweir.sources.paging import HTTP_OK, CursorProtocol, OffsetProtocol

# HTTP status and body, both None if there was no response. A replay transport also returns the recorded page's columns.
TransportResponse = (
    tuple[int | None, str | None] | tuple[int | None, str | None, Mapping[str, object]]
)
# Called with a mapping of request column names to values.
Transport = Callable[[Mapping[str, object]], TransportResponse]

DEFAULT_CONNECTIONS = 8
CURSOR_PAGE_SIZE = 20_000
ALL_FIELDS = "*"
_DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
_RETRYABLE_STATUSES = {None, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests, filling each ``{column}`` placeholder in the URL template from the request.

    Transient failures are retried with exponential backoff.
    """

    url_template: str
    timeout_seconds: float = 60.0
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def __call__(self, request: Mapping[str, object]) -> tuple[int | None, str | None]:
        url = self.url_template.format(
            **{name: quote(str(value), safe="") for name, value in request.items()}
        )
        status, body = self._get(url)
        for retry in range(self.attempts - 1):
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            status, body = self._get(url)
        return status, body

    def _get(self, url: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8")
        except UnicodeDecodeError:
            return response.status, None
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


def record_cursor_pages(
    series: DataFrame,
    protocol: CursorProtocol,
    transport: Transport,
    run_date: date,
    page_size: int = CURSOR_PAGE_SIZE,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Download the pages for each row of ``series``, from its ``start_date`` up to the day before ``run_date``."""

    def fetch_pages(request: dict) -> Iterator[dict]:
        first_request = request | {"cursor_date": request["start_date"]}
        return (
            page
            for page, _, _ in paginate_by_cursor(
                first_request, protocol, transport, run_date, page_size
            )
        )

    return _run_downloads(
        series, fetch_pages, "cursor_date date, page_size int", connections
    )


def record_offset_pages(
    requests: DataFrame,
    protocol: OffsetProtocol,
    transport: Transport,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Download the pages for each row of ``requests`` until the record count reaches the total the API reports."""
    fetch_pages = partial(walk_offsets, protocol=protocol, transport=transport)
    return _run_downloads(
        requests, fetch_pages, "page_offset int, page_size int", connections
    )


def paginate_by_cursor(
    request: dict,
    protocol: CursorProtocol,
    transport: Transport,
    run_date: date,
    page_size: int,
) -> Iterator[tuple[dict, str, date]]:
    """Fetch the pages of one series, starting at the request's ``cursor_date``.

    Yields each page, the download's outcome after that page (open, complete or failed), and the cursor to resume from.
    """
    cursor = request["cursor_date"]
    outcome = "open"
    yesterday = run_date - timedelta(days=1)
    while outcome == "open":
        page = _fetch_page(
            transport, request | {"cursor_date": cursor, "page_size": page_size}
        )
        if (document := _parse_page_body(page, protocol.list_field)) is None:
            outcome = "failed"
        else:
            records = document[protocol.list_field]
            latest = max(
                _iter_record_dates(records, protocol.date_field), default=date.min
            )
            if len(records) < page["page_size"] or not cursor <= latest < yesterday:
                outcome = "complete"
            cursor = max(cursor, min(latest, yesterday) + timedelta(days=1))
        yield page, outcome, cursor


def walk_offsets(
    request: dict,
    protocol: OffsetProtocol,
    transport: Transport,
    fields: Sequence[str] | None = None,
    limit: int | None = None,
) -> Iterator[dict]:
    """Fetch the pages of one result set, optionally restricted to ``fields`` and to the first ``limit`` records."""
    limit, n_fetched = protocol.ceiling if limit is None else limit, 0
    for offset in itertools.takewhile(lambda offset: offset < limit, protocol.offsets):
        page_params = {
            "page_offset": offset,
            "page_size": min(protocol.page_size, limit - offset),
        }
        page = _fetch_page(
            transport,
            request | page_params | {"fields": ",".join(fields or [ALL_FIELDS])},
        )
        yield page
        document = _parse_page_body(page, protocol.list_field)
        if not document or not document[protocol.list_field]:
            return
        n_fetched += len(document[protocol.list_field])
        if n_fetched >= _parse_total_count(document.get(protocol.total_field)):
            return


def _fetch_page(transport: Transport, request: dict) -> dict:
    status, body, *metadata = transport(request)
    return request | dict(*metadata) | {"http_status": status, "body": body}


def _parse_page_body(page: dict, list_field: str) -> dict | None:
    """Parse the JSON body, treating a missing or null ``list_field`` as empty. Return None for an invalid response."""
    if page["http_status"] == HTTP_OK:
        with suppress(TypeError, ValueError):
            document = {
                **json.loads(page["body"], parse_constant=_reject_json_constant)
            }
            records = [] if document.get(list_field) is None else document[list_field]
            if isinstance(records, list) and all(
                isinstance(record, dict | None) for record in records
            ):
                return document | {list_field: records}
    return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON.")


def _parse_total_count(total: object) -> float:
    """Parse a total count the same way as the page table reader: anything but a finite decimal number is 0."""
    number = float(str(total)) if _DECIMAL_PATTERN.fullmatch(str(total)) else 0.0
    return number if math.isfinite(number) else 0.0


def _iter_record_dates(records: list, field: str) -> Iterator[date]:
    for record in records:
        with suppress(KeyError, TypeError, ValueError):
            day = date.fromisoformat(record[field])
            if day.isoformat() == record[field]:
                yield day


def _run_downloads(
    requests: DataFrame,
    fetch_pages: Callable[[dict], Iterator[dict]],
    position_fields: str,
    connections: int,
) -> DataFrame:
    """Run the downloads in ``connections`` tasks. The result is checkpointed so later actions don't resend requests."""
    page_fields = StructType.fromDDL(
        f"{position_fields}, http_status int, body string, page_id bigint"
    )
    schema = StructType([*requests.schema, *page_fields])
    arrow_schema = to_arrow_schema(schema)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                for page in fetch_pages(request):
                    yield pa.RecordBatch.from_pylist([page], arrow_schema)

    pages = requests.repartition(connections).mapInArrow(download_partition, schema)
    return materialize(
        pages.withColumn("page_id", coalesce("page_id", monotonically_increasing_id()))
    )
