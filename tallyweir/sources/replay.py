"""Replay recorded responses from a page table, so a job can be rerun without calling the live API."""

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, crc32, struct

from tallyweir.operators.duplicates import deduplicate_by_key
from tallyweir.sources.lanes import Lanes
from tallyweir.sources.paging import HTTP_NOT_FOUND, CursorProtocol, OffsetProtocol
from tallyweir.sources.recording import TransportResponse, Transport

_PAGES_PER_SHARD = 2000
_SEPARATOR = "\x1f"


def build_replay_transport(
    pages: DataFrame,
    protocol: CursorProtocol | OffsetProtocol,
    request_columns: Sequence[str],
) -> Transport:
    """Build a transport that returns a request's first valid recorded response, else its first failure, else 404.

    Pages are sharded in the scratch directory by a hash of their ``request_columns``, so tasks look up only the pages
    they request. Each response includes the other columns of its recorded page, such as ``page_id``.
    """
    request_key = concat_ws(
        _SEPARATOR, *[col(name).cast("string") for name in request_columns]
    )
    sort_key = struct(protocol.answer().isNull().alias("is_unusable"), "page_id")
    attempts = pages.dropna(subset=list(request_columns)).withColumns(
        {"request": request_key, "preference": sort_key}
    )
    responses = deduplicate_by_key(
        attempts.drop(*request_columns), ["request"], "preference"
    ).drop("preference")
    hashed = responses.withColumn("request_hash", crc32(col("request").cast("binary")))
    n_shards = max(1, math.ceil(pages.count() / _PAGES_PER_SHARD))
    return _ReplayTransport(
        Lanes.deal(hashed, col("request_hash"), n_shards), tuple(request_columns)
    )


@dataclass(frozen=True)
class _ReplayTransport:
    lanes: Lanes
    request_columns: tuple[str, ...]

    def __call__(self, request: Mapping[str, object]) -> TransportResponse:
        request_key = _SEPARATOR.join(
            str(request[name]) for name in self.request_columns
        )
        request_hash = zlib.crc32(request_key.encode())
        for page in self.lanes.rows(
            request_hash % self.lanes.count, pc.field("request_hash") == request_hash
        ):
            if page["request"] == request_key:
                return page["http_status"], page["body"], page
        return HTTP_NOT_FOUND, None
