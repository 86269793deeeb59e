"""Data source for an offset-paginated API with one list per dataset and year. Uses pushdown to minimize requests."""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import MAXYEAR, MINYEAR

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import datasource as api
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.operators.reshaping import union_all
from tallyweir.runtime import materialize, planner_settings
from tallyweir.sources.lanes import Lanes, register_source
from tallyweir.sources.paging import (
    HTTP_NOT_FOUND,
    Download,
    OffsetProtocol,
    read_offset_pages,
)
from tallyweir.sources.recording import (
    DEFAULT_CONNECTIONS,
    Transport,
    record_offset_pages,
    walk_offsets,
)

YEAR = "list_year"
ALL_YEARS = range(MINYEAR, MAXYEAR + 1)

_PAGE_SCHEMA = (
    f"{YEAR} int, page_offset int, page_size int, http_status int, body string"
)
_PUSHDOWN_SETTINGS = {"spark.sql.python.filterPushdown.enabled": "true"}
# Maps each supported filter type to a predicate that evaluates it on a non-null value.
_FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, allowed_values: value in allowed_values,
    api.IsNotNull: lambda value, _: True,
}


@dataclass(frozen=True)
class NewLists:
    """Result of an incremental fetch: consecutive new ``years`` per category, their ``download`` and request counts."""

    years: dict[str, list[int]]
    download: Download
    n_probes: int
    n_page_requests: int


class YearlyLists:
    """Fetches the list for each dataset in ``catalogue`` and each of ``years``, using ``connections`` tasks."""

    def __init__(
        self,
        catalogue: DataFrame,
        protocol: OffsetProtocol,
        transport: Transport,
        years: range = ALL_YEARS,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self._spark = catalogue.sparkSession
        self._protocol = protocol
        self._transport = transport
        self._years = years
        self._list_columns = [*catalogue.columns, YEAR]
        self._schema = StructType(
            [*catalogue.schema, *StructType.fromDDL(_PAGE_SCHEMA)]
        )
        self._lanes = Lanes.deal(
            catalogue.distinct(), xxhash64(*catalogue.columns), connections
        )

    def pages(
        self,
        condition: Column,
        fields: Sequence[str] | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Fetch the pages matching ``condition``, one row per request, and materialize them to avoid repeat requests.

        Spark pushes filters on ``list_year`` and the catalogue columns down to the source, which skips non-matching
        lists. Requests select only the given ``fields`` and fetch at most ``limit`` records per list.
        """
        list_filter = _ListFilter(
            self._lanes, self._years, self._list_columns, fields, limit
        )
        reader = _ListReader(
            list_filter, self._protocol, self._transport, to_arrow_schema(self._schema)
        )
        with planner_settings(self._spark, _PUSHDOWN_SETTINGS):
            source_df = self._spark.read.format(
                register_source(self._spark, self._schema, reader)
            ).load()
            return materialize(source_df.where(condition))

    def fetch_new(
        self, category_col: str, first_years: Mapping[str, int], probe_field: str
    ) -> NewLists:
        """Fetch each category's lists, starting at its first year and stopping at the first year without any.

        A probe requests one field of one record from a dataset; the list exists if the reported total is positive.
        Earlier years and years after a category's first gap are never requested. A probe that fails with anything
        other than a 404 is reported as a list that failed at offset 0.
        """
        years = {name: [] for name in first_years}
        pending = dict(first_years)
        probe_dfs = []
        while pending:
            year = min(pending.values())
            categories = [name for name in pending if pending[name] == year]
            responses_df = self.pages(
                col(category_col).isin(categories) & (col(YEAR) == year),
                [probe_field],
                limit=1,
            )
            probe_dfs.append(
                responses_df.withColumn(
                    "announced", self._protocol.announced(self._protocol.answer())
                )
            )
            available = {
                name
                for (name,) in probe_dfs[-1]
                .where("announced > 0")
                .select(category_col)
                .distinct()
                .collect()
            }
            for name in categories:
                del pending[name]
                if name in available:
                    years[name].append(year)
                    pending[name] = year + 1

        all_probes_df = union_all(probe_dfs)
        protocol = self._protocol
        available_lists_df = all_probes_df.where("announced > 0").select(
            *self._list_columns
        )
        pages_df = record_offset_pages(
            available_lists_df, protocol, self._transport, self._lanes.count
        )
        download = read_offset_pages(pages_df, protocol)
        failed_probes_df = all_probes_df.where(
            col("announced").isNull() & ~col("http_status").eqNullSafe(HTTP_NOT_FOUND)
        )
        failures_df = failed_probes_df.select(
            *protocol.keys, lit(0).alias("resume_at"), lit("failed").alias("outcome")
        )
        download = Download(
            download.records, download.unfinished.unionByName(failures_df)
        )
        return NewLists(years, download, all_probes_df.count(), pages_df.count())


@dataclass(frozen=True)
class _ListFilter:
    catalogue: Lanes
    years: range
    list_columns: Sequence[str]
    fields: Sequence[str] | None
    limit: int | None
    filters: list[api.Filter] = field(default_factory=list)

    def admits(self, values: Mapping[str, object]) -> bool:
        """Return whether the given column values satisfy every pushed-down filter on those columns."""
        checks = [
            (predicate, values[predicate.attribute[0]])
            for predicate in self.filters
            if predicate.attribute[0] in values
        ]
        return all(
            value is not None
            and _FILTER_OPERATORS[type(predicate)](
                value, getattr(predicate, "value", None)
            )
            for predicate, value in checks
        )


class _ListReader(api.DataSourceReader):
    def __init__(
        self,
        list_filter: _ListFilter,
        protocol: OffsetProtocol,
        transport: Transport,
        schema: pa.Schema,
    ):
        self._wanted = list_filter
        self._protocol = protocol
        self._transport = transport
        self._schema = schema

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _FILTER_OPERATORS
                and ".".join(predicate.attribute) in self._wanted.list_columns
            ):
                self._wanted.filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[api.InputPartition]:
        return [
            api.InputPartition(partition_id)
            for partition_id in range(self._wanted.catalogue.count)
        ]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        list_filter = self._wanted
        years = [
            {YEAR: year}
            for year in list_filter.years
            if list_filter.admits({YEAR: year})
        ]
        datasets = filter(
            list_filter.admits, list_filter.catalogue.rows(partition.value)
        )
        for request in (dataset | year for dataset in datasets for year in years):
            for page in walk_offsets(
                request,
                self._protocol,
                self._transport,
                list_filter.fields,
                list_filter.limit,
            ):
                yield pa.RecordBatch.from_pylist([page], self._schema)
