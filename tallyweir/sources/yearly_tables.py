"""A Parquet time series table, partitioned by year and bucketed by series, that supports merging late-arriving rows.

Files use the Hive-style layout, ``year=2024/part-*.parquet``, so any engine can read them. Spark only supports
bucketing through its catalog, so the directory is registered as an external table for the duration of a write.
"""

import math
import random
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyweir.operators.joins import join_null_safe
from tallyweir.operators.reshaping import create_local_df
from tallyweir.runtime import materialize, planner_settings, get_shuffle_parallelism
from tallyweir.sources import files
from tallyweir.sources.versions import VersionStore

YEAR = "year"
GROUP = "series_year"
MERGE = "merge_no"

# A merge sorts the keys of an entire bucket in one task. A write sorts full rows, so it needs more tasks.
_ROWS_PER_BUCKET = 2_000_000
_WRITERS_PER_BUCKET = 4
_BUCKET_RANGE = (2, 100_000)
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default, Spark reshuffles a bucketed table unless it is bucketed by all join keys.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class YearlyTable:
    """A table of multiple ``series``, partitioned by the year of ``day``. Rows with a null day go to the null partition.

    Within a year, all rows of a series share a bucket, sorted by day. The bucket key is a hash of series and year,
    stored as ``series_year``, which spreads a skewed series over many buckets. ``merge_no`` identifies the merge that
    inserted a row and is 0 for the initial load. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    series: str
    day: str

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions().latest() is not None

    def create(self, df: DataFrame, n_buckets: int | None = None) -> None:
        """Write all rows as is to a new version, which becomes visible once committed.

        Pass the table's own :meth:`read` output to compact the small files left by many merges, or to rebucket it.
        """
        if n_buckets is None:
            n_buckets = min(
                max(math.ceil(df.count() / _ROWS_PER_BUCKET), _BUCKET_RANGE[0]),
                _BUCKET_RANGE[1],
            )
        keyed_df = self._placed(
            df if MERGE in df.columns else df.withColumn(MERGE, lit(0))
        )
        schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in keyed_df.dtypes)
        versions = self._versions()
        layout = {"columns": schema_ddl, "buckets": n_buckets}
        version = versions.next()
        with self._in_catalog(f"{versions.folder(version)}/rows", layout) as table:
            self._append(keyed_df, table, n_buckets)
        versions.commit(version, layout)

    def read(self, years: Collection[int | None] | None = None) -> DataFrame:
        """Read all rows, or only the given ``years``. Files in other partitions are not listed."""
        table_dir = self._folder()
        schema_ddl = self._versions().latest_manifest()["columns"]
        partitions = self._year_folders(table_dir, years)
        if not partitions:
            return create_local_df(self.spark, [], schema_ddl)
        reader = self.spark.read.schema(schema_ddl).option("basePath", table_dir)
        return (
            reader.parquet(table_dir)
            if years is None
            else reader.parquet(*[f"{table_dir}/{name}" for name in partitions])
        )

    @contextmanager
    def unseen(
        self, incoming_df: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield the incoming rows not yet stored, using a null-safe anti join on ``keys`` (including series and day).

        Only the partitions for the incoming years are read. The incoming rows are shuffled to match the buckets, so the
        stored rows need no shuffle. The result is only valid inside the ``with`` block.
        """
        keyed_df = materialize(self._placed(incoming_df))
        years = [year for (year,) in keyed_df.select(YEAR).distinct().collect()]
        partition_filter = col(YEAR).isin([year for year in years if year is not None])
        if None in years:
            partition_filter |= col(YEAR).isNull()
        table_dir = self._folder()
        layout = self._versions().latest_manifest()
        with self._in_catalog(table_dir, layout) as table, planner_settings(
            self.spark, _BUCKET_JOIN_SETTINGS
        ):
            if self._year_folders(table_dir, years):
                self.spark.catalog.recoverPartitions(table)
            stored_df = (
                self.spark.table(table)
                .filter(partition_filter)
                .select(col(GROUP).alias("_stored_group"), *keys)
            )
            yield join_null_safe(
                keyed_df,
                stored_df,
                keys,
                "left_anti",
                also=col(GROUP) == col("_stored_group"),
            )

    def merge(self, incoming_df: DataFrame, keys: Sequence[str]) -> int:
        """Append the :meth:`unseen` rows as new files in their year partitions and return the merge number.

        Existing files are never modified. An interrupted merge may have written some of its rows; the next merge
        writes the rest under the same number.
        """
        merge_log = VersionStore(self.spark, f"{self.root}/merges")
        layout = self._versions().latest_manifest()
        merge_no = merge_log.latest_manifest().get(MERGE, 0) + 1
        with self.unseen(incoming_df, keys) as new_rows_df, self._in_catalog(
            self._folder(), layout
        ) as table:
            self._append(
                new_rows_df.withColumn(MERGE, lit(merge_no)), table, layout["buckets"]
            )
        merge_log.commit(merge_log.next(), {MERGE: merge_no})
        return merge_no

    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.root)

    def _folder(self) -> str:
        if table_dir := self._versions().current("rows"):
            return table_dir
        raise FileNotFoundError(f"There is no table at {self.root}.")

    def _year_folders(
        self, table_dir: str, years: Collection[int | None] | None
    ) -> list[str]:
        partitions = {
            name
            for name in files.children(self.spark, table_dir)
            if name.startswith(f"{YEAR}=")
        }
        if years is not None:
            partitions &= {
                f"{YEAR}={_NULL_YEAR_PARTITION if year is None else year}"
                for year in years
            }
        return sorted(partitions)

    def _placed(self, df: DataFrame) -> DataFrame:
        year = F.year(self.day)
        return df.drop(GROUP, YEAR).withColumns(
            {GROUP: xxhash64(self.series, year), YEAR: year}
        )

    def _append(self, keyed_df: DataFrame, table: str, n_buckets: int) -> None:
        """Append rows, repartitioning so that each (year, bucket) pair is written by one task as one file."""
        n_tasks = max(
            get_shuffle_parallelism(self.spark), _WRITERS_PER_BUCKET * n_buckets
        )
        repartitioned_df = keyed_df.repartition(
            n_tasks, YEAR, pmod(F.hash(GROUP), lit(n_buckets))
        )
        repartitioned_df.select(*self.spark.table(table).columns).write.insertInto(
            table
        )

    @contextmanager
    def _in_catalog(self, table_dir: str, layout: dict) -> Iterator[str]:
        """Temporarily register the directory as an external table. Dropping it on exit does not delete its files."""
        table = f"yearly_{uuid.uuid4().hex}"
        location = files.address(self.spark, table_dir)
        # A unique attempt ID prevents this write from committing task output left behind by a killed job.
        self.spark.sql(f"""CREATE TABLE {table} ({layout["columns"]}) USING parquet
            OPTIONS ('mapreduce.job.application.attempt.id' = '{random.SystemRandom().randrange(1, 1 << 31)}')
            PARTITIONED BY ({YEAR})
            CLUSTERED BY ({GROUP}) SORTED BY (`{self.series}`, `{self.day}`) INTO {layout["buckets"]:d} BUCKETS
            LOCATION {_sql_string_literal(location)}""")
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
