"""Sharded tables that Spark writes for Python tasks to read, and registration of the data sources that read them.

A Python data source cannot take a DataFrame as input. The input is staged in the shared scratch directory instead, and
each task reads only its own shard, so rows never pass through the driver. PyArrow must also have access to that
directory.
"""

import uuid
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader
from pyspark.sql.types import StructType

from tallyweir.runtime import new_scratch_path
from tallyweir.sources import files

# Keep row groups small, since each lookup reads an entire row group.
_ROW_GROUP_BYTES = 1 << 20


@dataclass(frozen=True)
class Lanes:
    """A Parquet dataset split into ``count`` shards, with one ``lane=N`` partition directory per non-empty shard."""

    address: str
    count: int

    @classmethod
    def deal(cls, df: DataFrame, shard_key: Column, count: int) -> "Lanes":
        """Write ``df`` partitioned by the integer ``shard_key`` modulo ``count``, sorting each shard by that key."""
        path = new_scratch_path(df.sparkSession, "lanes")
        sharded = (
            df.withColumn("lane", pmod(shard_key, lit(count)))
            .repartition("lane")
            .sortWithinPartitions("lane", shard_key)
        )
        sharded.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "lane"
        ).parquet(path)
        return cls(files.resolve_uri(df.sparkSession, path), count)

    def rows(self, shard: int, predicate: pc.Expression | None = None) -> list[dict]:
        """Read a shard's rows, optionally filtered by ``predicate``. Does not require a Spark session."""
        filesystem, shard_dir = resolve_arrow_path(f"{self.address}/lane={shard}")
        if filesystem.get_file_info(shard_dir).type == fs.FileType.NotFound:
            return []
        return pq.read_table(
            shard_dir, filesystem=filesystem, filters=predicate, partitioning=None
        ).to_pylist()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def register_source(
    spark: SparkSession,
    source_schema: StructType,
    reader: DataSourceReader | DataSourceStreamReader,
) -> str:
    """Register ``reader`` as a data source in the session and return its format name.

    The reader is captured in a closure because data source options can only carry strings.
    """
    format_name = f"tallyweir_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType:
            return source_schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return reader

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    spark.dataSource.register(Source)
    return format_name
