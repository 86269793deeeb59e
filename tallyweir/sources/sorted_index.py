"""A Parquet index sorted by a string key, so that a prefix lookup reads one contiguous range of files.

``rows`` is partitioned into ranges of consecutive row numbers, and ``parts`` stores each partition's min and max key.
The manifest is written last, so its presence marks the index as complete.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.reshaping import create_local_df
from tallyweir.sources import files
from tallyweir.sources.tables import write_parquet

ROWS_PER_PART = 1_000_000

_SURROGATES = range(0xD800, 0xE000)


def write_sorted_index(
    df: DataFrame, path: str, key: str, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Write rows sorted by ``key`` in code point order, and return them with a 1-based row number in ``place``.

    Keys must be unique and non-null.
    """
    ranked = with_row_numbers(df, [col(key)]).drop("place_total")
    partitioned = ranked.withColumn("part", expr(f"(place - 1) div {rows_per_part:d}"))
    stored = write_parquet(
        partitioned.repartition("part").sortWithinPartitions("part", "place"),
        f"{path}/rows",
        "part",
    )
    write_parquet(
        stored.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last")),
        f"{path}/parts",
    )
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in ranked.dtypes)
    files.write_json(
        df.sparkSession, f"{path}/manifest.json", {"key": key, "columns": schema_ddl}
    )
    return stored.drop("part")


def read_rows_with_prefix(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Return the indexed rows whose key starts with the literal ``prefix``. An empty prefix matches all rows.

    Partitions that cannot contain a match are pruned. Within the rest, a pushed-down key range predicate lets Parquet
    skip non-matching pages.
    """
    manifest = files.read_json(spark, f"{path}/manifest.json")
    upper_bound = _prefix_upper_bound(prefix)

    def filter_overlapping(df: DataFrame, min_col: str, max_col: str) -> DataFrame:
        filtered = df.filter(col(max_col) >= prefix)
        return (
            filtered
            if upper_bound is None
            else filtered.filter(col(min_col) < upper_bound)
        )

    key_ranges = spark.read.schema("part bigint, first string, last string").parquet(
        f"{path}/parts"
    )
    min_part, max_part = (
        filter_overlapping(key_ranges, "first", "last")
        .agg(F.min("part"), F.max("part"))
        .first()
    )
    if min_part is None:
        return create_local_df(spark, [], manifest["columns"])
    part_dirs = [f"{path}/rows/part={part}" for part in range(min_part, max_part + 1)]
    return filter_overlapping(
        spark.read.schema(manifest["columns"]).parquet(*part_dirs),
        manifest["key"],
        manifest["key"],
    )


def _prefix_upper_bound(prefix: str) -> str | None:
    """Return the smallest string greater than every string starting with ``prefix``, or None if there is none."""
    if not (stripped := prefix.rstrip(chr(sys.maxunicode))):
        return None
    next_code_point = ord(stripped[-1]) + 1
    return stripped[:-1] + chr(
        _SURROGATES.stop if next_code_point in _SURROGATES else next_code_point
    )
