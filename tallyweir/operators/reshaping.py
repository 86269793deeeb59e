"""Helpers to create, union and explode DataFrames, for example to compute several groupings in a single scan."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike a list, an Arrow table is read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sources(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column, ``source_col``."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def variant(only_if: Column | None = None, **columns: object) -> Column:
    """Build the struct of values for one :func:`explode_variants` output row, optionally conditional on ``only_if``."""
    values = struct(*[lit(value).alias(name) for name, value in columns.items()])
    return values if only_if is None else when(only_if, values)


def explode_variants(df: DataFrame, *variants: Column) -> DataFrame:
    """Emit each row once per :func:`variant`. All variants must set the same columns, which overwrite existing ones."""
    exploded = df.withColumn("_variant", explode(array(*variants))).where(
        col("_variant").isNotNull()
    )
    return (
        exploded.drop(*exploded.schema["_variant"].dataType.names)
        .select("*", "_variant.*")
        .drop("_variant")
    )


def with_overall_group(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Emit each row once for its ``key`` group, if the key is not null, and once for the overall group.

    The new ``scope`` column distinguishes the two. The key is null in scope ``all``.
    """
    return explode_variants(
        df,
        variant(col(key).isNotNull(), scope=scope, **{key: col(key)}),
        variant(scope="all", **{key: None}),
    )
