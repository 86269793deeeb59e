"""Type inference for string columns in raw data that contain dates or numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, every, inline, lit, when

from tallyweir.functions.columns import named, text_columns
from tallyweir.functions.parsing import parse_day, parse_number
from tallyweir.operators.ranking import top_rows
from tallyweir.operators.reshaping import variant

_PARSERS = {"date": parse_day, "number": parse_number}
_LEADING_ROWS_PER_PROBE = 100


def infer_types(df: DataFrame, order: str, sample_size: int = 10) -> dict[str, str]:
    """Classify each string column as date, number or string from its first ``sample_size`` non-null values.

    Rows are sorted by the ``order`` column. Most types are resolved from the leading rows; only columns with too few
    non-null values there need a full scan.
    """
    columns = text_columns(df)
    head_results = _probe_column_types(
        df.orderBy(order).limit(sample_size * _LEADING_ROWS_PER_PROBE),
        columns,
        order,
        sample_size,
    )
    resolved_types = {
        name: type_name
        for name, (type_name, count) in head_results.items()
        if count == sample_size
    }
    sparse_results = _probe_column_types(
        df, [name for name in columns if name not in resolved_types], order, sample_size
    )
    inferred_types = resolved_types | {
        name: type_name for name, (type_name, _) in sparse_results.items()
    }
    return {name: inferred_types.get(name, "string") for name in columns}


def _probe_column_types(
    df: DataFrame, columns: list[str], order: str, sample_size: int
) -> dict[str, tuple[str, int]]:
    """Return the inferred type and the number of values sampled for each column that has non-null values."""
    if not columns:
        return {}
    column_structs = array(
        *[variant(column=name, text=named(name)) for name in columns]
    )
    values_df = df.select(col(order).alias("position"), inline(column_structs)).filter(
        col("text").isNotNull()
    )
    type_candidates = [
        when(every(parse("text").isNotNull()), type_name)
        for type_name, parse in _PARSERS.items()
    ]
    types_df = (
        top_rows(values_df, [col("position")], sample_size, keys=["column"])
        .groupBy("column")
        .agg(coalesce(*type_candidates, lit("string")), F.count("*"))
    )
    return {name: (type_name, count) for name, type_name, count in types_df.collect()}


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the date and number columns. Dates are truncated to the day, and unparseable values become null."""
    return df.withColumns(
        {
            name: _PARSERS[type_name](named(name))
            for name, type_name in types.items()
            if type_name in _PARSERS
        }
    )


def infer_and_apply_types(
    df: DataFrame, order: str, sample_size: int = 10
) -> DataFrame:
    """Detect and convert the date and number columns."""
    return apply_types(df, infer_types(df, order, sample_size))
