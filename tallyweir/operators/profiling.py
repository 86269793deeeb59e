"""Data profiling: column types, null counts, distinct counts and data quality metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyweir.functions.columns import named, text_columns
from tallyweir.operators.cleaning import any_null, convert_columns
from tallyweir.operators.ordering import with_row_numbers
from tallyweir.operators.reshaping import create_local_df, variant

# An HLL sketch with 2^15 registers has a standard error of about 0.6%.
_SKETCH_LG_K = 15


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return coalesce(try_divide(100.0 * part, total), lit(0.0))


def _aggregate_per_column(
    df: DataFrame, output_col: str, column_aggs: Sequence[Column], *table_aggs: Column
) -> DataFrame:
    """Evaluate one aggregate per column of ``df`` in a single pass and return one row per column."""
    column_index = col("column_no")
    return (
        df.agg(array(*column_aggs).alias("figures"), *table_aggs)
        .select("*", posexplode("figures").alias("column_no", output_col))
        .withColumn("column_name", get(lit(df.columns), column_index))
        .drop("figures")
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Return each column's data type and null counts, with the table-level ``n_rows`` and ``rows_with_null``."""
    summary = _aggregate_per_column(
        df,
        "non_null",
        [count(named(name)) for name in df.columns],
        count("*").alias("n_rows"),
        count_if(any_null(df.columns)).alias("rows_with_null"),
    )
    null_count = col("n_rows") - col("non_null")
    return summary.select(
        "column_no",
        "column_name",
        get(lit([dtype for _, dtype in df.dtypes]), "column_no").alias("data_type"),
        "n_rows",
        "rows_with_null",
        "non_null",
        null_count.alias("null_count"),
        percentage(null_count, col("n_rows")).alias("null_pct"),
    )


def profile_columns(df: DataFrame, few: int = 10) -> DataFrame:
    """Compute the :func:`missing_summary` statistics plus distinct and duplicate counts in a single scan.

    Null counts as one distinct value. String columns also get their most frequent value, and a list of all values if
    they have fewer than ``few`` distinct values.
    """
    text = col("text")
    frequency = col("copies")
    n_rows = col("n_rows")
    count_aggs = {
        "n_rows": F.sum(frequency),
        "rows_with_null": F.sum("rows_with_null"),
        "non_null": F.sum(when(~col("is_null"), frequency)),
        "null_count": F.sum(when(col("is_null"), frequency)),
        "n_distinct": count("*"),
        "repeated_values": count_if(frequency > 1),
    }
    most_frequent = F.min(
        when(text.isNotNull(), struct((-frequency).alias("rarity"), text))
    ).alias("commonest")
    # The top-k sketch has a fixed size and is exact as long as all values fit. Its result is only used in that case.
    value_list = call_function("approx_top_k", text, lit(few + 1), lit(4 * (few + 1)))[
        "item"
    ].alias("listed")
    aggregates = [
        *[agg.alias(name) for name, agg in count_aggs.items()],
        most_frequent,
        value_list,
    ]
    stats = _count_column_values(df).groupBy("column_no").agg(*aggregates)

    schema_rows = [(index, *column) for index, column in enumerate(df.dtypes)]
    schema_df = create_local_df(
        df.sparkSession,
        schema_rows,
        "column_no int, column_name string, data_type string",
    )
    profile = schema_df.join(stats, "column_no", "left").fillna(0, list(count_aggs))
    is_low_cardinality = (col("data_type") == "string") & (col("n_distinct") < few)
    return profile.select(
        *schema_df.columns,
        *count_aggs,
        percentage(col("null_count"), n_rows).alias("null_pct"),
        bround(percentage(n_rows - col("n_distinct"), n_rows), 3).alias(
            "duplicate_pct"
        ),
        col("commonest.text").alias("top_value"),
        (-col("commonest.rarity")).alias("top_count"),
        when(
            is_low_cardinality, coalesce(sort_array(array_compact("listed")), array())
        ).alias("few_values"),
    )


def _count_column_values(df: DataFrame) -> DataFrame:
    """Count each value of each column, across all rows and across rows that contain a null.

    Values are unpivoted into one output column per data type.
    """
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])
    value_cols = {
        dtype: "text" if dtype == "string" else f"slot_{index}"
        for index, dtype in enumerate(dtypes)
    }
    column_index = col("_column_no")

    def get_value_for_type(target_type: str) -> Column:
        cases = [
            when(column_index == index, named(name))
            for index, (name, dtype) in enumerate(df.dtypes)
            if dtype == target_type
        ]
        return coalesce(*cases) if cases else lit(None).cast(target_type)

    flagged = df.withColumn("_has_null", any_null(df.columns))
    exploded = flagged.withColumn(
        "_column_no", explode(sequence(lit(0), lit(len(df.columns) - 1)))
    )
    values = [
        get_value_for_type(dtype).alias(name) for dtype, name in value_cols.items()
    ]
    return (
        exploded.groupBy(column_index.alias("column_no"), *values)
        .agg(count("*").alias("copies"), count_if("_has_null").alias("rows_with_null"))
        .withColumn(
            "is_null",
            reduce(and_, [col(name).isNull() for name in value_cols.values()]),
        )
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Return each string column's non-null count, distinct non-null count, and most frequent value with its count."""
    distinct_count = col("n_distinct") - (col("null_count") > 0).cast("long")
    profile = profile_columns(df.select(*map(named, text_columns(df))))
    return profile.select(
        "column_name",
        "non_null",
        distinct_count.alias("n_distinct"),
        "top_value",
        "top_count",
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null`` count and ``distinct_estimate``, shuffling only fixed-size sketches."""
    # Hash the values first, because the HLL sketch supports only a few types and ignores empty strings.
    hashes = convert_columns(
        df, df.columns, lambda value: when(value.isNotNull(), xxhash64(value))
    )

    def build_count_aggs(value: Column) -> Column:
        estimate = hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_LG_K))
        return variant(
            non_null=count(value), distinct_estimate=least(estimate, count(value))
        )

    counts = _aggregate_per_column(
        hashes, "counts", [build_count_aggs(named(name)) for name in df.columns]
    )
    return counts.select("column_name", "counts.*")


def missingness_map(df: DataFrame, order_by: str, num_bands: int = 100) -> DataFrame:
    """Split the rows, sorted by ``order_by``, into equal-sized bands and count each other column's nulls per band."""
    columns = [name for name in df.columns if name != order_by]
    null_flags = df.select(
        order_by,
        *[
            named(name).isNull().alias(f"null_{index}")
            for index, name in enumerate(columns)
        ],
    )
    null_counts = array(*[count_if(f"null_{index}") for index in range(len(columns))])
    return (
        with_row_numbers(null_flags, [col(order_by)])
        .groupBy(
            F.expr(f"{num_bands} * (place - 1) div place_total")
            .cast("int")
            .alias("band")
        )
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(columns), null_counts).alias("nulls"),
        )
        .select("band", "n_rows", explode("nulls").alias("column_name", "null_count"))
        .select(
            "band",
            "column_name",
            "n_rows",
            "null_count",
            F.expr("null_count / n_rows").alias("null_share"),
        )
    )


def missingness_correlation(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the column pairs whose null indicators have an absolute Pearson ``r`` above ``threshold``.

    ``direction`` gives the sign of the correlation. Rows are pre-aggregated by null pattern, so column pairs are
    generated per pattern rather than per row.
    """
    null_flags = [
        named(name).isNull().alias(f"null_{index}")
        for index, name in enumerate(df.columns)
    ]
    patterns = df.groupBy(*null_flags).agg(count("*").alias("rows"))
    flag_array = array(*patterns.columns[:-1])
    pairs = (
        patterns.select("*", posexplode(flag_array).alias("a", "a_null"))
        .select("*", posexplode(flag_array).alias("b", "b_null"))
        .filter(col("a") < col("b"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0)).cast("double")

    n = count_where(lit(True))
    nulls_a = count_where(col("a_null"))
    nulls_b = count_where(col("b_null"))
    nulls_both = count_where(col("a_null") & col("b_null"))
    r = try_divide(
        n * nulls_both - nulls_a * nulls_b,
        sqrt((nulls_a * (n - nulls_a)) * (nulls_b * (n - nulls_b))),
    )
    column_names = lit(df.columns)
    return (
        pairs.groupBy("a", "b")
        .agg(r.alias("r"))
        .filter(F.abs("r") > threshold)
        .select(
            get(column_names, "a").alias("column_a"),
            get(column_names, "b").alias("column_b"),
            "r",
            when(col("r") > 0, "positive").otherwise("negative").alias("direction"),
        )
    )


def group_missingness(
    df: DataFrame, group_key: str, column: str, other: str, **extra_sums: Column
) -> DataFrame:
    """Return ``non_null`` and ``missing_share`` of ``column`` and ``n_distinct`` of ``other`` for each group.

    ``n_distinct`` excludes nulls. Each expression in ``extra_sums`` is summed in the same pass, treating null as 0.
    """
    sum_exprs = {"n_rows": lit(1), "non_null": col(column).isNotNull(), **extra_sums}
    partial_sums = df.groupBy(group_key, other).agg(
        *[F.sum(expr.cast("long")).alias(name) for name, expr in sum_exprs.items()]
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in sum_exprs]
    return (
        partial_sums.groupBy(group_key)
        .agg(count(other).alias("n_distinct"), *totals)
        .withColumn("missing_share", F.expr("(n_rows - non_null) / n_rows"))
        .select(group_key, "non_null", "missing_share", "n_distinct", *extra_sums)
    )


def coverage(condition: Column) -> Column:
    """Build an aggregate for the percentage of rows where ``condition`` is true.

    A null condition counts as false. The result is null for empty input.
    """
    return try_divide(100.0 * count_if(condition), count("*"))


def metric_report(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates, such as rule violation counts, in one pass and return (metric, amount) rows."""
    metric_cols = [
        aggregate.cast("double").alias(name) for name, aggregate in metrics.items()
    ]
    return df.agg(*metric_cols).unpivot([], None, "metric", "amount")
