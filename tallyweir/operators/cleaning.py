"""Row-level cleaning and type casting for raw tables. None of these transformations requires a shuffle.

Column conversions skip missing columns, because source feeds may omit fields. Transformations that filter or
classify rows by a column raise an error if that column is missing.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    transform,
    when,
)

from tallyweir.functions.columns import named, numeric_columns, text_columns
from tallyweir.functions.parsing import (
    finite,
    parse_day,
    parse_number,
    parse_time,
    parse_whole_number,
)
from tallyweir.functions.strings import (
    empty_to_null,
    replace_in_order,
    strip,
    translate_label,
)


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def convert_columns(
    df: DataFrame, columns: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to each of the given columns, skipping any that are not in the DataFrame."""
    return df.withColumns(
        {name: convert(named(name)) for name in columns if name in df.columns}
    )


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], inverse: bool = False
) -> DataFrame:
    """Rename columns using a mapping or its inverse, skipping renames whose target name already exists."""
    pairs = [(new, old) if inverse else (old, new) for old, new in mapping.items()]
    return df.withColumnsRenamed(
        {old: new for old, new in pairs if new not in df.columns}
    )


def order_columns(
    df: DataFrame, preferred: Sequence[str], keep_others: bool = True
) -> DataFrame:
    """Move the preferred columns to the front, dropping the rest if ``keep_others`` is false."""
    leading_cols = [name for name in preferred if name in df.columns]
    other_cols = (
        [name for name in df.columns if name not in leading_cols] if keep_others else []
    )
    return df.select(*map(named, leading_cols + other_cols))


def coerce_datetime(
    df: DataFrame, columns: Iterable[str], keep_time: bool = True
) -> DataFrame:
    """Parse columns as timestamps or dates. Unparseable values become null."""
    parse = parse_time if keep_time else parse_day
    return convert_columns(df, columns, lambda column: parse(column.cast("string")))


def coerce_numeric(
    df: DataFrame,
    columns: Iterable[str],
    whole: bool = False,
    fill: float | None = None,
) -> DataFrame:
    """Parse columns as doubles or integers. Null and unparseable values become ``fill``, which defaults to null."""
    parse = parse_whole_number if whole else parse_number
    return convert_columns(
        df, columns, lambda column: coalesce(parse(column.cast("string")), lit(fill))
    )


def map_categories(
    df: DataFrame, mappings: Mapping[str, Mapping[str, str]], ignore_case: bool = True
) -> DataFrame:
    """Map category labels using a lookup per column. Unmapped labels are left unchanged."""
    applicable = {
        name: lookup for name, lookup in mappings.items() if name in df.columns
    }
    return df.withColumns(
        {
            name: translate_label(named(name), lookup, ignore_case)
            for name, lookup in applicable.items()
        }
    )


def fix_mojibake(
    df: DataFrame,
    replacements: Mapping[str, str],
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Fix encoding errors by applying literal replacements in order to the given string columns (default: all)."""
    target_cols = [
        name for name in text_columns(df) if columns is None or name in columns
    ]
    # Share one replacement chain across all columns. One per column would generate a method too large for the JVM.
    fixed_values = transform(
        array(*map(named, target_cols)),
        lambda text: replace_in_order(text, replacements),
    )
    fixed_cols = {name: get("_mended", index) for index, name in enumerate(target_cols)}
    return (
        df.withColumn("_mended", fixed_values).withColumns(fixed_cols).drop("_mended")
    )


def normalize_missing(
    df: DataFrame,
    placeholders: Collection[str] = ("",),
    trim: bool = False,
    zero_is_missing: Iterable[str] = (),
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Normalize missing values to null, then optionally apply per-column defaults from ``fill``.

    Missing values are ``placeholders`` in string columns (after trimming, if ``trim`` is set), NaN and infinities in
    floating-point columns, and 0 in the ``zero_is_missing`` columns.
    """

    def placeholder_to_null(text: Column) -> Column:
        text = strip(text) if trim else text
        return when(~text.isin(*placeholders), text)

    result = convert_columns(df, text_columns(df), placeholder_to_null)
    result = convert_columns(
        result,
        [name for name, dtype in df.dtypes if dtype in ("float", "double")],
        finite,
    )
    zero_as_null_cols = [
        name for name in zero_is_missing if name in numeric_columns(df)
    ]
    result = convert_columns(
        result, zero_as_null_cols, lambda value: when(value != 0, value)
    )
    return result.fillna(dict(fill)) if fill else result


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, [named(name).isNull() for name in columns], lit(False))


def split_on_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into rows without nulls and rows with nulls in the given columns (default: all)."""
    columns = df.columns if columns is None else columns
    require_columns(df.columns, columns)
    return df.filter(~any_null(columns)), df.filter(any_null(columns))


def repair_misaligned(
    df: DataFrame,
    fields: Sequence[str],
    anchor: str,
    codes: Collection[str],
    stray: str = "-",
) -> DataFrame:
    """Realign records shifted by one extra field, and add a ``status``: aligned, repaired or unrepairable.

    A record is aligned if its ``anchor`` field contains one of ``codes``. If the code is one field to the right and an
    earlier field equals ``stray``, the first such field is removed, later ``fields`` shift left, and empty fields
    become null.
    """
    require_columns(df.columns, fields)
    after_anchor = fields.index(anchor) + 1
    next_cols = [*map(named, fields[1:]), lit(None).cast("string")]
    is_aligned = strip(named(anchor)).isin(*codes)
    is_shifted = strip(next_cols[after_anchor - 1]).isin(*codes)
    first_stray_index = coalesce(
        *[
            when(strip(named(name)) == stray, index)
            for index, name in enumerate(fields[:after_anchor])
        ]
    )
    drop_index = col("_gap")
    flagged_df = df.withColumn("_aligned", is_aligned).withColumn(
        "_gap", when(col("_aligned"), None).when(is_shifted, first_stray_index)
    )
    status = (
        when(col("_aligned"), "aligned")
        .when(drop_index.isNotNull(), "repaired")
        .otherwise("unrepairable")
    )
    repaired_cols = {
        name: when(drop_index.isNull(), named(name)).otherwise(
            empty_to_null(when(drop_index > index, named(name)).otherwise(next_col))
        )
        for index, (name, next_col) in enumerate(zip(fields, next_cols))
    }
    # The explode blocks predicate pushdown: Spark cannot push a filter below the generator of a column it uses.
    # Without it, a downstream filter would inline the stray-field search once per field reference.
    barrier_df = flagged_df.withColumn("_gap", explode(array(drop_index)))
    return barrier_df.withColumns({**repaired_cols, "status": status}).drop(
        "_aligned", "_gap"
    )
