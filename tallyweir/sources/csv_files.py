"""Read and write CSV files with a header, so that values round-trip exactly."""

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    from_csv,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    rtrim,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyweir.functions.columns import named, text_columns
from tallyweir.operators.cleaning import convert_columns, require_columns
from tallyweir.operators.reshaping import create_local_df
from tallyweir.runtime import get_conf_bytes
from tallyweir.sources import files
from tallyweir.sources.csv_pieces import LOCATION_FIELDS, locate_records

LATIN_1 = "ISO-8859-1"
# Spark's reader cannot split multiline CSV files, so cap the size of each file.
_MAX_ROWS_PER_FILE = 2_000_000
_MAX_FILE_BYTES = 1 << 41
# Locating record boundaries takes two extra passes, which is only worthwhile for files with at least this many splits.
_MIN_SPLITS_TO_LOCATE = 4
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_TASK_ROW_BITS = 33
# Spark reads both a blank field and "" as null unless nullValue is set to something else. This sentinel consists of
# Unicode noncharacters, which are reserved for internal use.
_NULL_SENTINEL = "\ufdd0\ufdd1"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. Fields are quoted with double quotes, and embedded quotes are escaped by doubling.

    With ``keep_empty``, ``""`` is read as the empty string and only a blank field as null; otherwise both are
    null, as is ``null_token``. ``quote_all`` quotes every field, and ``quote_text`` every non-numeric field. Both write
    null as ``""``, so use them with ``keep_empty=False``. If no value contains a line break, disabling ``multi_line``
    lets Spark split a large file without first locating record boundaries. ``compression``, such as ``gzip``, applies
    to writes only; readers infer the codec from the file extension.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    line_end: str = "\n"
    quote_all: bool = False
    keep_empty: bool = True
    null_token: str = ""
    multi_line: bool = True
    quote_text: bool = False
    compression: str = "none"

    def options(self) -> dict[str, object]:
        """Return the options common to Spark's CSV reader and writer."""
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "lineSep": self.line_end,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


COMMA_CSV = CsvFormat()
GZIPPED_CSV = CsvFormat(compression="gzip")


def write_csv(df: DataFrame, path: str, dialect: CsvFormat = COMMA_CSV) -> DataFrame:
    """Write ``df`` to a new directory of CSV files and return a DataFrame that reads them back.

    File names sort in the DataFrame's row order. Nested values are serialized as JSON. With Latin-1, unencodable
    characters are replaced with a question mark.
    """
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = convert_columns(df, nested_columns, to_json)
    # The writer's default format would truncate timestamps to milliseconds.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = convert_columns(
        flat_df, timestamp_columns, lambda timestamp: timestamp.cast("string")
    )
    if dialect.encoding == LATIN_1:
        output_df = convert_columns(
            output_df,
            text_columns(flat_df),
            lambda text: regexp_replace(text, r"[^\x00-\xFF]", "?"),
        )
    if dialect.quote_text:
        _write_with_quoted_text(output_df, path, dialect)
    else:
        writer = output_df.write.options(
            **dialect.options(), maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )
        writer.csv(path, quoteAll=dialect.quote_all, compression=dialect.compression)
    return _build_reader(df.sparkSession, dialect).schema(flat_df.schema).csv(path)


def quoted(text: Column) -> Column:
    """Wrap a string in double quotes, doubling any embedded quotes. Null is treated as the empty string."""
    return concat(
        lit('"'), coalesce(F.replace(text, lit('"'), lit('""')), lit("")), lit('"')
    )


def format_quoted_record(fields: Sequence[StructField], separator: str = ",") -> Column:
    """Format a row as a CSV record without a line terminator, quoting nulls and all non-numeric values."""

    def format_field(field: StructField) -> Column:
        text = named(field.name).cast("string")
        return (
            coalesce(text, quoted(text))
            if isinstance(field.dataType, NumericType)
            else quoted(text)
        )

    return concat_ws(separator, *map(format_field, fields))


def _write_with_quoted_text(df: DataFrame, path: str, dialect: CsvFormat) -> None:
    """Write records as text with a header in each file, since Spark's CSV writer has no quote-non-numeric mode."""
    quoted_names = ['"' + name.replace('"', '""') + '"' for name in df.columns]
    header = dialect.separator.join(quoted_names).encode(dialect.encoding)
    line_end = dialect.line_end.encode()

    def prepend_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_written = 0
        for batch in batches:
            is_first_in_file = (
                n_written + np.arange(len(batch))
            ) % _MAX_ROWS_PER_FILE == 0
            prefixes = pc.if_else(is_first_in_file, header + line_end, b"")
            yield pa.record_batch(
                {"line": pc.binary_join_element_wise(prefixes, batch["line"], b"")}
            )
            n_written += len(batch)

    def write_lines(lines: DataFrame, mode: str) -> None:
        writer = (
            lines.select(col("line").cast("string"))
            .write.mode(mode)
            .option("compression", dialect.compression)
        )
        writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).text(
            path, lineSep=dialect.line_end
        )

    records = df.select(
        encode(
            format_quoted_record(df.schema, dialect.separator), dialect.encoding
        ).alias("line")
    )
    write_lines(records.mapInArrow(prepend_headers, "line binary"), "error")
    if not _read_first_line(df.sparkSession, path, dialect.encoding):
        write_lines(
            create_local_df(df.sparkSession, [(header,)], "line binary"), "append"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: CsvFormat = COMMA_CSV,
    position: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the columns declared in ``schema`` from a CSV file or directory with LF or CRLF line endings.

    Columns are matched by name, ignoring case and underscores, so ``formID`` matches ``form_id``. Extra columns are
    ignored, and a declared column missing from the header is an error. The exception is the ``position`` column: if
    absent, it is generated with values that increase within each file and across files in file name order.

    With ``missing_ok``, a nonexistent path yields an empty DataFrame. Unreadable input always fails, so a corrupt
    dataset is never mistaken for an empty one. A single large file is read in parallel, as in
    :func:`read_csv_in_splits`.
    """
    if missing_ok and not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    declared_schema = StructType.fromDDL(schema)
    dialect, file_schema, column_mapping = _match_header(
        spark, path, declared_schema, dialect, optional=position
    )
    min_file_bytes = _MIN_SPLITS_TO_LOCATE * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    if (
        use_splits := dialect.multi_line
        and files.file_size(spark, path) >= min_file_bytes
    ):
        records = _parse_records(spark, path, file_schema, dialect)
        parsed = records.select("fields.*", col("record_no").alias("_record_no"))
    else:
        parsed = _build_reader(spark, dialect).schema(file_schema).csv(path)
    columns = [
        named(header_name).alias(name) for name, header_name in column_mapping.items()
    ]
    if position not in declared_schema.names or position in column_mapping:
        df = parsed.select(*columns)
    elif use_splits:
        df = parsed.select(*columns, (col("_record_no") - 1).alias(position))
    else:
        df = _with_position(parsed.select(*columns), position)
    return df.select(*map(named, declared_schema.names))


def read_csv_in_splits(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: CsvFormat = COMMA_CSV,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read like :func:`read_csv`, splitting even multiline files across tasks, and add each row's source location.

    The ``location`` struct has the fields of :func:`locate_records`; ``record_no`` starts at 1 after the header.
    Quoting must follow RFC 4180. A stray quote that would merge two records is an error.
    """
    dialect, file_schema, column_mapping = _match_header(
        spark, path, StructType.fromDDL(schema), dialect
    )
    columns = [
        col("fields")[header_name].alias(name)
        for name, header_name in column_mapping.items()
    ]
    records = _parse_records(spark, path, file_schema, dialect, split_bytes)
    return records.select(*columns, struct(*LOCATION_FIELDS).alias("location"))


def _match_header(
    spark: SparkSession,
    path: str,
    declared_schema: StructType,
    dialect: CsvFormat,
    optional: str | None = None,
) -> tuple[CsvFormat, StructType, dict[str, str]]:
    """Return the dialect with the detected line ending, the file's schema, and a map of declared to header names."""
    first_line = _read_first_line(spark, path, dialect.encoding)
    header = next(csv.reader([first_line], delimiter=dialect.separator))
    header_lookup = {_normalize_column_name(name): name for name in header}
    column_mapping = {
        name: header_lookup[_normalize_column_name(name)]
        for name in declared_schema.names
        if _normalize_column_name(name) in header_lookup
    }
    require_columns(
        column_mapping, [name for name in declared_schema.names if name != optional]
    )
    types = {
        header_name: declared_schema[name].dataType
        for name, header_name in column_mapping.items()
    }
    file_schema = StructType(
        [
            StructField(header_name, types.get(header_name, StringType()))
            for header_name in header
        ]
    )
    return (
        replace(dialect, line_end="\r\n" if first_line.endswith("\r") else "\n"),
        file_schema,
        column_mapping,
    )


def _parse_records(
    spark: SparkSession,
    path: str,
    file_schema: StructType,
    dialect: CsvFormat,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return each record's location and parsed ``fields``, skipping the header and blank lines."""
    text = decode("record", dialect.encoding)
    if dialect.line_end == "\r\n":
        text = rtrim(text, lit("\r"))
    records = locate_records(spark, path, split_bytes).filter(col("record_no") > 0)
    records = records.filter(
        col("record") != dialect.line_end[:-1].encode()
    ).withColumn("text", text)

    separator = re.escape(dialect.separator)
    text = col("text")
    field_pattern = rf'(?:(?:"[^"]*+")++|[^"{separator}]*+)'
    is_well_formed = ~text.contains("\n") | text.rlike(
        rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z"
    )
    error_message = format_string(
        "The record in line %d of %s has a stray quote.", "first_line", "file"
    )
    options = {
        name: str(value)
        for name, value in _build_read_options(dialect).items()
        if name != "lineSep"
    }
    schema_ddl = ", ".join(
        f"`{column.name.replace('`', '``')}` {column.dataType.simpleString()}"
        for column in file_schema
    )
    validated_text = when(is_well_formed, text).otherwise(raise_error(error_message))
    return records.select(
        *LOCATION_FIELDS, from_csv(validated_text, schema_ddl, options).alias("fields")
    )


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), _TASK_ROW_BITS
    )


def _with_position(df: DataFrame, position: str) -> DataFrame:
    """Add a ``position`` column that orders rows by file name, split byte offset and row index within the split."""
    file_offsets = [
        (name, index * _MAX_FILE_BYTES)
        for index, name in enumerate(sorted(df.inputFiles()))
    ]
    file_offsets_df = create_local_df(
        df.sparkSession, file_offsets, "_file string, _file_start bigint"
    )
    positioned_df = df.withColumns(
        {
            "_file": input_file_name(),
            position: input_file_block_start() + _row_index_in_partition(),
        }
    )
    file_offset = coalesce(
        "_file_start", raise_error("A file was read that the listing lacks.")
    )
    return positioned_df.join(broadcast(file_offsets_df), "_file", "left").withColumn(
        position, file_offset + named(position)
    )


def _read_first_line(spark: SparkSession, path: str, encoding: str) -> str:
    first_splits = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    first_row = first_splits.select(col("value").cast("binary")).first()
    return (
        first_row[0].decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
        if first_row
        else ""
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _build_read_options(dialect: CsvFormat) -> dict[str, object]:
    return dialect.options() | {
        "mode": "FAILFAST",
        "nullValue": _NULL_SENTINEL if dialect.keep_empty else dialect.null_token,
        # This defaults to the NUL character, which the parser would then drop from values that contain quotes.
        "charToEscapeQuoteEscaping": '"',
    }


def _build_reader(spark: SparkSession, dialect: CsvFormat) -> DataFrameReader:
    return spark.read.options(
        **_build_read_options(dialect),
        multiLine=dialect.multi_line,
        enforceSchema=False,
    )
