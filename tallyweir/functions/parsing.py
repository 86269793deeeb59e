"""Strict conversions between strings and numbers, dates or timestamps. Malformed input becomes null.

Spark's casts are too lenient for validating a data feed: they accept ``nan`` and ``1d`` as numbers and ``4870``
as a date. Each value must therefore match a regex before it is cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    rint,
    substring,
    substring_index,
    when,
)

from tallyweir.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_OPTIONAL_TIME_PATTERN = r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Scientific notation and surrounding spaces are allowed."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with a 32-bit integer value, such as ``12`` or ``12.0``, as an int."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (number == rint(number)), number.try_cast("int")
    )


def parse_day(text: ColumnOrName, allow_time: bool = True) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date. With ``allow_time``, a time as in :func:`parse_time` may follow."""
    text = as_column(text)
    pattern = _DATE_PATTERN + (_OPTIONAL_TIME_PATTERN if allow_time else "") + r"\z"
    return when(
        text.rlike(pattern), substring(text, 1, len("YYYY-MM-DD")).try_cast("date")
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid date, optionally followed by ``T`` or a space and ``HH:MM:SS[Z]``, as a UTC ``timestamp_ntz``."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN + _OPTIONAL_TIME_PATTERN + r"\z"),
        replace(text, lit("Z")).try_cast("timestamp_ntz"),
    )


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double without scientific notation and with at least one decimal place: ``5800.0``, ``0.00001``."""
    number = as_column(number)
    text = number.cast("string")
    exponent = substring_index(text, "E", -1).try_cast("int")
    digits = regexp_replace(text, r"0*E.*|[-.]", "")
    negative_exp_text = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded_digits = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    positive_exp_text = overlay(padded_digits, lit("."), exponent + 2, 0)
    sign = when(number < 0, "-").otherwise("")
    return when(
        text.contains("E"),
        concat(
            sign, when(exponent < 0, negative_exp_text).otherwise(positive_exp_text)
        ),
    ).otherwise(text)
