"""Strict parsing of strings into numbers and timestamps.

Spark's casts accept padding, exponents and partial dates. Tills never write those formats, so they
are treated as malformed and parsed as null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DataType, DoubleType, IntegerType, TimestampNTZType

from tillwatch.functions.numbers import finite_or_null

_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_INTEGER_PATTERN = r"\A-?\d+(\.0+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal of the form ``[-]digits[.digits]`` as a finite double."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer-valued plain decimal, such as ``3`` or ``3.0``, as a 32-bit int."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("int")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as a ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``; return null if it is invalid."""
    match data_type:
        case IntegerType():
            return parse_integer(text)
        case DoubleType():
            return parse_decimal(text)
        case TimestampNTZType():
            return parse_timestamp(text)
    return text
