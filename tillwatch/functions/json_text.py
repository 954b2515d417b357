"""Type-aware parsing of untrusted JSON with ``from_json``.

On its own, ``from_json`` reads ``7`` and ``"7"`` as the same string, cannot distinguish null from
missing fields, and ignores trailing content after the first value. The text is preprocessed first:

* :func:`add_json_markers` prefixes every string with a space and replaces ``null``, ``NaN`` and
  ``Infinity`` with ``false``, which counts as present but matches no field type;
* :func:`parse_json_object` and :func:`whole_array` append an end marker that the parser reaches
  only if the text is exactly one value. The marker has no space prefix, so input cannot spoof it.

The parser also rejects oversized numbers and keys and very deep nesting, and rounds numbers. The
rare documents that may be affected are reparsed after :func:`json_limits.sanitize_json`.
"""

from collections.abc import Callable, Iterable
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rint,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillwatch.functions import json_limits
from tillwatch.functions.columns import with_columns_once
from tillwatch.functions.numbers import finite_or_null
from tillwatch.functions.text_values import parse_as_type

_STRING_MARKER = " "
_END_MARKER = "end"
_CORRUPT_RECORD_COLUMN = "damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NULL_LIKE_PATTERN = r"null|NaN|-?Infinity"
_UP_TO_NULL_LIKE_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"nNI-]++|(?!{_NULL_LIKE_PATTERN})[^"])*+)(?:{_NULL_LIKE_PATTERN})'
_NEAR_INTEGER_PATTERN = r"\.(?:0{6,}+[1-9]|9{6})\d*+\s*+[,}eE]"


def add_json_markers(text: Column) -> Column:
    """Mark strings and replace null-like values in JSON text without changing its validity."""
    has_null_like = (
        text.contains("null") | text.contains("NaN") | text.contains("Infinity")
    )
    nulls_replaced = regexp_replace(text, _UP_TO_NULL_LIKE_PATTERN, "$1false")
    # Without escaped quotes, every quote can be marked: a space after a closing quote is harmless.
    normalized = when(has_null_like, nulls_replaced).otherwise(text)
    return when(
        text.contains(r"\""),
        regexp_replace(
            nulls_replaced, rf'"({_STRING_BODY_PATTERN}"?)', f'"{_STRING_MARKER}$1'
        ),
    ).otherwise(replace(normalized, lit('"'), lit(f'"{_STRING_MARKER}')))


def _build_object_schema(fields: Iterable[str]) -> StructType:
    names = [*(_STRING_MARKER + name for name in fields), _END_MARKER]
    return StructType([StructField(name, StringType()) for name in names])


def _parse_single_value(
    marked: Column,
    data_type: DataType,
    end_marker: str,
    get_marker: Callable[[Column], Column],
) -> Column:
    """Parse the JSON paired with an ``end_marker`` of the same type; return null if malformed."""
    wrapped = concat(lit('{"pair":['), marked, lit(f",{end_marker}]}}"))
    schema = (
        StructType()
        .add("pair", ArrayType(data_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        value = get(parsed["pair"], 0)
        sentinel = get(parsed["pair"], 1)
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (get_marker(sentinel) == _END_MARKER),
            value,
        )

    # Passing the result through a lambda stops Spark from reparsing the JSON for each reference.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def parse_json_object(marked: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` from marked JSON; return null unless it is exactly one object."""
    return _parse_single_value(
        marked,
        _build_object_schema(fields),
        f'{{"{_END_MARKER}":"{_END_MARKER}"}}',
        itemgetter(_END_MARKER),
    )


def whole_array(marked: Column) -> Column:
    """Parse marked JSON into marked element strings; return null unless it is exactly one array."""
    return _parse_single_value(
        marked, ArrayType(StringType()), f'["{_END_MARKER}"]', lambda a: get(a, 0)
    )


def _sanitize_json_batch(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    sanitized = [
        text and json_limits.sanitize_json(text.decode(errors="replace"))
        for text in raw
    ]
    return pa.array(sanitized, pa.string())


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Mark and parse ``json_col`` into ``output_col``, sanitizing JSON beyond parser limits."""
    marked = col("_marked")
    sanitized = col("_tamed")
    first_pass_df = with_columns_once(df, {"_marked": add_json_markers(col(json_col))})
    first_pass_df = with_columns_once(first_pass_df, {"_first": parse(marked)})
    may_exceed_limits = col("_first").isNull() & (
        octet_length(json_col) > json_limits.MAX_TOKEN_LENGTH
    )
    may_be_rounded = marked.contains(".000000") | marked.contains(".999999")
    json_to_reparse = when(
        may_exceed_limits | (may_be_rounded & marked.rlike(_NEAR_INTEGER_PATTERN)),
        marked,
    )
    sanitized_df = with_columns_once(
        first_pass_df,
        {"_tamed": arrow_udf(_sanitize_json_batch, "string")(json_to_reparse)},
    )
    value = when(sanitized.isNull(), col("_first")).otherwise(parse(sanitized))
    return with_columns_once(sanitized_df, {output_col: value}).drop(
        "_marked", "_first", "_tamed"
    )


def parse_element_object(element: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` from a :func:`whole_array` element; return null if it is not an object."""
    return when(
        element.startswith("{"), from_json(element, _build_object_schema(fields))
    )


def has_field(parsed: Column, name: str) -> Column:
    """Return true if the object contains the field, even if its value is null."""
    return parsed[_STRING_MARKER + name].isNotNull()


def get_field_value(parsed: Column, name: str, data_type: DataType) -> Column:
    """Return the field as ``data_type``, or null if it is missing or invalid for that type.

    Text and timestamps must be strings. Numbers must be finite, or strings holding a plain decimal.
    """
    raw = parsed[_STRING_MARKER + name]
    value = when(
        raw.startswith(_STRING_MARKER), parse_as_type(substr(raw, lit(2)), data_type)
    )
    number = raw.try_cast("double")
    match data_type:
        case DoubleType():
            return value.otherwise(finite_or_null(number))
        case IntegerType():
            is_integer = (number == rint(number)) & ~raw.endswith(
                json_limits.ROUNDED_MARKER
            )
            return value.when(is_integer, number.try_cast("int"))
    return value
