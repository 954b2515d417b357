"""Parse and validate raw till CSV exports, ingested as one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    get,
    left,
    length,
    lit,
    size,
    when,
)
from pyspark.sql.types import NumericType

from tillwatch.functions.columns import true_condition_names, with_columns_once
from tillwatch.functions.csv_text import split_fields
from tillwatch.functions.text_values import parse_as_type
from tillwatch.operators.lookups import Lookup
from tillwatch.schemas import FILE_FIELDS, TRANSACTION_SCHEMA
from tillwatch.session import repartition_small_scan

# Literals that tills emit for a numeric value they could not measure.
_NON_FINITE_LITERALS = ("NaN", "inf", "-inf")


def _line() -> Column:
    text = col("line_text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file header's field count and 1-based column positions (0 if missing)."""
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", split_fields(_line()).alias("names"))
        .select(
            "file_name",
            array_size("names").alias("_width"),
            *(
                array_position("names", FILE_FIELDS[n]).alias(f"_{n}_at")
                for n in FILE_FIELDS
            ),
        )
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed values and rejection ``reasons``.

    The reason is ``shape`` if the line cannot be matched to its file's header; otherwise the
    invalid columns are listed by header name. Valid lines have empty ``reasons`` and a null
    ``line_text``.
    """
    lines = lines.filter(~col("line_text").isin("", "\r"))
    data_lines = Lookup(_parse_headers(lines), "file_name").join(
        repartition_small_scan(lines.filter(col("line_no") != 1))
    )
    fields = split_fields(col("_line"))
    split_df = with_columns_once(
        data_lines.withColumn("_line", _line()), {"_fields": fields}
    )

    raw_columns = {}
    typed_columns = {}
    error_conditions = {}
    for column in TRANSACTION_SCHEMA:
        name, data_type = column.name, column.dataType
        position = col(f"_{name}_at").cast("int")
        text = col(f"_{name}_text")
        raw_columns[f"_{name}_text"] = get("_fields", position - 1)
        has_value = text != ""
        typed_columns[name] = when(has_value, parse_as_type(text, data_type))
        if isinstance(data_type, NumericType):
            typed_columns[name] = when(position == 0, lit(0).cast(data_type)).otherwise(
                typed_columns[name]
            )
            has_value &= ~text.isin(*_NON_FINITE_LITERALS)
        error_conditions[FILE_FIELDS[name]] = has_value & col(name).isNull()
    error_conditions["transaction_id"] = col("transaction_id").isNull()

    matches_header = array_size("_fields") == col("_width")
    reasons = when(matches_header, true_condition_names(error_conditions)).otherwise(
        array(lit("shape"))
    )
    return (
        with_columns_once(split_df.withColumns(raw_columns), typed_columns)
        .withColumn("reasons", reasons)
        .withColumn("line_text", when(size("reasons") > 0, col("line_text")))
        .select(
            "file_name", "line_no", "line_text", *TRANSACTION_SCHEMA.names, "reasons"
        )
    )


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the transactions parsed from valid lines."""
    return parsed.filter(size("reasons") == 0).drop("line_text", "reasons")


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reasons."""
    return parsed.filter(size("reasons") > 0).drop(*TRANSACTION_SCHEMA.names)
