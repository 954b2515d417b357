"""Parse replay files, where each ``file_text`` should be one JSON array of transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode_outer

from tillwatch.functions import json_text
from tillwatch.functions.columns import with_columns_once
from tillwatch.functions.numbers import zero_if_null
from tillwatch.schemas import FILE_FIELDS, TRANSACTION_SCHEMA

# Each file is exploded by a single task. Elements of files above this size are then repartitioned.
_MAX_BYTES_PER_TASK = 4 << 20


def _elements(files_df: DataFrame) -> DataFrame:
    parsed_df = json_text.with_parsed_json(
        files_df, "_elements", "file_text", json_text.whole_array
    )
    return parsed_df.withColumn("readable", col("_elements").isNotNull()).select(
        "file_name",
        "readable",
        posexplode_outer("_elements").alias("element_no", "_text"),
    )


def parse_live_files(files_df: DataFrame) -> DataFrame:
    """Parse a batch or stream of files into one transaction row per array element.

    A missing or mistyped field is null and does not affect other fields. ``is_object`` indicates
    whether the element was a JSON object. A file with no elements produces one row with a null
    ``element_no``, where ``readable`` distinguishes an empty array from malformed input.
    """
    is_large = zero_if_null(octet_length("file_text")) > _MAX_BYTES_PER_TASK
    repartitioned_df = _elements(files_df.filter(is_large)).repartition(
        "file_name", "element_no"
    )
    elements_df = _elements(files_df.filter(~is_large)).union(repartitioned_df)
    parsed_df = with_columns_once(
        elements_df,
        {"_sale": json_text.parse_element_object(col("_text"), FILE_FIELDS.values())},
    )
    transaction = col("_sale")
    field_values = {
        field.name: json_text.get_field_value(
            transaction, FILE_FIELDS[field.name], field.dataType
        )
        for field in TRANSACTION_SCHEMA
    }
    typed_df = with_columns_once(
        parsed_df, {"is_object": transaction.isNotNull(), **field_values}
    )
    return typed_df.drop("_text", "_sale")
