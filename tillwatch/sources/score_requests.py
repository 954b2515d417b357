"""Parse and validate the JSON request bodies sent to the scoring service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, size, when

from tillwatch.functions import json_text
from tillwatch.functions.columns import true_condition_names, with_columns_once
from tillwatch.schemas import REQUEST_SCHEMA, ROLLING_INPUTS


def with_validation_result(requests: DataFrame, is_object: Column) -> DataFrame:
    """Add ``reasons`` (names of null fields, or just ``body`` for non-objects) and ``accepted``."""
    null_fields = true_condition_names(
        {name: col(name).isNull() for name in REQUEST_SCHEMA.names}
    )
    reasons = when(is_object, null_fields).otherwise(array(lit("body")))
    return requests.withColumn("reasons", reasons).withColumn(
        "accepted", size("reasons") == 0
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add typed fields and the validation result to a batch or stream of ``request_body`` rows.

    A field that does not match its type is null. The rolling fields are optional and default to 0.
    Only rejected requests keep their body.
    """
    parsed_df = json_text.with_parsed_json(
        requests,
        "_body",
        "request_body",
        lambda text: json_text.parse_json_object(text, REQUEST_SCHEMA.names),
    )
    body = col("_body")
    field_values = {
        f.name: json_text.get_field_value(body, f.name, f.dataType)
        for f in REQUEST_SCHEMA
    }
    for name in ROLLING_INPUTS:
        field_values[name] = when(
            json_text.has_field(body, name), field_values[name]
        ).otherwise(0.0)
    validated_df = with_validation_result(
        with_columns_once(parsed_df, field_values), body.isNotNull()
    )
    rejected_body = when(~col("accepted"), col("request_body"))
    return validated_df.withColumn("request_body", rejected_body).drop("_body")


def accepted_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the valid requests with their typed fields."""
    return parsed_df.filter("accepted").select(
        "request_id", "received_at", *REQUEST_SCHEMA.names
    )


def rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw bodies and rejection reasons."""
    return parsed_df.filter(~col("accepted")).select(
        "request_id", "received_at", "request_body", "transaction_id", "reasons"
    )
