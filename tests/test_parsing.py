"""The text parsers match Python's standard library on synthetic, fuzzed and malformed input."""

import csv
import json
import math
import re
from random import Random

from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import DataType, DoubleType, StringType

from tillwatch.functions.csv_text import split_fields
from tillwatch.functions.text_values import parse_timestamp
from tillwatch.schemas import REQUEST_SCHEMA, ROLLING_INPUTS
from tillwatch.sources.live_files import parse_live_files
from tillwatch.sources.score_requests import parse_requests

_BODY = (
    '{"transaction_id": "T1", "cashier_id": "C\\u00e5\\"", "item_count": 3, "total_amount": 1.5,'
    ' "void_count": "2", "no_sale_count": 0.0, "weight_variance": -1e2, "note": [null, "NaN"]}'
)
_VALUES = [
    *[
        "null",
        "NaN",
        "Infinity",
        "-Infinity",
        "true",
        "[]",
        "[1]",
        "{}",
        '{"end": "end"}',
        "nan",
    ],
    *[
        "0",
        "-0",
        "1e2",
        "1E-2",
        "1e400",
        "2147483647",
        "2147483648",
        "-2147483648",
        "01",
        "+1",
    ],
    *[
        "1.",
        ".5",
        "1" + "0" * 30,
        '""',
        '" "',
        '"s"',
        '"1"',
        '"1.0"',
        '"1."',
        '"1e2"',
        '" 1"',
    ],
    *[
        '"٣"',
        '"null"',
        '"\\\\"',
        '"\\ud83d\\ude00"',
        '"😀"',
        '"1\\n"',
        '"\t"',
        '"\\x"',
        "'a'",
    ],
]


def _generate_mutations(text: str, count: int) -> list[str]:
    rng = Random(0)
    tokens = [
        "",
        "",
        '"',
        "\\",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        " ",
        "\n",
        "null",
        "NaN",
        "-",
        "1",
    ]
    positions = [rng.randrange(len(text) + 1) for _ in range(count)]
    return [
        text[:pos] + rng.choice(tokens) + text[pos + rng.randrange(3) :]
        for pos in positions
    ]


def _try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _coerce_to_type(value, data_type: DataType):
    if data_type == StringType():
        return value if isinstance(value, str) else None
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = float(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    is_int32 = value == int(value) and -(2**31) <= value < 2**31
    return float(value) if data_type == DoubleType() or is_int32 else None


def test_request_validation_matches_python_reference(spark):
    bodies = [None, "", "null", "{}", f" \n{_BODY}\t", f"[{_BODY}]", f"{_BODY},{_BODY}"]
    bodies += [
        f'{_BODY},{{"end":"end"}}]',
        _BODY.replace("item_count", "item\\u005fcount"),
    ]
    bodies += [
        f"{_BODY}]",
        _BODY.replace("item", "ITEM"),
        _BODY.replace("NaN", 'x\\"' * 100_000),
    ]
    bodies += [
        f'{_BODY[:-1]}, "{name}": {value}}}'
        for name in REQUEST_SCHEMA.names
        for value in _VALUES
    ]
    bodies += [
        *_VALUES,
        *_generate_mutations(_BODY, 3000),
        *_generate_mutations(_BODY.replace('\\"', ""), 3000),
    ]
    raw_df = spark.createDataFrame(
        list(enumerate(bodies)), "request_id long, request_body string"
    )
    for request in parse_requests(raw_df).collect():
        fields = _try_parse_json(bodies[request.request_id])
        if not isinstance(fields, dict):
            assert (request.reasons, request.transaction_id) == (
                ["body"],
                None,
            ), request
            continue
        fields = dict.fromkeys(ROLLING_INPUTS, 0) | fields
        expected = {
            f.name: _coerce_to_type(fields.get(f.name), f.dataType)
            for f in REQUEST_SCHEMA
        }
        assert {name: request[name] for name in expected} == expected, request
        assert request.reasons == sorted(
            name for name in expected if expected[name] is None
        )


def test_replay_file_parsing_matches_python_reference(spark):
    array = f'[{_BODY}, null, 1, "{{}}", [{_BODY}],\n {{"item_count": NaN, "cashier_id": "]"}}]'
    texts = [
        None,
        "",
        "[]",
        " [ ] ",
        "[[]]",
        "[],[]",
        '[],["end"]]',
        _BODY,
        array + array,
    ]
    texts += [
        f'[{{"item_count": {v}, "total_amount": {v}, "cashier_id": {v}}}]'
        for v in _VALUES
    ]
    texts += [
        *_VALUES,
        *_generate_mutations(array, 1500),
        *_generate_mutations(array.replace('\\"', ""), 1500),
    ]
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_name string, file_text string"
    )
    columns = [
        REQUEST_SCHEMA[name] for name in ("cashier_id", "item_count", "total_amount")
    ]

    expected = []
    for file_no, elements in enumerate(map(_try_parse_json, texts)):
        readable = isinstance(elements, list)
        for element_no, element in (
            enumerate(elements) if readable and elements else [(None, None)]
        ):
            fields = element if isinstance(element, dict) else {}
            values = [
                _coerce_to_type(fields.get(column.name), column.dataType)
                for column in columns
            ]
            expected.append((str(file_no), readable, element_no, *values))
    actual_df = parse_live_files(files_df).select(
        "file_name", "readable", "element_no", *(column.name for column in columns)
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_field_exceeding_parser_limits_does_not_affect_other_fields(spark):
    # Map JSON appended to a three-item sale to the expected item_count, or "broken" if malformed.
    nested_json = '[{"a":' * 30_000 + "1" + "}]" * 30_000
    cases = {
        f'"item_count": {"1" * 1100}': None,
        f'"item_count": 4.{"0" * 1100}': 4,
        f'"item_count": {"[" * 1100}{"]" * 1100}': None,
        f'"note": {nested_json}': 3,
        f'"{"n" * 60_000}": 1': 3,
        '"item_count": 3.0000000000000000001': None,
        '"item_count": 2.99999999999999999999': None,
        '"total_amount": 1.50000000000000000001, "weight_variance": 2.0000000000000000001': 3,
        f'"note": {nested_json.replace("1", "1,")}': "broken",
        f'"{"n" * 60_000}\\x": 1': "broken",
        f'"note": 0{"1" * 1100}': "broken",
    }
    bodies = [
        (str(i), f"{_BODY[:-1]}, {fragment}}}") for i, fragment in enumerate(cases)
    ]
    raw_df = spark.createDataFrame(bodies, "file_name string, request_body string")
    requests = {row.file_name: row for row in parse_requests(raw_df).collect()}
    text = concat(lit(f"[{_BODY},"), "request_body", lit("]"))
    elements = parse_live_files(raw_df.withColumn("file_text", text)).collect()
    for (name, _), expected_count in zip(bodies, cases.values()):
        actual = [
            (e.item_count, e.total_amount)
            for e in sorted(elements)
            if e.file_name == name
        ]
        if expected_count == "broken":
            assert (actual, requests[name].reasons) == ([(None, None)], ["body"])
        else:
            assert actual == [(3, 1.5), (expected_count, 1.5)]
            assert requests[name].reasons == ([] if expected_count else ["item_count"])


def test_csv_field_splitting_matches_python_reference(spark):
    rng = Random(0)
    lines = [
        "".join(rng.choices('ab ,,"', k=rng.randrange(1, 12))) for _ in range(3000)
    ]
    lines += ['"x",' * 100_000, '"' + 'x"",' * 100_000 + '",b']
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    csv.field_size_limit(len(lines[-1]))
    for line, fields in lines_df.select("line", split_fields(col("line"))).collect():
        # An unterminated quote makes csv.reader consume the next line as part of the field.
        first_row, *remaining_rows = csv.reader([line, "next"])
        assert fields == (first_row if remaining_rows else None), line


def test_parses_only_complete_and_valid_timestamps(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00.5",
        "1969-12-31 00:00:00.000001",
    ]
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01",
    ]
    invalid += [
        "2025-3-01 10:00:00",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00.",
        "now",
        "",
    ]
    invalid += [
        "2025-03-01 10:00:00.1234567",
        "2025-03-01 10:00:00Z",
        "2025-03-01 10:00:00\n",
    ]
    raw_df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = raw_df.select(
        "text", parse_timestamp(col("text")).cast("string")
    ).collect()
    assert dict(parsed) == {text: text for text in valid} | dict.fromkeys(invalid)
