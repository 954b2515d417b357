"""Sanitize the rare JSON documents that exceed parser limits."""

import json
import re
from decimal import Decimal, InvalidOperation

MAX_TOKEN_LENGTH = 900

# Suffix for a number that was rounded to an integer. Java still parses it as a double.
ROUNDED_MARKER = "d"

_MAX_NESTING_DEPTH = 200
_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\]++|\\.)*+"?)(?P<colon>[ \t\r\n]*+:)?
    |(?P<number>(?<![\w.+-])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=[ \t\r\n]*+[,\]}]))
    |.""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)


def _normalize_number(text: str) -> str:
    value = float(text)
    try:
        was_rounded = value.is_integer() and Decimal(text) != Decimal(value)
    except InvalidOperation:
        was_rounded = True
    if was_rounded:
        return f'"{value}{ROUNDED_MARKER}"'
    return text if len(text) <= MAX_TOKEN_LENGTH else f'"{value}"'


def _is_valid_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def sanitize_json(marked_json: str) -> str | None:
    """Rewrite marked JSON to fit parser limits, preserving its validity and usable fields.

    An oversized number becomes its double value, quoted but without the marker of real strings.
    An oversized key, which cannot match a schema field, becomes a value. Values nested too deeply
    are validated here and replaced with ``false``, since no field accepts a nested value anyway.
    Return None if the JSON is found to be invalid.
    """
    buffer_stack: list[list[str]] = [[]]
    depth = 0
    for match in _TOKEN_PATTERN.finditer(marked_json):
        token = match[0]
        if match["number"]:
            token = _normalize_number(token)
        elif match["colon"] and len(match["string"]) > MAX_TOKEN_LENGTH:
            token = f'"":{match["string"]},"":'
        elif token in "[{" and (depth := depth + 1) % _MAX_NESTING_DEPTH == 0:
            buffer_stack.append([])
        buffer_stack[-1].append(token)
        if token in "]}":
            if depth % _MAX_NESTING_DEPTH == 0:
                if not (depth and _is_valid_json("".join(buffer_stack.pop()))):
                    return None
                buffer_stack[-1].append(" false ")
            depth -= 1
    return None if depth else "".join(buffer_stack[0])
