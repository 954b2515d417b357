"""Split CSV lines into fields.

``from_csv`` requires the same column order for all rows and silently repairs truncated lines. The
column order of till exports varies between files, and truncated lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA_PATTERN = rf'\G((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+),'
_QUOTED_AND_REST_PATTERN = rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?(.*)'
_SIMPLE_LINE_PATTERN = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))*+\z'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted field values; return null if a quote is unterminated."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_SIMPLE_LINE_PATTERN), split(replace(line, lit('"')), ","))
        .when(array_join(fields, ",") == line, transform(fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    quoted, rest = (
        regexp_extract(field, _QUOTED_AND_REST_PATTERN, group) for group in (1, 2)
    )
    return concat(replace(quoted, lit('""'), lit('"')), rest)
