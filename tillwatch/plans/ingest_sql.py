"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.ingest`."""

from tillwatch.plans import shared_sql as sql

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
_INTEGER_COLUMNS = ("item_count", "void_count", "no_sale_count", "is_fraud")
_NUMERIC_COLUMNS = (*_INTEGER_COLUMNS, "total_amount", "weight_variance")


def _text(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _parse_number(name: str) -> str:
    value = sql.parse_decimal(_text(name))
    value = sql.whole(value) if name in _INTEGER_COLUMNS else value
    return f"if(list_contains(header, '{name}'), {value}, 0) AS {name}"


def _invalid_number_reason(name: str) -> str:
    return f"""CASE WHEN {_text(name)} NOT IN ('NaN', 'inf', '-inf') AND {name} IS NULL
               THEN '{name}' END"""


_VALIDATED_LINES = rf"""lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},)*') THEN list_transform(
               regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
               lambda field: nullif(if(
                   starts_with(field, '"'),
                   replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"'),
                   field), '')) END AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line FROM till_export_lines)
    WHERE line <> ''),
typed AS (
    SELECT *, {_text("transaction_id")} AS transaction_id, {_text("cashier_id")} AS cashier_id,
           {sql.parse_timestamp(_text("timestamp"))} AS txn_ts, {", ".join(map(_parse_number, _NUMERIC_COLUMNS))}
    FROM lines LEFT JOIN (SELECT file_name, fields AS header FROM lines WHERE line_no = 1)
         USING (file_name)
    WHERE line_no <> 1),
judged AS (
    SELECT *, if(len(fields) = len(header), list_sort(list_distinct([
               CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
               CASE WHEN {_text("timestamp")} IS NOT NULL AND txn_ts IS NULL THEN 'timestamp' END,
               {", ".join(map(_invalid_number_reason, _NUMERIC_COLUMNS))}])), ['shape']) AS reasons
    FROM typed)"""

LOAD_TILL_EXPORTS = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, line_no, {sql.SALE_COLUMNS} FROM judged WHERE len(reasons) = 0
"""

QUARANTINE_EXPORT_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT file_name, line_no, line_text, reasons FROM judged WHERE len(reasons) > 0
"""

LOAD_LIVE_FILES = f"""
WITH {sql.FILE_ELEMENTS}
SELECT file_name, element_no, {sql.SALE_COLUMNS} FROM elements
"""

VALIDATE_SCORE_REQUESTS = f"""
WITH {sql.REQUESTS}
SELECT request_id, transaction_id, len(reasons) = 0 AS accepted, reasons FROM judged_requests
"""

UPSERT_LIVE_INTO_HISTORY = f"""
WITH {sql.CURRENT_SALES},
altered AS (FROM current_sales EXCEPT SELECT {sql.SALE_COLUMNS} FROM till_transactions)
SELECT *, CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM till_transactions)
               THEN 'inserted'
               WHEN transaction_id IN (SELECT transaction_id FROM altered) THEN 'updated'
               ELSE 'unchanged' END AS merge_result
FROM current_sales
"""
