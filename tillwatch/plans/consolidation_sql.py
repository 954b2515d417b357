"""DuckDB reference query for the job in :mod:`tillwatch.plans.consolidation`."""

from tillwatch.plans import shared_sql as sql
from tillwatch.plans.ingest_sql import LOAD_LIVE_FILES, LOAD_TILL_EXPORTS

_DERIVED_COLUMNS = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in sql.INPUT_NAMES[5:]
)

CONSOLIDATE_SALES_HISTORY = f"""
WITH versions AS (
    SELECT *, 'history' AS source_name, 0 AS source_rank FROM till_transactions
    UNION ALL BY NAME
    SELECT *, 'exports' AS source_name, 1 AS source_rank FROM ({LOAD_TILL_EXPORTS})
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_text), 'files' AS source_name, 2 AS source_rank
    FROM ({LOAD_LIVE_FILES}) JOIN live_files USING (file_name) WHERE transaction_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'feed' AS source_name, 3 AS source_rank FROM live_transactions),
sales AS (
    SELECT * {sql.FINITE_MEASURES} FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY source_rank DESC, arrived_at DESC, arrival_id DESC, landed_at DESC,
                 file_name DESC, line_no DESC, element_no DESC) = 1)
SELECT transaction_id, source_name, cashier_id, txn_ts, is_fraud, {sql.MEASURE_COLUMNS}, {_DERIVED_COLUMNS}
FROM {sql.with_derived_features(sql.with_rolling_features("sales"))}
"""
