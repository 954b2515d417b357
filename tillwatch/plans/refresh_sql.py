"""DuckDB SQL reference queries that fully recompute the :mod:`tillwatch.plans.refresh` results."""

from tillwatch.plans import shared_sql as sql

REFRESH_CASHIER_BASELINES = f"""
WITH {sql.CURRENT_SALES}
SELECT *, NOT EXISTS (FROM till_transactions t WHERE t.cashier_id = b.cashier_id) AS is_new
FROM {sql.compute_baselines("current_sales")} b
"""

_ROLLING_COUNT_COLUMNS = "rolling_txn_count, rolling_void_count, rolling_no_sale_count"

REFRESH_ROLLING_FEATURES = f"""
WITH {sql.SALES}, {sql.CURRENT_SALES}
SELECT transaction_id,
       if(transaction_id IN (SELECT transaction_id FROM sales), 'changed', 'new') AS change_kind,
       {_ROLLING_COUNT_COLUMNS}
FROM (SELECT transaction_id, {_ROLLING_COUNT_COLUMNS} FROM {sql.with_rolling_features("current_sales")}
      EXCEPT
      SELECT transaction_id, {_ROLLING_COUNT_COLUMNS} FROM {sql.with_rolling_features("sales")})
"""
