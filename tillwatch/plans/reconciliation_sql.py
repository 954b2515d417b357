"""DuckDB SQL reference query for the job in :mod:`tillwatch.plans.reconciliation`."""

from tillwatch.plans import shared_sql as sql

RECONCILE_LIVE_ALERTS = f"""
WITH {sql.SALES}, {sql.ON_TIME_ARRIVALS}, {sql.CURRENT_SALES},
seen AS {sql.with_derived_features(sql.with_rolling_features("kept", sql.ARRIVAL_ORDER_CONDITION))},
known AS (
    SELECT * {sql.FINITE_MEASURES} FROM {sql.with_derived_features(sql.with_rolling_features("current_sales"))}
    WHERE transaction_id IN (SELECT transaction_id FROM live_transactions))
SELECT transaction_id, o.risk_score AS online_score, f.risk_score AS final_score,
       CASE WHEN online_score > 80 AND final_score > 80 THEN 'confirmed'
            WHEN final_score > 80 THEN 'raised'
            WHEN online_score > 80 THEN 'withdrawn'
            ELSE 'none' END AS alert_status
FROM {sql.score_features("known", "transaction_id")} f
LEFT JOIN {sql.score_features("seen", "transaction_id")} o USING (transaction_id)
"""
