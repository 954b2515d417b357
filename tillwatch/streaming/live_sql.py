"""DuckDB reference queries for the final results of :mod:`tillwatch.streaming.live`."""

from tillwatch.plans import shared_sql as sql

_WITH_ROLLING_FEATURES = sql.with_rolling_features("kept", sql.ARRIVAL_ORDER_CONDITION)

STREAM_DEDUPE_TRANSACTIONS = f"""
WITH {sql.ON_TIME_ARRIVALS}
SELECT arrival_id, transaction_id,
       CASE WHEN txn_ts IS NULL THEN 'no_time'
            WHEN txn_ts < arrived_at - INTERVAL 1 HOUR THEN 'late'
            WHEN arrival_id IN (SELECT arrival_id FROM kept) THEN 'accepted'
            ELSE 'repeat' END AS outcome
FROM live_transactions
"""

STREAM_ENRICH_TRANSACTIONS = f"""
WITH {sql.SALES}
SELECT arrival_id, transaction_id, cashier_mean_weight_var, cashier_std_weight_var,
       weight_variance_zscore, void_item_ratio
FROM {sql.with_derived_features("live_transactions")}
"""

STREAM_ROLLING_FEATURES = f"""
WITH {sql.ON_TIME_ARRIVALS}
SELECT arrival_id, transaction_id, rolling_txn_count, rolling_void_count, rolling_no_sale_count,
       rolling_no_sale_rate
FROM {_WITH_ROLLING_FEATURES}
"""

STREAM_CASHIER_FEATURE_STORE = f"""
WITH {sql.ON_TIME_ARRIVALS}
SELECT cashier_id, as_of_ts, count(*) AS rolling_txn_count,
       coalesce(sum(void_count), 0)::BIGINT AS rolling_void_count,
       coalesce(sum(no_sale_count), 0) / count(*) AS rolling_no_sale_rate
FROM (SELECT *, max(txn_ts) OVER (PARTITION BY cashier_id) AS as_of_ts FROM kept)
WHERE cashier_id IS NOT NULL AND txn_ts > as_of_ts - INTERVAL 1 HOUR
GROUP BY cashier_id, as_of_ts
"""

STREAM_SCORE_TRANSACTIONS = f"""
WITH {sql.SALES}, {sql.ON_TIME_ARRIVALS}, features AS {sql.with_derived_features(_WITH_ROLLING_FEATURES)}
SELECT arrival_id, transaction_id, risk_score, risk_level, action
FROM {sql.score_features("features", "arrival_id")}
"""
