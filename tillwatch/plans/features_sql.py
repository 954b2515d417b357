"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.features`."""

from tillwatch.plans import shared_sql as sql

_PLAIN_FEATURES = f"""transaction_id, cashier_id, txn_ts, is_fraud, {sql.MEASURE_COLUMNS},
    rolling_void_count, rolling_no_sale_count, rolling_no_sale_rate"""

BUILD_FEATURE_STORE = f"""
WITH {sql.SALES}
SELECT {_PLAIN_FEATURES}, void_item_ratio, weight_variance_zscore
FROM {sql.with_derived_features(sql.with_rolling_features("sales"))}
"""

FEATURE_TABLE_PARITY = f"""
WITH {sql.SALES}
SELECT {_PLAIN_FEATURES}, void_count / nullif(item_count, 0) AS void_item_ratio,
       0::DOUBLE AS weight_variance_zscore
FROM {sql.with_rolling_features("sales")}
"""

CASHIER_WEIGHT_BASELINES = f"""
WITH {sql.SALES}
SELECT * FROM {sql.compute_baselines("sales")}
"""

ROLLING_HOUR_ALL_PEERS = f"""
WITH {sql.SALES}
SELECT transaction_id, rolling_txn_count, rolling_void_count, rolling_no_sale_count,
       rolling_no_sale_rate
FROM {sql.with_rolling_features("sales", counts_if="true")}
WHERE cashier_id IS NOT NULL AND txn_ts IS NOT NULL
"""

PAST_ONLY_WEIGHT_ZSCORES = f"""
WITH {sql.SALES}
SELECT s.transaction_id, count(p.weight_variance) AS prior_count,
       coalesce(CASE
           WHEN prior_count < 2 THEN 0
           WHEN min(p.weight_variance) = max(p.weight_variance)
           THEN s.weight_variance - min(p.weight_variance)
           ELSE (s.weight_variance - avg(p.weight_variance)) / stddev_samp(p.weight_variance)
       END, 0) AS weight_variance_zscore
FROM sales s LEFT JOIN sales p ON p.cashier_id = s.cashier_id AND p.txn_ts < s.txn_ts
WHERE s.cashier_id IS NOT NULL AND s.txn_ts IS NOT NULL
GROUP BY s.transaction_id, s.weight_variance
"""

WEIGHTED_TRAINING_MATRIX = f"""
WITH {sql.SALES}
SELECT transaction_id, is_fraud, {sql.MODEL_INPUTS} AS model_inputs,
       if(is_fraud = 1, sum(1 - is_fraud) OVER () / sum(is_fraud) OVER (), 1) AS class_weight
FROM {sql.with_derived_features(sql.with_rolling_features("sales"))}
WHERE is_fraud IN (0, 1)
"""

REQUEST_FEATURE_VECTORS = f"""
WITH {sql.SALES}, {sql.REQUESTS}
SELECT request_id, transaction_id, weight_count IS NOT NULL AS known_cashier,
       {sql.MODEL_INPUTS} AS model_inputs
FROM {sql.with_derived_features("requests")}
"""

POINT_IN_TIME_FEATURE_LOOKUP = f"""
WITH {sql.FIRST_ARRIVALS}, {sql.REQUESTS}
SELECT request_id, count(arrival_id) AS rolling_txn_count,
       coalesce(sum(a.void_count), 0)::BIGINT AS rolling_void_count,
       coalesce(sum(a.no_sale_count) / count(arrival_id), 0) AS rolling_no_sale_rate
FROM requests r LEFT JOIN first_arrivals a
  ON a.cashier_id = r.cashier_id AND arrived_at <= received_at
 AND txn_ts > received_at - INTERVAL 1 HOUR AND txn_ts <= received_at
GROUP BY request_id
"""


def _rolling_counts_sql(prefix: str, window_condition: str) -> str:
    return f"""(
        SELECT transaction_id, rolling_txn_count AS {prefix}_txn_count,
               coalesce(rolling_void_count, 0) AS {prefix}_void_count,
               coalesce(rolling_no_sale_count, 0) AS {prefix}_no_sale_count
        FROM {sql.with_rolling_features("first_arrivals", window_condition)})"""


ONLINE_OFFLINE_FEATURE_GAP = f"""
WITH {sql.FIRST_ARRIVALS}
SELECT transaction_id, online_txn_count, offline_txn_count, online_void_count, offline_void_count,
       online_no_sale_count, offline_no_sale_count
FROM {_rolling_counts_sql("online", sql.ARRIVAL_ORDER_CONDITION)}
JOIN {_rolling_counts_sql("offline", sql.SALE_ORDER_CONDITION)} USING (transaction_id)
WHERE online_txn_count <> offline_txn_count OR online_void_count <> offline_void_count
   OR online_no_sale_count <> offline_no_sale_count
"""
