"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.datasets`."""

from tillwatch.plans import shared_sql as sql

PROFILE_TRANSACTIONS = f"""
SELECT if(grouping(is_fraud) = 1, 'all', coalesce(is_fraud::VARCHAR, 'unlabelled')) AS label_group,
       count(*) AS row_count,
       CASE WHEN is_fraud IS NOT NULL
            THEN count(*) / (SELECT count(is_fraud) FROM till_transactions) END AS class_share,
       avg({sql.finite_or_null("weight_variance")}) AS mean_weight_variance,
       max(item_count) AS max_item_count,
       max({sql.finite_or_null("total_amount")}) AS max_total_amount,
       max({sql.finite_or_null("weight_variance")}) AS max_weight_variance
FROM till_transactions
GROUP BY ROLLUP (is_fraud)
"""

SPLIT_HISTORY_AND_LIVE = f"""
WITH {sql.SALES},
routed AS (
    SELECT {sql.SALE_COLUMNS},
           if(row_number() OVER (ORDER BY txn_ts NULLS LAST, transaction_id)
              <= 4 * count(*) OVER () // 5, 'history', 'live') AS destination
    FROM sales)
SELECT * REPLACE (if(destination = 'live', date_trunc('second', txn_ts), txn_ts) AS txn_ts)
FROM routed
"""

PREVIEW_SPLIT_SIZES = f"""
WITH parts AS (
    SELECT is_fraud,
           CASE WHEN destination = 'live' THEN 'live'
                WHEN (is_fraud IN (0, 1)) IS NOT TRUE THEN 'unlabelled'
                WHEN row_number() OVER class <= round(count(*) OVER class / 5) THEN 'test'
                ELSE 'train' END AS part
    FROM ({SPLIT_HISTORY_AND_LIVE})
    WINDOW class AS (PARTITION BY destination, is_fraud))
SELECT part, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds,
       count(*) FILTER (is_fraud = 0) AS legitimate,
       legitimate / nullif(frauds, 0) AS imbalance_ratio
FROM parts GROUP BY part
"""

RENUMBER_TRANSACTIONS = f"""
WITH {sql.SALES}
SELECT transaction_id, txn_ts,
       printf('T%06d', row_number() OVER (ORDER BY txn_ts NULLS LAST, transaction_id))
           AS new_transaction_id,
       CASE WHEN cashier_id IS NOT NULL
            THEN printf('C%03d', dense_rank() OVER (ORDER BY cashier_id NULLS LAST))
            END AS new_cashier_id
FROM sales
"""
