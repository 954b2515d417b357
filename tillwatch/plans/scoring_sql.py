"""DuckDB reference queries for the jobs in :mod:`tillwatch.plans.scoring`."""

from tillwatch.plans import shared_sql as sql

_DECISIONS = f"""{sql.SALES},
features AS {sql.with_derived_features(sql.with_rolling_features("sales"))},
decisions AS {sql.score_features("features", "transaction_id")}"""

RESCORE_HISTORY = f"""
WITH {_DECISIONS}
SELECT transaction_id, run_id, fraud_prob, anomaly_score, risk_score, risk_level, action
FROM decisions
"""

LEAST_TRUSTED_CASHIERS = f"""
WITH {_DECISIONS}
SELECT *, row_number() OVER (ORDER BY round(mean_integrity, 6), cashier_id) AS integrity_rank
FROM (SELECT cashier_id, count(*) AS transactions,
             count(*) FILTER (risk_score BETWEEN 50 AND 80) AS medium_risk,
             count(*) FILTER (risk_score > 80) AS high_risk,
             avg(100 - risk_score) AS mean_integrity, min(100 - risk_score) AS min_integrity
      FROM decisions WHERE cashier_id IS NOT NULL GROUP BY cashier_id)
"""

RISK_TIER_OUTCOMES = f"""
WITH {_DECISIONS}
SELECT txn_ts::DATE AS sale_day, risk_level, count(*) AS transactions,
       count(*) FILTER (is_fraud = 1) AS frauds, count(*) FILTER (is_fraud = 0) AS legitimate,
       coalesce(sum(total_amount), 0) AS amount_sum,
       frauds / nullif(frauds + legitimate, 0) AS fraud_share
FROM decisions WHERE txn_ts IS NOT NULL
GROUP BY sale_day, risk_level
"""


def _risk_level_crosstab_sql(
    level_alias: str, other_level_alias: str, other_decisions: str
) -> str:
    return f"""
        SELECT d.risk_level AS {level_alias}, other.risk_level AS {other_level_alias},
               count(*) AS transactions, count(*) FILTER (d.is_fraud = 1) AS frauds,
               avg(abs(d.risk_score - other.risk_score)) AS mean_score_gap
        FROM decisions d JOIN {other_decisions} other USING (transaction_id)
        GROUP BY {level_alias}, {other_level_alias}"""


_CANDIDATE_DECISIONS = sql.score_features("features", "transaction_id", "Staging")

COMPARE_CANDIDATE_WITH_SERVING = f"""
WITH {_DECISIONS}
{_risk_level_crosstab_sql("serving_level", "candidate_level", _CANDIDATE_DECISIONS)}
"""

ZEROED_ROLLING_INPUT_IMPACT = f"""
WITH {_DECISIONS},
zeroed AS (SELECT * REPLACE (0 AS rolling_void_count, 0 AS rolling_no_sale_rate) FROM features)
{_risk_level_crosstab_sql("true_level", "zeroed_level", sql.score_features("zeroed", "transaction_id"))}
"""

RECALIBRATE_FOREST_OFFSET = f"""
WITH {_DECISIONS}
SELECT run_id, count(path_score) AS transactions, run.forest_offset AS stored_offset,
       count(*) FILTER (path_score < run.forest_offset) AS anomalies_now,
       quantile_cont(path_score, 0.015) AS new_offset
FROM training_runs run LEFT JOIN decisions USING (run_id)
WHERE run_id = (SELECT max(run_id) FROM training_runs WHERE stage = 'Production')
GROUP BY run_id, stored_offset
"""
