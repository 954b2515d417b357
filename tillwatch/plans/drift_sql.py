"""DuckDB SQL reference query for the job in :mod:`tillwatch.plans.drift`."""

from tillwatch.plans import shared_sql as sql

_SIGNALS = f"""unnest({[*sql.INPUT_NAMES, "risk_score"]}) AS signal_name,
               unnest(list_append({sql.MODEL_INPUTS}, risk_score)) AS x"""

REQUEST_DRIFT_REPORT = f"""
WITH {sql.SALES}, {sql.REQUESTS},
past AS {sql.with_derived_features(sql.with_rolling_features("sales"))},
present AS {sql.with_derived_features("requests")},
asked AS (
    SELECT received_at::DATE AS request_day, {_SIGNALS} FROM {sql.score_features("present", "request_id")}),
learned AS (SELECT {_SIGNALS} FROM {sql.score_features("past", "transaction_id")}),
sides AS (
    SELECT request_day, signal_name, x, x AS asked_x, NULL AS learned_x FROM asked
    UNION ALL
    SELECT request_day, signal_name, x, NULL, x
    FROM learned JOIN (SELECT DISTINCT request_day, signal_name FROM asked) USING (signal_name)),
gaps AS (
    SELECT *, abs(count(asked_x) OVER upwards / count(asked_x) OVER whole
                  - count(learned_x) OVER upwards / nullif(count(learned_x) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY request_day, signal_name),
           upwards AS (PARTITION BY request_day, signal_name ORDER BY round(x, 9)))
SELECT request_day, signal_name, count(asked_x) AS requests, avg(learned_x) AS history_mean,
       avg(asked_x) AS request_mean, max(gap) AS drift
FROM gaps GROUP BY request_day, signal_name
"""
