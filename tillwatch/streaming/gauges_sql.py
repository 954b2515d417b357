"""DuckDB reference queries for the final results of :mod:`tillwatch.streaming.gauges`."""

from tillwatch.plans import shared_sql as sql

_DECISION_CTES = f"""{sql.CALLS},
decided AS (
    SELECT *, {sql.to_risk_level("risk_score")} AS risk_level, {sql.to_risk_action("risk_score")} AS action,
           {sql.case_by_risk_tier("risk_score", "log", "dashboard", "alerts")} AS destination
    FROM calls WHERE risk_score IS NOT NULL)"""

STREAM_ROUTE_ALERTS = f"""
WITH {_DECISION_CTES}
SELECT call_id, transaction_id, cashier_id,
       round(risk_score::DECIMAL(18, 9), 2)::DOUBLE AS risk_score, risk_level, action, destination
FROM decided
"""

STREAM_RISK_LEVEL_COUNTS = f"""
WITH {_DECISION_CTES}
SELECT risk_level, action, count(*) AS predictions, count(*) / sum(count(*)) OVER () AS level_share
FROM decided GROUP BY risk_level, action
"""

STREAM_THROUGHPUT = f"""
WITH {sql.CALLS}
SELECT start AS window_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS errors,
       count(*) / 60 AS requests_per_second
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, called_at) - to_seconds(unnest(range(0, 60, 5)))
                AS start
      FROM calls WHERE on_time)
GROUP BY start
"""

STREAM_LATENCY_P95 = f"""
WITH {sql.CALLS},
buckets AS (
    SELECT window_start, bound, count(*) FILTER (latency_ms <= bound)::DOUBLE AS n
    FROM (SELECT *, unnest([25, 50, 100, 250, 500, 1000, 'inf'::DOUBLE]) AS bound
          FROM calls WHERE on_time AND timed)
    GROUP BY window_start, bound)
SELECT window_start, observed::BIGINT AS calls, p95 AS p95_ms
FROM {sql.histogram_p95("buckets", "window_start")}
"""

STREAM_SCORE_HEATMAP = f"""
WITH {sql.CALLS}
SELECT window_start, upper_bound,
       count(*) FILTER (risk_score <= {sql.parse_bucket_bound("upper_bound")}) AS cumulative_count,
       cumulative_count / 300 AS per_second
FROM (SELECT *, {sql.RISK_BUCKETS} FROM calls WHERE on_time AND risk_score IS NOT NULL)
GROUP BY window_start, upper_bound
"""
