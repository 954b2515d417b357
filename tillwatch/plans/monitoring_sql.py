"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.monitoring`."""

from tillwatch.plans import shared_sql as sql

_INCREASES = f"""increases AS (
    SELECT *, {sql.parse_bucket_bound("series_label")} AS bound,
           lag(counter_value) OVER series AS previous,
           lead(scraped_at) OVER series IS NULL AS is_last,
           CASE WHEN previous IS NULL THEN 0 WHEN counter_value < previous THEN counter_value
                ELSE counter_value - previous END AS increase
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(counter_value))
    WINDOW series AS (PARTITION BY instance_id, metric_name, series_label ORDER BY scraped_at))"""


def _in_windows(metric: str, seconds: int) -> str:
    """Build a subquery with one row per counter increase and sliding window that contains it."""
    return f"""(
        SELECT * FROM (
            SELECT *, time_bucket(INTERVAL 5 SECOND, scraped_at)
                      + to_seconds(unnest(range(0, {seconds} + 1, 5))) AS window_end
            FROM increases WHERE metric_name = '{metric}')
        WHERE scraped_at > window_end - INTERVAL {seconds} SECOND AND scraped_at <= window_end)"""


def _latest(metric: str, seconds: int) -> str:
    return f"""(
        SELECT * FROM increases
        WHERE metric_name = '{metric}' AND scraped_at >
              (SELECT max(scraped_at) FROM metric_samples) - INTERVAL {seconds} SECOND)"""


REFRESH_DASHBOARD = f"""
WITH {_INCREASES},
buckets AS (
    SELECT metric_name, bound, sum(increase) AS n
    FROM {_latest("http_request_duration_seconds_bucket", 300)}
    WHERE bound IS NOT NULL GROUP BY metric_name, bound)
SELECT 'throughput' AS panel, series_label, sum(increase) / 60 AS panel_value
FROM {_latest("http_requests_total", 60)} GROUP BY series_label
UNION ALL
SELECT 'score_heatmap', series_label, sum(increase) / 300
FROM {_latest("risk_score_distribution_bucket", 300)} GROUP BY series_label
UNION ALL
SELECT 'risk_levels', series_label, sum(counter_value)
FROM {_latest("fraud_predictions_total", 900)} WHERE is_last GROUP BY series_label
UNION ALL
SELECT 'latency_p95', 'all', (SELECT p95 FROM {sql.histogram_p95("buckets", "metric_name")})
"""

SCRAPED_REQUEST_RATE = f"""
WITH {_INCREASES}
SELECT window_end, series_label, sum(increase) / 60 AS requests_per_second,
       count(DISTINCT instance_id) AS instances
FROM {_in_windows("http_requests_total", 60)}
GROUP BY window_end, series_label
"""

SCRAPED_LATENCY_P95 = f"""
WITH {_INCREASES},
buckets AS (
    SELECT window_end, bound, sum(increase) AS n
    FROM {_in_windows("http_request_duration_seconds_bucket", 300)}
    WHERE bound IS NOT NULL GROUP BY window_end, bound)
SELECT window_end, observed AS requests, p95 AS p95_seconds
FROM {sql.histogram_p95("buckets", "window_end")}
"""

SCRAPED_RISK_LEVEL_TOTALS = f"""
WITH {_INCREASES}
SELECT *, predictions / nullif(sum(predictions) OVER (), 0) AS level_share
FROM (SELECT series_label AS risk_level, sum(counter_value) FILTER (is_last) AS current_value,
             count(*) FILTER (counter_value < previous) AS restarts,
             current_value + sum(if(counter_value < previous, previous, 0)) AS predictions
      FROM increases WHERE metric_name = 'fraud_predictions_total' GROUP BY series_label)
"""

SCRAPED_SCORE_HEATMAP = f"""
WITH {_INCREASES}
SELECT window_end, series_label, cumulative_rate,
       cumulative_rate - coalesce(lag(cumulative_rate) OVER upwards, 0) AS band_rate
FROM (SELECT window_end, series_label, bound, sum(increase) / 300 AS cumulative_rate
      FROM {_in_windows("risk_score_distribution_bucket", 300)}
      WHERE bound IS NOT NULL GROUP BY window_end, series_label, bound)
WINDOW upwards AS (PARTITION BY window_end ORDER BY bound, series_label)
"""

SCORING_OUTCOME_TOTALS = f"""
WITH {sql.CALLS}
SELECT called_at::DATE AS call_day, (http_status = 200) IS TRUE AS succeeded, http_status,
       CASE WHEN risk_score IS NOT NULL THEN {sql.to_risk_level("risk_score")} END AS risk_level,
       CASE WHEN risk_score IS NOT NULL THEN {sql.to_risk_action("risk_score")} END AS action,
       count(*) AS calls
FROM calls WHERE route = '/v1/predict'
GROUP BY ALL
"""

RISK_SCORE_HISTOGRAM = f"""
WITH {sql.CALLS}
SELECT upper_bound, cumulative_count,
       cumulative_count - coalesce(lag(cumulative_count) OVER (ORDER BY bound), 0) AS band_count
FROM (SELECT *, (SELECT count(*) FROM calls WHERE risk_score <= bound) AS cumulative_count
      FROM (SELECT *, {sql.parse_bucket_bound("upper_bound")} AS bound FROM (SELECT {sql.RISK_BUCKETS})))
"""

LATENCY_BREACH_PERIODS = f"""
WITH {sql.CALLS},
scoring AS (SELECT * FROM calls WHERE route = '/v1/predict' AND timed),
breached AS (
    SELECT window_start FROM scoring GROUP BY window_start
    HAVING 20 * count(*) FILTER (latency_ms >= 100) > count(*)),
periods AS (
    SELECT window_start,
           max(CASE WHEN window_start - INTERVAL 5 MINUTE NOT IN (FROM breached)
                    THEN window_start END) OVER (ORDER BY window_start) AS period_start
    FROM breached)
SELECT period_start, max(window_start) + INTERVAL 5 MINUTE AS period_end, count(*) AS calls,
       count(*) FILTER (latency_ms >= 100) AS slow_calls, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM scoring JOIN periods USING (window_start)
GROUP BY period_start
"""
