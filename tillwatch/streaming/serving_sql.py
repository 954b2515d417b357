"""DuckDB SQL queries that reproduce the final output of :mod:`tillwatch.streaming.serving`."""

from tillwatch.plans import shared_sql as sql

_FEATURE_CTES = f"""{sql.SALES}, {sql.REQUESTS}, features AS {sql.with_derived_features("requests")}"""

SERVE_SCORE_REQUESTS = f"""
WITH {_FEATURE_CTES}
SELECT request_id, risk_score IS NOT NULL AS accepted, transaction_id,
       round(risk_score, 2) AS risk_score, risk_level, action
FROM score_requests LEFT JOIN {sql.score_features("features", "request_id")} USING (request_id)
"""

REPLAY_LIVE_FILES = f"""
WITH {sql.SALES}, {sql.FILE_ELEMENTS},
sent AS (SELECT *, 0 AS rolling_void_count, 0 AS rolling_no_sale_rate FROM elements),
features AS (SELECT * FROM {sql.with_derived_features("sent")} WHERE len({sql.REQUEST_VALIDATION_ERRORS}) = 0)
SELECT file_name, items IS NOT NULL AS readable, coalesce(len(items), 0) AS requests,
       count(risk_level) AS successes, requests - successes AS errors,
       count(*) FILTER (risk_level = 'Low Risk') AS low_risk,
       count(*) FILTER (risk_level = 'Medium Risk') AS medium_risk,
       count(*) FILTER (risk_level = 'High Risk') AS high_risk
FROM files LEFT JOIN {sql.score_features("features", "file_name, element_no")} USING (file_name)
GROUP BY file_name, readable, requests
"""

STREAM_MODEL_ROLLOUT = f"""
WITH {_FEATURE_CTES},
early AS (SELECT * FROM features WHERE received_at < TIMESTAMP '2025-04-05'),
late AS (SELECT * FROM features WHERE received_at >= TIMESTAMP '2025-04-05')
SELECT request_id, run_id, risk_score, risk_level FROM {sql.score_features("early", "request_id")}
UNION ALL
SELECT request_id, run_id, risk_score, risk_level FROM {sql.score_features("late", "request_id", "Staging")}
"""

SERVE_FROM_FEATURE_STORE = f"""
WITH {sql.SALES}, {sql.REQUESTS}, {sql.ON_TIME_ARRIVALS},
seen AS (
    SELECT request_id, k.*, max(txn_ts) OVER (PARTITION BY request_id) AS as_of_ts
    FROM requests r JOIN kept k ON k.cashier_id = r.cashier_id AND arrived_at <= received_at),
stored AS (
    SELECT request_id, as_of_ts, sum(coalesce(void_count, 0))::DOUBLE AS voids,
           avg(coalesce(no_sale_count, 0)) AS no_sales
    FROM seen WHERE txn_ts > as_of_ts - INTERVAL 1 HOUR GROUP BY request_id, as_of_ts),
filled AS (
    SELECT * REPLACE (if(from_store, voids, rolling_void_count) AS rolling_void_count,
                      if(from_store, no_sales, rolling_no_sale_rate) AS rolling_no_sale_rate)
    FROM (SELECT *, coalesce(as_of_ts > received_at - INTERVAL 1 HOUR, false) AS from_store
          FROM requests LEFT JOIN stored USING (request_id))),
features AS {sql.with_derived_features("filled")}
SELECT request_id, as_of_ts, from_store, rolling_void_count, rolling_no_sale_rate, risk_score,
       risk_level
FROM {sql.score_features("features", "request_id")}
"""

FEED_DASHBOARD_FROM_SCORING = f"""
WITH {_FEATURE_CTES},
answered AS (
    SELECT received_at, round(risk_score, 9) AS score,
           time_bucket(INTERVAL 5 SECOND, received_at + INTERVAL 4999999 MICROSECOND) AS scraped_at
    FROM score_requests
    LEFT JOIN {sql.score_features("features", "request_id")} USING (request_id, received_at)),
series AS (
    SELECT 'throughput' AS panel, unnest(['2xx', '4xx']) AS series_label, 60 AS seconds
    UNION ALL SELECT 'risk_levels', unnest(['Low Risk', 'Medium Risk', 'High Risk']), NULL
    UNION ALL
    SELECT 'score_heatmap',
           unnest(list_append(range(0, 101, 10)::DOUBLE[]::VARCHAR[], '+Inf')), 300),
counted AS (
    SELECT scraped_at, panel, series_label, seconds, count(*) FILTER (CASE panel
               WHEN 'throughput' THEN series_label = if(score IS NULL, '4xx', '2xx')
               WHEN 'risk_levels' THEN score IS NOT NULL AND series_label = {sql.to_risk_level("score")}
               ELSE score <= {sql.parse_bucket_bound("series_label")} END) AS n
    FROM answered, series GROUP BY ALL)
SELECT scraped_at, panel, series_label, (sum(n) OVER so_far)::BIGINT AS counter_value,
       CASE seconds
           WHEN 60 THEN sum(n) OVER (so_far RANGE INTERVAL 59 SECOND PRECEDING) / 60
           WHEN 300 THEN sum(n) OVER (so_far RANGE INTERVAL 299 SECOND PRECEDING) / 300
           ELSE counter_value END AS panel_value
FROM counted WINDOW so_far AS (PARTITION BY panel, series_label ORDER BY scraped_at)
"""
