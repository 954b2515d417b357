"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.evaluation`."""

from tillwatch.plans import shared_sql as sql

CLASSIFICATION_REPORT = """
WITH judged AS (
    SELECT run_id, is_fraud, (fraud_prob > 0.5)::INTEGER AS predicted
    FROM holdout_scores WHERE is_fraud IN (0, 1) AND isfinite(fraud_prob)),
counted AS (
    SELECT run_id, class, count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS called,
           count(*) FILTER (is_fraud = class) AS support
    FROM (SELECT *, unnest(list_distinct([is_fraud, predicted])) AS class FROM judged)
    GROUP BY run_id, class),
classes AS (
    SELECT run_id, class::VARCHAR AS report_row,
           coalesce(hits / nullif(called, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support
    FROM counted)
SELECT * FROM (
    FROM classes
    UNION ALL
    SELECT run_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
           sum(support)::BIGINT
    FROM classes GROUP BY run_id
    UNION ALL
    SELECT run_id, 'weighted avg', sum(precision_score * support) / sum(support),
           sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
           sum(support)::BIGINT
    FROM classes GROUP BY run_id)
JOIN (SELECT run_id, avg((is_fraud = predicted)::INTEGER) AS accuracy FROM judged GROUP BY run_id)
     USING (run_id)
"""

AVERAGE_PRECISION = f"""
SELECT run_id, scored_rows, frauds, frauds / scored_rows AS fraud_share, average_precision
FROM {sql.AVERAGE_PRECISIONS}
"""

PRECISION_RECALL_CURVE = (
    f"SELECT * EXCLUDE (recall_gain) FROM {sql.precision_recall_curve()}"
)

BLEND_WEIGHT_SWEEP = f"""
WITH blended AS (
    SELECT *, round(classifier_percent / 100 * fraud_prob
                    + (1 - classifier_percent / 100) * {sql.ANOMALY_RISK}, 12) AS blend
    FROM (SELECT *, unnest(range(0, 101, 10))::INTEGER AS classifier_percent
          FROM holdout_scores WHERE isfinite(fraud_prob) AND isfinite(anomaly_score)))
SELECT run_id, classifier_percent, sum(recall_gain * precision_score) AS average_precision,
       max(if(threshold > 0.8, flagged, 0)) AS alerts,
       max(if(threshold > 0.8, frauds_caught, 0)) AS frauds_alerted
FROM {sql.precision_recall_curve("blended", "run_id, classifier_percent", "blend")}
GROUP BY run_id, classifier_percent
"""

INTEGRITY_SCORES = f"""
WITH {sql.INTEGRITY}
SELECT run_id, transaction_id, is_fraud, anomaly_risk, integrity_score FROM integrity
"""

INTEGRITY_SUMMARY_BY_CLASS = f"""
WITH {sql.INTEGRITY}
SELECT run_id, is_fraud, count(*) AS row_count, avg(integrity_score) AS mean_score,
       stddev_samp(integrity_score) AS std_score, min(integrity_score) AS min_score,
       quantile_cont(integrity_score, 0.25) AS p25, quantile_cont(integrity_score, 0.5) AS p50,
       quantile_cont(integrity_score, 0.75) AS p75, max(integrity_score) AS max_score
FROM integrity WHERE is_fraud IN (0, 1) AND integrity_score IS NOT NULL
GROUP BY run_id, is_fraud
"""

INTEGRITY_HISTOGRAM = f"""
WITH {sql.INTEGRITY}
SELECT run_id, is_fraud, bin_start,
       count(*) FILTER (score >= bin_start AND (score < bin_start + 10 OR bin_start = 90))
           AS row_count,
       row_count / count(*) AS class_share
FROM (SELECT *, round(integrity_score, 9) AS score, unnest(range(0, 100, 10))::INTEGER AS bin_start
      FROM integrity WHERE is_fraud IN (0, 1) AND integrity_score IS NOT NULL)
GROUP BY run_id, is_fraud, bin_start
"""

LOWEST_INTEGRITY_CASES = f"""
WITH {sql.INTEGRITY}
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY integrity_score, transaction_id)::INTEGER
           AS case_rank,
       transaction_id, is_fraud, fraud_prob, anomaly_risk, integrity_score,
       count(*) OVER (PARTITION BY run_id) AS low_count
FROM integrity WHERE integrity_score < 50
QUALIFY case_rank <= 5
"""

UNLABELLED_ANOMALIES = f"""
WITH {sql.INTEGRITY}
SELECT run_id, transaction_id, item_count, total_amount, fraud_prob, anomaly_risk, integrity_score,
       count(*) OVER (PARTITION BY run_id) AS anomaly_count
FROM integrity WHERE is_fraud = 0 AND anomaly_risk > 0.8
"""

ANOMALY_SCALING_GAP = f"""
WITH {sql.INTEGRITY}
SELECT run_id, {sql.to_risk_level("batch_score")} AS batch_level,
       {sql.to_risk_level(sql.RISK_SCORE)} AS serving_level, count(*) AS row_count,
       count(*) FILTER (is_fraud = 1) AS frauds,
       avg(abs(batch_score - {sql.RISK_SCORE})) AS mean_score_gap
FROM (SELECT *, 100 * (0.7 * fraud_prob + 0.3 * anomaly_risk) AS batch_score
      FROM integrity WHERE anomaly_risk IS NOT NULL)
GROUP BY run_id, batch_level, serving_level
"""
