"""DuckDB reference queries for the jobs in :mod:`tillwatch.plans.runs`."""

from tillwatch.plans import shared_sql as sql

APPEND_RUN_LEDGER = f"""
WITH {sql.INTEGRITY}
SELECT run_id, tree_count, max_depth, learning_rate, contamination, imbalance_ratio,
       average_precision, mean_integrity_fraud, mean_integrity_legit
FROM training_runs
LEFT JOIN {sql.AVERAGE_PRECISIONS} USING (run_id)
LEFT JOIN (SELECT run_id, avg(integrity_score) FILTER (is_fraud = 1) AS mean_integrity_fraud,
                  avg(integrity_score) FILTER (is_fraud = 0) AS mean_integrity_legit
           FROM integrity GROUP BY run_id) USING (run_id)
"""

PROMOTE_BEST_RUN = f"""
WITH judged AS (
    SELECT run_id, average_precision,
           average_precision IS NOT NULL
           AND run_id IN (SELECT run_id FROM model_trees WHERE model_kind = 'boosted')
           AND run_id IN (SELECT run_id FROM model_trees WHERE model_kind = 'forest') AS eligible,
           stage AS old_stage
    FROM training_runs LEFT JOIN {sql.AVERAGE_PRECISIONS} USING (run_id)),
best AS (
    SELECT run_id FROM judged WHERE eligible
    ORDER BY round(average_precision, 9) DESC, run_id DESC LIMIT 1)
SELECT *, CASE WHEN run_id IN (FROM best) THEN 'Production'
               WHEN old_stage = 'Production' AND EXISTS (FROM best) THEN 'Archived'
               ELSE old_stage END AS new_stage
FROM judged
"""


def _promotion_step_sql(
    step_no: int, stage: str, sort_order: str, promoted: bool = True
) -> str:
    serving_run_id = f"""(SELECT run_id FROM training_runs WHERE stage = '{stage}'
                  ORDER BY run_id {sort_order} LIMIT 1)"""
    return f"""
        SELECT {step_no} AS step_no, run_id,
               CASE WHEN run_id = {serving_run_id} THEN 'Production'
                    WHEN {promoted} AND stage = 'Production' THEN 'Archived'
                    ELSE stage END AS stage,
               run_id = {serving_run_id} AS is_serving, alerts, mean_risk_score
        FROM training_runs LEFT JOIN (
            SELECT {serving_run_id} AS run_id, count(*) FILTER (risk_score > 80) AS alerts,
                   avg(risk_score) AS mean_risk_score
            FROM {sql.score_features("features", "request_id", stage, sort_order)}) USING (run_id)"""


PROMOTE_AND_ROLL_BACK_RUN = f"""
WITH {sql.SALES}, {sql.REQUESTS}, features AS {sql.with_derived_features("requests")}
{_promotion_step_sql(1, "Staging", "DESC")}
UNION ALL {_promotion_step_sql(2, "Production", "DESC", promoted=False)}
UNION ALL {_promotion_step_sql(3, "Production", "ASC")}
"""
