"""DuckDB SQL reference queries for the jobs in :mod:`tillwatch.plans.patterns`."""

from tillwatch.plans import shared_sql as sql

_FLAGGED = """flagged AS (
    SELECT *, (weight_variance >= 500 AND total_amount <= 20) IS TRUE AS sweethearting,
           (no_sale_count >= 1 AND void_count >= 3 AND void_count >= item_count::BIGINT - 2)
               IS TRUE AS cash_skimming,
           (item_count >= 300 OR total_amount >= 5000) IS TRUE AS extreme_outlier,
           NOT (sweethearting OR cash_skimming OR extreme_outlier) AS no_rule
    FROM sales)"""

FLAG_FRAUD_PATTERNS = f"""
WITH {sql.SALES}, {_FLAGGED}
SELECT transaction_id, cashier_id, txn_ts, sweethearting, cash_skimming, extreme_outlier
FROM flagged WHERE NOT no_rule
"""

_MATCHES = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) AS transactions,
               count(*) FILTER (is_fraud = 1) AS frauds,
               count(*) FILTER (is_fraud = 0) AS legitimate
        FROM flagged WHERE {rule}"""
    for rule in ("sweethearting", "cash_skimming", "extreme_outlier", "no_rule")
)

RULES_AGAINST_LABELS = f"""
WITH {sql.SALES}, {_FLAGGED}
SELECT *, transactions - frauds - legitimate AS unlabelled,
       frauds / nullif(frauds + legitimate, 0) AS fraud_share,
       frauds / (SELECT nullif(count(*), 0) FROM sales WHERE is_fraud = 1) AS share_of_all_frauds
FROM ({_MATCHES})
"""
