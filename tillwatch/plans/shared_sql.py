"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They use naive algorithms, such as self-joining each cashier's sales, and share no code with the
Spark jobs. This makes them an independent reference implementation, suitable only for small tables.
"""

DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_TIMESTAMP_PATTERN = (
    r"'[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?'"
)

MEASURE_COLUMNS = "item_count, total_amount, void_count, no_sale_count, weight_variance"
SALE_COLUMNS = f"transaction_id, cashier_id, txn_ts, {MEASURE_COLUMNS}, is_fraud"
INPUT_NAMES = [
    *MEASURE_COLUMNS.split(", "),
    "rolling_void_count",
    "rolling_no_sale_rate",
    "void_item_ratio",
    "weight_variance_zscore",
]


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_decimal(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) THEN ({text})::DOUBLE END"


def whole(number: str) -> str:
    return (
        f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END"
    )


def parse_timestamp(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, {_TIMESTAMP_PATTERN})
               THEN TRY_CAST({text} AS TIMESTAMP) END"""


def case_by_risk_tier(score: str, low: str, medium: str, high: str) -> str:
    return f"""CASE WHEN {score} < 50 THEN '{low}' WHEN {score} <= 80 THEN '{medium}'
               ELSE '{high}' END"""


def to_risk_level(score: str) -> str:
    return case_by_risk_tier(score, "Low Risk", "Medium Risk", "High Risk")


def to_risk_action(score: str) -> str:
    return case_by_risk_tier(score, "Log only", "Flag for Dashboard", "Trigger Alert")


ANOMALY_RISK = "least(1, greatest(0, 0.5 - anomaly_score))"
RISK_SCORE = f"(100 * (0.7 * fraud_prob + 0.3 * {ANOMALY_RISK}))"

FINITE_MEASURES = f"""REPLACE ({finite_or_null("total_amount")} AS total_amount,
                                {finite_or_null("weight_variance")} AS weight_variance)"""

SALES = f"sales AS (SELECT DISTINCT * {FINITE_MEASURES} FROM till_transactions)"

FIRST_ARRIVALS = """first_arrivals AS (
    SELECT * FROM live_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_id) = 1)"""

ON_TIME_ARRIVALS = f"""kept AS (
    SELECT * {FINITE_MEASURES} FROM live_transactions
    WHERE txn_ts >= arrived_at - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, arrival_id) = 1)"""

CURRENT_SALES = f"""current_sales AS (
    SELECT DISTINCT {SALE_COLUMNS} FROM till_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM live_transactions)
    UNION ALL
    SELECT {SALE_COLUMNS} FROM live_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY arrived_at DESC, arrival_id DESC) = 1)"""

# Self-join conditions that select which sales p count toward the trailing-hour window of sale s.
SALE_ORDER_CONDITION = "(p.txn_ts < s.txn_ts OR p.transaction_id <= s.transaction_id)"
ARRIVAL_ORDER_CONDITION = "(p.arrived_at, p.arrival_id) <= (s.arrived_at, s.arrival_id)"


def with_rolling_features(sales: str, counts_if: str = SALE_ORDER_CONDITION) -> str:
    """Return SQL that adds the four rolling features to ``sales``, which must be deduplicated."""
    return f"""(
        SELECT * FROM {sales} LEFT JOIN (
            SELECT s.transaction_id, count(*) AS rolling_txn_count,
                   sum(p.void_count)::BIGINT AS rolling_void_count,
                   sum(p.no_sale_count)::BIGINT AS rolling_no_sale_count,
                   sum(p.no_sale_count) / count(*) AS rolling_no_sale_rate
            FROM {sales} s JOIN {sales} p
              ON p.cashier_id = s.cashier_id
             AND p.txn_ts > s.txn_ts - INTERVAL 1 HOUR AND p.txn_ts <= s.txn_ts
            WHERE {counts_if}
            GROUP BY s.transaction_id) USING (transaction_id))"""


def compute_baselines(sales: str) -> str:
    return f"""(
        SELECT cashier_id, count(weight) AS weight_count,
               CASE WHEN min(weight) = max(weight) THEN min(weight)
                    ELSE avg(weight) END AS cashier_mean_weight_var,
               CASE WHEN min(weight) = max(weight) AND count(weight) > 1 THEN 0
                    ELSE stddev_samp(weight) END AS cashier_std_weight_var
        FROM (SELECT cashier_id, {finite_or_null("weight_variance")} AS weight FROM {sales})
        WHERE cashier_id IS NOT NULL
        GROUP BY cashier_id)"""


def with_derived_features(relation: str) -> str:
    """Return SQL that adds the cashier baseline (from ``sales``), z-score and void ratio."""
    return f"""(
        SELECT *,
               CASE WHEN void_count IS NULL OR item_count IS NULL THEN NULL
                    WHEN item_count > 0 THEN void_count / item_count
                    ELSE 0 END AS void_item_ratio,
               coalesce(({finite_or_null("weight_variance")} - cashier_mean_weight_var)
                        / if(cashier_std_weight_var = 0, 1, cashier_std_weight_var),
                        0) AS weight_variance_zscore
        FROM {relation} LEFT JOIN {compute_baselines("sales")} USING (cashier_id))"""


MODEL_INPUTS = (
    "[" + ", ".join(f"coalesce({name}, 0)::DOUBLE" for name in INPUT_NAMES) + "]"
)


def _average_path_length(size: str) -> str:
    return f"""CASE WHEN {size} <= 2 THEN {size} - 1
               ELSE 2 * (ln({size} - 1) + 0.5772156649015329) - 2 * ({size} - 1) / {size} END"""


def score_features(
    features: str, key: str, stage: str = "Production", sort_order: str = "DESC"
) -> str:
    """Return SQL that scores the ``features`` CTE by traversing a run's model trees.

    Uses the first run in ``stage`` when sorted by ``run_id`` in ``sort_order``.
    """
    return f"""(
        WITH RECURSIVE run AS (
            SELECT * FROM training_runs WHERE stage = '{stage}' ORDER BY run_id {sort_order} LIMIT 1),
        node AS (
            SELECT *, list_position({INPUT_NAMES}, feature) AS input_no
            FROM (SELECT tree_id, model_kind, generate_subscripts(nodes, 1) - 1 AS node_no,
                         unnest(nodes, recursive := true)
                  FROM model_trees JOIN run USING (run_id))),
        input AS (SELECT {key}, {MODEL_INPUTS} AS inputs FROM {features}),
        walk AS (
            SELECT {key}, unnest((SELECT list(DISTINCT tree_id) FROM node)) AS tree_id,
                   0 AS node_no, 0 AS steps
            FROM input
            UNION ALL
            SELECT {key}, tree_id, if(inputs[input_no] < threshold, left_node, right_node),
                   steps + 1
            FROM walk JOIN node USING (tree_id, node_no) JOIN input USING ({key})
            WHERE feature IS NOT NULL),
        output AS (
            SELECT {key}, (SELECT run_id FROM run) AS run_id,
                   1 / (1 + exp(-sum(leaf_value) FILTER (model_kind = 'boosted'))) AS fraud_prob,
                   -pow(2, -avg(steps + {_average_path_length("leaf_size")}) FILTER (model_kind = 'forest')
                           / {_average_path_length("256")}) AS path_score
            FROM walk JOIN node USING (tree_id, node_no)
            WHERE feature IS NULL
            GROUP BY {key})
        SELECT *, {RISK_SCORE} AS risk_score, {to_risk_level(RISK_SCORE)} AS risk_level,
               {to_risk_action(RISK_SCORE)} AS action
        FROM (SELECT *, path_score - forest_offset AS anomaly_score
              FROM {features} JOIN output USING ({key}) JOIN run USING (run_id)))"""


def json_fields(value: str) -> str:
    """Return SQL that parses a JSON object into a map, or yields null for other JSON types.

    Duplicate keys keep their last value.
    """
    return f"""CASE WHEN json_type({value}) = 'OBJECT' THEN coalesce((
        SELECT map(list(key), list(last_value))
        FROM (SELECT key, arg_max(coalesce(value, 'null'), id) AS last_value
              FROM json_each({value}) WHERE key IS NOT NULL GROUP BY key)), MAP {{}}) END"""


def json_text(name: str) -> str:
    return f"CASE WHEN json_type(fields['{name}']) = 'VARCHAR' THEN (fields['{name}'] ->> '$') END"


def json_number(name: str) -> str:
    return finite_or_null(
        f"""CASE WHEN json_type(fields['{name}']) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           THEN TRY_CAST(fields['{name}']::VARCHAR AS DOUBLE)
                           ELSE {parse_decimal(json_text(name))} END"""
    )


JSON_SALE = f"""
    {json_text("transaction_id")} AS transaction_id,
    {json_text("cashier_id")} AS cashier_id,
    {whole(json_number("item_count"))} AS item_count,
    {json_number("total_amount")} AS total_amount,
    {whole(json_number("void_count"))} AS void_count,
    {whole(json_number("no_sale_count"))} AS no_sale_count,
    {json_number("weight_variance")} AS weight_variance"""


def _optional_json_number(name: str) -> str:
    return f"if(map_contains(fields, '{name}'), {json_number(name)}, 0) AS {name}"


REQUEST_VALIDATION_ERRORS = "list_sort(list_distinct([{}]))".format(
    ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END"
        for name in ["transaction_id", "cashier_id", *INPUT_NAMES[:-2]]
    )
)

REQUESTS = f"""judged_requests AS (
    SELECT *, if(fields IS NULL, ['body'], {REQUEST_VALIDATION_ERRORS}) AS reasons
    FROM (SELECT *, {JSON_SALE},
                 {_optional_json_number("rolling_void_count")}, {_optional_json_number("rolling_no_sale_rate")}
          FROM (SELECT request_id, received_at, {json_fields("body")} AS fields
                FROM (SELECT *, TRY_CAST(request_body AS JSON) AS body FROM score_requests)))),
requests AS (SELECT * FROM judged_requests WHERE len(reasons) = 0)"""

FILE_ELEMENTS = f"""files AS (
    SELECT file_name, CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END AS items
    FROM (SELECT file_name, TRY_CAST(file_text AS JSON) AS body FROM live_files)),
elements AS (
    SELECT file_name, element_no, {JSON_SALE}, {parse_timestamp(json_text("timestamp"))} AS txn_ts,
           {whole(json_number("is_fraud"))} AS is_fraud
    FROM (SELECT file_name, element_no, {json_fields("item")} AS fields
          FROM (SELECT file_name, (generate_subscripts(items, 1) - 1)::INTEGER AS element_no,
                       unnest(items) AS item
                FROM files)))"""

# Holdout rows where both model outputs are finite, with an integrity score computed per run.
INTEGRITY = """integrity AS (
    SELECT *, CASE WHEN anomaly_risk IS NOT NULL
                   THEN 100 * (1 - least(1, greatest(0, 0.7 * fraud_prob + 0.3 * anomaly_risk)))
                   END AS integrity_score
    FROM (SELECT *, (max(anomaly_score) OVER run - anomaly_score)
                    / nullif(max(anomaly_score) OVER run - min(anomaly_score) OVER run, 0)
                    AS anomaly_risk
          FROM holdout_scores
          WHERE isfinite(fraud_prob) AND isfinite(anomaly_score)
          WINDOW run AS (PARTITION BY run_id)))"""


def precision_recall_curve(
    relation: str = "holdout_scores",
    group_keys: str = "run_id",
    score: str = "fraud_prob",
) -> str:
    """Return SQL for each group's precision-recall curve, with ``recall_gain`` per threshold."""
    return f"""(
        SELECT {group_keys}, {score} AS threshold,
               (sum(count(*)) OVER downwards)::BIGINT AS flagged,
               (sum(sum(is_fraud)) OVER downwards)::BIGINT AS frauds_caught,
               frauds_caught / flagged AS precision_score,
               frauds_caught / nullif(sum(sum(is_fraud)) OVER whole, 0) AS recall_score,
               sum(is_fraud) / nullif(sum(sum(is_fraud)) OVER whole, 0) AS recall_gain
        FROM {relation}
        WHERE is_fraud IN (0, 1) AND isfinite({score})
        GROUP BY {group_keys}, {score}
        WINDOW whole AS (PARTITION BY {group_keys}),
               downwards AS (PARTITION BY {group_keys} ORDER BY {score} DESC))"""


AVERAGE_PRECISIONS = f"""(
    SELECT run_id, max(flagged) AS scored_rows, max(frauds_caught) AS frauds,
           sum(recall_gain * precision_score) AS average_precision
    FROM {precision_recall_curve()} GROUP BY run_id)"""

# Deduplicated calls from the access log; risk_score is null unless the call scored a sale.
CALLS = f"""calls AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, called_at) AS window_start,
           logged_at <= called_at + INTERVAL 1 HOUR AS on_time,
           isfinite(latency_ms) AND latency_ms >= 0 AS timed,
           CASE WHEN http_status = 200 AND isfinite(fraud_prob) AND isfinite(anomaly_score)
                THEN round({RISK_SCORE}, 9) END AS risk_score
    FROM service_calls)"""

# Explodes each row into one row per bucket of the risk score histogram.
RISK_BUCKETS = (
    "unnest(list_append(range(0, 101, 10)::VARCHAR[], '+Inf')) AS upper_bound"
)


def parse_bucket_bound(label: str) -> str:
    return f"if({label} = '+Inf', 'inf'::DOUBLE, {parse_decimal(label)})"


def histogram_p95(buckets: str, key: str) -> str:
    """Return SQL for the ``observed`` count and interpolated ``p95`` per ``key``.

    ``buckets`` must have an upper ``bound`` and a cumulative count ``n`` for each bucket.
    """
    return f"""(
        SELECT {key}, observed,
               CASE WHEN observed <> 0 THEN coalesce(
                   arg_min(lower + (bound - lower) * (0.95 * observed - below) / (n - below), bound)
                       FILTER (isfinite(bound) AND n >= 0.95 * observed),
                   max(bound) FILTER (isfinite(bound))) END AS p95
        FROM (SELECT *, coalesce(lag(bound) OVER upwards, 0) AS lower,
                     coalesce(lag(n) OVER upwards, 0) AS below,
                     sum(if(isinf(bound), n, 0)) OVER (PARTITION BY {key}) AS observed
              FROM {buckets}
              WINDOW upwards AS (PARTITION BY {key} ORDER BY bound))
        GROUP BY {key}, observed)"""
