"""Builders for small input tables that cover edge cases. All data is synthetic."""

import json
import math
import os
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schemas import FILE_FIELDS, MODEL_INPUTS, TABLE_SCHEMAS

# 30 minutes before the spring-forward DST transition in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)
LIVE_START = datetime(2025, 4, 4, 21)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

HOT_KEY_CASHIER = "SELF"
_CSV_QUOTING_EDGE_CASES = [
    'x,"y"',
    '""',
    '"',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\\",
    "#x",
    " ",
    "\t",
]
_EDGE_CASE_CASHIERS = [
    None,
    None,
    "",
    " A",
    "a",
    "Å",
    "😀",
    "Ａ",
    "L" * 600,
    *_CSV_QUOTING_EDGE_CASES,
]
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def write_table(
    data_dir: Path, name: str, rows: list[dict], without: tuple = ()
) -> Path:
    """Append ``rows`` to an input table as a new Parquet file and return ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / ".arriving"
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
    pq.write_table(arrow_table.drop_columns(list(without)), staging_path)
    # Streaming file sources process files in modification time order.
    os.utime(staging_path, (file_index + 1e9, file_index + 1e9))
    staging_path.rename(table_dir / f"delivery-{file_index:03}.parquet")
    return data_dir


def make_sale(
    transaction_id: str, cashier_id: str | None = "A", minute: float = 0, **overrides
) -> dict:
    """Build a sale with default values, timestamped ``minute`` minutes after ``START``."""
    return {
        "transaction_id": transaction_id,
        "cashier_id": cashier_id,
        "txn_ts": START + minute * MINUTE,
        "item_count": 4,
        "total_amount": 50.0,
        "void_count": 1,
        "no_sale_count": 0,
        "weight_variance": 2.0,
        "is_fraud": 0,
    } | overrides


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_sale(rng: Random, transaction_id: str, start: datetime) -> dict:
    cashier_id = _maybe_edge_case(
        rng, rng.choice([HOT_KEY_CASHIER] * 3 + list("ABS")), _EDGE_CASE_CASHIERS, 0.2
    )
    # Ten-minute steps produce tied timestamps and gaps of exactly one hour.
    txn_ts = (
        start
        + 10 * rng.randrange(36) * MINUTE
        + _maybe_edge_case(rng, 0, [-1, 1]) * TICK
    )
    txn_ts = _maybe_edge_case(rng, txn_ts, [start + HOUR], 0.3)
    is_fraud = rng.random() < 0.15
    weight_variance = round(rng.uniform(490, 900) if is_fraud else rng.gauss(0, 5), 2)
    amount = round(rng.uniform(1, 22 if is_fraud else 400), 2)
    return {
        "transaction_id": transaction_id,
        "cashier_id": cashier_id,
        "txn_ts": _maybe_edge_case(
            rng, txn_ts, [None, None, datetime(1969, 12, 31, 23, 59, 59, 5)]
        ),
        "item_count": _maybe_edge_case(
            rng, rng.randrange(1, 9), [None, 0, -3, 300, -(2**31)]
        ),
        "total_amount": _maybe_edge_case(
            rng, amount, [*_NON_FINITE_VALUES, -7.5, 20.0, 5000.0, 1e12]
        ),
        "void_count": _maybe_edge_case(
            rng, rng.randrange(5), [None, None, -1, 2**31 - 1], 0.2
        ),
        "no_sale_count": _maybe_edge_case(rng, rng.randrange(2), [None], 0.2),
        "weight_variance": _maybe_edge_case(
            rng, 0.1 if cashier_id == "S" else weight_variance, _NON_FINITE_VALUES
        ),
        "is_fraud": _maybe_edge_case(rng, int(is_fraud), [None, None, 2]),
    }


def history(size: int = 500) -> list[dict]:
    """Generate sales skewed by cashier and timestamp; about a third are duplicates of one sale."""
    rng = Random(1)
    sales = [_random_sale(rng, f"T{i}", START) for i in range(size)]
    sales += [
        make_sale("", "one sale only"),
        make_sale("😀", HOT_KEY_CASHIER, 60),
        make_sale("Ａ", HOT_KEY_CASHIER, 60),
    ]
    sales += rng.sample(sales, size // 10) + [
        make_sale("copied", HOT_KEY_CASHIER, 90)
    ] * (size // 2)
    rng.shuffle(sales)
    return sales


def arrivals(size: int = 400) -> list[dict]:
    """Generate the live feed in arrival order, with early, late, duplicate and corrected sales."""
    rng = Random(2)
    delays = [
        -2 * HOUR,
        0 * HOUR,
        TICK,
        10 * MINUTE,
        40 * MINUTE,
        HOUR,
        HOUR + TICK,
        30 * HOUR,
    ]
    sales = [
        _random_sale(rng, f"L{rng.randrange(size)}", LIVE_START) for _ in range(size)
    ]
    sales += [_random_sale(rng, f"T{i}", START) for i in range(20)]
    sales += [make_sale("", "newcomer"), *history()[:10], *rng.sample(sales, size // 5)]
    feed = [
        {
            "arrival_id": arrival_id,
            "arrived_at": (s["txn_ts"] or START) + rng.choice(delays),
            **s,
        }
        for arrival_id, s in zip(rng.sample(range(len(sales)), len(sales)), sales)
    ]
    return sorted(
        feed, key=lambda arrival: (arrival["arrived_at"], arrival["arrival_id"])
    )


def to_file_record(row: dict) -> dict:
    """Convert a sale to the record format used in CSV and JSON files."""
    record = {field: row[name] for name, field in FILE_FIELDS.items()}
    return record | {"timestamp": row["txn_ts"] and str(row["txn_ts"])}


def _make_corrupt_record(rng: Random, row: dict) -> dict:
    record = to_file_record(row)
    field = rng.choice([*record, "rolling_void_count", "rolling_no_sale_rate"])
    edge_cases = [
        None,
        "7",
        "7.0",
        "7.5",
        "1,5",
        7.0,
        7.5,
        2**31,
        True,
        [],
        {"a": 1},
        "",
        "null",
    ]
    if rng.random() < 0.3:
        record[field] = rng.choice(edge_cases)
    elif rng.random() < 0.1:
        record.pop(field, None)
    return record


def requests() -> list[dict]:
    rng = Random(3)
    rows = []
    for request_id, arrival in enumerate(arrivals()):
        body = json.dumps(
            _make_corrupt_record(rng, arrival), ensure_ascii=request_id % 2
        )
        body = _maybe_edge_case(
            rng, body, [None, "", body[:-3], f"[{body}]", body + body, "7", "{}"]
        )
        received_at = arrival["arrived_at"]
        rows.append(
            {"request_id": request_id, "received_at": received_at, "request_body": body}
        )
    return rows


def live_files() -> list[dict]:
    rng, feed = Random(4), arrivals()
    records = [
        _maybe_edge_case(rng, _make_corrupt_record(rng, row), [None, 7, "{}", []])
        for row in feed
    ]
    texts = [json.dumps(records[start::6], indent=2) for start in range(6)]
    texts += [
        texts[0],
        texts[1][:-1],
        None,
        "",
        "[]",
        json.dumps(to_file_record(feed[0])),
    ]
    return [
        {"file_name": f"file-{i}", "landed_at": START + i * HOUR, "file_text": text}
        for i, text in enumerate(texts)
    ]


def export_lines() -> list[dict]:
    rng = Random(5)
    fields = list(FILE_FIELDS.values())
    edge_cases = [
        "",
        '""',
        "NaN",
        "-inf",
        "3.0",
        "3.5",
        "1e3",
        " 3",
        '"3"',
        '"1,5"',
        '"open',
    ]
    edge_cases += [
        "2147483648",
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01",
        '"a""b"',
    ]
    headers = {
        "plain": fields,
        "turned": fields[::-1],
        "short": fields[:-3],
        "no id": fields[1:],
    }
    rows = []
    for name, header in (headers | {"headless": fields}).items():
        lines = [",".join(header)]
        for i in range(60):
            record = to_file_record(make_sale(f"E{i}", minute=i + 0.001))
            line = ",".join(
                _maybe_edge_case(rng, str(record[field]), edge_cases)
                for field in header
            )
            lines.append(
                _maybe_edge_case(
                    rng, line, ["", "# note", lines[0], line[:9], line + ","]
                )
            )
        line_ending = "\r" if name == "turned" else ""
        rows += [
            {"file_name": name, "line_no": i, "line_text": line + line_ending}
            for i, line in enumerate(lines, start=2 if name == "headless" else 1)
        ]
    return rows


def service_calls(size: int = 600) -> list[dict]:
    """Generate access log records ordered by ``logged_at``."""
    rng, rows = Random(6), []
    for call_id in range(size):
        called_at = START + timedelta(seconds=2.5 * rng.randrange(6000))
        delay = _maybe_edge_case(rng, TICK, [HOUR, HOUR + TICK, 50 * HOUR, -3 * HOUR])
        latency = _maybe_edge_case(
            rng, rng.uniform(0, 102), [*_NON_FINITE_VALUES, -1.0, 25.0, 100.0, 4000.0]
        )
        rows.append(
            {
                "call_id": call_id,
                "called_at": called_at,
                "logged_at": called_at + delay,
                "instance_id": rng.choice("ij"),
                "route": _maybe_edge_case(rng, "/v1/predict", [None, "/metrics"]),
                "http_status": _maybe_edge_case(rng, 200, [None, 422, 500]),
                "latency_ms": latency,
                "transaction_id": _maybe_edge_case(rng, f"S{call_id}", [None]),
                "cashier_id": rng.choice(_EDGE_CASE_CASHIERS),
                "fraud_prob": _maybe_edge_case(
                    rng, rng.randrange(11) / 10, _NON_FINITE_VALUES
                ),
                "anomaly_score": _maybe_edge_case(
                    rng, rng.randrange(-6, 7) / 10, _NON_FINITE_VALUES
                ),
            }
        )
    rows += rng.sample(rows, size // 10) + rows[:1] * (size // 2)
    return sorted(rows, key=lambda call: call["logged_at"])


def metric_samples() -> list[dict]:
    rng, rows = Random(7), []
    labels = {
        "http_requests_total": ["2xx", "5xx"],
        "fraud_predictions_total": ["Low Risk", "High Risk"],
        "http_request_duration_seconds_bucket": ["0.05", "0.1", "1.0", "+Inf", "slow"],
        "risk_score_distribution_bucket": ["0.0", "20.0", "100.0", "+Inf", "1e1"],
    }
    series = [(metric, label) for metric in labels for label in labels[metric]]
    for instance, seconds in {
        "long": range(0, 1200, 10),
        "gone": range(2, 200, 5),
    }.items():
        for metric, label in series:
            count = 0
            for second in seconds:
                count = _maybe_edge_case(rng, count, [0], 0.04) + rng.randrange(4)
                sample = {
                    "instance_id": instance,
                    "metric_name": metric,
                    "series_label": label,
                    "scraped_at": START + 20 * MINUTE + timedelta(seconds=second),
                    "counter_value": _maybe_edge_case(
                        rng, float(count), _NON_FINITE_VALUES
                    ),
                }
                rows += (
                    []
                    if 400 < second < 800
                    else [sample] * _maybe_edge_case(rng, 1, [0, 2])
                )
    return rows


def holdout_scores() -> list[dict]:
    rng = Random(8)
    sizes_by_run = {1: 400, 2: 100, 3: 1, 4: 20, 5: 20, 99: 20}
    overrides_by_run = {4: {"is_fraud": 0}, 5: {"anomaly_score": None}}
    return [
        make_sale(
            f"H{i}", is_fraud=_maybe_edge_case(rng, int(rng.random() < 0.3), [None, 2])
        )
        | {
            "run_id": run_id,
            "fraud_prob": _maybe_edge_case(
                rng, round(rng.random(), 2), [*_NON_FINITE_VALUES, 0.5, 0.0], 0.2
            ),
            "anomaly_score": _maybe_edge_case(
                rng, rng.uniform(-0.6, 0.6), _NON_FINITE_VALUES
            ),
        }
        | overrides_by_run.get(run_id, {})
        for run_id, size in sizes_by_run.items()
        for i in range(size)
    ]


def training_runs() -> list[dict]:
    stages = {
        1: "Production",
        2: "Staging",
        3: "None",
        4: "Production",
        5: "Archived",
        6: "None",
    }
    hyperparams = {
        "tree_count": 6,
        "max_depth": 3,
        "learning_rate": 0.1,
        "contamination": 0.015,
    }
    return [
        {"run_id": run_id, "started_at": START, "stage": stage, **hyperparams}
        | {"imbalance_ratio": 60.0 + run_id, "forest_offset": -0.6 - run_id / 100}
        for run_id, stage in stages.items()
    ]


def model_trees() -> list[dict]:
    rng = Random(9)

    def make_node(node_index: int, kind: str) -> dict:
        if node_index >= 7 and kind == "boosted":
            return {"leaf_value": rng.gauss(0, 1.5)}
        if node_index >= 7:
            return {"leaf_size": rng.choice([1, 2, 3, 200])}
        return {
            "feature": rng.choice(MODEL_INPUTS),
            "threshold": rng.choice([0.3, 2.0, 4.0, 20.0]),
            "left_node": 2 * node_index + 2,
            "right_node": 2 * node_index + 1,
        }

    model_keys = [
        (run_id, kind) for run_id in (1, 2, 4) for kind in ("boosted", "forest")
    ] * 6
    return [
        {"tree_id": tree_id, "run_id": run_id, "model_kind": kind}
        | {"nodes": [make_node(node_index, kind) for node_index in range(15)]}
        for tree_id, (run_id, kind) in enumerate([*model_keys, (5, "boosted")])
    ]


TABLE_BUILDERS = {
    "till_transactions": history,
    "till_export_lines": export_lines,
    "live_transactions": arrivals,
    "live_files": live_files,
    "score_requests": requests,
    "service_calls": service_calls,
    "metric_samples": metric_samples,
    "holdout_scores": holdout_scores,
    "training_runs": training_runs,
    "model_trees": model_trees,
}


def write_tables(data_dir: Path, **overrides: list[dict] | None) -> Path:
    """Write all input tables. ``overrides`` maps a table name to custom rows, or None to skip it."""
    for name, build in TABLE_BUILDERS.items():
        rows = overrides[name] if name in overrides else build()
        if rows is not None:
            write_table(data_dir, name, rows)
    return data_dir
