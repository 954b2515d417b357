"""Small edge-case tests for the jobs, with hand-computed results. All data is synthetic."""

import json
import math
from datetime import timedelta

import pytest

from tests import made_up
from tests.made_up import HOUR, MINUTE, START, TICK, make_sale
from tillwatch.jobs import JOBS
from tillwatch.operators import counters

LOW = "Low Risk"
MEDIUM = "Medium Risk"
HIGH = "High Risk"
SECOND = timedelta(seconds=1)

# The serving model scores 85 if rolling_void_count >= 3, else 15. The candidate always scores 53.
_SPLIT = {
    "feature": "rolling_void_count",
    "threshold": 3.0,
    "left_node": 1,
    "right_node": 2,
}
_TREES = [
    (1, "boosted", [_SPLIT, {"leaf_value": -40.0}, {"leaf_value": 40.0}]),
    (2, "boosted", [{"leaf_value": 0.0}]),
    *((run_id, "forest", [{"leaf_size": 256}]) for run_id in (1, 2)),
]

# Only c's window has three voids: d's excludes a (exactly one hour earlier), and b adds none.
SALES = [
    make_sale("a", "A", 0, void_count=2),
    make_sale("b", "A", 30, void_count=0),
    make_sale("c", "A", 59, is_fraud=1, total_amount=math.nan),
    make_sale("d", "A", 60, is_fraud=None),
    make_sale("e", "B", 60),
]
INPUT_TABLES = {
    "till_transactions": [*SALES, SALES[0]],
    "training_runs": [
        {
            "run_id": 1,
            "started_at": START,
            "stage": "Production",
            "forest_offset": -0.5,
        },
        {"run_id": 2, "started_at": START, "stage": "Staging", "forest_offset": -0.4},
    ],
    "model_trees": [
        dict(zip(("tree_id", "run_id", "model_kind", "nodes"), (tree_id, *tree)))
        for tree_id, tree in enumerate(_TREES)
    ],
}


def _make_holdout_scores(*rows: tuple) -> dict:
    columns = ("transaction_id", "is_fraud", "fraud_prob", "anomaly_score")
    return {
        "holdout_scores": [{"run_id": 1, **dict(zip(columns, row))} for row in rows]
    }


def _make_request(request_id: int, offset: timedelta, **overrides) -> dict:
    body = json.dumps(made_up.to_file_record(make_sale(f"r{request_id}")) | overrides)
    return {
        "request_id": request_id,
        "received_at": START + offset,
        "request_body": body,
    }


def _make_arrival(arrival_id: int, offset: timedelta, row: dict) -> dict:
    return {"arrival_id": arrival_id, "arrived_at": START + offset, **row}


def _samples(metric: str, **series: dict[int, float]) -> dict:
    rows = [
        {"instance_id": "i", "metric_name": metric, "series_label": label}
        | {"scraped_at": START + second * SECOND, "counter_value": value}
        for label, values in series.items()
        for second, value in values.items()
    ]
    return {"metric_samples": rows}


def _make_service_calls(*calls: dict) -> dict:
    defaults = {
        "called_at": START,
        "logged_at": START,
        "route": "/v1/predict",
        "http_status": 200,
    }
    return {
        "service_calls": [
            defaults | {"call_id": n} | call for n, call in enumerate(calls)
        ]
        * 2
    }


LIVE_FEED = [
    _make_arrival(1, 0 * MINUTE, make_sale("x", "C", 0, void_count=2, no_sale_count=1)),
    _make_arrival(2, 20 * MINUTE, make_sale("y", "C", 10)),
]
REQUESTS = [
    _make_request(request_id, offset, cashier_id="C", rolling_void_count=0.5)
    for request_id, offset in enumerate(
        (-TICK, 20 * MINUTE - TICK, 20 * MINUTE, HOUR, 70 * MINUTE)
    )
]
HOLDOUT_SCORES = _make_holdout_scores(
    ("p", 1, 1.0, -0.5), ("q", 1, 0.5, 0.0), ("r", 0, 0.0, 0.5), ("s", None, 1.0, -0.5)
)

CASES = {
    "classification_report": (
        HOLDOUT_SCORES,
        [
            (1, "0", 1 / 2, 1, 2 / 3, 1, 2 / 3),
            (1, "1", 1, 1 / 2, 2 / 3, 2, 2 / 3),
            (1, "macro avg", 3 / 4, 3 / 4, 2 / 3, 3, 2 / 3),
            (1, "weighted avg", 5 / 6, 2 / 3, 2 / 3, 3, 2 / 3),
        ],
    ),
    # p (fraud) scores the weight and q scores 100 - weight. They tie at 50; exactly 80 is no alert.
    "blend_weight_sweep": (
        _make_holdout_scores(("p", 1, 1.0, 0.5), ("q", 0, 0.0, -0.5)),
        [
            (
                1,
                weight_pct,
                1 if weight_pct > 50 else 0.5,
                int(not 20 <= weight_pct <= 80),
                int(weight_pct > 80),
            )
            for weight_pct in range(0, 101, 10)
        ],
    ),
    "integrity_histogram": (
        HOLDOUT_SCORES,
        [
            *(
                (1, 0, start, int(start == 90), int(start == 90))
                for start in range(0, 100, 10)
            ),
            *(
                (1, 1, start, int(start in (0, 50)), (start in (0, 50)) / 2)
                for start in range(0, 100, 10)
            ),
        ],
    ),
    "lowest_integrity_cases": (
        HOLDOUT_SCORES,
        [(1, 1, "p", 1, 1, 1, 0, 2), (1, 2, "s", None, 1, 1, 0, 2)],
    ),
    "anomaly_scaling_gap": (
        _make_holdout_scores(("p", 1, 1.0, 0.25), ("q", 0, 0.0, 0.5)),
        [(1, HIGH, MEDIUM, 1, 1, 22.5), (1, LOW, LOW, 1, 0, 0)],
    ),
    "flag_fraud_patterns": (
        {
            "till_transactions": [
                make_sale("a", weight_variance=500.0, total_amount=20.0),
                make_sale("b", weight_variance=math.inf, total_amount=20.0),
                make_sale(
                    "c",
                    no_sale_count=1,
                    void_count=3,
                    item_count=5,
                    total_amount=5000.0,
                ),
                make_sale("d", no_sale_count=1, void_count=3, item_count=6),
                make_sale("e", item_count=299, total_amount=math.nan),
            ]
        },
        [("a", "A", START, True, False, False), ("c", "A", START, False, True, True)],
    ),
    "preview_split_sizes": (
        {
            "till_transactions": [
                make_sale(f"T{n}", minute=n, is_fraud=label)
                for n, label in enumerate([*[1] * 5, *[0] * 10, None, 0, 0, 0, 1])
            ]
        },
        [
            ("live", 4, 1, 3, 3),
            ("test", 3, 1, 2, 2),
            ("train", 12, 4, 8, 2),
            ("unlabelled", 1, 0, 0, None),
        ],
    ),
    "weighted_training_matrix": (
        INPUT_TABLES,
        [
            ("a", 0, [4, 50, 2, 0, 2, 2, 0, 0.5, 0], 1),
            ("b", 0, [4, 50, 0, 0, 2, 2, 0, 0, 0], 1),
            ("c", 1, [4, 0, 1, 0, 2, 3, 0, 0.25, 0], 3),
            ("e", 0, [4, 50, 1, 0, 2, 1, 0, 0.25, 0], 1),
        ],
    ),
    "rescore_history": (
        INPUT_TABLES,
        sorted(
            [
                *(
                    (transaction_id, 1, 0, 0, 15, LOW, "Log only")
                    for transaction_id in "abde"
                ),
                ("c", 1, 1, 0, 85, HIGH, "Trigger Alert"),
            ]
        ),
    ),
    "least_trusted_cashiers": (
        INPUT_TABLES,
        [("A", 4, 0, 1, 67.5, 15, 1), ("B", 1, 0, 0, 85, 85, 2)],
    ),
    "risk_tier_outcomes": (
        INPUT_TABLES,
        [(START.date(), HIGH, 1, 1, 0, 0, 1), (START.date(), LOW, 4, 0, 3, 200, 0)],
    ),
    "compare_candidate_with_serving": (
        INPUT_TABLES,
        [(HIGH, MEDIUM, 1, 1, 32), (LOW, MEDIUM, 4, 0, 38)],
    ),
    "zeroed_rolling_input_impact": (
        INPUT_TABLES,
        [(HIGH, LOW, 1, 1, 70), (LOW, LOW, 4, 0, 0)],
    ),
    "validate_score_requests": (
        {
            "score_requests": [
                _make_request(0, TICK, item_count="3.0"),
                _make_request(
                    1, TICK, transaction_id=7, rolling_void_count=None, item_count=2**31
                ),
            ]
        },
        [
            (0, "r0", True, []),
            (1, None, False, ["item_count", "rolling_void_count", "transaction_id"]),
        ],
    ),
    "point_in_time_feature_lookup": (
        {"score_requests": REQUESTS, "live_transactions": LIVE_FEED},
        [(0, 0, 0, 0), (1, 1, 2, 1), (2, 2, 3, 0.5), (3, 1, 1, 0), (4, 0, 0, 0)],
    ),
    # Stored features cover the hour ending at the latest sale and expire one hour after that sale.
    "serve_from_feature_store": (
        INPUT_TABLES | {"score_requests": REQUESTS, "live_transactions": LIVE_FEED},
        [
            (0, None, False, 0.5, 0, 15, LOW),
            (1, START, True, 2, 1, 15, LOW),
            *(
                (request_id, START + 10 * MINUTE, True, 3, 0.5, 85, HIGH)
                for request_id in (2, 3)
            ),
            (4, START + 10 * MINUTE, False, 0.5, 0, 15, LOW),
        ],
    ),
    # A correction removes x's voids from y's window; a late-arriving sale adds a third void to z's.
    "reconcile_live_alerts": (
        INPUT_TABLES
        | {
            "live_transactions": [
                *LIVE_FEED,
                _make_arrival(3, 9 * HOUR, make_sale("x", "C", 0, void_count=0)),
                _make_arrival(4, 70 * MINUTE, make_sale("z", "B", 70)),
                _make_arrival(5, 9 * HOUR, make_sale("late", "B", 65)),
            ]
        },
        [
            ("late", None, 15, "none"),
            ("x", 15, 15, "none"),
            ("y", 85, 15, "withdrawn"),
            ("z", 15, 85, "raised"),
        ],
    ),
    # The first counter resets. The cumulative bucket counts are 10 and 20, so p95 (rank 19)
    # interpolates to 0.1 + 0.9 * 0.4.
    "scraped_latency_p95": (
        _samples(
            counters.LATENCY_BUCKETS_METRIC,
            **{"0.1": {1: 50, 5: 10}, "0.5": {1: 0, 5: 20}, "+Inf": {1: 7, 5: 27}},
        ),
        [(START + second * SECOND, 20, 0.46) for second in range(5, 305, 5)],
    ),
    "scraped_score_heatmap": (
        _samples(
            counters.SCORE_BUCKETS_METRIC,
            **{"20.0": {1: 90, 5: 30}, "100.0": {1: 0, 5: 90}},
        ),
        [
            (START + second * SECOND, *rates)
            for second in range(5, 305, 5)
            for rates in (("100.0", 0.3, 0.2), ("20.0", 0.1, 0.1))
        ],
    ),
    "scraped_risk_level_totals": (
        _samples(
            counters.PREDICTIONS_METRIC,
            low={0: 4, 5: 7, 10: math.nan, 15: 2},
            high={0: 3, 5: 3},
        ),
        [("high", 3, 0, 3, 0.25), ("low", 2, 1, 9, 0.75)],
    ),
    # The second-to-last sample is a year old.
    "refresh_dashboard": (
        _samples(
            counters.REQUESTS_METRIC,
            ok={-40_000_000: 0, -32_000_000: 100, 0: 220},
            new={0: 9},
        ),
        [
            ("latency_p95", "all", None),
            ("throughput", "new", 0),
            ("throughput", "ok", 2),
        ],
    ),
    "scoring_outcome_totals": (
        _make_service_calls(
            {"fraud_prob": 0.5, "anomaly_score": 0.0},
            *[{"http_status": 422}] * 2,
            {"route": "/"},
        ),
        [
            (START.date(), False, 422, None, None, 2),
            (START.date(), True, 200, MEDIUM, "Flag for Dashboard", 1),
        ],
    ),
    # One slow call in 20 meets the latency target; one in 19 breaches it.
    "latency_breach_periods": (
        _make_service_calls(
            *({"latency_ms": 99.0 if n else 100.0} for n in range(20)),
            *(
                {"latency_ms": 0.0 if n else 100.0, "called_at": START + 5 * MINUTE}
                for n in range(19)
            ),
        ),
        [(START + 5 * MINUTE, START + 10 * MINUTE, 19, 1, 10)],
    ),
}


def _rows(spark, data_dir, job: str, tables: dict) -> list[tuple]:
    for name, rows in tables.items():
        made_up.write_table(data_dir, name, rows)
    return [
        tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(JOBS[job](spark, data_dir).collect())
    ]


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(spark, tmp_path, job):
    tables, expected = CASES[job]
    assert _rows(spark, tmp_path, job, tables) == expected


def test_drift_is_max_cdf_gap_including_left_limits(spark, tmp_path):
    requests = [
        _make_request(0, TICK, void_count=2),
        _make_request(1, TICK, void_count=5),
    ]
    rows = _rows(
        spark,
        tmp_path,
        "request_drift_report",
        INPUT_TABLES | {"score_requests": requests},
    )
    actual = {feature: stats for _, feature, *stats in rows}
    assert actual["void_count"] == [2, 1, 3.5, 0.8]
    assert actual["item_count"] == [2, 4, 4, 0] and actual["risk_score"] == [
        2,
        29,
        15,
        0.2,
    ]
