"""Tests for risk score, tier and histogram bucket boundaries, and approximate quantile error."""

import math

import pytest
from pyspark.sql.functions import array, lit

from tests.expected import run_sql
from tillwatch.functions import buckets, risk
from tillwatch.plans import evaluation, monitoring
from tillwatch.plans.shared_sql import CALLS, INTEGRITY


def _evaluate(spark, *columns):
    return spark.range(1).select(*columns).first()


@pytest.mark.parametrize(
    "score, level, action",
    [
        (49.999, "Low Risk", "Log only"),
        (50.0, "Medium Risk", "Flag for Dashboard"),
        (80.0, "Medium Risk", "Flag for Dashboard"),
        (80.001, "High Risk", "Trigger Alert"),
        (None, None, None),
    ],
)
def test_risk_tier_boundaries(spark, score, level, action):
    scored_df = spark.range(1).select(lit(score).cast("double").alias("risk_score"))
    assert scored_df.withColumns(risk.decision_columns()).first() == (
        score,
        level,
        action,
    )


def test_risk_score_weights_classifier_higher_and_clips_anomaly_risk(spark):
    outputs = [(1.0, 0.5), (0.0, -0.5), (0.0, -3.0), (0.5, 3.0), (0.5, 0.0)]
    scores = [
        risk.serving_risk_score(lit(prob), lit(anomaly)) for prob, anomaly in outputs
    ]
    assert _evaluate(spark, *scores) == pytest.approx((70, 30, 30, 35, 50))


@pytest.mark.parametrize(
    "counts, observed, expected",
    [
        ((100, 100), 100, 9.5),
        ((90, 100), 100, 15.0),
        ((10, 20), 100, 20.0),
        ((0, 0), 0, None),
    ],
    ids=[
        "in the first bucket",
        "in a later bucket",
        "beyond all bounds",
        "nothing observed",
    ],
)
def test_quantile_from_buckets(spark, counts, observed, expected):
    histogram = array(
        *(buckets.bucket(lit(b), lit(n)) for b, n in zip((10, 20), counts))
    )
    [estimate] = _evaluate(
        spark, buckets.bucket_quantile(histogram, lit(observed), 0.95)
    )
    assert estimate == expected


def _query_sorted_groups(data_dir, sql: str) -> dict[tuple, list[float]]:
    """Run a query and map each row's leading columns to the sorted list in its last column."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: sorted(row[-1]) for row in rows}


def _assert_near_rank(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    min_rank = max(1, math.floor((quantile - error) * len(values)))
    max_rank = min(len(values), math.ceil((quantile + error) * len(values)) + 1)
    assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


@pytest.fixture(scope="module")
def shops(small_shop, odd_shop):
    return {"sample": small_shop, "odd": odd_shop}


parametrize_by_dataset = pytest.mark.parametrize("shop", ["sample", "odd"])


@parametrize_by_dataset
def test_approx_integrity_quartiles(spark, shops, shop):
    groups = _query_sorted_groups(
        shops[shop],
        f"""WITH {INTEGRITY} SELECT run_id, is_fraud, list(integrity_score) FROM integrity
            WHERE is_fraud IN (0, 1) AND integrity_score IS NOT NULL GROUP BY ALL""",
    )
    rows = evaluation.approx_integrity_quartiles(spark, shops[shop]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in rows:
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            _assert_near_rank(estimate, groups[row[:2]], quantile, 0.001)


@parametrize_by_dataset
def test_approx_contamination_cutoff(spark, shops, shop):
    groups = _query_sorted_groups(
        shops[shop],
        """SELECT run_id, list(anomaly_score) FROM holdout_scores
           WHERE isfinite(anomaly_score) GROUP BY ALL""",
    )
    rows = evaluation.approx_contamination_cutoff(spark, shops[shop]).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in rows:
        scores = groups[row[:1]]
        _assert_near_rank(row.cutoff, scores, 0.015, 0.0001)
        assert row.anomalies == sum(score < row.cutoff for score in scores)
        assert row.negative_scores == sum(score < 0 for score in scores)


@parametrize_by_dataset
def test_approx_latency_percentiles(spark, shops, shop):
    groups = _query_sorted_groups(
        shops[shop],
        f"""WITH {CALLS} SELECT instance_id, date_trunc('hour', called_at), list(latency_ms)
            FROM calls WHERE route = '/v1/predict' AND timed GROUP BY ALL""",
    )
    rows = monitoring.approx_latency_percentiles(spark, shops[shop]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in rows:
        for quantile, estimate in {
            0.5: row.p50_ms,
            0.95: row.p95_ms,
            0.99: row.p99_ms,
        }.items():
            _assert_near_rank(estimate, groups[row[:2]], quantile, 0.001)
