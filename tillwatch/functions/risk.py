"""Derive risk scores, integrity scores and decisions from the two models' outputs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from tillwatch.functions.numbers import clip_to_unit

# Ensemble weights for known fraud patterns and unexplained anomalies.
CLASSIFIER_WEIGHT = 0.7
ANOMALY_WEIGHT = 0.3


class RiskTier(NamedTuple):
    """A risk level, its action, and the destination table for its sales."""

    level: str
    action: str
    destination: str


# Scores below 50 are low risk, 50 through 80 medium, above 80 high.
MEDIUM_RISK_THRESHOLD = 50
HIGH_RISK_THRESHOLD = 80
LOW = RiskTier("Low Risk", "Log only", "log")
MEDIUM = RiskTier("Medium Risk", "Flag for Dashboard", "dashboard")
HIGH = RiskTier("High Risk", "Trigger Alert", "alerts")
TIERS = (LOW, MEDIUM, HIGH)


def serving_anomaly_risk(anomaly_score: Column) -> Column:
    """Return anomaly risk on a fixed [0, 1] scale, suitable for scoring a single sale."""
    return clip_to_unit(0.5 - anomaly_score)


def batch_anomaly_risk(
    anomaly_score: Column, min_score: Column, max_score: Column
) -> Column:
    """Min-max scale anomaly risk in a batch: 1 for the most anomalous, null if all scores tie."""
    return try_divide(max_score - anomaly_score, max_score - min_score)


def _blend_scores(fraud_prob: Column, anomaly_risk: Column) -> Column:
    return CLASSIFIER_WEIGHT * fraud_prob + ANOMALY_WEIGHT * anomaly_risk


def risk_score(fraud_prob: Column, anomaly_risk: Column) -> Column:
    """Return a risk score from 0 to 100, where higher is riskier."""
    return 100 * _blend_scores(fraud_prob, anomaly_risk)


def serving_risk_score(fraud_prob: Column, anomaly_score: Column) -> Column:
    """Return the risk score used for decisions, based on fixed-scale anomaly risk."""
    return risk_score(fraud_prob, serving_anomaly_risk(anomaly_score))


def integrity_score(fraud_prob: Column, anomaly_risk: Column) -> Column:
    """Return an integrity score from 0 to 100, where higher is more trustworthy."""
    return 100 * (1 - clip_to_unit(_blend_scores(fraud_prob, anomaly_risk)))


def _select_by_tier(score: Column, low: str, medium: str, high: str) -> Column:
    return (
        when(score < MEDIUM_RISK_THRESHOLD, low)
        .when(score <= HIGH_RISK_THRESHOLD, medium)
        .when(score > HIGH_RISK_THRESHOLD, high)
    )


def risk_level(score: Column) -> Column:
    """Map an unrounded risk score to its risk level."""
    return _select_by_tier(score, *(tier.level for tier in TIERS))


def decision_columns(score_col: str = "risk_score") -> dict[str, Column]:
    """Derive ``risk_level`` and ``action`` from the unrounded risk score in ``score_col``."""
    return {
        "risk_level": risk_level(col(score_col)),
        "action": _select_by_tier(col(score_col), *(tier.action for tier in TIERS)),
    }
