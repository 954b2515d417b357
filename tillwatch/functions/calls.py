"""Column expressions for the scoring service's access log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillwatch.functions.numbers import round_float, is_finite
from tillwatch.functions.risk import serving_risk_score

SCORING_ROUTE = "/v1/predict"
HTTP_OK = 200


def has_latency() -> Column:
    """Return true if the call has a finite, non-negative latency."""
    return is_finite("latency_ms") & (col("latency_ms") >= 0)


def was_scored() -> Column:
    """Return true if the call succeeded and both model outputs were logged."""
    return (
        (col("http_status") == HTTP_OK)
        & is_finite("fraud_prob")
        & is_finite("anomaly_score")
    )


def logged_risk_score() -> Column:
    """Return the call's risk score, or null if it was not scored.

    Logged outputs have low precision, so many scores fall exactly on a boundary. Rounding to nine
    decimal places removes the floating-point error that would push them to either side.
    """
    score = serving_risk_score(col("fraud_prob"), col("anomaly_score"))
    return when(was_scored(), round_float(score, 9))
