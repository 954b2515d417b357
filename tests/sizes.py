"""Spark sessions that exercise the small-table or large-table code paths on small test data."""

import pytest
from pyspark.sql import SparkSession

from tillwatch.operators.lookups import MAX_BROADCAST_BYTES
from tillwatch.operators.slices import MIN_SLICE_ROWS


def as_it_is(spark: SparkSession) -> SparkSession:
    return spark


def as_if_huge(spark: SparkSession) -> SparkSession:
    """Return an isolated session that slices even small groups and never broadcasts lookups."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, "10")
    session.conf.set(MAX_BROADCAST_BYTES, "0")
    return session


parametrize_by_size = pytest.mark.parametrize("sized", [as_it_is, as_if_huge])
