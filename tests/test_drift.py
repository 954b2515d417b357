"""Test that the drift report stays exact when it merges values that appear in no request."""

import json
import math

import pytest

from tests import made_up
from tests.expected import assert_matches_sql
from tests.sizes import parametrize_by_size
from tillwatch.operators.slices import Slices
from tillwatch.plans import drift


def _write_input_tables(data_dir, history_amounts: list, request_amounts: list):
    """Write a history (each sale duplicated) and two days of requests with the given amounts."""
    history = [
        made_up.make_sale(f"T{i}", None, total_amount=amount)
        for i, amount in enumerate(history_amounts)
    ]
    sales = [made_up.make_sale("R", total_amount=amount) for amount in request_amounts]
    requests = [
        {
            "request_id": i,
            "received_at": made_up.LIVE_START + i % 2 * 24 * made_up.HOUR,
            "request_body": json.dumps(made_up.to_file_record(sale)),
        }
        for i, sale in enumerate(sales)
    ]
    return made_up.write_tables(
        data_dir, till_transactions=2 * history, score_requests=requests
    )


def test_history_only_values_are_merged_before_slicing(spark, tmp_path, monkeypatch):
    row_counts = []

    def spy_on_slices(df, keys, order):
        row_counts.append(df.count())
        return Slices(df, keys, order)

    monkeypatch.setattr(drift, "Slices", spy_on_slices)
    data_dir = _write_input_tables(
        tmp_path, [7 + i / 1e6 for i in range(3000)], [7.0005, 7.0021234]
    )
    assert_matches_sql(
        "request_drift_report", drift.request_drift_report(spark, data_dir), data_dir
    )
    assert max(row_counts) < 50


@parametrize_by_size
def test_ties_bucket_boundaries_and_extreme_values(spark, tmp_path, sized):
    near_zero = [
        -0.001,
        -0.0004,
        -1e-9,
        -1e-12,
        -0.0,
        0.0,
        1e-9,
        0.0004,
        0.000999999,
        0.001,
    ]
    history_amounts = [
        *near_zero,
        0.0004,
        5.0001,
        5.0003,
        -1e20,
        1e17,
        1e20,
        None,
        math.nan,
        math.inf,
    ]
    request_amounts = [-0.0004, -1e-10, 0.0004, 0.0004, 0.001, 5.0002, 3.0, -1e18, 1e18]
    data_dir = _write_input_tables(tmp_path, history_amounts, request_amounts)
    assert_matches_sql(
        "request_drift_report",
        drift.request_drift_report(sized(spark), data_dir),
        data_dir,
    )


@pytest.mark.parametrize("learned, asked", [([], [1.0, 2.0]), ([1.0], [])])
def test_empty_history_or_requests(spark, tmp_path, learned, asked):
    data_dir = _write_input_tables(tmp_path, learned, asked)
    assert_matches_sql(
        "request_drift_report", drift.request_drift_report(spark, data_dir), data_dir
    )
