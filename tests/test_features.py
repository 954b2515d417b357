"""Test feature values against hand-computed results and pandas, and feature table persistence."""

import logging

import pandas as pd
import pytest

from tests import made_up
from tests.expected import assert_matches_sql, assert_same_rows
from tests.made_up import make_sale
from tests.sizes import as_if_huge, parametrize_by_size
from tillwatch.operators import trailing_hour
from tillwatch.operators.slices import SLICE
from tillwatch.plans import features
from tillwatch.schemas import FEATURE_SCHEMA
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs


def _sale(
    transaction_id,
    cashier_id,
    minute,
    void_count,
    no_sale_count,
    item_count,
    weight_variance,
):
    measures = {
        "void_count": void_count,
        "no_sale_count": no_sale_count,
        "item_count": item_count,
    }
    return make_sale(
        transaction_id, cashier_id, minute, weight_variance=weight_variance, **measures
    )


def test_features_match_hand_computed_values(spark, tmp_path):
    sales = [
        _sale("first", "A", 0, 1, 0, 4, 10.0),
        _sale("tie 1", "A", 30, 2, 1, 4, 20.0),
        _sale("tie 2", "A", 30, 4, 0, 0, 30.0),
        _sale("an hour after the first", "A", 60, 8, 1, 2, 40.0),
        _sale("unmeasured", "A", 180, None, 0, 5, None),
        _sale("timeless", "A", 0, 16, 1, 4, None) | {"txn_ts": None},
        _sale("lone", "B", 0, 1, 0, 2, 7.0),
        _sale("nobody's", None, 0, 1, 0, -2, 7.0),
    ]
    expected = {
        "first": (1, 0, 0.0, 0.25, -1.161895),
        "tie 1": (3, 1, 0.5, 0.5, -0.387298),
        "tie 2": (7, 1, 1 / 3, 0.0, 0.387298),
        "an hour after the first": (14, 2, 2 / 3, 4.0, 1.161895),
        "unmeasured": (None, 0, 0.0, None, 0.0),
        "timeless": (None, None, None, 4.0, 0.0),
        "lone": (1, 0, 0.0, 0.5, 0.0),
        "nobody's": (None, None, None, 0.0, 0.0),
    }
    made_up.write_table(tmp_path, "till_transactions", sales + sales[:3])
    rows = features.build_feature_store(spark, tmp_path).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row[-5:] == pytest.approx(expected[row.transaction_id], abs=1e-6)


@parametrize_by_size
def test_trailing_hour_matches_pandas_rolling(spark, small_shop, sized):
    spark = sized(spark)
    features_pdf = features.build_feature_store(spark, small_shop).toArrow().to_pandas()
    valid_pdf = features_pdf.dropna(subset=["cashier_id", "txn_ts"])
    valid_pdf = valid_pdf.sort_values(["cashier_id", "txn_ts", "transaction_id"])
    rolling_counts = valid_pdf.groupby("cashier_id").rolling("1h", on="txn_ts")[
        ["void_count", "no_sale_count"]
    ]
    for name, expected in rolling_counts.sum().items():
        pd.testing.assert_series_equal(
            valid_pdf[f"rolling_{name}"], expected, check_index=False, check_names=False
        )


@pytest.mark.parametrize("all_peers", [False, True])
def test_overlap_rows_for_hot_timestamp_are_distributed_across_slices(
    spark, tmp_path, all_peers
):
    made_up.write_table(
        tmp_path, "till_transactions", [make_sale(f"T{n}") for n in range(3000)]
    )
    skewed_df = read_table(as_if_huge(spark), tmp_path, "till_transactions")
    timestamped_df, slices = trailing_hour._slice_timed_sales(skewed_df, all_peers)
    sliced_df = slices.divide(
        timestamped_df,
        visitors=trailing_hour._build_overlap_rows(timestamped_df, slices, all_peers),
    )
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE).count().collect()) < 3000 / 2.5
    )

    rows = trailing_hour.with_trailing_hour(skewed_df, all_peers=all_peers).collect()
    counts = sorted(row.rolling_txn_count for row in rows)
    assert counts == ([3000] * 3000 if all_peers else list(range(1, 3001)))


def test_rebuild_overwrites_feature_table_and_baselines(
    spark, odd_shop, tiny_shop, tmp_path
):
    features.build_feature_store(spark, tiny_shop, tmp_path)
    features.build_feature_store(spark, odd_shop, tmp_path)
    outputs = Outputs(spark, tmp_path)
    assert_matches_sql(
        "build_feature_store", outputs.snapshot("features").read(), odd_shop
    )
    baselines_df = outputs.snapshot("cashier_baselines").read()
    assert_matches_sql("cashier_weight_baselines", baselines_df, odd_shop)


def test_serving_uses_stored_baselines_without_history(spark, odd_shop, tmp_path):
    features.cashier_weight_baselines(spark, odd_shop, tmp_path)
    made_up.write_table(tmp_path, "score_requests", made_up.requests())
    expected_df = features.request_feature_vectors(spark, odd_shop)
    assert_same_rows(features.request_feature_vectors(spark, tmp_path), expected_df)


def test_missing_measure_column_defaults_to_zero_and_logs_warning(
    spark, tmp_path, caplog
):
    made_up.write_table(
        tmp_path, "till_transactions", [make_sale("T")], without=("void_count",)
    )
    with caplog.at_level(logging.WARNING):
        [row] = features.build_feature_store(spark, tmp_path).collect()
    assert (row.void_count, row.rolling_void_count) == (0, 0)
    assert "void_count is absent" in caplog.text


def test_legacy_export_writes_csv_header_and_warns_of_missing_zscore(
    spark, tmp_path, caplog
):
    made_up.write_table(tmp_path, "till_transactions", [make_sale("T")])
    with caplog.at_level(logging.WARNING):
        features.feature_table_parity(spark, tmp_path, tmp_path)
    files = list(tmp_path.glob("legacy_features_csv/*/*.csv"))
    header = ",".join(FEATURE_SCHEMA.names).replace("txn_ts", "timestamp")
    assert {file.read_text().splitlines()[0] for file in files} == {header}
    assert "weight_variance_zscore is absent" in caplog.text


@parametrize_by_size
def test_past_only_zscores_are_numerically_stable_for_large_values(
    spark, tmp_path, sized
):
    spark = sized(spark)
    weights = [1e9 + n % 7 for n in range(100)]
    sales = [
        make_sale(f"T{n:03}", minute=n, weight_variance=weight)
        for n, weight in enumerate(weights)
    ]
    made_up.write_table(tmp_path, "till_transactions", sales)
    last_row = max(features.past_only_weight_zscores(spark, tmp_path).collect())
    prior_weights = pd.Series(weights[:-1]) - 1e9
    expected = (weights[-1] - 1e9 - prior_weights.mean()) / prior_weights.std()
    assert last_row.weight_variance_zscore == pytest.approx(expected, abs=1e-12)
