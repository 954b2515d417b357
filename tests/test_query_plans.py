"""Check the physical plan properties that keep the jobs fast on large tables."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from tests.expected import assert_same_rows
from tests.sizes import as_if_huge
from tillwatch.jobs import JOBS
from tillwatch.operators.arrivals import get_latest_arrivals
from tillwatch.operators.features import feature_table
from tillwatch.operators.lookups import Lookup
from tillwatch.plans import monitoring
from tillwatch.scratch import materialize
from tillwatch.sources.catalog import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_feature_table_uses_one_scan_one_shuffle_and_one_sort(
    spark, tiny_shop, plan_of
):
    plan = plan_of(feature_table(read_table(spark, tiny_shop, "till_transactions")))
    assert [plan.count(op) for op in ("FileScan", "Exchange", "Sort [", "Join")] == [
        1,
        1,
        1,
        0,
    ]


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_shop, plan_of):
    plan = plan_of(JOBS["approx_latency_percentiles"](spark, tiny_shop), "formatted")
    assert "EqualTo(route,/v1/predict)" in plan and "fraud_prob" not in plan


def test_arrivals_are_partially_deduplicated_before_shuffle(spark, tiny_shop, plan_of):
    plan = plan_of(
        get_latest_arrivals(read_table(spark, tiny_shop, "live_transactions"))
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "job",
    [
        "renumber_transactions",
        "rolling_hour_all_peers",
        "past_only_weight_zscores",
        "online_offline_feature_gap",
        "precision_recall_curve",
        "integrity_summary_by_class",
        "scraped_request_rate",
    ],
)
def test_no_unpartitioned_window_and_no_cross_join(spark, tiny_shop, plan_of, job):
    spark = as_if_huge(spark)
    plan = plan_of(JOBS[job](spark, tiny_shop))
    assert not any(op in plan for op in ("SinglePartition", "Cartesian", "NestedLoop"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_salts_only_hot_keys(spark, plan_of, how):
    spark = as_if_huge(spark)
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(300).withColumn("key", key)
    lookup_df = spark.range(200).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    lookup = Lookup(lookup_df, "key")
    joined_df = lookup.join(skewed_df, how)
    assert re.search(r"SortMergeJoin \[key#\d+L, _salt", plan_of(joined_df))
    assert dict(lookup._hot_keys(skewed_df).collect()) == {7: 6, None: 6}
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_sliced_feature_table_scans_full_history_once(spark, tiny_shop, plan_of):
    history_df = read_table(as_if_huge(spark), tiny_shop, "till_transactions")
    plan = plan_of(feature_table(history_df), "formatted")
    scans = [op for op in plan.split("\n\n") if "ReadSchema" in op]
    assert len(scans) > 1 and sum("In(cashier_id" not in scan for scan in scans) == 1


def test_dashboard_pushes_down_time_and_instance_filters(
    spark, tiny_shop, plan_of, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(monitoring, "materialize", materialize_spy)
    monitoring.refresh_dashboard(spark, tiny_shop)
    recent, *older = (
        op for plan in plans for op in plan.split("\n\n") if "metric_samples" in op
    )
    assert "GreaterThan(scraped_at,2025" in recent
    assert all(re.search(r"(In|EqualTo)\(instance_id", scan) for scan in older)
