"""Test that every deterministic job matches its reference SQL query."""

import pytest

from tests import made_up
from tests.expected import assert_matches_sql, get_reference_sql
from tests.sizes import as_if_huge
from tillwatch.jobs import JOBS

JOBS_WITH_SQL = [job for job in JOBS if get_reference_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, tiny_shop, job):
    assert_matches_sql(job, JOBS[job](spark, tiny_shop), tiny_shop)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(spark, odd_shop, job):
    spark = as_if_huge(spark)
    assert_matches_sql(job, JOBS[job](spark, odd_shop), odd_shop)


@pytest.mark.parametrize(
    "job",
    [
        "profile_transactions",
        "split_history_and_live",
        "rules_against_labels",
        "recalibrate_forest_offset",
        "promote_best_run",
        "refresh_dashboard",
        "risk_score_histogram",
        "stream_score_transactions",
        "stream_throughput",
        "consolidate_sales_history",
        "feed_dashboard_from_scoring",
        "serve_from_feature_store",
        "refresh_cashier_baselines",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    fact_tables = made_up.TABLE_BUILDERS.keys() - {"training_runs", "model_trees"}
    made_up.write_tables(tmp_path, **{name: [] for name in fact_tables})
    assert_matches_sql(job, JOBS[job](spark, tmp_path), tmp_path)
