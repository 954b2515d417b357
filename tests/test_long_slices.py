"""Slices longer than an hour get their lookback rows without a second scan of the sales."""

from random import Random

import pytest

from tests import made_up
from tests.expected import assert_matches_sql
from tests.sizes import as_if_huge
from tillwatch.functions.times import HOUR
from tillwatch.jobs import JOBS
from tillwatch.operators import trailing_hour
from tillwatch.operators.slices import Slices
from tillwatch.sources.catalog import read_table


@pytest.fixture(scope="module")
def steady_shop(tmp_path_factory):
    """Six days of synthetic sales with tied timestamps, exact one-hour gaps, nulls and duplicates."""
    rng = Random(7)
    sales = [
        made_up.make_sale(
            f"S{i}",
            rng.choice([made_up.HOT_KEY_CASHIER] * 4 + ["A", None]),
            txn_ts=made_up.START + i // 10 * 30 * made_up.MINUTE if i % 7 else None,
            void_count=rng.choice([None, 0, 1, 5]),
            no_sale_count=rng.choice([None, 0, 1]),
            weight_variance=rng.gauss(0, 5),
        )
        for i in range(2880)
    ]
    sales += [*sales[::3], made_up.make_sale("alone", "B"), made_up.make_sale("", "Z")]
    empty_tables = dict.fromkeys(
        ["till_export_lines", "live_files", "live_transactions"], []
    )
    data_dir = tmp_path_factory.mktemp("steady_shop")
    return made_up.write_tables(data_dir, till_transactions=sales, **empty_tables)


def test_sliced_history_is_scanned_and_shuffled_once(spark, steady_shop, capsys):
    history_df = read_table(as_if_huge(spark), steady_shop, "till_transactions")
    trailing_hour.with_trailing_hour(history_df).explain()
    plan = capsys.readouterr().out
    assert [plan.count(operator) for operator in ("FileScan", "Exchange")] == [1, 1]

    _, slices = trailing_hour._slice_timed_sales(history_df, all_peers=False)
    assert slices.has_cuts and not slices.has_cuts_within(HOUR)


@pytest.mark.parametrize(
    "job",
    ["consolidate_sales_history", "build_feature_store", "rolling_hour_all_peers"],
)
def test_rolling_windows_are_complete_across_slice_boundaries(spark, steady_shop, job):
    assert_matches_sql(job, JOBS[job](as_if_huge(spark), steady_shop), steady_shop)


def test_boundary_distance_compares_only_non_null_boundaries_within_a_group(spark):
    rows = [
        (key, position)
        for key in (None, "a")
        for position in [None] * 20 + [*range(30)]
    ]
    df = as_if_huge(spark).createDataFrame(rows, "key string, place long")
    slices = Slices(df, ["key"], ["place"])
    assert slices.has_cuts_within(10) and not slices.has_cuts_within(9)
