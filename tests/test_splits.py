"""Tests that splits and samples are exactly sized, randomized and independent of file layout."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests import made_up
from tests.expected import assert_same_rows, run_sql
from tests.sizes import as_if_huge, parametrize_by_size
from tillwatch.errors import JobError
from tillwatch.operators import splits
from tillwatch.plans import datasets
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs


def _read_distinct_sales(data_dir):
    return run_sql(
        data_dir, "SELECT DISTINCT * FROM till_transactions ORDER BY 1"
    ).to_pandas()


def test_stratified_split_holds_out_random_20_percent_per_class(
    spark, small_shop, tmp_path
):
    split_df = datasets.stratified_train_test_split(spark, small_shop, tmp_path)
    pdf = split_df.toArrow().to_pandas().sort_values("transaction_id")
    labelled_pdf = _read_distinct_sales(small_shop).query("is_fraud in (0, 1)")
    assert list(pdf.transaction_id) == list(labelled_pdf.transaction_id)

    for _, is_test in (pdf.split_side == "test").groupby(pdf.is_fraud):
        assert is_test.sum() == round(len(is_test) / 5)
        assert 0.14 < is_test.iloc[: len(is_test) // 2].mean() < 0.26
    report_rows = (
        Outputs(spark, tmp_path).snapshot("reports/split_sizes").read().collect()
    )
    assert {row[:2]: row[2] for row in report_rows} == Counter(
        zip(pdf.split_side, pdf.is_fraud)
    )


def test_audit_samples_have_exact_sizes_and_are_disjoint(spark, small_shop):
    samples = datasets.disjoint_audit_samples(spark, small_shop).toArrow().to_pandas()
    ids = _read_distinct_sales(small_shop).transaction_id
    assert samples.transaction_id.is_unique and samples.transaction_id.isin(ids).all()
    assert Counter(samples.sample_no) == {
        1: len(ids) // 100,
        2: len(ids) // 200,
        3: len(ids) // 200,
    }
    in_first_half = (
        (samples.transaction_id < ids[len(ids) // 2]).groupby(samples.sample_no).mean()
    )
    assert in_first_half.between(0.3, 0.7).all()


def test_audit_samples_are_empty_when_size_rounds_down_to_zero(spark, tmp_path):
    made_up.write_table(
        tmp_path, "till_transactions", [made_up.make_sale(str(n)) for n in range(199)]
    )
    sampled_rows = datasets.disjoint_audit_samples(spark, tmp_path).collect()
    assert [row.sample_no for row in sampled_rows] == [1]


@pytest.mark.parametrize(
    "job", [datasets.stratified_train_test_split, datasets.disjoint_audit_samples]
)
def test_sampling_depends_only_on_seed(spark, odd_shop, tmp_path, job):
    baseline_df = job(spark, odd_shop)
    assert sorted(job(spark, odd_shop, seed=7).collect()) != sorted(
        baseline_df.collect()
    )

    made_up.write_table(tmp_path, "till_transactions", made_up.history()[::-1])
    made_up.write_table(tmp_path, "till_transactions", made_up.history()[::3])
    assert_same_rows(job(as_if_huge(spark), tmp_path), baseline_df)


@parametrize_by_size
def test_folds_are_contiguous_and_equally_sized(spark, odd_shop, sized):
    spark = sized(spark)
    sales_df = read_table(spark, odd_shop, "till_transactions").where(
        col("txn_ts").isNotNull()
    )
    fold_col = splits.fold_number(sales_df, 5, repeats=True)
    folds_df = sales_df.select("txn_ts", "transaction_id", fold_col).distinct()
    fold_ids = [fold_id for *_, fold_id in sorted(folds_df.collect())]
    assert fold_ids == [
        5 * position // len(fold_ids) for position in range(len(fold_ids))
    ]


def test_time_split_writes_live_records_in_order_and_reports_sizes(
    spark, tiny_shop, tmp_path
):
    datasets.split_history_and_live(spark, tiny_shop, tmp_path)
    files = sorted(tmp_path.glob("live_json/*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    timestamps = [record["timestamp"] for record in records]
    assert timestamps == sorted(timestamps, key=lambda ts: (ts is None, ts))

    total = len(_read_distinct_sales(tiny_shop))
    sizes = (
        Outputs(spark, tmp_path).snapshot("reports/time_split_sizes").read().collect()
    )
    assert sizes == [(total, total * 4 // 5, len(records))]


def test_time_split_rejects_writing_to_input_directory(spark, odd_shop):
    with pytest.raises(JobError, match="own folder"):
        datasets.split_history_and_live(spark, odd_shop, f"{odd_shop}/")
