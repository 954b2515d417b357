"""Tests that windows, rank lookups and quantiles over sliced groups match unsliced results."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    lag,
    lit,
    sort_array,
    when,
)

from tests.expected import assert_same_rows
from tests.sizes import as_if_huge, parametrize_by_size
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.slices import SLICE, Slices, with_row_number


def _make_readings_df(spark):
    rng = Random(0)
    keys = ["hot"] * 5 + [None] * 3 + ["", "a"]
    sort_values = [None, *rng.sample(range(-500, 500), 600)]
    rows = [
        (rng.choice(keys), value, rng.choice([None, -2, 1, 5])) for value in sort_values
    ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["key", "place", "amount"]))


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole table"])
@pytest.mark.parametrize("repeats", [False, True], ids=["distinct", "with copies"])
@parametrize_by_size
def test_scan_matches_native_window_functions(spark, sized, keys, repeats):
    readings_df = _make_readings_df(sized(spark))
    input_df = (
        readings_df.union(readings_df.filter("place < 0")) if repeats else readings_df
    )
    amount = col("amount")
    label = concat_ws("/", "key", "place")
    actual_df = Slices(input_df, keys, ["place"]).scan(
        input_df,
        running={"so_far": amount},
        previous={"before": label},
        totals={"total": amount},
        highest={"peak": label},
        repeats=repeats,
    )
    window = Window.partitionBy(*keys)
    expected_columns = {
        "so_far": coalesce(F.sum(amount).over(window.orderBy("place")), lit(0)),
        "before": lag(label).over(window.orderBy("place")),
        "total": F.sum(amount).over(window),
        "peak": F.max(label).over(window.orderBy("place")),
    }
    assert_same_rows(actual_df, readings_df.withColumns(expected_columns))


def test_skewed_key_is_split_into_balanced_slices(spark):
    spark = as_if_huge(spark)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(30_000).withColumn("key", key)
    slices = Slices(df, ["key"], ["id"])
    slice_sizes = slices.divide(df).groupBy("key", SLICE).count().collect()
    assert {row.key for row in slice_sizes if row[SLICE]} == {-1}
    assert max(row["count"] for row in slice_sizes) < 2 * 30_000 / slices.count


def test_row_numbers_have_no_gaps_with_heavily_duplicated_row(spark):
    spark = as_if_huge(spark)
    df = spark.range(900).select(greatest("id", lit(600)).alias("id"))
    numbered_rows = with_row_number(df, ["id"], repeats=True).collect()
    assert sorted(numbered_rows) == [(600 + index, index + 1) for index in range(300)]


@parametrize_by_size
def test_points_at_matches_full_sort(spark, sized):
    readings_df = _make_readings_df(sized(spark))

    def get_positions(size):
        return [0, size // 2, size // 2, size - 1, size]

    df = readings_df.filter("place is not null")
    points = Slices(df, ["key"], ["place"]).points_at(
        df.union(df), get_positions, repeats=True
    )
    groups = df.groupBy("key").agg(sort_array(collect_list("place"))).collect()
    for key, sorted_values in groups:
        expected = [
            sorted_values[position]
            for position in get_positions(len(sorted_values))[:-1]
        ]
        assert [point.place for point in points if point.key == key] == expected


@pytest.mark.parametrize(
    "value", ["place", "amount"], ids=["distinct values", "many ties"]
)
@parametrize_by_size
def test_exact_quantiles_match_numpy_interpolation(spark, sized, value):
    readings_df = _make_readings_df(sized(spark))
    probabilities = {
        "lowest": 0.0,
        "rare": 0.015,
        "middle": 0.5,
        "high": 0.95,
        "highest": 1.0,
    }
    quantiles_df = exact_quantiles(readings_df, ["key"], value, probabilities)
    actual = {row.key: row[1:] for row in quantiles_df.collect()}
    for key, values in readings_df.groupBy("key").agg(collect_list(value)).collect():
        assert actual[key] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
