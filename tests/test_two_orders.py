"""Tests that two-dimensional dominance sums match a brute-force pairwise comparison."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.sizes import parametrize_by_size
from tillwatch.operators.two_orders import sums_of_lower_ranks, compute_dominance_sums


@settings(database=None, deadline=None)
@given(st.integers(1, 70).flatmap(lambda size: st.permutations(range(size))))
def test_sums_of_lower_ranks(ranks):
    weights = [3**index % 101 - 50 for index in range(len(ranks))]
    expected = [
        sum(
            weight
            for other_rank, weight in zip(ranks[:index], weights)
            if other_rank < rank
        )
        for index, rank in enumerate(ranks)
    ]
    assert (
        sums_of_lower_ranks(np.array(ranks), np.array([weights]))[0].tolist()
        == expected
    )


@parametrize_by_size
def test_dominance_sums_with_uncorrelated_sort_orders(spark, sized):
    spark = sized(spark)
    rng = Random(0)
    rows = [
        (rng.choice("aaabbc"), first, second, rng.randrange(-9, 10))
        for first, second in enumerate(rng.sample(range(400), 400))
    ]

    def compute_expected_sum(key, first, second):
        return sum(
            amount
            for k, f, s, amount in rows
            if k == key and f <= first and s <= second
        )

    expected = [(*row[:3], compute_expected_sum(*row[:3])) for row in rows]
    input_df = spark.createDataFrame(
        rows, "key string, first long, second long, amount long"
    )
    actual_df = compute_dominance_sums(
        input_df, "key", ["first"], ["second"], ["amount"]
    )
    assert sorted(actual_df.collect()) == sorted(expected)
