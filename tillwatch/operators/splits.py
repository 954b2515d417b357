"""Exact-size dataset splits and samples.

Each split is a range of positions in a total order: by timestamp, or by a seeded hash of the
transaction ID for a random assignment that is stable across retries, row orders and file layouts.
These functions find the first sale of each split and return a column that compares each sale with
those boundaries, so the table itself is neither sorted nor shuffled. With ``repeats``, the input
may contain duplicates, which count once and go to the same split. The input is scanned more than
once.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tillwatch.functions.times import from_micros, to_micros
from tillwatch.operators.features import is_labelled
from tillwatch.operators.slices import Slices

SEED = 42
HISTORY_FRACTION = Fraction(4, 5)
HOLDOUT_FRACTION = Fraction(1, 5)
AUDIT_FRACTIONS = (Fraction(1, 100), Fraction(1, 200), Fraction(1, 200))

_NULL_TIME_RANK = 2**63 - 1


def time_rank() -> Column:
    """Return a sort key that orders sales by timestamp, nulls last."""
    return coalesce(to_micros("txn_ts"), lit(_NULL_TIME_RANK))


def _compare_time(rank: int) -> tuple[Column, Column]:
    """Return predicates for :func:`time_rank` being greater than, and equal to, ``rank``.

    Compares timestamps directly: conversion is slow, and a filter would repeat it per comparison.
    """
    txn_ts = col("txn_ts")
    if rank == _NULL_TIME_RANK:
        return lit(False), txn_ts.isNull()
    boundary_ts = from_micros(lit(rank))
    return txn_ts.isNull() | (txn_ts > boundary_ts), txn_ts.eqNullSafe(boundary_ts)


def _random_rank(seed: int) -> Column:
    return xxhash64(lit(seed), "transaction_id")


def _split_number(
    sales: DataFrame,
    rank: Column,
    get_offsets: Callable[[int], Iterable[int]],
    repeats: bool,
    strata: Sequence[str] = (),
    compare: Callable[[int], tuple[Column, Column]] | None = None,
) -> Column:
    """Return each sale's zero-based split index.

    ``get_offsets`` maps a stratum's size to the start offsets of splits 1, 2, ...
    """
    ranked_df = sales.withColumn("rank", rank)
    slices = Slices(ranked_df, strata, ["rank", "transaction_id"])
    split_index = lit(0)
    for bound in slices.points_at(ranked_df, get_offsets, repeats=repeats):
        tiebreaker = col("transaction_id") >= bound.transaction_id
        is_greater, is_tied = (
            compare(bound.rank) if compare else (rank > bound.rank, rank == bound.rank)
        )
        at_or_after_bound = is_greater | (is_tied & tiebreaker)
        for name in strata:
            at_or_after_bound &= col(name) == bound[name]
        split_index += at_or_after_bound.cast("int")
    return split_index


def _time_split_number(
    sales: DataFrame, get_offsets: Callable[[int], Iterable[int]], repeats: bool
) -> Column:
    return _split_number(
        sales, time_rank(), get_offsets, repeats, compare=_compare_time
    )


def is_live(
    sales: DataFrame,
    history_fraction: Fraction = HISTORY_FRACTION,
    *,
    repeats: bool = False,
) -> Column:
    """Flag all sales after the earliest ``history_fraction``, whose size is rounded down."""
    return (
        _time_split_number(sales, lambda n: [math.floor(n * history_fraction)], repeats)
        == 1
    )


def fold_number(sales: DataFrame, num_folds: int, *, repeats: bool = False) -> Column:
    """Assign sales to equal-sized chronological folds, numbered from 0."""

    def get_offsets(size: int) -> list[int]:
        return [
            math.ceil(size * Fraction(fold, num_folds)) for fold in range(1, num_folds)
        ]

    return _time_split_number(sales, get_offsets, repeats)


def is_holdout(
    sales: DataFrame,
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
    *,
    repeats: bool = False,
) -> Column:
    """Flag a random ``fraction`` of labelled sales, stratified by class, to the nearest row."""
    labelled_df = sales.filter(is_labelled())
    rank = _random_rank(seed)
    return (
        _split_number(
            labelled_df, rank, lambda n: [round(n * fraction)], repeats, ["is_fraud"]
        )
        == 0
    )


def sample_number(
    sales: DataFrame,
    sample_fractions: Sequence[Fraction] = AUDIT_FRACTIONS,
    seed: int = SEED,
    *,
    repeats: bool = False,
) -> Column:
    """Assign sales to disjoint random samples, numbered from 1; unsampled sales get null."""

    def get_offsets(size: int) -> Iterable[int]:
        return accumulate(math.floor(size * fraction) for fraction in sample_fractions)

    split_index = _split_number(sales, _random_rank(seed), get_offsets, repeats)
    return when(split_index < len(sample_fractions), split_index + 1)
