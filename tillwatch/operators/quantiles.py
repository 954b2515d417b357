"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
computes value frequencies first, then takes their cumulative sum across slices.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    when,
)

from tillwatch.operators.slices import SLICE, Slices
from tillwatch.scratch import materialize

# Above this many slices per quantile level, it pays to first prune slices that contain no quantile.
_SLICES_PER_LEVEL = 4


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, with one column per level.

    Quantile q is the value at position q * (n - 1), linearly interpolated. Nulls are ignored.
    ``df`` is scanned more than once, so it should be cheap to read.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    slices = Slices(non_null_df, keys, [value_col])
    if slices.has_cuts and slices.count > _SLICES_PER_LEVEL * len(levels):
        counts_df = materialize(
            _counts_near_levels(non_null_df, keys, value_col, levels.values(), slices)
        )
    else:
        counts_df = non_null_df.groupBy(*keys, value_col).agg(
            count("*").alias("_copies")
        )
    cumulative_df = slices.scan(
        counts_df,
        running={"_through": col("_copies")},
        totals={"_size": col("_copies")},
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def quantile(level: float) -> Column:
        position = level * (col("_size") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in levels.items())
    )


def _counts_near_levels(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Iterable[float],
    slices: Slices,
) -> DataFrame:
    """Count rows per value as ``_copies``, collapsing slices with no quantile to their minimum."""
    row_count = count("*").alias("_copies")
    has_quantile = lit(False)
    # The constant key suppresses Spark's warning about an unpartitioned window.
    group_window = Window.partitionBy(*keys, col(SLICE) > 0)
    end_offset = F.sum("_copies").over(group_window.orderBy(SLICE))
    start_offset = end_offset - col("_copies")
    for level in levels:
        position = level * (F.sum("_copies").over(group_window) - 1)
        has_quantile |= (start_offset <= ceil(position)) & (
            floor(position) < end_offset
        )
    stats_df = (
        slices.cut_rows(df)
        .groupBy(*keys, SLICE)
        .agg(F.min(value_col).alias(value_col), row_count)
    )
    collapsed_df = materialize(
        stats_df.withColumn("_near", has_quantile).filter(~col("_near"))
    )
    candidates_df = slices.divide(df).join(
        broadcast(collapsed_df.select(SLICE)), SLICE, "left_anti"
    )
    return (
        candidates_df.groupBy(*keys, value_col)
        .agg(row_count)
        .union(collapsed_df.select(*keys, value_col, "_copies"))
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute each group's exact ``row_count`` and its quantiles to within ``rank_error``.

    Tasks shuffle only one mergeable sketch per group, sized by the error rather than the row count.
    """
    estimates = percentile_approx(
        value_col, list(levels.values()), round(1 / rank_error)
    )
    return (
        df.groupBy(*keys)
        .agg(count(value_col).alias("row_count"), estimates.alias("_estimates"))
        .withColumns({name: col("_estimates")[i] for i, name in enumerate(levels)})
        .drop("_estimates")
    )
