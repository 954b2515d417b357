"""2D dominance sums: per-group sums over the rows that precede a row in two sort orders.

An example is "sold earlier and also arrived earlier", which no window frame can express. Each task
processes whole slices in O(n log n). In a split group, a row's predecessors are either

* in the same slice of the first order: these are summed within that slice;
* or in an earlier one: these are summed within the row's slice of the second order, to which
  earlier slices of the second order contribute one subtotal per slice of the first.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.operators.slices import Slices

_FIRST, _SECOND = "_first_slice", "_second_slice"
_BUNDLES_PER_TASK = 16


def compute_dominance_sums(
    df: DataFrame,
    key: str,
    first: Sequence[str],
    second: Sequence[str],
    amounts: Sequence[str],
) -> DataFrame:
    """Replace each of ``amounts`` with its sum over the row and those preceding it in both orders.

    Both sort keys must be unique within a group. The key, sort columns and bigint amounts must be
    non-null.
    """
    first_slices = Slices(df, [key], first)
    num_partitions = max(
        first_slices.count, df.sparkSession.sparkContext.defaultParallelism
    )
    sliced_df = first_slices.with_number(df, _FIRST).withColumns(
        {_preceding_column_name(name): lit(0).cast("long") for name in amounts}
    )
    if first_slices.has_cuts:
        is_split = col(_FIRST) > 0
        split_df = Slices(df, [key], second).with_number(
            sliced_df.filter(is_split), _SECOND
        )
        subtotals_df = _subtotals(split_df, key, amounts)
        combined_df = split_df.unionByName(subtotals_df, allowMissingColumns=True)
        summed_df = _add_preceding_sums(
            combined_df, [key, _SECOND], [_FIRST], second, amounts, num_partitions
        )
        is_subtotal = col(second[0]).isNull()
        sliced_df = sliced_df.filter(~is_split).unionByName(
            summed_df.filter(~is_subtotal).drop(_SECOND)
        )
    return (
        _add_preceding_sums(
            sliced_df, [key, _FIRST], first, second, amounts, num_partitions
        )
        .withColumns(
            {name: col(name) + col(_preceding_column_name(name)) for name in amounts}
        )
        .select(*df.columns)
    )


def _preceding_column_name(amount: str) -> str:
    """Return the name of the column that accumulates ``amount`` over preceding rows."""
    return f"_preceding_{amount}"


def _subtotals(df: DataFrame, key: str, amounts: Sequence[str]) -> DataFrame:
    """For each slice of the second order, sum its preceding slices per slice of the first order."""
    cells_df = df.groupBy(key, _FIRST, _SECOND).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    last_slices_df = cells_df.groupBy(key).agg(F.max(_SECOND).alias("_last"))
    window = Window.partitionBy(key, _FIRST).orderBy(_SECOND)
    forward_fill_range = sequence(col(_SECOND) + 1, coalesce("_next", "_last"))
    return (
        cells_df.withColumns({name: F.sum(name).over(window) for name in amounts})
        .withColumn("_next", lead(_SECOND).over(window))
        # Safe to broadcast: one row per split group, and there are fewer of those than slices.
        .join(broadcast(last_slices_df), key)
        .filter(col(_SECOND) < col("_last"))
        .withColumn(_SECOND, explode(forward_fill_range))
        .drop("_next", "_last")
    )


def _add_preceding_sums(
    df: DataFrame,
    segment_keys: Sequence[str],
    first: Sequence[str],
    second: Sequence[str],
    amounts: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Accumulate sums over each row's predecessors in its segment, excluding ties on ``first``."""

    def process_bucket(table: pa.Table) -> pa.Table:
        # Sort segments descending in one order and ascending in the other to keep them independent.
        second_indices = _sort_indices(table, descending=segment_keys, ascending=second)
        reversed_table = table.take(second_indices[::-1].copy())
        first_indices = _sort_indices(
            reversed_table, descending=[], ascending=[*segment_keys, *first]
        )
        table = reversed_table.take(first_indices)
        weights = np.stack([table[name].to_numpy() for name in amounts])
        sums = sums_of_lower_ranks(len(table) - 1 - first_indices, weights)
        for name, increment in zip(map(_preceding_column_name, amounts), sums):
            col_index = table.schema.get_field_index(name)
            table = table.set_column(col_index, name, pc.add(table[name], increment))
        return table.drop_columns("_bundle")

    # Most segments are tiny, so hash them into buckets to reduce Python call overhead.
    bucket_id = pmod(xxhash64(*segment_keys), lit(num_partitions * _BUNDLES_PER_TASK))
    bucketed_df = df.withColumn("_bundle", bucket_id).repartition(
        num_partitions, "_bundle"
    )
    return bucketed_df.groupBy("_bundle").applyInArrow(
        process_bucket, df.schema.toNullable()
    )


def _sort_indices(
    table: pa.Table, descending: Sequence[str], ascending: Sequence[str]
) -> np.ndarray:
    """Return the row indices of a stable sort, nulls first."""
    keys = [(name, "descending") for name in descending] + [
        (n, "ascending") for n in ascending
    ]
    return (
        pc.sort_indices(table, keys, null_placement="at_start")
        .to_numpy()
        .astype(np.int64)
    )


def sums_of_lower_ranks(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each column of ``weights``, sum the columns to its left that have a lower rank.

    ``ranks`` must be a permutation. Each pair of ranks is handled in the pass for its highest
    differing bit: among ranks with the same higher bits, weights with a 0 in that bit are added to
    the sums of later entries with a 1.
    """
    sums = np.zeros_like(weights)
    order = np.arange(len(ranks))
    for bit in reversed(range(len(ranks).bit_length())):
        prefix = ranks[order] >> bit
        is_bit_set = (prefix & 1).astype(bool)
        low_weights = np.where(is_bit_set, 0, weights[:, order])
        exclusive_sums = np.cumsum(low_weights, axis=1) - low_weights
        block_start = (prefix[is_bit_set] - 1) << bit
        sums[:, order[is_bit_set]] += (
            exclusive_sums[:, is_bit_set] - exclusive_sums[:, block_start]
        )
        order = order[np.argsort(prefix, kind="stable")]
    return sums
