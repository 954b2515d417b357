"""Exact window functions over large or skewed groups.

A Spark window sorts each group in a single task, and the shared self-service login alone can
account for a third of all sales. :class:`Slices` range-partitions such groups at sampled split
points, evaluates the window within each slice, and corrects the result with one summary row per
slice. Sampling only affects partitioning: every row is processed, and the result matches a plain
window.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    rank,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillwatch.functions.columns import with_columns_once
from tillwatch.functions.numbers import zero_if_null

MIN_SLICE_ROWS = "spark.tillwatch.minSliceRows"
SLICE = "_slice"
IS_HOME_SLICE = "_at_home"

_DEFAULT_MIN_SLICE_ROWS = 100_000
_MAX_SLICE_ROWS = 2_000_000
_SAMPLED_ROWS_PER_SLICE = 40

# Slices are hash-partitioned, so each partition needs several of them to balance the load.
_SLICES_PER_PARTITION = 8

# Caps the split points and slice summaries, the only data collected or broadcast here.
_MAX_SLICES = 100_000

# Maximum number of split-group keys in the filter pushed down to the scan before the binary search.
_MAX_PUSHED_KEYS = 2_000


def _slice_count(points_df: DataFrame, row_count: int) -> int:
    conf = points_df.sparkSession.conf
    max_by_size = row_count // int(
        conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    min_for_balance = _SLICES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        1,
        min(
            max_by_size, max(min_for_balance, row_count // _MAX_SLICE_ROWS), _MAX_SLICES
        ),
    )


def _with_single_slice(df: DataFrame, slice_col: str = SLICE) -> DataFrame:
    """Assign all rows to slice 0, avoiding Spark's warning for a window keyed only by a literal."""
    return with_columns_once(df, {slice_col: lit(0)})


def _nulls_first_sort_key(point: tuple) -> list[tuple]:
    return [(value is not None, value) for value in point]


class Slices:
    """Range-partitions groups (``keys``), sorted ascending by ``order_by``, into task-sized slices.

    ``like`` is counted and sampled to choose the split points. Pass the data itself or a cheaper
    DataFrame with a similar distribution of key and sort values. These must be finite numbers or
    strings; nulls sort first. With no keys, all rows form one group.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        points_df = like.select(*keys, *order_by)
        self._point_type = points_df.schema.toNullable()
        row_count = points_df.count()
        self.count = _slice_count(points_df, row_count)
        self._cuts = self._choose_cuts(points_df, row_count) if self.count > 1 else []
        group_starts = {split_point[: len(keys)] for split_point in self._cuts}
        self._starts = sorted([*group_starts, *self._cuts], key=_nulls_first_sort_key)

    def _choose_cuts(self, points_df: DataFrame, row_count: int) -> list[Row]:
        fraction = min(1.0, self.count * _SAMPLED_ROWS_PER_SLICE / row_count)
        step = math.ceil(row_count * fraction / self.count)
        return (
            _with_single_slice(points_df.sample(fraction, seed=0))
            .withColumn("_place", F.row_number().over(self.window()))
            .filter(pmod("_place", lit(step)) == 0)
            .select(*points_df.columns)
            .collect()
        )

    @property
    def has_cuts(self) -> bool:
        return bool(self._cuts)

    def has_cuts_within(self, distance: float) -> bool:
        """Check if a group has two split points within ``distance`` on the first sort column."""
        n_keys = len(self._keys)
        return any(
            low[:n_keys] == high[:n_keys]
            and low[n_keys] is not None
            and high[n_keys] - low[n_keys] <= distance
            for low, high in pairwise(sorted(self._cuts, key=_nulls_first_sort_key))
        )

    def with_number(
        self, df: DataFrame, slice_col: str, *order_by: Column
    ) -> DataFrame:
        """Add each row's slice ID as ``slice_col``, using ``order_by`` as its sort values if given.

        Slices of split groups are numbered consecutively from 1; unsplit groups get slice 0. The
        ID is found by binary search, one projection per step, so it stays in generated code.
        """
        if not self.has_cuts:
            return _with_single_slice(df, slice_col)
        point = struct(*self._keys, *(order_by or self._order)).cast(self._point_type)
        search_df = df.withColumns({"_point": point, "_node": lit(0)})
        for level in reversed(range(len(self._starts).bit_length())):
            pivots = self._as_array(self._starts[2**level - 1 :: 2 ** (level + 1)])
            branch_bit = when(get(pivots, "_node") <= col("_point"), 1).otherwise(0)
            search_df = search_df.withColumn("_node", 2 * col("_node") + branch_bit)

        # Rows of unsplit groups match another group's slice boundary, so reset them to slice 0.
        slice_id = col("_node")
        start = get(self._as_array(self._starts), col("_node") - 1)
        for key in self._keys:
            slice_id = when(start[key].eqNullSafe(col(key)), slice_id).otherwise(0)
        return with_columns_once(search_df, {slice_col: slice_id}).drop(
            "_point", "_node"
        )

    def _as_array(self, points: Sequence[tuple]) -> Column:
        records = [dict(zip(self._point_type.names, point)) for point in points]
        return from_json(lit(json.dumps(records)), ArrayType(self._point_type))

    def window(self, *order_by: str) -> WindowSpec:
        """Return a per-slice window for :meth:`divide` output. All of these share one shuffle."""
        return Window.partitionBy(*self._keys, SLICE).orderBy(
            *(order_by or self._order)
        )

    def divide(
        self,
        df: DataFrame,
        *,
        repeats: bool = False,
        visitors: DataFrame | None = None,
        reach: Sequence[Column] = (),
    ) -> DataFrame:
        """Assign each row a slice ID and append ``visitors``, overlap rows that already have one.

        ``reach`` gives the upper bound of the sort values a row affects. If it lies beyond the
        row's slice, the row is replicated to the next slice. The ``IS_HOME_SLICE`` column is true
        for originals and false for replicas.

        With ``repeats``, rows are deduplicated on the key and sort columns. This needs no extra
        shuffle unless the sample shows enough duplicates of one row to fill a slice.
        """
        if repeats and len(set(self._cuts)) < len(self._cuts):
            df = df.distinct()
        df = self.with_number(df, SLICE)
        if reach:
            df = self._with_copies_for_next(df, reach)
        if visitors is not None:
            df = df.unionByName(visitors, allowMissingColumns=True)
        if not repeats:
            return df
        is_first = F.row_number().over(self.window()) == rank().over(self.window())
        return (
            df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
        )

    def _with_copies_for_next(
        self, df: DataFrame, reach: Sequence[Column]
    ) -> DataFrame:
        slice_id = col(SLICE)
        end = struct(*self._keys, *reach).cast(self._point_type)
        crosses_boundary = (slice_id > 0) & (
            get(self._as_array(self._starts), slice_id) <= end
        )
        home_flags = when(crosses_boundary, lit([True, False])).otherwise(lit([True]))
        replicated_df = df.withColumn(IS_HOME_SLICE, explode(home_flags))
        return replicated_df.withColumn(
            SLICE, when(col(IS_HOME_SLICE), slice_id).otherwise(slice_id + 1)
        )

    def cut_rows(self, df: DataFrame, *, repeats: bool = False) -> DataFrame:
        """Return the rows of split groups with their slice ID, deduplicated if ``repeats``."""
        for key_index, key in enumerate(self._keys):
            key_values = {split_point[key_index] for split_point in self._cuts}
            if len(key_values) <= _MAX_PUSHED_KEYS:
                key_filter = col(key).isin(sorted(key_values - {None}))
                df = df.filter(
                    key_filter | col(key).isNull() if None in key_values else key_filter
                )
        df = self.divide(df).filter(col(SLICE) > 0)
        return df.dropDuplicates([SLICE, *self._point_type.names]) if repeats else df

    def scan(
        self,
        df: DataFrame,
        *,
        running: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        highest: Mapping[str, Column] | None = None,
        repeats: bool = False,
    ) -> DataFrame:
        """Add window columns to ``df``.

        Each mapping goes from output name to input expression: ``running`` for cumulative sums,
        ``previous`` for lags of non-null values, ``totals`` for group totals and ``highest`` for
        cumulative maximums. Cumulative frames include the current row. Sort values must be unique
        within a group, apart from duplicate rows removed with ``repeats``.
        """
        column_specs = running, previous, totals, highest = [
            spec or {} for spec in (running, previous, totals, highest)
        ]
        local_columns = _window_columns(self.window(), Window.currentRow, *column_specs)
        result_df = self.divide(df, repeats=repeats).withColumns(local_columns)
        if self.has_cuts:
            summary_df = self._summary(
                self.cut_rows(df, repeats=repeats), *column_specs
            )
            result_df = result_df.join(
                broadcast(summary_df), SLICE, "left"
            ).withColumns(
                {name: col(name) + zero_if_null(f"_summary.{name}") for name in running}
                | {name: coalesce(name, f"_summary.{name}") for name in previous}
                | {name: coalesce(f"_summary.{name}", name) for name in totals}
                | {name: greatest(name, f"_summary.{name}") for name in highest}
            )
        return result_df.drop(SLICE, "_summary")

    def _summary(
        self,
        split_df: DataFrame,
        running: Mapping[str, Column],
        previous: Mapping[str, Column],
        totals: Mapping[str, Column],
        highest: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per slice with the cross-slice aggregates that correct its results."""
        sort_key = struct(*self._order)
        aggregates = [
            *(
                F.sum(value).alias(name)
                for name, value in {**running, **totals}.items()
            ),
            *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
            *(F.max(value).alias(name) for name, value in highest.items()),
        ]
        column_specs = running, previous, totals, highest
        subtotals = ({name: col(name) for name in spec} for spec in column_specs)
        # A group's subtotals fit in one task. The extra key is constant; it only suppresses
        # Spark's warning about an unpartitioned window when the whole table is one group.
        group_window = Window.partitionBy(*self._keys, col(SLICE) > 0).orderBy(SLICE)
        corrections = _window_columns(group_window, -1, *subtotals)
        summary_struct = struct(
            *(value.alias(name) for name, value in corrections.items())
        )
        per_slice_df = split_df.groupBy(*self._keys, SLICE).agg(*aggregates)
        return per_slice_df.select(SLICE, summary_struct.alias("_summary"))

    def points_at(
        self,
        df: DataFrame,
        get_positions: Callable[[int], Iterable[int]],
        *,
        repeats: bool = False,
    ) -> list[Row]:
        """Collect the key and sort values at given positions in each group. Requires few groups.

        ``get_positions`` maps a group size to zero-based positions. Only the slices containing
        those positions are sorted. A position listed twice is returned twice.
        """
        points_df = self.divide(df.select(*self._point_type.names))
        points_df = points_df.distinct() if repeats else points_df
        sizes_by_group = defaultdict(dict)
        for *group, slice_id, size in (
            points_df.groupBy(*self._keys, SLICE).count().collect()
        ):
            sizes_by_group[tuple(group)][slice_id] = size

        targets = []
        for group, slice_sizes in sizes_by_group.items():
            slice_ids = sorted(slice_sizes)
            *offsets, size = accumulate((slice_sizes[n] for n in slice_ids), initial=0)
            for position in filter(
                lambda position: position < size, get_positions(size)
            ):
                slice_idx = bisect_right(offsets, position) - 1
                targets.append(
                    (*group, slice_ids[slice_idx], position - offsets[slice_idx] + 1)
                )

        candidates = (
            points_df.filter(col(SLICE).isin([slice_id for *_, slice_id, _ in targets]))
            .withColumn("_place", F.row_number().over(self.window()))
            .filter(col("_place").isin([row_number for *_, row_number in targets]))
            .collect()
        )
        lookup_cols = [*self._keys, SLICE, "_place"]
        point_lookup = {
            tuple(point[name] for name in lookup_cols): point for point in candidates
        }
        return [point_lookup[target] for target in targets]


def _window_columns(
    window: WindowSpec,
    frame_end: int,
    running: Mapping[str, Column],
    previous: Mapping[str, Column],
    totals: Mapping[str, Column],
    highest: Mapping[str, Column],
) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        {
            name: F.sum(zero_if_null(value)).over(running_window)
            for name, value in running.items()
        }
        | {name: lag(value).over(window) for name, value in previous.items()}
        | {name: F.sum(value).over(full_window) for name, value in totals.items()}
        | {name: F.max(value).over(running_window) for name, value in highest.items()}
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    *,
    repeats: bool = False,
) -> DataFrame:
    """Add the 1-based row number per group as ``position``. Scans ``df`` more than once."""
    return Slices(df, keys, order_by).scan(
        df, running={"position": lit(1)}, repeats=repeats
    )
