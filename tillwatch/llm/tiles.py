"""Compare group members pairwise in bounded-size tiles and aggregate the links (matching pairs).

A *member* represents all exact duplicates of an item. It has a unique id (``member``), the minimum
id among its duplicates (``first_id``) and their count (``copies``). An *entry* assigns a member to
a group, and its ``weight`` is the member's size in memory as a count of numeric values.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile, so even the
largest group is distributed across the cluster. Individual pairs are never shuffled: a tile emits
only a link count and one spanning forest edge per member.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
)

from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import store

BLOCK_SIZE = 512

_SMALL_BLOCK_SIZE = 32
_BLOCK_WEIGHT = 400_000
_TILES_PER_PARTITION = 2

# Takes a tile and candidate row index pairs (smaller member first) and returns the matching pairs.
PairMatcher = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _local_component_ids(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using union-find."""
    roots = np.arange(num_rows)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare_tile(tile: pa.Table, matcher: PairMatcher) -> pa.Table:
    tile = tile.sort_by("member")
    block_ids = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = np.triu_indices(len(tile), 1)
    if tile["low_block"][0] != tile["high_block"][0]:
        is_cross_block = block_ids[left] != block_ids[right]
        left = left[is_cross_block]
        right = right[is_cross_block]
    left, right = matcher(tile, left, right)

    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = tile["first_id"].take(_local_component_ids(len(tile), left, right))
    columns = {
        "member": tile["member"],
        "first_id": tile["first_id"],
        "root": roots,
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


@dataclass(frozen=True)
class TiledSelfJoin:
    """Self-joins members on the ``group`` columns and matches their ``payload`` using ``test``."""

    group: Sequence[str]
    payload: DataFrame
    test: PairMatcher
    block_members: int = BLOCK_SIZE

    def compare(self, entries_df: DataFrame) -> DataFrame:
        """Compare each pair in a group exactly once, provided either entry has ``is_open`` set.

        Returns a materialized table with ``links`` and ``root`` for each linked member of each tile.
        """
        payload_df = self.payload.drop(*set(entries_df.columns) - {"member"})
        tiles_df = entries_df.join(self._blocks(entries_df), list(self.group)).join(
            payload_df, "member"
        )
        offset_sql = "if(is_open, 0, open_blocks)"
        block_sql = f"{offset_sql} + pmod(xxhash64(member), if(is_open, open_blocks, other_blocks))"
        paired_block_sql = (
            "explode(sequence(0, open_blocks + if(is_open, other_blocks, 0) - 1))"
        )
        tiles_df = tiles_df.withColumn("block", expr(block_sql)).withColumn(
            "met", expr(paired_block_sql)
        )
        tile_keys = {
            "low_block": least("block", "met"),
            "high_block": greatest("block", "met"),
        }
        by_tile = tiles_df.withColumns(tile_keys).groupBy(*self.group, *tile_keys)
        matcher = self.test
        output_schema = "member long, first_id long, root long, links long"
        return store(
            by_tile.applyInArrow(
                lambda tile: _compare_tile(tile, matcher), output_schema
            )
        )

    def _blocks(self, entries_df: DataFrame) -> DataFrame:
        """Compute the number of blocks per group.

        Blocks are as large as memory allows, unless that would leave partitions without tiles.
        """
        sizes_df = entries_df.groupBy(*self.group).agg(
            count_if("is_open").alias("open"),
            count_if(~col("is_open")).alias("other"),
            avg("weight").alias("weight"),
        )
        sizes_df = store(sizes_df.filter("open > 0 and open + other > 1"))
        num_pairs = sizes_df.agg(expr("sum(open * (open / 2 + other))")).first()[0] or 0
        num_partitions = int(
            entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        balanced_size = max(
            _SMALL_BLOCK_SIZE,
            math.sqrt(num_pairs / num_partitions / _TILES_PER_PARTITION),
        )
        memory_limited_size = greatest(_BLOCK_WEIGHT / col("weight"), lit(1))
        block_size = least(
            memory_limited_size, lit(min(balanced_size, self.block_members))
        )
        block_counts = (
            ceil(col(name) / block_size).alias(f"{name}_blocks")
            for name in ("open", "other")
        )
        return sizes_df.select(*self.group, *block_counts)

    def connect(self, entries_df: DataFrame) -> DataFrame:
        """Find the same connected components as an all-pairs comparison, with fewer comparisons.

        A few pivots per group are compared against the whole group, which fully resolves small
        groups and links most near-duplicates. Pairs within a group's largest component cannot
        change the result and are skipped, so the cost per group is its size times the number of
        members outside that component.
        """
        group_keys = list(self.group)
        num_pivots = min(_SMALL_BLOCK_SIZE, self.block_members)
        is_pivot = expr(f"pmod(hash(member), ceil(count / {num_pivots})) = 0")
        entries_df = entries_df.join(
            store(entries_df.groupBy(*group_keys).count()), group_keys
        )
        entries_df = store(entries_df.withColumn("is_open", is_pivot).drop("count"))
        components_df = find_components(self.compare(entries_df))
        non_pivot_df = entries_df.filter("not is_open")
        if non_pivot_df.isEmpty():
            return components_df

        non_pivot_df = store(with_component_ids(non_pivot_df, components_df))
        sizes_df = non_pivot_df.groupBy(*group_keys, "component_id").count()
        largest_df = sizes_df.groupBy(*group_keys).agg(
            max_by("component_id", "count").alias("largest")
        )
        non_pivot_df = non_pivot_df.join(store(largest_df), group_keys)
        non_pivot_df = store(
            non_pivot_df.withColumn("is_open", expr("component_id != largest"))
        )
        return find_components(
            components_df.union(
                self.compare(non_pivot_df).select(*components_df.columns)
            )
        )


def find_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root ``first_id`` to ``root``, the minimum id in its connected component."""
    return connected_components(links_df.select("first_id", "root")).toDF(
        "first_id", "root"
    )


def with_component_ids(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id in each member's connected component."""
    joined_df = members_df.join(components_df, "first_id", "left")
    return joined_df.withColumn("component_id", coalesce("root", "first_id")).drop(
        "root"
    )


def with_link_stats(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id``, given the results of comparing every pair once."""
    link_counts_df = links_df.groupBy("member").agg(F.sum("links").alias("links"))
    stats_df = members_df.join(link_counts_df, "member", "left")
    stats_df = stats_df.withColumn("n_links", expr("copies - 1 + coalesce(links, 0)"))
    return with_component_ids(stats_df, find_components(links_df))
