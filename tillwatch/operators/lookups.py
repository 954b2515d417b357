"""Many-to-one joins optimized for skewed keys or low match rates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tillwatch.functions.columns import with_columns_once
from tillwatch.scratch import materialize

MAX_BROADCAST_BYTES = "spark.tillwatch.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 128 << 20

# Hot keys are split into salt buckets, sized so that this many fill an average partition.
_PORTIONS_PER_PARTITION = 4

# The Bloom filter uses 16 bits per key, in pages of 64-bit words. Building a broadcast makes
# several copies of it, so its size is capped at a quarter of the session's broadcast limit.
_PAGE_WORDS = 64
_KEYS_PER_PAGE = 4 * _PAGE_WORDS
_LIMIT_BYTES_PER_PAGE = 4 * 8 * _PAGE_WORDS


def _max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, num_bytes: int) -> bool:
    """Return whether a table of ``num_bytes`` is within the session's broadcast limit."""
    return num_bytes <= _max_broadcast_bytes(spark)


class Lookup:
    """A lookup table with one row per ``key``, materialized and sized once.

    It is broadcast if its JSON-serialized size is at most ``spark.tillwatch.maxBroadcastBytes``.
    Larger tables use a sort-merge join. Only hot keys with too many rows for one task are salted,
    each in proportion to its row count, so very few lookup rows are replicated.
    """

    def __init__(self, lookup_df: DataFrame, key: str):
        self._table = materialize(lookup_df)
        self._key = key
        num_bytes = (
            self._table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        self._fits = fits_broadcast(lookup_df.sparkSession, num_bytes)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join a table or micro-batch to the lookup. Supports left, inner, semi and anti joins."""
        if self._fits:
            return df.join(broadcast(self._table), self._key, how)
        hot_keys = broadcast(self._hot_keys(df))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            joined_df = side.join(
                hot_keys, col(self._key).eqNullSafe(col("_hot_key")), "left"
            )
            return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

        num_salts = coalesce("_salts", lit(1))
        salted_df = with_salt(df, pmod(F.hash(*df.columns), num_salts))
        replicated_df = with_salt(self._table, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(
            replicated_df.hint("merge"), [self._key, "_salt"], how
        ).drop("_salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys that need more than one salt bucket, with their bucket counts.

        The result has fewer than ``_PORTIONS_PER_PARTITION`` times as many rows as there are
        shuffle partitions.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_counts = df.groupBy(col(self._key).alias("_hot_key")).count()
        row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        num_salts = ceil(row_fraction * num_partitions * _PORTIONS_PER_PARTITION).alias(
            "_salts"
        )
        return materialize(
            key_counts.select("_hot_key", num_salts).filter("_salts > 1")
        )


class KeySet:
    """A set of join keys for semi and anti joins against much larger tables where few rows match.

    A broadcast Bloom filter rules out most rows before the shuffle. Only the remaining candidates
    are shuffled and joined to the keys, so the result is exact at any false positive rate.
    ``keys_df`` is read more than once, so it should be cheap to read.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        spark = keys_df.sparkSession
        self._keys = keys_df.select(key)
        self._key = key
        max_pages = _max_broadcast_bytes(spark) // _LIMIT_BYTES_PER_PAGE
        num_pages = max(
            1, min(max_pages, math.ceil(self._keys.count() / _KEYS_PER_PAGE))
        )

        # The low 18 bits of the key's hash select three bit positions; the rest select the word.
        key_hash = xxhash64(col(key).cast("string"))
        one = lit(1).cast("long")
        mask_a, mask_b, mask_c = (
            call_function(
                "shiftleft", one, shiftright(key_hash, n).bitwiseAND(63).cast("int")
            )
            for n in (0, 6, 12)
        )
        self._bits = mask_a.bitwiseOR(mask_b).bitwiseOR(mask_c)
        self._word = shiftrightunsigned(key_hash, 18) % (num_pages * _PAGE_WORDS)
        self._filter = materialize(
            self._keys.select(self._word.alias("word"), self._bits.alias("bits"))
            .union(spark.range(num_pages * _PAGE_WORDS).withColumn("bits", lit(0)))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(floor(col("word") / _PAGE_WORDS).alias("_page"))
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
            )
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set (semi join)."""
        return self._join_candidates(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set (anti join). ``df`` is read twice."""
        unmatched_df = self._candidates(df, may_match=False)
        return unmatched_df.unionByName(self._join_candidates(df, "left_anti"))

    def _join_candidates(self, df: DataFrame, how: str) -> DataFrame:
        # Join on a copy of the key, or Spark pushes the join below the filter and shuffles all rows.
        candidates = with_columns_once(
            self._candidates(df), {"_sought": col(self._key)}
        )
        return candidates.join(self._keys.toDF("_sought"), "_sought", how).drop(
            "_sought"
        )

    def _candidates(self, df: DataFrame, may_match: bool = True) -> DataFrame:
        join_condition = floor(self._word / _PAGE_WORDS) == col("_page")
        word = get("_words", (self._word % _PAGE_WORDS).cast("int"))
        might_contain = word.bitwiseAND(self._bits) == self._bits
        joined_df = df.join(broadcast(self._filter), join_condition)
        return joined_df.filter(might_contain if may_match else ~might_contain).select(
            *df.columns
        )
