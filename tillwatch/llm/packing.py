"""Shortest-pack-first packing of tokenized documents into training sequences.

Packing is planned on the histogram of piece lengths only (Krell et al., "Efficient sequence packing
without cross-contamination", 2021). It has one entry per length regardless of corpus size, so the
plan is small too. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import json
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    posexplode_outer,
    repeat,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tillwatch.llm.frames import store
from tillwatch.llm.texts import apply_text_udf
from tillwatch.llm.token_cache import ID_TYPE, CachedEncoder

MAX_SEQUENCE_LENGTH = 2048

# The tokenizer is fast on rare words, so each worker's cache is capped at about 50 MB.
_MAX_CACHED_CHUNKS = 340_000
_CHUNKS_PER_CALL = 2000
_SLOT_COLUMNS = (
    "length",
    "cell",
    "first_rank",
    "end_rank",
    "repeats",
    "sequence",
    "offset",
)


class PackingPattern(NamedTuple):
    """``count`` sequences that each hold pieces of these ``lengths``, totalling ``used`` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: the id column, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32 values). Other columns are dropped.
    A null or empty text yields only the end id; rows with null or duplicate ids are all processed.
    Special token strings are encoded as plain text, so a document cannot inject special tokens.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunks(chunks: list[bytes]) -> Iterator[list[int]]:
        # Each task has one core, so a thread per machine core would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_tokenizer.value.encode_special_tokens = True
        for batch in batched(map(bytes.decode, chunks), _CHUNKS_PER_CALL):
            for encoding in broadcast_tokenizer.value.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    can_split = _is_plain_byte_level(tokenizer)
    encoder = CachedEncoder(
        docs.sparkSession, encode_chunks, can_split, _MAX_CACHED_CHUNKS
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], counts) + capacity * concat_ranges(0, counts)
        pieces = to_binary_array(ids, np.append(starts, len(ids)))
        return to_struct_array(
            tokens=np.diff(offsets),
            pieces=to_list_array(pieces, counts_to_offsets(counts)),
        )

    tokenized = apply_text_udf(
        encode_and_split, text_column, "struct<tokens: long, pieces: array<binary>>"
    )
    # A plain explode would add a filter on the array size, and tokenize again to evaluate it.
    pieces = docs.select(col(id_column).alias("id"), tokenized.alias("doc")).select(
        "id", "doc.tokens", posexplode_outer("doc.pieces").alias("number", "ids")
    )
    return pieces.select(
        col("id").alias(id_column),
        (col("number").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        col("tokens").alias("doc_tokens"),
        "ids",
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's only preprocessing is the standard byte-level regex split."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order, each to the shortest packs that have room for it.

    Each length splits at most one pattern and starts at most two new ones, so there are at most
    three patterns per length. Patterns are returned fullest first.
    """
    patterns: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].used + length <= capacity:
            used, lengths, count = heappop(patterns)
            assigned = min(count, remaining)
            heappush(
                patterns, PackingPattern(used + length, (*lengths, length), assigned)
            )
            if assigned < count:
                heappush(patterns, PackingPattern(used, lengths, count - assigned))
            remaining -= assigned
        max_per_pack = capacity // length
        for repeats, count in (
            (max_per_pack, remaining // max_per_pack),
            (remaining % max_per_pack, 1),
        ):
            if repeats and count:
                heappush(
                    patterns,
                    PackingPattern(repeats * length, (length,) * repeats, count),
                )
    return sorted(patterns, reverse=True)


def _build_slots(
    spark: SparkSession, patterns: Sequence[PackingPattern], bin_size: int
) -> DataFrame:
    """Build the rank range of each length in each pattern, with a row per bin that it overlaps."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            end_rank = next_rank[length] = first_rank + repeats * pattern.count
            for bin_id in range(first_rank // bin_size, (end_rank - 1) // bin_size + 1):
                rows.append(
                    (length, bin_id, first_rank, end_rank, repeats, sequence_id, offset)
                )
            offset += repeats * length
        sequence_id += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def _rank_pieces(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``piece`` with its ``length`` and its consecutive ``rank`` within that length.

    To avoid skew, each length is salted into hash buckets, offset by their cumulative sizes.
    """
    num_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = pieces.select(
        struct("*").alias("piece"),
        "length",
        pmod(xxhash64(*keys), num_buckets).alias("bucket"),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    bucket_offsets = bucket_sizes.select(
        "length", "bucket", (running_total - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        *(col("piece")[key] for key in keys)
    )
    rank = col("earlier") + row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "bucket"]).select(
        "piece", "length", rank.alias("rank")
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    keys: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to pieces that have a ``length``.

    ``keys`` order pieces of equal length, so the result does not depend on partitioning; duplicate
    pieces each get a slot. A piece whose length is null or outside 1 to ``capacity`` gets nulls.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    histogram = dict(
        pieces.filter(has_valid_length).groupBy("length").count().collect()
    )
    patterns = plan_patterns(histogram, capacity)

    # Size the range join bins so a piece joins about two slots and the slot table stays plan-sized.
    bin_size = (
        sum(histogram.values()) // (1 + sum(len(set(p.lengths)) for p in patterns)) + 1
    )
    slots = broadcast(_build_slots(pieces.sparkSession, patterns, bin_size))
    ranked = _rank_pieces(pieces.filter(has_valid_length), keys).withColumn(
        "cell", expr(f"rank div {bin_size}")
    )
    packed_pieces = (
        ranked.join(slots, ["length", "cell"])
        .filter("first_rank <= rank and rank < end_rank")
        .selectExpr(
            "piece.*",
            "sequence + (rank - first_rank) div repeats as sequence_id",
            "offset + (rank - first_rank) % repeats * length as offset",
        )
    )
    return packed_pieces.unionByName(
        pieces.filter(~has_valid_length), allowMissingColumns=True
    )


def build_sequences(
    packed_pieces: DataFrame, *, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = (
        packed_pieces.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        concat(ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )
