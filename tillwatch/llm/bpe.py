"""Byte-level BPE encoding and decoding using a table of merge ranks.

The parts of a pre-token form a linked list. Each mergeable adjacent pair is queued in a bucket for
its rank, and a three-level bitmap finds the lowest-ranked bucket. A merge only affects its two
neighbours, so a very long pre-token costs little more per byte than a single word.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    to_ragged_bytes,
    iter_row_slices,
)
from tillwatch.llm.texts import apply_text_udf
from tillwatch.llm.token_cache import SPLIT_PATTERN, CachedEncoder

# Larger slices benefit more from repeated words; smaller slices use less memory.
_SLICE_BYTES = 4 << 20

Ranks = Mapping[bytes, int]

# Batch short pre-tokens into one queue up to this size, to amortise each search over many merges.
_QUEUE_THRESHOLD_BYTES = 1 << 16

_DECODE_BATCH_SIZE = 1 << 19
_NO_RANK = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a ``.tiktoken`` file, which only needs to exist on the driver."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


class RankQueue:
    """Priority queue of positions, ordered by ascending rank and then by position.

    A set bit in the bottom bitmap marks a rank that has a bucket. A set bit in a higher level marks
    a non-zero 64-bit word in the level below.
    """

    def __init__(self, highest_rank: int):
        self._buckets: dict[int, list[int]] = {}
        self._bottom = [0] * ((highest_rank >> 6) + 1)
        self._middle = [0] * ((highest_rank >> 12) + 1)
        self._top = 0
        self._lowest = 0

    def fill(self, ranks: np.ndarray) -> None:
        """Initialise an empty queue with every position where ``ranks`` is non-negative."""
        positions = np.flatnonzero(ranks >= 0)
        positions = positions[np.argsort(ranks[positions], kind="stable")]
        unique_ranks, counts = np.unique(ranks[positions], return_counts=True)
        sorted_positions = iter(positions.tolist())
        for rank, count in zip(unique_ranks.tolist(), counts.tolist()):
            self._open(rank, list(islice(sorted_positions, count)))

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._open(rank, [position])

    def _open(self, rank: int, bucket: list[int]) -> None:
        self._buckets[rank] = bucket
        self._bottom[rank >> 6] |= 1 << (rank & 63)
        self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._top |= 1 << (rank >> 12)
        self._lowest = min(self._lowest, rank)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield every (rank, position), including entries pushed during iteration."""
        while self._top:
            middle_idx = _lowest_set_bit(self._top)
            bottom_idx = middle_idx << 6 | _lowest_set_bit(self._middle[middle_idx])
            rank = self._lowest = bottom_idx << 6 | _lowest_set_bit(
                self._bottom[bottom_idx]
            )
            bucket = self._buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._close(rank)

    def _close(self, rank: int) -> None:
        del self._buckets[rank]
        self._bottom[rank >> 6] ^= 1 << (rank & 63)
        if not self._bottom[rank >> 6]:
            self._middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self._middle[rank >> 12]:
                self._top ^= 1 << (rank >> 12)


class BpeEncoder:
    """Encodes text as token ids by repeatedly merging the leftmost pair with the lowest rank."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._highest_rank = max(ranks.values())
        self._pattern = regex.compile(pattern)
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.intc
        )
        pair_ranks = [
            ranks.get(pair.to_bytes(2), _NO_RANK) for pair in range(256 * 256)
        ]
        self._pair_ranks = np.array(pair_ranks, np.intc).reshape(256, 256)

    def encode(self, chunks: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each UTF-8 chunk, using the pattern's matches as pre-tokens."""
        pending, counts, pending_bytes = [], [], 0
        for chunk_number, chunk in enumerate(chunks, 1):
            pre_tokens = [
                match[0].encode() for match in self._pattern.finditer(chunk.decode())
            ]
            pending += pre_tokens
            counts.append(len(pre_tokens))
            pending_bytes += len(chunk)
            if pending_bytes >= _QUEUE_THRESHOLD_BYTES or chunk_number == len(chunks):
                encoded = self._encode_pre_tokens(pending)
                for count in counts:
                    yield [token for ids in islice(encoded, count) for token in ids]
                pending, counts, pending_bytes = [], [], 0

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> Iterator[list[int]]:
        ranks = self._ranks
        merged = self._merge([piece for piece in pre_tokens if piece not in ranks])
        return (
            [ranks[piece]] if piece in ranks else next(merged) for piece in pre_tokens
        )

    def _merge(self, pre_tokens: list[bytes]) -> Iterator[list[int]]:
        data = b"".join(pre_tokens)
        get_rank = self._ranks.get
        boundaries = list(accumulate(map(len, pre_tokens), initial=0))
        is_boundary = bytearray(len(data) + 1)
        for boundary in boundaries:
            is_boundary[boundary] = True

        codes = np.frombuffer(data + b"\0", np.uint8)
        initial_ranks = self._pair_ranks[codes[:-1], codes[1:]]
        initial_ranks[np.frombuffer(is_boundary, bool)[1:]] = _NO_RANK
        queue = RankQueue(self._highest_rank)
        queue.fill(initial_ranks)

        # Parts are indexed by the position of their first byte, and pairs by their left part.
        positions = np.arange(len(codes), dtype=np.intc)
        next_part, prev_part, pair_rank, part_rank = (
            array("i", values.tobytes())
            for values in (
                positions + 1,
                positions - 1,
                initial_ranks,
                self._byte_ranks[codes[:-1]],
            )
        )

        def update_pair(left: int, right: int) -> None:
            pair = None if is_boundary[right] else data[left : next_part[right]]
            rank = pair_rank[left] = get_rank(pair, _NO_RANK)
            if rank != _NO_RANK:
                queue.push(rank, left)

        for rank, left in queue.drain():
            if pair_rank[left] != rank:
                continue  # Stale entry: one of its parts was merged after it was queued.
            right = next_part[left]
            end = next_part[left] = next_part[right]
            prev_part[end], part_rank[left] = left, rank
            pair_rank[right] = part_rank[right] = _NO_RANK
            update_pair(left, end)
            if not is_boundary[left]:
                update_pair(prev_part[left], left)

        token_starts = np.flatnonzero(np.frombuffer(part_rank, np.intc) != _NO_RANK)
        ids = np.frombuffer(part_rank, np.intc)[token_starts].tolist()
        id_offsets = np.searchsorted(token_starts, boundaries).tolist()
        return (ids[start:end] for start, end in pairwise(id_offsets))


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of each full text, without a shuffle.

    Null or empty text produces no ids. Special tokens are not supported: their strings are encoded
    as ordinary text.
    """
    encoder = CachedEncoder(
        docs.sparkSession,
        BpeEncoder(ranks, pattern).encode,
        cut=pattern == SPLIT_PATTERN,
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder(texts)
        return to_list_array(ids.astype(np.int32), offsets)

    return docs.withColumn(
        "token_ids", apply_text_udf(encode, text_column, "array<int>", _SLICE_BYTES)
    )


def decode_ids(
    df: DataFrame, ranks: Ranks, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column.

    A null array decodes to empty bytes, and a null or out-of-vocabulary id decodes to U+FFFD.
    """
    unknown_id = max(ranks.values()) + 1
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    replacement = "�".encode()
    tokens = pa.array(
        [tokens_by_rank.get(rank, replacement) for rank in range(unknown_id + 1)],
        pa.binary(),
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = counts_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            for start, end in iter_row_slices(offsets, _DECODE_BATCH_SIZE):
                ids = batch[start:end].flatten().fill_null(unknown_id).to_numpy()
                lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                data, byte_offsets = to_ragged_bytes(tokens.take(lookup_ids))
                yield to_binary_array(
                    data, byte_offsets[offsets[start : end + 1] - offsets[start]]
                )

    return df.withColumn("decoded", arrow_udf(decode, "binary")(ids_column))
