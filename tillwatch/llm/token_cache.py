"""Cached tokenization that encodes each distinct word in a corpus once.

Byte-level tokenizers pre-tokenize text with a regex and never merge across its matches. Text can
therefore be split at any guaranteed match boundary, and identical chunks yield identical token ids.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillwatch.errors import MissingSourceError
from tillwatch.llm.arrays import to_binary_array, to_ragged_bytes

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Together, these limit each worker's cache to about 100 MB.
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 32

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir or not os.path.isfile(
        path := os.path.join(tokenizer_dir, filename)
    ):
        raise MissingSourceError(
            f"No vocabulary {filename}: name its folder or set TOKENIZER_DIR"
        )
    return path


def find_split_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets, including the end, that no ``SPLIT_PATTERN`` match can span.

    Boundaries fall between an ASCII letter and an ASCII non-letter, and before ASCII whitespace
    that is guaranteed not to follow other whitespace.
    """
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_space = (data == 0x20) | ((data - np.uint8(0x09)) < 5)
    is_non_ascii = data >= 0x80
    maybe_space = is_space.copy()
    maybe_space[1:] |= is_non_ascii[1:] & np.isin(
        data[:-1], _UNICODE_SPACE_BYTES, kind="sort"
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & ~is_non_ascii[1:]) | (
        ~maybe_space[:-1] & is_space[1:]
    )
    return is_boundary


class CachedEncoder:
    """Encodes batches of texts, calling ``encode_chunks`` only on cache misses.

    Set ``cut=False`` to treat each text as a single chunk, which is required for tokenizers with a
    different split pattern. Each worker caches about ``cached_chunks`` chunks; this trades memory
    for speed and does not affect the token ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        encode_chunks: Callable[[list[bytes]], Iterable[list[int]]],
        cut: bool = True,
        cached_chunks: int = _MAX_CACHED_CHUNKS,
    ):
        self._encode_chunks = encode_chunks
        self._cut = cut
        self._cached_chunks = cached_chunks
        # Python workers reuse their copy of a broadcast value, so the cache persists across tasks.
        self._cache = spark.sparkContext.broadcast({})

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets."""
        data, offsets = to_ragged_bytes(texts)
        is_boundary = (
            find_split_boundaries(data) if self._cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, chunk_offsets = to_ragged_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            chunk_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._cache.value
        encoded = list(map(cache.get, chunks))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            miss_indices, self._encode_chunks([chunks[i] for i in miss_indices])
        ):
            encoded[i] = np.array(ids, ID_TYPE).tobytes()
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                cache[chunks[i]] = encoded[i]
        if len(cache) > self._cached_chunks:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(cache) > 0.75 * self._cached_chunks:
                cache.popitem()
        return encoded
