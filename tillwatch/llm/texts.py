"""Text batches stored as one byte buffer, for vectorized word and line splitting with NumPy."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillwatch.llm.arrays import (
    HASH_MULTIPLIER,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    to_ragged_bytes,
    concat_ranges,
    repeats,
    row_sums,
    iter_row_slices,
)

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit(""))).cast("binary")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF to arrays of whole texts, encoded by :func:`encode_utf8`.

    Batches are sliced to about ``slice_bytes``, so working memory depends on the longest text
    rather than on the number of rows per batch. Spark buffers several batches per task, so this
    also sets a session-level Arrow batch byte limit suitable for text, unless one is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 << 20)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in iter_row_slices(to_ragged_bytes(batch)[1], slice_bytes):
                yield func(batch[start:end])

    return arrow_udf(apply_in_slices, result_type)(encode_utf8(text))


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """Concatenated texts, each newline-terminated so no word or line crosses a text boundary."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        data, self.offsets = to_ragged_bytes(terminated)
        self.raw = data.tobytes().lower() if lower_ascii else data.tobytes()

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.raw.translate(lookup_table.tobytes()), bool)

    def words(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Return the word spans delimited by ``separators``, which must include the newline."""
        boundaries = np.flatnonzero(np.diff(self.marks(separators), prepend=True))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self, words: Spans) -> Spans:
        """Return the spans of lines containing at least one of ``words``, excluding the newline."""
        ends = np.flatnonzero(self.marks(b"\n"))
        starts = np.concatenate(([0], ends + 1))
        has_words = np.diff(np.searchsorted(words.starts, starts)) > 0
        return self._spans(starts[:-1][has_words], ends[has_words])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        hashes = splitmix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            ^ splitmix64(-lengths)
        )

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            blocks[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += row_sums(
            splitmix64(tails ^ splitmix64(byte_offsets)), counts_to_offsets(tail_counts)
        )
        return hashes

    def seen_before(self, spans: Spans) -> np.ndarray:
        """Return a boolean mask of the spans that duplicate an earlier span in the same text."""
        return repeats(
            self.hashes(spans) + splitmix64(offsets_to_row_indices(spans.offsets))
        )[1]

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def ngram_hashes(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
    positions = np.arange(len(word_hashes)) + (n - 1) * offsets_to_row_indices(offsets)
    length = len(word_hashes) + (n - 1) * len(offsets)
    padded = np.zeros(length + n, np.uint64)
    padded[positions] = word_hashes
    window_hashes = padded[:length]
    for shift in range(1, n):
        window_hashes = window_hashes * HASH_MULTIPLIER + padded[shift : shift + length]
    return splitmix64(window_hashes[positions])


def in_repeated_ngram(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return a boolean mask of the words in any n-gram that occurs more than once in its text."""
    window_hashes = ngram_hashes(word_hashes, offsets, n) + splitmix64(
        offsets_to_row_indices(offsets)
    )
    # Truncated n-grams at the end of a text all differ in length, so they never count as duplicates.
    duplicate_starts = np.flatnonzero(repeats(window_hashes)[0])
    covered = np.zeros(len(word_hashes) + n, bool)
    for shift in range(n):
        covered[duplicate_starts + shift] = True
    return covered[: len(word_hashes)]
