import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table
from tillwatch.llm import queries
from tillwatch.llm.packing import (
    build_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from tillwatch.llm.token_cache import CachedEncoder, resolve_vocabulary_path


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return sequence lengths, asserting contiguous pieces, consecutive ids and no overflow."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return list(end_offsets.values())


def test_patterns_match_worst_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        lengths = rng.choices(
            [rng.randint(1, 32) for _ in range(6)], k=rng.randint(0, 80)
        )
        bins: list[int] = []
        for length in sorted(lengths, reverse=True):
            if bins and min(bins) + length <= 32:
                bins[bins.index(min(bins))] += length
            else:
                bins.append(length)
        patterns = plan_patterns(Counter(lengths), 32)
        assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(bins)
        assert sorted(n for p in patterns for n in p.lengths * p.count) == sorted(
            lengths
        )
        assert len(patterns) <= 3 * len(set(lengths))


def test_packs_sample_documents_losslessly_with_little_padding(spark, small_shop):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    expected = []
    for doc in queries.read_corpus_table(spark, small_shop, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    pieces = queries.packed_pieces(spark, small_shop).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.99 * 2048


@pytest.mark.parametrize("vocabulary", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, vocabulary):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|> b", " a" * 63, generate_text(1, 500)]
    docs = documents(spark, texts).withColumn("length", lit("extra"))
    pieces = tokenize_and_split(
        docs, resolve_vocabulary_path(vocabulary), end_id=1, capacity=64
    )
    packed_df = pack_pieces(pieces, capacity=64)

    sequences = {}
    for row in build_sequences(packed_df, pad_id=70_000, capacity=64).collect():
        ids = sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [70_000] * (64 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
    restored = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts
    ]


def test_handles_skew_duplicates_and_nulls_regardless_of_partitioning(spark):
    rows = [(n, 0, 7 if n % 2 else n % 30 + 1) for n in range(600)] + [
        (1, 0, 7),
        (None, None, 7),
    ] * 3
    invalid_rows = [(900, 0, None), (901, 0, 0), (902, 0, 33)]
    pieces = table(spark, rows + invalid_rows, "doc_id long, start long, length long")
    pieces = pieces.withColumns(
        {name: lit("extra") for name in ("offset", "rank", "piece")}
    )
    first, second = (
        pack_pieces(pieces.repartition(n), capacity=32).collect() for n in (1, 5)
    )
    assert Counter(first) == Counter(second) and len(first) == len(rows + invalid_rows)
    assert {piece.doc_id for piece in first if piece.sequence_id is None} == {
        900,
        901,
        902,
    }
    assert (
        np.mean(sequence_lengths([p for p in first if p.sequence_id is not None], 32))
        > 30
    )


def test_cache_overflow_does_not_change_token_ids(spark):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.TOKENIZER_FILE))

    def encode(texts: list[bytes]) -> list[list[int]]:
        return [
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]

    encoder = CachedEncoder(spark, encode, cached_chunks=8)
    for seed in (0, 1, 0):
        texts = [generate_text(seed + n, 40).encode() for n in range(3)]
        ids, offsets = encoder(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == encode(texts)


def test_empty_input(spark):
    packed_df = pack_pieces(queries.build_document_pieces(documents(spark, [])))
    assert packed_df.collect() == build_sequences(packed_df, pad_id=0).collect() == []
