import hashlib
import random

import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table
from tillwatch.llm import queries
from tillwatch.llm.bpe import (
    BpeEncoder,
    RankQueue,
    decode_ids,
    encode_texts,
    read_ranks,
)
from tillwatch.llm.token_cache import SPLIT_PATTERN, resolve_vocabulary_path


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_vocabulary_path(queries.RANKS_FILE))


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_queue_prioritizes_lower_rank_pushed_during_drain():
    queue, drained = RankQueue(300_000), []
    for entry in ((300_000, 1), (64, 9), (4096, 0), (64, 2), (63, 5)):
        queue.push(*entry)
    for entry in queue.drain():
        drained.append(entry)
        if entry == (64, 2):
            queue.push(0, 7)
    assert drained == [(63, 5), (64, 2), (0, 7), (64, 9), (4096, 0), (300_000, 1)]


def test_encoder_matches_tiktoken_for_arbitrary_rank_order():
    rng = random.Random(1)
    for _ in range(40):
        tokens = {
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(25)
        }
        ranks = {
            token: rank
            for rank, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
        }
        texts = ["".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(30)]
        encoded = BpeEncoder(ranks).encode([text.encode() for text in texts])
        assert list(encoded) == build_tiktoken_encoding(ranks).encode_ordinary_batch(
            texts, num_threads=1
        )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|[^\s\p{N}]+\s?|\s"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, pattern):
    rng = random.Random(2)
    spaces = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
    parts = [
        *spaces,
        *"    \n'''stdaZé1９.!_\x1c\x00…«😀語",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "".join(generate_text(1, 5000).lower().replace(".", "").split()),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    docs = documents(spark, texts).withColumn("token_ids", lit("extra"))
    decoded_df = decode_ids(encode_texts(docs, ranks, pattern=pattern), ranks)
    encoding = build_tiktoken_encoding(ranks, pattern)
    assert sorted(decoded_df.select("doc_id", "token_ids", "decoded").collect()) == [
        (n, encoding.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_sample_document_digests_match_tiktoken(spark, tiny_shop, ranks):
    encoding = build_tiktoken_encoding(ranks)
    expected = []
    for doc in queries.read_corpus_table(spark, tiny_shop, "documents").collect():
        ids = encoding.encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (" ".join(map(str, ids)), doc.text)
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, tiny_shop).collect()) == sorted(
        expected
    )


def test_decode_handles_unknown_ids_and_empty_input(spark, ranks):
    tokens_df = table(
        spark,
        [(0, None), (1, [ranks[b"a"], None, -1, 10**9])],
        "n int, token_ids array<int>",
    )
    assert [row.decoded for row in sorted(decode_ids(tokens_df, ranks).collect())] == [
        b"",
        "a���".encode(),
    ]
    assert decode_ids(encode_texts(documents(spark, []), ranks), ranks).collect() == []
