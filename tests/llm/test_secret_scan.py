"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tillwatch.llm import queries
from tillwatch.llm.automaton import compile_patterns
from tillwatch.llm.secret_scan import RULES, SecretScanner, find_secrets, redact_secrets

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
PRIVATE_KEY = "-----BEGIN MADE UP PRIVATE KEY-----\nbWFkZSB1cA==\n-----END MADE UP PRIVATE KEY-----"


def find_secrets_with_regex(text: str | None) -> list[tuple]:
    spans = []
    for rule in RULES:
        pattern = f"(?:{rule.context})(?P<secret>{rule.secret})"
        for match in re.finditer(pattern, text or "", re.ASCII):
            if len(match["secret"]) >= rule.min_length:
                spans.append((rule.kind, *match.span(), match.start("secret")))
    return sorted(spans, key=lambda span: span[1])


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"], anchored=False).table) == 4
    assert (
        len(compile_patterns(["aa*|a{2,}|a"]).table)
        == len(compile_patterns(["a+"]).table)
        == 3
    )


def test_single_scan_finds_end_offsets_for_each_pattern():
    patterns = ["a(b|cd)*e", "(?i:ab){2,3}", r"[^a-c]\d?c+", "b.{0,2}b", "e(a*b*)*d"]
    data = (
        bytes(random.Random(1).choices(b"aabbcdeAB1\n", k=700))
        + b"a"
        + b"b" * 600
        + b"e"
    )
    offsets, match_masks = compile_patterns(patterns[:-1], anchored=False).scan(data)
    for index, pattern in enumerate(patterns[:-1]):
        suffix_regex = re.compile(f"(?:{pattern})\\Z".encode())
        expected_ends = [
            pos for pos in range(len(data)) if suffix_regex.search(data, 0, pos + 1)
        ]
        assert offsets[match_masks >> index & 1 > 0].tolist() == expected_ends
    assert list(compile_patterns(patterns).ends(b"xeabbadd", 1)) == [(7, 16)]


@pytest.mark.parametrize("pattern", ["^a", "a+?", "a(?=b)", r"(a)\1", r"\bword", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_scanner_matches_regex_reference_on_random_texts():
    rng = random.Random(2)
    fragments = [
        *(
            "password",
            "PassWd",
            "secret",
            "TOKEN",
            "api_key",
            "apikey",
            "toKen",
            "AKIA",
            "Bearer ",
        ),
        *("0123abcd" * 2, "ABCD2345", "ghp_", "eyJhbGciOi", ".eyJzdWIiOi", PRIVATE_KEY),
        *"==::  \"'.\né😀f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [
        "token=secret: longenough",
        "token" + " " * 3000 + "=" + "f" * 100_000,
        "token=",
        "abcdefgh",
    ]
    actual = SecretScanner().find(pa.array(texts)).to_pylist()
    expected = [find_secrets_with_regex(text) for text in texts]
    assert [[tuple(span.values()) for span in spans] for spans in actual] == expected
    assert {span[0] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }


def test_secret_spans_match_regex_reference_on_sample_documents(spark, small_shop):
    expected = []
    for doc in queries.read_corpus_table(spark, small_shop, "documents").collect():
        spans = find_secrets_with_regex(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(queries.secret_spans(spark, small_shop).collect()) == sorted(expected)


def test_redaction_replaces_only_secrets(spark):
    text_with_secrets = f'né token = "{"ab" * 20}" and {ACCESS_KEY}, {PRIVATE_KEY}'
    docs_df = documents(
        spark, [text_with_secrets, text_with_secrets, *EDGE_CASE_TEXTS]
    ).withColumn("secrets", lit("extra"))
    rows = sorted(find_secrets(redact_secrets(docs_df)).collect())
    assert [row.text for row in rows] == [
        'né token = "[SECRET]" and [SECRET], [SECRET]'
    ] * 2 + [*EDGE_CASE_TEXTS]
    assert [row.doc_id for row in rows if row.redacted] == [0, 1]
    assert not any(row.secrets for row in rows)


def test_empty_input(spark):
    assert find_secrets(redact_secrets(documents(spark, []))).collect() == []
