import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.sizes import as_if_huge
from tillwatch.llm import queries
from tillwatch.llm.quality_rules import drop_outliers, flag_outliers, with_text_metrics
from tillwatch.llm.robust_covariance import chi_square_quantile, fit_robust_estimates

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_text_metrics_match_reference_counts(spark):
    numbers = [str(n) for n in range(100)]
    half_repeated = " ".join(numbers[:75] + numbers[:25])
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated + " 25",
        " ".join(numbers[:50]),
        "a b c <|> a b",
    ]
    metrics_df = with_text_metrics(
        documents(spark, [*texts, generate_text(1, 300_000)])
    )
    assert sorted(metrics_df.select("doc_id", *BASE_COLUMNS).collect()) == [
        (n, *reference_counts(text))
        for n, text in enumerate([*texts, generate_text(1, 300_000)])
    ]


def test_sample_documents_match_reference_counts_and_quality_labels(spark, small_shop):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, small_shop, t) for t in ("documents", "labels")
    )
    verdicts_df = queries.quality_verdicts(spark, small_shop)
    rows = (
        verdicts_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == reference_counts(row.text)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.97
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.3


def test_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300.0], [300.0, 900.0]])
    clean_points = rng.multivariate_normal([50, -20], covariance, 4000)
    contaminated_points = np.concatenate(
        (clean_points[:3200], rng.normal([300, -300], 2, (800, 2)))
    )
    groups = {
        "clean": clean_points,
        "spoilt": contaminated_points,
        "equal": np.ones((5, 2)),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    estimates = dict(
        fit_robust_estimates(
            table(spark, rows, "group string, point array<double>"), 2
        ).collect()
    )

    def get_covariance(name: str) -> np.ndarray:
        whitening = np.reshape(estimates[name].whitening, (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    assert estimates["spoilt"].center == pytest.approx([50, -20], abs=2)
    assert get_covariance("clean") == pytest.approx(covariance, rel=0.15)
    assert get_covariance("spoilt")[0, 1] > 300 and get_covariance(
        "equal"
    ) == pytest.approx(np.eye(2))
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.005)


def test_outliers_are_detected_per_source_regardless_of_partitioning(spark):
    def make_listing(seed: int) -> str:
        return " | ".join(split_words(generate_text(seed, 200)))

    rows = [
        (n, make_listing(n) if n < 5 else generate_text(n, 200), "en", "news", 0)
        for n in range(40)
    ]
    rows += [
        (n, generate_text(n, 200) if n < 45 else make_listing(n), None, None, None)
        for n in range(40, 80)
    ]
    rows += [
        (80, make_listing(80), "de", "news", 0),
        rows[9],
        (None, generate_text(81, 200), "en", "news", 0),
    ]
    rows += [(90 + n, text, "en", "news", 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit("extra") for name in ("kept", "n_words", "group", "point")}
    )

    filtered_df = drop_outliers(docs_df)
    assert filtered_df.schema == docs_df.schema
    expected = Counter([*range(5, 40), *range(45, 81), 9, None])
    assert (
        Counter(row.doc_id for row in filtered_df.filter("kept = 'extra'").collect())
        == expected
    )
    distances = [
        Counter(
            flag_outliers(with_text_metrics(df)).select("doc_id", "distance").collect()
        )
        for df in (docs_df.coalesce(1), table(as_if_huge(spark), rows, DOCUMENT_SCHEMA))
    ]
    assert distances[0] == distances[1]


def test_empty_input(spark):
    assert drop_outliers(documents(spark, [])).collect() == []
