import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tillwatch.llm import queries
from tillwatch.llm.learning import is_held_out
from tillwatch.llm.line_quality import forward_backward, score_quality, train_line_model
from tillwatch.llm.toxicity import (
    ToxicitySettings,
    filter_toxic_documents,
    non_negative_risk,
    score_toxicity,
    train_from_audit,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SCORERS = [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")]

# Synthetic insults used as test data.
INSULTS = ("grubwit", "SNARFLE", "“Ñurgle”")


def generate_low_quality_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


@pytest.mark.parametrize(("scorer", "label"), SCORERS)
def test_predicts_holdout_labels_without_leakage(
    spark, small_shop, tmp_path, scorer, label
):
    docs, labels = (
        queries.read_corpus_table(spark, small_shop, t) for t in ("documents", "labels")
    )
    scores = {row.doc_id: row for row in scorer(spark, small_shop).collect()}
    assert len(scores) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labelled_scores = [(row[label], scores[row.doc_id]) for row in labels.collect()]
    for value, min_recall in ((0, 0.6 if label == "quality" else 0.95), (1, 0.5)):
        hits = [
            row.predicted == value
            for y_true, row in labelled_scores
            if row.held_out and y_true == value
        ]
        assert np.mean(hits) >= min_recall

    flipped = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {row.doc_id: row for row in scorer(spark, str(tmp_path)).collect()} == scores


@pytest.mark.parametrize("toxic_margin", [0.5, 6.0])
def test_non_negative_risk_gradient_and_lower_bound(toxic_margin):
    is_toxic = np.arange(12) < 4
    margins = (
        np.where(is_toxic, toxic_margin, -1.0)
        + np.random.default_rng(1).normal(size=12) / 4
    )
    risk, gradient = non_negative_risk(margins, is_toxic, 0.3)
    perturbed_risks = [
        non_negative_risk(margins + 1e-7 * step, is_toxic, 0.3)[0]
        for step in np.eye(12)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-7, abs=1e-6
    )
    assert risk >= 0.3 * np.logaddexp(0, -margins[is_toxic]).mean() - 1e-12


def test_toxicity_model_trains_without_negative_labels(spark):
    texts = [
        f"{generate_text(n, 60)} {INSULTS[n % 3] if n % 5 == 0 else ''}"
        for n in range(1000)
    ]
    toxic_ids = table(
        spark, [(n,) for n in (*range(0, 500, 5), 0, None, 5000)], "doc_id long"
    )
    settings = ToxicitySettings(max_toxic=80, max_unlabelled=800)
    model = train_toxicity_model(documents(spark, texts), toxic_ids, 0.2, settings)

    long_text = generate_text(7000, 3000)
    test_docs = documents(
        spark,
        ["You Grubwit!", "ñurgle", f"{long_text} snarfle", long_text, *EDGE_CASE_TEXTS],
    )
    test_docs = test_docs.withColumn("toxicity", lit("extra"))
    scores = [
        row.toxicity for row in sorted(score_toxicity(test_docs, model).collect())
    ]
    assert min(scores[:3]) >= 0.5 > max(scores[3:]) and min(scores) == scores[4] >= 0
    assert sorted(
        filter_toxic_documents(test_docs.union(test_docs), model).collect()
    ) == sorted(sorted(test_docs.collect())[3:] * 2)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 1, 1, 8, 11])
    transitions = rng.normal(size=(2, 2))
    emissions = 3 * rng.normal(size=11)
    marginals = []
    counts = np.zeros((2, 2))
    for chain in np.split(emissions, offsets[1:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(chain))), int)
        label_pairs = labellings[:, :-1], labellings[:, 1:]
        weights = np.exp(labellings @ chain + transitions[label_pairs].sum(axis=1))
        marginals += list(weights @ labellings / weights.sum())
        np.add.at(counts, label_pairs, weights[:, None] / weights.sum())
    result = forward_backward(emissions, offsets, transitions)
    assert result[0] == pytest.approx(marginals) and result[1] == pytest.approx(counts)


def test_quality_is_fraction_of_characters_in_good_lines(spark):
    docs = documents(
        spark,
        [
            *(
                generate_low_quality_text(n, 60) if n % 4 == 0 else generate_text(n, 60)
                for n in range(200)
            ),
            None,
        ],
    )
    labels = table(
        spark,
        [*((n, int(n % 4 > 0), 0) for n in range(201)), (3, None, 0)],
        LABEL_SCHEMA,
    )
    model = train_line_model(docs.union(docs), labels, max_documents=150)

    good_text = generate_text(500, 90)
    bad_text = generate_low_quality_text(501, 30)
    texts = [
        f"{good_text}\n\n{bad_text}",
        "\n".join(split_words(generate_text(502, 100_000))),
        *EDGE_CASE_TEXTS,
    ]
    scored = sorted(
        score_quality(
            documents(spark, texts).withColumn("quality", lit("x")), model
        ).collect()
    )
    assert np.round(scored[0].line_quality).tolist() == [1] * 6 + [0] * 2
    assert scored[0].quality == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.03
    )
    assert len(scored[1].line_quality) == 100_000
    assert [(row.quality, row.line_quality) for row in scored[2:5]] == [(0, [])] * 3
    assert all(0 <= row.quality <= 1 for row in scored)


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark, texts):
    docs = documents(spark, texts)
    labels = table(spark, [], LABEL_SCHEMA)
    scored = score_toxicity(docs, train_from_audit(docs, labels))
    scored = score_quality(scored, train_line_model(docs, labels))
    assert scored.select("toxicity", "quality").collect() == [(0, 0.5)] * len(texts)
