"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Unlabelled text is toxic at a known rate, the class prior. The loss on clean text is therefore the
loss on unlabelled text minus the prior times the loss on toxic text. Non-negative
positive-unlabelled (PU) learning (Kiryo et al., 2017) clamps this estimate at zero, because a
negative value would reward the model for overfitting its toxic examples.

The model is linear in binary bag-of-words features, with non-negative weights. A toxic word
therefore contributes equally in long and short texts, and adding text cannot lower the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count_if, explode, greatest, lit

from tillwatch.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    offsets_to_row_indices,
    to_ragged_values,
    unique_per_row,
    row_sums,
)
from tillwatch.llm.frames import sample_rows, store
from tillwatch.llm.learning import (
    get_valid_labels,
    minimise_with_adam,
    sigmoid,
    join_texts,
)
from tillwatch.llm.texts import TextBatch, apply_text_udf
from tillwatch.scratch import temporary_steps

THRESHOLD = 0.5

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WIDE_SEPARATORS = r"[^\pL\pM\pN\x00-\x7f]"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters and size limits for the two random samples and the vocabulary.

    ``sparsity`` is the L1 penalty per unit of weight, relative to one toxic example's loss.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 30_000
    max_words: int = 20_000
    sparsity: float = 0.5
    steps: int = 300
    seed: int = 42


def _hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each text's distinct lowercased alphanumeric words, with row offsets."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    batch = TextBatch(pc.replace_substring_regex(lowercased, _WIDE_SEPARATORS, " "))
    words = batch.words(_ASCII_SEPARATORS)
    return unique_per_row(batch.hashes(words).view(np.int64), words.offsets)


def _lookup_vocabulary_indices(
    word_hashes: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return vocabulary indices and row offsets, dropping out-of-vocabulary words."""
    indices = (
        pc.index_in(word_hashes, pa.array(vocabulary, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    return indices[indices >= 0], counts_to_offsets(row_sums(indices >= 0, offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over word hashes. ``bias`` is the log-odds of a text with no known words."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        indices, offsets = _lookup_vocabulary_indices(
            *_hash_distinct_words(texts), self.vocabulary
        )
        return pa.array(sigmoid(row_sums(self.weights[indices], offsets) + self.bias))


def non_negative_risk(
    logits: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU logistic risk and its gradient with respect to ``logits``."""
    toxic_weights = np.where(is_toxic, prior / is_toxic.sum(), 0)
    clean_weights = np.where(is_toxic, -toxic_weights, 1 / (~is_toxic).sum())
    risk = toxic_weights @ np.logaddexp(0, -logits)
    logit_grads = -toxic_weights * sigmoid(-logits)
    clean_risk = clean_weights @ np.logaddexp(0, logits)
    if clean_risk < 0:
        return risk, logit_grads
    return risk + clean_risk, logit_grads + clean_weights * sigmoid(logits)


def _select_vocabulary(
    examples_df: DataFrame, toxic_weight: float, limit: int
) -> np.ndarray:
    """Select words with an estimated toxic rate of at least 0.5, smoothed by two clean counts."""
    word_counts_df = (
        examples_df.select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if("toxic").alias("hits"), count_if(~col("toxic")).alias("unlabelled")
        )
    )
    toxic_rate = col("hits") / (greatest(col("unlabelled") / toxic_weight, "hits") + 2)
    top_words_df = (
        word_counts_df.filter(toxic_rate >= 0.5)
        .orderBy(toxic_rate.desc(), "word")
        .limit(limit)
    )
    return top_words_df.select("word").toArrow()["word"].to_numpy()


def _fit(
    examples_df: DataFrame, prior: float, settings: ToxicitySettings
) -> ToxicityModel:
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2 or prior == 0:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    vocabulary = _select_vocabulary(
        examples_df,
        prior * class_counts[False] / class_counts[True],
        settings.max_words,
    )

    def encode_words(word_hashes: pa.Array) -> pa.Array:
        return to_list_array(
            *_lookup_vocabulary_indices(*to_ragged_values(word_hashes), vocabulary)
        )

    table = examples_df.withColumn(
        "words", arrow_udf(encode_words, "array<int>")("words")
    ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    is_toxic = table["toxic"].to_numpy()
    word_indices, offsets = to_ragged_values(table["words"].combine_chunks())
    row_indices = offsets_to_row_indices(offsets)
    l1_penalty = settings.sparsity * prior / class_counts[True]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = row_sums(parameters[word_indices], offsets) + parameters[-1]
        logit_grads = non_negative_risk(logits, is_toxic, prior)[1]
        return np.append(
            np.bincount(word_indices, logit_grads[row_indices], len(vocabulary))
            + l1_penalty,
            logit_grads.sum(),
        )

    zeros = np.zeros(len(vocabulary))
    initial_parameters = np.append(zeros, np.log(prior))
    lower_bounds = np.append(zeros, -np.inf)
    parameters = minimise_with_adam(
        compute_gradient,
        initial_parameters,
        settings.steps,
        rate=0.3,
        lowest=lower_bounds,
    )
    return ToxicityModel(vocabulary, parameters[:-1], float(parameters[-1]))


def train_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    text_column: str = "text",
) -> ToxicityModel:
    """Train with the ``doc_id`` values in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents. Null ids are dropped and the rest are deduplicated
    before sampling. With no toxic examples, or with a prior of 0, the model scores everything 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The class prior must be from 0 to 1")

    def sample_ids(df: DataFrame, limit: int, is_toxic: bool) -> DataFrame:
        ids_df = df.select("doc_id").filter("doc_id is not null").distinct()
        return sample_rows(
            ids_df, "doc_id", limit, settings.seed + is_toxic
        ).withColumn("toxic", lit(is_toxic))

    sampled_df = sample_ids(toxic_ids, settings.max_toxic, True).union(
        sample_ids(docs, settings.max_unlabelled, False)
    )
    word_hashes = apply_text_udf(
        lambda texts: to_list_array(*_hash_distinct_words(texts)), "text", "array<long>"
    )
    with temporary_steps(docs.sparkSession):
        examples_df = join_texts(sampled_df, docs, text_column).withColumn(
            "words", word_hashes
        )
        return _fit(store(examples_df.drop("text")), prior, settings)


def train_from_audit(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a random audit of ``docs``, using its ``toxic`` rows as positives.

    The audit's toxic rate is the class prior. Rows labelled clean are never used as negative
    examples. Null labels are ignored.
    """
    with temporary_steps(docs.sparkSession):
        audit_df = store(get_valid_labels(labels, "toxic", docs))
        prior = audit_df.agg(avg("label")).first()[0] or 0.0
        return train_toxicity_model(docs, audit_df.filter("label = 1"), prior, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null or empty text gets the model's minimum score."""
    return docs.withColumn(
        "toxicity", apply_text_udf(model.score, text_column, "double")
    )


def filter_toxic_documents(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(apply_text_udf(model.score, text_column, "double") < threshold)
