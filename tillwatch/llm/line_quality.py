"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is good or bad. Its emission score comes from its own features and those of the adjacent
lines, and transition weights couple neighbouring labels. Forward-backward gives each line's
marginal probability of being good, and a document's quality is their length-weighted mean.

Labels are provided per document and inherited by its lines. Each training chain concatenates a few
documents, so that the model also sees good-to-bad and bad-to-good transitions.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from tillwatch.llm.arrays import (
    to_list_array,
    splitmix64,
    offsets_to_row_indices,
    to_ragged_values,
    concat_ranges,
    repeats,
    row_sums,
    to_struct_array,
)
from tillwatch.llm.frames import sample_rows
from tillwatch.llm.learning import (
    get_valid_labels,
    minimise_with_adam,
    sigmoid,
    join_texts,
)
from tillwatch.llm.texts import (
    CONTINUATION_BYTES,
    SYMBOLS,
    TextBatch,
    in_repeated_ngram,
    apply_text_udf,
)

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    SYMBOLS,
    b"\"'()+-/=@[\\]^_`{}~",
)
_SENTENCE_TERMINATORS = tuple(b'.!?"')

NUM_FEATURES = len(_CHARACTER_CLASSES) + 8

_DOCUMENTS_PER_CHAIN = 4
_MAX_EMISSION_SCORE = 30.0


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and character counts of non-blank lines, and each text's line offsets."""
    batch = TextBatch(texts)
    words = batch.words()
    lines = batch.lines(words)
    line_bounds = np.append(np.column_stack((lines.starts, lines.ends)), len(batch.raw))
    word_offsets = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    word_counts = np.diff(word_offsets)
    word_bytes = words.ends - words.starts

    def count_per_line(char_class: bytes) -> np.ndarray:
        return row_sums(batch.marks(char_class), line_bounds)[::2]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, word_offsets) / word_counts

    char_counts = lines.ends - lines.starts - count_per_line(CONTINUATION_BYTES)
    hashes = batch.hashes(words)
    line_salted_hashes = hashes + splitmix64(offsets_to_row_indices(word_offsets))
    last_bytes = np.frombuffer(batch.raw, np.uint8)[
        words.ends[word_offsets[1:] - 1] - 1
    ]
    features = (
        *(
            np.sqrt(count_per_line(char_class) / char_counts)
            for char_class in _CHARACTER_CLASSES
        ),
        np.log(word_counts) / 4,
        np.log(average_over_words(word_bytes) / 5),
        average_over_words(word_bytes <= 3),
        average_over_words(np.diff(line_salted_hashes, prepend=np.uint64(0)) == 0),
        average_over_words(repeats(line_salted_hashes)[1]),
        average_over_words(in_repeated_ngram(hashes, words.offsets, 3)),
        batch.seen_before(lines),
        np.isin(last_bytes, _SENTENCE_TERMINATORS),
    )
    return np.column_stack(features).astype(np.float32), char_counts, lines.offsets


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features (edge-padded per chain) and a bias term."""
    line_idx = np.arange(len(features))
    chain_idx = offsets_to_row_indices(offsets)
    prev_features = features[np.maximum(line_idx - 1, offsets[chain_idx])]
    next_features = features[np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)]
    return np.column_stack(
        (features, prev_features, next_features, np.ones(len(features)))
    )


def _forward_pass(
    emissions: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log-odds that each line is good, given it and the preceding lines in its chain.

    A prefix scan over the lines' potentials doubles its stride in each pass, so a chain of a
    million lines takes twenty passes instead of a million steps.
    """
    products = np.where(positions > 0, np.exp(transitions)[:, :, None], 1.0)
    products[:, 1] *= np.exp(emissions)
    stride = 1
    while len(line_idx := np.flatnonzero(positions >= stride)):
        left = products.take(line_idx - stride, axis=2)
        right = products.take(line_idx, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, line_idx] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return np.log(products[0, 1] / products[0, 0])


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good and the expected counts of the four transitions.

    ``emissions`` holds each line's score for good relative to bad, and ``transitions[prev, next]``
    the weight of two adjacent labels, where 1 means good.
    """
    emissions = np.clip(emissions, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    forward = _forward_pass(emissions, positions, transitions)
    backward = _forward_pass(
        emissions[::-1], concat_ranges(0, lengths[::-1]), transitions.T
    )[::-1]

    next_idx = np.flatnonzero(positions)
    prev_potentials = np.exp(np.outer((0, 1), forward[next_idx - 1]))
    next_potentials = np.exp(np.outer((0, 1), backward[next_idx]))
    pairwise = (
        prev_potentials[:, None] * np.exp(transitions)[:, :, None] * next_potentials
    )
    return sigmoid(forward + backward - emissions), (
        pairwise / pairwise.sum(axis=(0, 1))
    ).sum(axis=2)


@dataclass(frozen=True)
class LineModel:
    """A CRF's emission ``weights`` for a line and its neighbours, and its 2x2 ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        features, char_counts, offsets = extract_line_features(texts)
        emissions = (_add_neighbour_features(features, offsets) * self.weights).sum(
            axis=1
        )
        marginals = forward_backward(emissions, offsets, self.transitions)[0]
        doc_scores = row_sums(marginals * char_counts, offsets) / np.maximum(
            row_sums(char_counts, offsets), 1
        )
        line_scores = to_list_array(marginals.astype(np.float32), offsets)
        return to_struct_array(
            quality=np.minimum(doc_scores, 1), line_quality=line_scores
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    *,
    steps: int = 120,
    penalty: float = 0.3,
) -> LineModel:
    """Maximise the likelihood of chains of labelled lines, with a Gaussian prior on all weights."""
    inputs = _add_neighbour_features(features, offsets)
    next_idx = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    observed = np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
    # Centre the inputs to decouple the bias term from the other weights.
    means = np.append(inputs[:, :-1].sum(axis=0) / max(len(inputs), 1), 0)
    inputs -= means

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        marginals, expected = forward_backward(inputs @ weights, offsets, transitions)
        grad = np.concatenate(
            ((marginals - labels) @ inputs, expected.ravel() - observed)
        )
        return grad + penalty * parameters

    parameters = minimise_with_adam(
        compute_gradient, np.zeros(inputs.shape[1] + 4), steps, rate=0.4
    )
    weights = parameters[:-4]
    weights[-1] -= weights @ means
    return LineModel(weights, parameters[-4:].reshape(2, 2))


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    text_column: str = "text",
    max_documents: int = 4000,
    max_document_bytes: int = 50_000,
    seed: int = 42,
) -> LineModel:
    """Fit the CRF to a random sample of the ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    The sample is collected to the driver. It has at most ``max_documents`` whole documents, none
    longer than ``max_document_bytes``. Null labels are ignored and a duplicate ``doc_id`` counts
    once. If there are no labelled lines, the model predicts 0.5 for every line.
    """
    sampled_labels = sample_rows(
        get_valid_labels(labels, label_column, docs), "doc_id", max_documents, seed
    )
    eligible_docs = docs.filter(octet_length(text_column) <= max_document_bytes)

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(texts)
        return to_list_array(features.ravel(), NUM_FEATURES * offsets)

    sample = join_texts(sampled_labels, eligible_docs, text_column).select(
        xxhash64("doc_id").alias("order"),
        "label",
        apply_text_udf(extract_flat_features, "text", "array<float>").alias("features"),
    )
    table = sample.toArrow().sort_by("order")
    features, offsets = to_ragged_values(table["features"].combine_chunks())
    offsets //= NUM_FEATURES
    return fit_crf(
        features.reshape(-1, NUM_FEATURES),
        np.repeat(table["label"].to_numpy(), np.diff(offsets)),
        np.append(offsets[:-1:_DOCUMENTS_PER_CHAIN], offsets[-1]),
    )


def score_quality(
    docs: DataFrame, model: LineModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1, and a ``line_quality`` score for each non-blank line.

    A text that is null or has no words gets no line scores and a quality of 0.
    """
    scores = apply_text_udf(
        model.judge, text_column, "quality double, line_quality array<float>"
    )
    return docs.withColumns(
        {name: scores[name] for name in ("quality", "line_quality")}
    )
