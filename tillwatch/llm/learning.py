"""Label, sampling and optimiser utilities shared by the two text classifiers."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return coalesce(crc32(col(id_column).cast("string")) % 5 == 0, lit(False))


def get_valid_labels(
    labels: DataFrame, label_column: str, docs: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the ``docs`` labelled 0 or 1; conflicts resolve to 1."""
    valid_labels = labels.filter(col(label_column).cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_column).cast("int").alias("label")
    )
    return valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def join_texts(sample: DataFrame, docs: DataFrame, text_column: str) -> DataFrame:
    """Add one ``text`` per row to a :func:`sample_rows` sample, whose size cap allows broadcast."""
    texts = docs.select("doc_id", col(text_column).alias("text"))
    joined = texts.join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping parameters to at least ``lowest``."""
    parameters = initial_parameters
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters = np.maximum(
            parameters - rate * (1 - (step - 1) / steps) * direction, lowest
        )
    return parameters
