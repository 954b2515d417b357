"""Filter out documents whose statistics are outliers for their language and source.

Two fixed rules are applied first. Documents that pass are described by six transformed statistics,
whose robust center and covariance are estimated per language and source from all passing documents.
A document is an outlier if its Mahalanobis distance is too large for a multivariate normal.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, rint, sqrt, struct, when

from tillwatch.llm.arrays import row_sums, to_struct_array
from tillwatch.llm.frames import store, materialize_with_cleanup, temp_column_name
from tillwatch.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from tillwatch.llm.texts import (
    CONTINUATION_BYTES,
    SYMBOLS,
    WHITE_SPACE,
    TextBatch,
    in_repeated_ngram,
    apply_text_udf,
)
from tillwatch.operators.lookups import Lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Maps each statistic to a baseline scale: variation that is acceptable even in a uniform source.
# Square roots stabilize the variance of ratios, making it about the same near 0 as elsewhere.
STATISTICS = {
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}

# Quantizing to this grid makes sums of coordinates and of their products exact, in any order.
_GRID_RESOLUTION = 256


def _compute_counts(texts: pa.Array) -> pa.Array:
    batch = TextBatch(texts)
    words = batch.words()
    lines = batch.lines(words)
    in_repeated_trigram = in_repeated_ngram(batch.hashes(words), words.offsets, 3)

    def count_per_text(char_class: bytes) -> np.ndarray:
        return row_sums(batch.marks(char_class), batch.offsets)

    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=np.diff(batch.offsets)
        - count_per_text(WHITE_SPACE + CONTINUATION_BYTES),
        n_symbols=count_per_text(SYMBOLS),
        n_dup_lines=row_sums(batch.seen_before(lines), lines.offsets),
        n_repeat_words=row_sums(in_repeated_trigram, words.offsets),
        n_lines=np.diff(lines.offsets),
        n_capitals=count_per_text(string.ascii_uppercase.encode()),
        n_non_letters=count_per_text((string.digits + string.punctuation).encode()),
    )


def with_text_metrics(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add document-level counts (all 0 for a null or empty text) and the ``base_failed`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``; ``word_chars``, code points in
    words; ``n_symbols``, ``n_capitals`` and ``n_non_letters``, ASCII characters of each class;
    ``n_lines``, non-blank lines; ``n_dup_lines``, duplicates of an earlier line; and
    ``n_repeat_words``, words in a repeated trigram. A text fails the base rules if it has fewer
    than 50 words or more than half of them are in repeated trigrams.
    """
    counts = apply_text_udf(
        _compute_counts,
        text_column,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    fails_base_rules = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
    return metrics.withColumn("base_failed", F.expr(fails_base_rules))


def _point() -> Column:
    features = [
        rint(F.expr(expr) / scale * _GRID_RESOLUTION) / _GRID_RESOLUTION
        for expr, scale in STATISTICS.items()
    ]
    return when(~col("base_failed"), array(*features))


def flag_outliers(
    metrics: DataFrame,
    *,
    group_columns: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    tail_probability: float = 1e-6,
) -> DataFrame:
    """Add ``distance`` and ``kept`` to the output of :func:`with_text_metrics`, reading it twice.

    A row is kept if it passes the base rules and its chi-square p-value is at least
    ``tail_probability``. Estimates tolerate an outlier fraction of up to ``1 - support_fraction``.
    Rows that fail the base rules get a null distance and are excluded from the fit. Null is a valid
    language or source, duplicate rows each count, and a group's only row is never an outlier.
    """
    dimensions = len(STATISTICS)
    group_key = struct(
        *(col(name).alias(f"key_{i}") for i, name in enumerate(group_columns))
    )
    # Materialized before filtering, since a filter on the counts would run the text UDF twice.
    points = metrics.select(group_key.alias("group"), _point().alias("point"))
    estimates = materialize_with_cleanup(
        metrics.sparkSession,
        lambda: fit_robust_estimates(
            store(points).filter("point is not null"),
            dimensions,
            support=support_fraction,
        ),
    )

    join_key = temp_column_name()
    point_column = temp_column_name()
    estimate_column = temp_column_name()
    scored = Lookup(estimates.toDF(join_key, estimate_column), join_key).join(
        metrics.withColumn(join_key, group_key)
    )
    scored = scored.withColumn(point_column, _point())
    scored = scored.withColumn(
        "distance",
        sqrt(squared_mahalanobis_distance(point_column, estimate_column, dimensions)),
    )
    is_inlier = (
        col("distance") <= chi_square_quantile(1 - tail_probability, dimensions) ** 0.5
    )
    return scored.drop(join_key, point_column, estimate_column).withColumn(
        "kept", coalesce(is_inlier, lit(False))
    )


def drop_outliers(
    docs: DataFrame,
    *,
    group_columns: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`flag_outliers` marks as kept, with their columns unchanged."""
    row_column = temp_column_name()
    wrapped = docs.select(struct("*").alias(row_column), text_column, *group_columns)
    metrics = with_text_metrics(wrapped, text_column=text_column)
    return (
        flag_outliers(metrics, group_columns=group_columns)
        .filter("kept")
        .select(f"{row_column}.*")
    )
