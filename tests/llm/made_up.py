"""Synthetic texts and DataFrames for the tests."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO",
    "one two",
    "É é no-break em\u0085next \x1c\x00 😀 日本語",
    "same line\nsame line\n\n\nsame line\r\n same line\n",
    "a a a a a a",
    "x" * 70_000,
)

_SYLLABLES = "ba ke di fo gu ha li mo nu pe ra si to ve wa ñe".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentence-like lines of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 15]).capitalize() + "." for i in range(0, num_words, 15)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Sequence = ()
) -> DataFrame:
    rows = zip(ids or range(len(texts)), texts)
    return table(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def reference_component_ids(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
