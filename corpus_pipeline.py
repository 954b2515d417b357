"""Build packed training sequences from documents: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``, and TOKENIZER_DIR points to the
vocabulary directory. Each stage consumes the full output of the previous one. All but the last
preserve the input schema, including extra columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillwatch.llm import (
    jaccard_join,
    packing,
    quality_rules,
    queries,
    secret_scan,
    toxicity,
)
from tillwatch.llm.frames import store, materialize_with_cleanup
from tillwatch.scratch import temporary_steps
from tillwatch.session import build_session
from tillwatch.sources.tables import Outputs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``docs`` and drop toxic rows; a no-op without training examples."""
    return toxicity.filter_toxic_documents(
        docs, queries.fit_corpus_toxicity_model(docs, sf_dir)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality_rules.drop_outliers(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, and all rows with a null id."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JaccardSimilarity(words=5, threshold=0.8)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets with a placeholder and update ``n_chars`` on redacted rows; keep all rows."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(struct("*").alias("doc"), "text")
    )
    doc = col("doc")
    updated_columns = {
        "text": col("text"),
        "n_chars": when(col("redacted"), length("text")).otherwise(doc["n_chars"]),
    }
    return redacted_df.select(
        *(updated_columns.get(name, doc[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Null or empty text yields only the end-of-document token. All rows are packed, even duplicates.
    """
    return packing.pack_pieces(queries.build_document_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""

    def apply_stages() -> DataFrame:
        docs = queries.read_corpus_table(spark, sf_dir, "documents")
        for index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, store(docs) if index else docs, sf_dir)
        return docs

    return materialize_with_cleanup(spark, apply_stages)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="the folder for the tables pieces and sequences"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills sequences up"
    )
    args = parser.parse_args()
    spark = build_session()
    outputs = Outputs(spark, args.out_dir)
    with temporary_steps(spark):
        pieces = run(spark, args.data_dir)
        outputs.snapshot("pieces").replace(pieces.drop("ids"))
        outputs.snapshot("sequences").replace(
            packing.build_sequences(pieces, pad_id=args.pad_id)
        )


if __name__ == "__main__":
    main()
