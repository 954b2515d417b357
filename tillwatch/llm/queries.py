"""Queries that run each operator on a full table in a data directory, with production parameters.

Large outputs are reduced to counts and digests, which is enough to compare two runs.
"""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillwatch.errors import MissingSourceError
from tillwatch.llm import (
    bpe,
    chat_format,
    embedding_dedup,
    jaccard_join,
    line_quality,
    packing,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
)
from tillwatch.llm.frames import store
from tillwatch.llm.learning import is_held_out
from tillwatch.llm.token_cache import resolve_vocabulary_path
from tillwatch.sources.folders import Folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# DuckDB reference query for url_verdicts. It evaluates every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(action, suffix, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, which can be any location Spark supports."""
    table_dir = Folder(spark, f"{str(data_dir).rstrip('/')}/{name}.parquet")
    if not table_dir.exists():
        raise MissingSourceError(
            f"Source table {name} is missing: there is no {table_dir.path}"
        )
    return spark.read.parquet(table_dir.path)


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def _select_predictions(
    scored_df: DataFrame, score_column: str, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of 0.98 or higher."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.cluster_by_embedding(
        embeddings_df, threshold=0.98, label_column="label"
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then parse the turns and loss text back out and hash them."""
    formatted_df = chat_format.format_conversations(turns_df).withColumns(
        {
            "turns": chat_format.parse_turns(col("text")),
            "learned": chat_format.extract_loss_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return formatted_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        _sha256("learned").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "n_faults",
        "first_fault_turn",
    )


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the training split, using the labels in ``data_dir``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_from_audit(docs.filter(~is_held_out()), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir))
    return _select_predictions(scored_df, "toxicity", toxicity.THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with BPE and decode the token ids back to text."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(RANKS_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of 0.9 or higher."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.cluster_by_jaccard(
        docs, jaccard_join.JaccardSimilarity(words=3, threshold=0.9)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the training split and score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = line_quality.train_line_model(docs.filter(~is_held_out()), labels)
    return _select_predictions(
        line_quality.score_quality(docs, model), "quality", QUALITY_THRESHOLD
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in every document and count the matches for each base rule."""
    secrets_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics per document and flag outliers within each language and source."""
    metrics_df = quality_rules.with_text_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_rules.flag_outliers(store(metrics_df.drop("text"))).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "distance"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["action", "host", "path"])
    )
    classified_df = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a CRC32 of its token ids."""
    tokenizer_file = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    pieces_df = packing.tokenize_and_split(
        docs, tokenizer_file, end_id=END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into sequences of 2,048 tokens."""
    pieces_df = build_document_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    pieces_df = pieces_df.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    return packing.pack_pieces(pieces_df)
