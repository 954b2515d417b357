from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
)
from tillwatch.llm import queries
from tillwatch.llm.token_cache import resolve_vocabulary_path


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    # The insult and the password are synthetic test data.
    clean = [generate_text(n, 120) for n in range(200)]
    text_with_secret = generate_text(200, 120) + " password=madeupvalue"
    toxic = [generate_text(n, 120) + " grubwit" for n in range(300, 340)]
    low_quality = [generate_text(400, 120).replace(" ", "### "), *EDGE_CASE_TEXTS]
    texts = [
        *clean,
        text_with_secret,
        clean[0],
        clean[1] + " One more line.",
        *low_quality,
        *toxic,
    ]
    labels = [(n, int(text in toxic)) for n, text in enumerate(texts) if n % 2]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    decoded = [
        (p.doc_id, tokenizer.decode(np.frombuffer(p.ids, "<u4")[:-1].tolist()))
        for p in pieces
    ]
    assert decoded == list(
        enumerate([*clean, text_with_secret.replace("madeupvalue", "[SECRET]")])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, tiny_shop, name, stage
):
    rows = [(1, generate_text(1, 80), None, None, None)] * 2 + [
        (None, generate_text(2, 80), "en", "web", 5)
    ]
    rows += [(3, None, "en", "web", None), (4, "", None, "web", 0)]
    colliding_columns = (
        "doc",
        "kept",
        "toxicity",
        "redacted",
        "component_id",
        "ids",
        "a.b",
    )
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {n: lit("extra") for n in colliding_columns}
    )
    result = stage(spark, docs, tiny_shop)
    dropped_ids = {"quality_rules": [3, 4], "jaccard_join": [1]}.get(name, [])
    result_rows = result.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        row[0] for row in rows
    ) - Counter(dropped_ids)
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(result_rows) <= set(docs.collect())


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
