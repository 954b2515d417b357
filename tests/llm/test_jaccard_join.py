import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_component_ids,
    table,
    split_words,
)
from tests.sizes import as_if_huge, parametrize_by_size
from tillwatch.llm import queries
from tillwatch.llm.components import connected_components
from tillwatch.llm.jaccard_join import (
    JaccardSimilarity,
    differing_bits,
    differing_shingles,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tillwatch.llm.tiles import TiledSelfJoin


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(
    texts: list, similarity: JaccardSimilarity, count_links: bool = False
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    threshold = Fraction(str(similarity.threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_component_ids(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), *[degrees[n]] * count_links, components[n])
        for n in range(len(texts))
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts of varying length with edited, truncated, exact and shared-prefix copies."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed, size in enumerate(
        (4, 7, 12, 19, 26, 38, 40, 57, 85, 125, 126, 185, 280, 3000)
    ):
        words = split_words(generate_text(seed, size))
        texts += [
            " ".join(words),
            "\n".join(words),
            generate_text(99, 60) + " " + " ".join(words),
        ]
        for _ in range(14):
            variant = words[: rng.randint(size * 3 // 4, size)]
            for _ in range(rng.randint(0, size // 50)):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            texts.append(" ".join(variant))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_members"),
    [
        (JaccardSimilarity(3, 0.9), 512),
        (JaccardSimilarity(5, 0.8), 4),
        (JaccardSimilarity(1, 0.5), 16),
    ],
)
@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_match_brute_force(spark, similarity, block_members, count_links):
    docs = documents(spark, make_near_duplicate_texts())
    result = cluster_by_jaccard(
        docs, similarity, count_links=count_links, block_members=block_members
    )
    assert sorted(result.collect()) == brute_force_groups(
        make_near_duplicate_texts(), similarity, count_links
    )


def test_frequent_shingles_do_not_cause_missed_matches(spark):
    shared_prefix = generate_text(98, 20)
    duplicate_text = generate_text(97, 20)
    texts = [f"{shared_prefix} {generate_text(n, n % 8)}" for n in range(600)] + [
        duplicate_text
    ] * 500
    texts += [f"{duplicate_text} and more", *(generate_text(n, 20) for n in range(50))]
    result = cluster_by_jaccard(documents(spark, texts), count_links=True)
    assert sorted(result.collect()) == brute_force_groups(
        texts, JaccardSimilarity(), count_links=True
    )


def test_connects_large_group_without_comparing_all_pairs(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def match_pairs(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> tuple:
        """Match all pairs of members >= 10, and consecutive members up to 10 except (4, 5)."""
        comparisons.add(len(left))
        low, high = (tile["member"].to_numpy()[indices] for indices in (left, right))
        is_match = (low >= 10) | ((high == low + 1) & (low != 4))
        return left[is_match], right[is_match]

    members = spark.range(3000).selectExpr(
        "id as member", "id as first_id", "1L as copies"
    )
    entries = members.selectExpr("0 as group", "member", "first_id", "1 as weight")
    result = TiledSelfJoin(["group"], members, match_pairs).connect(entries)
    assert dict(result.collect()) == {
        n: 0 if n < 5 else 5 for n in range(3000) if n not in (0, 5)
    }
    assert comparisons.value < 100 * 3000


def test_sample_document_clusters_match_brute_force(spark, tiny_shop):
    texts = [
        row.text
        for row in sorted(
            queries.read_corpus_table(spark, tiny_shop, "documents").collect()
        )
    ]
    result = queries.jaccard_components(spark, tiny_shop)
    assert sorted(result.collect()) == brute_force_groups(
        texts, JaccardSimilarity(3, 0.9)
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = (("a", 100), ("a", 90), ("b", 100), ("b", 89))
    texts = [" ".join(f"{letter}{n}" for n in range(size)) for letter, size in sizes]
    result = cluster_by_jaccard(documents(spark, texts), JaccardSimilarity(1, 0.9))
    assert [row.component_id for row in sorted(result.collect())] == [0, 0, 2, 3]


def test_bitmap_distance_is_nontrivial_lower_bound_on_shingle_difference():
    texts = [text for text in make_near_duplicate_texts() if split_words(text)]
    shingle_sets = [shingles(text, 3) for text in texts]
    left, right = np.triu_indices(len(texts), 1)
    exact = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    arrays = JaccardSimilarity(3).shingles(pa.array(texts))
    assert (differing_shingles(*arrays, left, right) == exact).all()
    bound = differing_bits(*arrays, left, right)
    assert (bound <= exact).all() and (
        bound[exact < 60] >= exact[exact < 60] / 2 - 2
    ).all()


def test_handles_null_ids_duplicates_and_column_name_collisions(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs = documents(
        spark,
        [text, text, text + " more", text, None, None, other_text],
        [5, 5, 3, None, 7, 7, 9],
    )
    docs = docs.withColumns(
        {name: lit("extra") for name in ("id", "member", "component_id")}
    )
    assert Counter(
        map(tuple, cluster_by_jaccard(docs, count_links=True).collect())
    ) == {
        (3, 197, 2, 3): 1,
        (5, 196, 2, 3): 2,
        (None, 196, 0, None): 1,
        (7, 0, 0, 7): 2,
        (9, 196, 0, 9): 1,
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        3: 1,
        None: 1,
        7: 1,
        9: 1,
    }


@parametrize_by_size
def test_keeps_one_row_per_cluster_regardless_of_join_strategy(spark, sized):
    texts = [
        *make_near_duplicate_texts(),
        "b " + generate_text(70, 30),
        "a " + generate_text(71, 30),
        generate_text(72, 30),
        generate_text(72, 30),
    ]
    count = len(make_near_duplicate_texts())
    docs = documents(sized(spark), texts, [*range(count), count, count, None, None])
    canonical_ids = [
        n
        for n, _, component in brute_force_groups(
            make_near_duplicate_texts(), JaccardSimilarity()
        )
        if n == component
    ]
    expected = [
        *((n, texts[n]) for n in canonical_ids),
        (count, texts[-3]),
        *[(None, texts[-1])] * 2,
    ]
    deduped_df = drop_near_duplicates(docs).select("doc_id", "text")
    assert Counter(map(tuple, deduped_df.collect())) == Counter(expected)


def test_shuffles_documents_only_when_dropped_ids_exceed_broadcast_limit(spark):
    def get_plan(session) -> str:
        deduped_df = drop_near_duplicates(
            documents(session, [generate_text(n % 5, 60) for n in range(9)])
        )
        return deduped_df._jdf.queryExecution().executedPlan().toString()

    small_plan = get_plan(spark)
    large_plan = get_plan(as_if_huge(spark))
    assert "BroadcastHashJoin" in small_plan and "hashpartitioning" not in small_plan
    assert "SortMergeJoin" in large_plan and "Broadcast" not in large_plan


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, n) for n in range(50, 90)),
        (45, 46),
        (46, 45),
        (47, 47),
    ]
    result = connected_components(table(spark, [*edges, (None, 48)], "a long, b long"))
    labels = enumerate(reference_component_ids(100, edges))
    assert sorted(result.collect()) == [
        (node, label) for node, label in labels if node != label
    ]
