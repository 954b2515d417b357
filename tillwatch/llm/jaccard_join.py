"""An exact Jaccard self-join of documents on their word shingles.

Documents are compared in tiles within bands of similar set size. In each tile, a hashed bitmap of
each set gives an upper bound on a pair's overlap with one popcount (Sandes et al., "Bitmap filter",
2020), and only the remaining candidate pairs have their sorted shingle arrays intersected.

Tiling whole bands would be quadratic in the corpus size, so a linear blocking pass first splits
them without losing any match. Each set is split into parts by hash range. A shingle present in only
one of two sets changes at most one part, so sets that differ in at most ``d`` shingles share one of
their ``d + 1`` rarest parts. Only documents connected by such parts are tiled together, and exact
duplicates only once. Near duplicates already known to be connected are not compared to each other.

Shingles are identified by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from tillwatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    splitmix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unique_per_row,
    row_sums,
    to_struct_array,
)
from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import (
    broadcast_if_small,
    store,
    materialize_with_cleanup,
    temp_column_name,
)
from tillwatch.llm.texts import TextBatch, apply_text_udf, encode_utf8, ngram_hashes
from tillwatch.llm.tiles import (
    BLOCK_SIZE,
    TiledSelfJoin,
    with_component_ids,
    with_link_stats,
)

# Band i holds set sizes up to _BAND_UPPER_BOUNDS[i]; each bound is 1.5 times the previous one.
_BAND_UPPER_BOUNDS = np.ceil(16 * 1.5 ** np.arange(50)).astype(np.int64)

_BAND_KEYS = ("cluster", "band")

# A part is a hot key if a _SAMPLE_FRACTION sample of the sets suggests it would fill more than
# _HOT_KEY_FRACTION of a partition. These settings affect work distribution, not results.
_SAMPLE_FRACTION = 1 / 64
_HOT_KEY_FRACTION = 1 / 16
_COUNT_SENTINEL = 1 << 62

_SIGNATURE_TYPE = """struct<
    n_shingles: long, fingerprint: binary, home_band: long,
    bands: array<struct<band: long, spare: long, parts: array<long>>>
>"""


@dataclass(frozen=True)
class JaccardSimilarity:
    """Documents match if their sets of ``words``-word shingles meet the Jaccard ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        batch = TextBatch(texts, lower_ascii=True)
        words = batch.words()
        ngrams = ngram_hashes(batch.hashes(words), words.offsets, self.words)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        return unique_per_row(
            ngrams[concat_ranges(words.offsets[:-1], counts)], counts_to_offsets(counts)
        )

    def largest_union(self, overlap: np.ndarray) -> np.ndarray:
        """Return the largest union size at which an overlap matches, without rounding errors."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator // ratio.numerator


def _compute_signatures(similarity: JaccardSimilarity, texts: pa.Array) -> pa.Array:
    """Compute each set's size, fingerprint and part hashes for every band where it may match.

    A pair belongs to the band of its larger set, so a set is also replicated to the bands just
    above its own. All but its ``spare`` most frequent parts are used to find candidates.
    """
    shingles, offsets = similarity.shingles(texts)
    sizes = np.diff(offsets)
    max_union = similarity.largest_union(sizes)
    home_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    band_counts = np.where(
        sizes > 0,
        np.searchsorted(_BAND_UPPER_BOUNDS[:-1], max_union) - home_band + 1,
        0,
    )
    doc_idx = offsets_to_row_indices(counts_to_offsets(band_counts))
    band = concat_ranges(home_band, band_counts)

    # Using more parts than the maximum possible difference allows frequent parts to be skipped.
    upper_bounds = _BAND_UPPER_BOUNDS[band]
    part_count = (
        (similarity.largest_union(upper_bounds) - upper_bounds) * 6 // 5 + 16
    ).astype(np.uint64)
    values = shingles[concat_ranges(offsets[doc_idx], sizes[doc_idx])]
    value_offsets = counts_to_offsets(sizes[doc_idx])
    part_idx = (values >> 32) * np.repeat(part_count, sizes[doc_idx]) >> 32
    is_part_start = np.ones(len(values) + 1, bool)
    is_part_start[1:-1] = part_idx[1:] != part_idx[:-1]
    is_part_start[value_offsets] = True
    sums = row_sums(values, np.flatnonzero(is_part_start))
    counts = row_sums(is_part_start, value_offsets)

    # Sets with so few parts that all of them could differ get an empty part as a shared join key.
    max_difference = (max_union - sizes)[doc_idx]
    too_few_parts = counts <= max_difference
    sums = np.insert(sums, counts_to_offsets(counts)[1:][too_few_parts], 0)
    counts = counts + too_few_parts
    parts = splitmix64(sums + np.repeat(splitmix64(band), counts)).view(np.int64)

    fingerprint_halves = np.column_stack(
        (row_sums(shingles, offsets), row_sums(splitmix64(shingles), offsets))
    )
    bands = to_struct_array(
        band=band,
        spare=counts - max_difference - 1,
        parts=to_list_array(parts, counts_to_offsets(counts)),
    )
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=to_binary_array(
            fingerprint_halves.ravel(), 2 * np.arange(len(offsets))
        ),
        home_band=home_band,
        bands=to_list_array(bands, counts_to_offsets(band_counts)),
    )


def differing_bits(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size of each pair of sets.

    Each shingle toggles one bit of its set's bitmap, so shared shingles cancel out under XOR.
    """
    num_sets = len(offsets) - 1
    num_bits = 64 * min(len(shingles) // (64 * num_sets) + 1, 1024)
    bit_indices = offsets_to_row_indices(offsets) * num_bits + (
        shingles % num_bits
    ).astype(np.int64)
    parity = np.bincount(bit_indices, minlength=num_sets * num_bits) & 1
    hamming_distances = np.zeros(len(left), np.int64)
    for word in (
        np.packbits(parity.astype(bool)).view(np.uint64).reshape(num_sets, -1).T.copy()
    ):
        hamming_distances += np.bitwise_count(word[left] ^ word[right])
    return hamming_distances


def differing_shingles(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the symmetric difference size of each pair of sets; ``left`` must be ascending.

    XORing every set with the majority shingles preserves these sizes, and leaves near duplicates
    with short sorted arrays to intersect.
    """
    distinct, doc_freqs = np.unique(shingles, return_counts=True)
    majority = distinct[2 * doc_freqs > len(offsets) - 1]
    deltas = [
        np.setxor1d(shingle_set, majority, True)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    sizes = np.array([len(delta) for delta in deltas])
    flat_deltas = np.concatenate(deltas)
    starts = counts_to_offsets(sizes)

    overlap = np.zeros(len(left), np.int64)
    for row in np.unique(left[sizes[left] > 0]):
        pairs = slice(*np.searchsorted(left, (row, row + 1)))
        left_delta = deltas[row]
        lengths = sizes[right[pairs]]
        right_deltas = flat_deltas[concat_ranges(starts[right[pairs]], lengths)]
        matches = (
            left_delta.take(np.searchsorted(left_delta, right_deltas), mode="clip")
            == right_deltas
        )
        overlap[pairs] = row_sums(matches, counts_to_offsets(lengths))
    return sizes[left] + sizes[right] - 2 * overlap


def _find_similar_pairs(
    similarity: JaccardSimilarity, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter a tile's candidate pairs by band, then by bitmap, then by exact similarity."""
    is_home_band = tile["at_home"].to_numpy()
    in_band = is_home_band[left] | is_home_band[right]
    left, right = left[in_band], right[in_band]
    shingles, offsets = similarity.shingles(tile["text"].combine_chunks())
    sizes = np.diff(offsets)
    for difference_fn in (differing_bits, differing_shingles):
        total = sizes[left] + sizes[right]
        overlap = (total - difference_fn(shingles, offsets, left, right)) // 2
        overlap = np.minimum(overlap, np.minimum(sizes[left], sizes[right]))
        meets_threshold = total - overlap <= similarity.largest_union(overlap)
        left = left[meets_threshold]
        right = right[meets_threshold]
    return left, right


def _select_representatives(signatures: DataFrame) -> DataFrame:
    """Deduplicate by fingerprint, keeping the first row of each set without its part hashes."""
    duplicate_groups = signatures.groupBy("fingerprint").agg(
        F.min("member").alias("member"),
        F.min("id").alias("first_id"),
        count("*").alias("copies"),
    )
    bands = arrays_zip(
        col("bands.band").alias("band"), col("bands.spare").alias("spare")
    )
    return signatures.withColumn("bands", bands).join(
        duplicate_groups.drop("fingerprint"), "member"
    )


def _explode_parts(signatures: DataFrame) -> DataFrame:
    bands = signatures.select("member", inline("bands"))
    return bands.select("member", "band", explode("parts").alias("part"))


def _find_frequent_parts(signatures: DataFrame) -> DataFrame:
    """Find the parts that could skew a task: fewer than 1 / ``_HOT_KEY_FRACTION`` per partition."""
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_parts = _explode_parts(
        signatures.filter(xxhash64("member") / 2.0**64 + 0.5 < _SAMPLE_FRACTION)
    )
    counts = sampled_parts.groupBy("part").agg(
        count("*").alias("seen"), F.min("member").alias("hub")
    )
    sample_count = col("seen")
    rows_per_partition = counts.agg(F.sum("seen")).scalar() / num_partitions
    hot_keys = counts.filter(
        (sample_count > 1) & (sample_count > _HOT_KEY_FRACTION * rows_per_partition)
    )
    return store(
        hot_keys.select(
            "part", (sample_count + _COUNT_SENTINEL).alias("holders"), "hub"
        )
    )


def _find_shared_parts(signatures: DataFrame) -> DataFrame:
    """Return each set's shared parts with their frequency (``holders``) and one member (``hub``).

    Parts are counted in a single shuffle, which hot keys bypass. These need no exact count, since
    any frequency ordering finds all matches as long as every set uses the same ordering.
    """
    parts = _explode_parts(signatures)
    hot_keys = broadcast(_find_frequent_parts(signatures))
    part_window = Window.partitionBy("part")
    counted = parts.join(hot_keys, "part", "left_anti").withColumns(
        {
            "holders": count("*").over(part_window),
            "hub": F.min("member").over(part_window),
        }
    )
    return counted.filter("holders > 1").unionByName(parts.join(hot_keys, "part"))


def _build_candidate_clusters(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``member`` and ``cluster`` for every member connected to another by a rare part."""
    frequency_window = Window.partitionBy("member", "band").orderBy(
        desc("holders"), "part"
    )
    rare_parts = (
        _find_shared_parts(signatures)
        .join(members.select("member", "copies", inline("bands")), ["member", "band"])
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare and holders > copies")
    )
    components = connected_components(rare_parts.select("member", "hub")).toDF(
        "member", "cluster"
    )
    return components.union(components.select("cluster", "cluster").distinct())


def _explode_bands(members: DataFrame) -> DataFrame:
    """Return one row per clustered member and size band that it belongs to or is replicated to."""
    return members.withColumn("band", explode("bands.band")).selectExpr(
        *_BAND_KEYS,
        "member",
        "first_id",
        "n_shingles as weight",
        "band = home_band as at_home",
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    join_keys = ["id", "text_hash"]
    member_lookup = broadcast_if_small(
        members.select(*join_keys, "member", "first_id", "copies")
    )
    return (
        texts.join(member_lookup, join_keys).drop(*join_keys).dropDuplicates(["member"])
    )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster documents and return each row's integer id, ``n_shingles`` and ``component_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle gets
    a single shingle of all its words. ``component_id`` is the smallest id in the row's connected
    component. Other columns are dropped. ``count_links`` adds ``n_links``, the number of other rows
    that match directly; unlike clustering alone, it must compare all distinct near-duplicate pairs.

    Rows with a null id, a null text or no words match nothing.
    Repeated rows are treated as ordinary exact duplicates. Different texts should not share an id;
    if they do, their components may be merged.
    """
    text = encode_utf8(text_column)
    key_columns = col(id_column).cast("long").alias("id"), xxhash64(text).alias(
        "text_hash"
    )
    signature = apply_text_udf(
        partial(_compute_signatures, similarity), text_column, _SIGNATURE_TYPE
    )

    def build_clusters() -> DataFrame:
        signatures = docs.select(*key_columns, signature.alias("signature"))
        signatures = signatures.select("id", "text_hash", "signature.*")
        signatures = store(
            signatures.withColumn("member", monotonically_increasing_id())
        )
        valid_signatures = signatures.filter("id is not null and n_shingles > 0")
        members = store(_select_representatives(valid_signatures))
        clustered = store(
            members.join(_build_candidate_clusters(valid_signatures, members), "member")
        )
        payload = store(
            _join_texts(clustered, docs.select(*key_columns, text.alias("text")))
        )
        pair_filter = partial(_find_similar_pairs, similarity)
        tiled_join = TiledSelfJoin(_BAND_KEYS, payload, pair_filter, block_members)
        entries = _explode_bands(clustered)
        if count_links:
            components = with_link_stats(
                members, tiled_join.compare(entries.withColumn("is_open", lit(True)))
            )
        else:
            components = with_component_ids(members, tiled_join.connect(entries))

        output_exprs = {
            **(
                {"n_links": "if(id is null, 0, coalesce(n_links, 0))"}
                if count_links
                else {}
            ),
            "component_id": "if(id is null, null, coalesce(component_id, id))",
        }
        return signatures.join(
            components.select("fingerprint", *output_exprs), "fingerprint", "left"
        ).select(
            col("id").alias(id_column),
            "n_shingles",
            *(F.expr(expr).alias(name) for name, expr in output_exprs.items()),
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id per :func:`cluster_by_jaccard` cluster, with all columns.

    Among rows that share an id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    clusters = cluster_by_jaccard(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    by_id = (
        clusters.toDF("id", "n_shingles", "component_id")
        .filter("id is not null")
        .groupBy("id")
    )
    id_stats = by_id.agg(
        F.expr("any(id != component_id) as later"), count("*").alias("copies")
    )
    duplicate_ids = store(id_stats.filter("later or copies > 1"))

    doc_id = col(id_column).cast("long")
    join_key = temp_column_name()
    rank_column = temp_column_name()

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(col("id").alias(join_key)))
        return docs.join(ids, doc_id == col(join_key), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("not later")
    if repeated_ids.isEmpty():
        return unique_docs
    id_window = Window.partitionBy(doc_id).orderBy(text_column)
    ranked = filter_by_ids(repeated_ids, "left_semi").withColumn(
        rank_column, row_number().over(id_window)
    )
    return unique_docs.union(ranked.filter(col(rank_column) == 1).drop(rank_column))
