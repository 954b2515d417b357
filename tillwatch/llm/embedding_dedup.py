"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

After a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms), a vector
hashes to its largest coordinate and that coordinate's sign (Andoni et al., "Practical and optimal
LSH for angular distance", 2015). Several such hashes determine its primary bucket in each table,
and it also probes the next closest buckets. Only keys are shuffled at first; vectors are then
joined in only for buckets with collisions. Every candidate pair is verified by cosine similarity.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import to_list_array, splitmix64, to_ragged_values
from tillwatch.llm.frames import store, materialize_with_cleanup
from tillwatch.llm.tiles import BLOCK_SIZE, TiledSelfJoin, with_link_stats

# Rotated coordinates per hash. Fixed so that collision probability is independent of dimension.
_ROTATION_DIM = 64
_ROTATION_ROUNDS = 3
_ROTATION_BATCH_SIZE = 128


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform to columns whose length is a power of two."""
    dim, result = len(columns), columns.copy()
    for level in range(dim.bit_length() - 1):
        pairs = result.reshape(1 << level, 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` tables, each using ``hashes`` hashes and ``probes`` probes per vector.

    A table has 128 ** hashes buckets. More hashes reduce collisions between unrelated vectors in a
    larger corpus. More tables and probes improve recall, which is needed at lower thresholds.
    """

    tables: int = 12
    hashes: int = 4
    probes: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.hashes, self.probes) < 1
            or self.probes > 2**self.hashes
        ):
            raise ValueError(
                "Tables, hashes and probes must be positive, probes up to 2 ** hashes"
            )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe), with the primary bucket first."""
        rotated = self._rotated(vectors)
        magnitudes = np.abs(rotated)
        nearest = magnitudes.argmax(axis=-1, keepdims=True)
        np.put_along_axis(magnitudes, nearest, -1, axis=-1)
        axes = np.concatenate(
            (nearest, magnitudes.argmax(axis=-1, keepdims=True)), axis=-1
        )
        values = np.take_along_axis(rotated, axes, axis=-1)
        hash_ids = np.arange(self.tables * self.hashes).reshape(
            self.tables, self.hashes, 1
        )
        vertices = splitmix64((hash_ids * _ROTATION_DIM + axes) * 2 + (values < 0))

        # Each probe selects either the nearest or the second-nearest vertex for each hash.
        choices = np.arange(self.hashes), np.array(
            list(product((0, 1), repeat=self.hashes))
        )
        margins = np.abs(values[..., :1]) - np.abs(values)
        costs = margins[:, :, *choices].sum(axis=-1)
        best_probes = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        return np.take_along_axis(
            vertices[:, :, *choices].sum(axis=-1), best_probes, axis=-1
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        num_vectors, dim = vectors.shape
        padded_dim = max(_ROTATION_DIM, 1 << (dim - 1).bit_length())
        output_dim = self.tables * self.hashes * _ROTATION_DIM
        shape = (padded_dim, -(-output_dim // padded_dim), num_vectors)
        counters = np.arange(_ROTATION_ROUNDS * padded_dim * shape[1], dtype=np.uint64)
        bits = splitmix64(counters + splitmix64(np.array([self.seed]))) & 1
        rotated = np.zeros(shape, np.float32)
        rotated[:dim] = _rescale_vectors(vectors).T[:, None]
        for signs in (1 - 2 * bits.astype(np.float32)).reshape(
            _ROTATION_ROUNDS, padded_dim, -1, 1
        ):
            rotated = hadamard_transform(rotated * signs)
        coordinates = rotated.T.reshape(num_vectors, -1)[:, :output_dim]
        return coordinates.reshape(num_vectors, self.tables, self.hashes, _ROTATION_DIM)


def _bucket_keys(hashing: CrossPolytopeHash, vector: Column, family: Column) -> Column:
    """Compute a vector's bucket keys, salted by ``family`` so that families do not collide."""
    keys_per_vector = hashing.tables * hashing.probes

    def compute_keys(vectors: pa.Array, families: pa.Array) -> pa.Array:
        values, offsets = to_ragged_values(vectors)
        dims = np.diff(offsets)
        keys = np.empty((len(vectors), keys_per_vector), np.uint64)
        for dim in np.unique(dims).tolist():
            indices = np.flatnonzero(dims == dim)
            for batch in np.split(
                indices, range(_ROTATION_BATCH_SIZE, len(indices), _ROTATION_BATCH_SIZE)
            ):
                matrix = values[offsets[batch, None] + np.arange(dim)].astype(
                    np.float64
                )
                keys[batch] = hashing.keys(matrix).reshape(len(batch), -1)
        keys += splitmix64(families.to_numpy())[:, None]
        return to_list_array(
            keys.view(np.int64).ravel(), keys_per_vector * np.arange(len(offsets))
        )

    return arrow_udf(compute_keys, "array<long>")(vector, family)


def _find_similar_pairs(
    threshold: float, tables: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that meet the cosine threshold and first collide in this bucket."""
    vectors = to_ragged_values(tile["vector"].combine_chunks())[0].astype(np.float64)
    vectors = _rescale_vectors(vectors.reshape(len(tile), -1))
    dot_products = vectors @ vectors.T
    norms = np.sqrt(dot_products.diagonal())
    is_similar = dot_products[left, right] / (norms[left] * norms[right]) >= threshold
    left, right = left[is_similar], right[is_similar]

    keys = to_ragged_values(tile["keys"].combine_chunks())[0].reshape(
        len(tile), tables, -1
    )
    is_first_collision = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for table, (indexed, query) in product(
        range(tables), ((left, right), (right, left))
    ):
        if not len(pending):
            break
        primary_buckets = keys[indexed[pending], table, 0]
        collides = (keys[query[pending], table] == primary_buckets[:, None]).any(axis=1)
        is_first_collision[pending[collides]] = (
            primary_buckets[collides] == tile["bucket"][0].as_py()
        )
        pending = pending[~collides]
    return left[is_first_collision], right[is_first_collision]


def _explode_bucket_probes(members: DataFrame, probes: int) -> DataFrame:
    """Explode to one row per member and probed bucket.

    A pair is only a candidate in a bucket that is primary for at least one of its members.
    """
    buckets = posexplode("keys").alias("probe", "bucket")
    exploded = members.select("member", "family", "weight", buckets)
    return exploded.withColumn("is_open", col("probe") % probes == 0).drop("probe")


def cluster_by_embedding(
    df: DataFrame,
    *,
    threshold: float = 0.98,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster rows with near-duplicate embeddings.

    Returns each row's integer id, ``n_links``, ``component_id`` and ``kept``; other columns are
    dropped. Two rows are linked if they have the same label and vector dimension and their cosine
    similarity, in double precision, is at least ``threshold``. There are no false positives, and
    the default hashing misses fewer than one in 10,000 pairs at exactly 0.98. ``component_id`` is
    the smallest id in the connected component, and the row with that id is marked ``kept``.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, all
    zeros or has a null or non-finite element. Repeated rows are treated like any other duplicates.
    """
    row_id = col(id_column).cast("long")
    vector = col(vector_column)
    label = col(label_column) if label_column else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_valid = (
        row_id.isNotNull()
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda v: v != 0)
    )
    hash_parts = [
        xxhash64(lit(part), label, vector).alias(part) for part in ("low", "high")
    ]
    fingerprinted = df.select(
        row_id.alias("id"),
        when(is_valid, struct(*hash_parts)).alias("fingerprint"),
        xxhash64(label, size(vector)).alias("family"),
        vector.alias("vector"),
    )

    def build_clusters() -> DataFrame:
        members = (
            fingerprinted.filter("fingerprint is not null")
            .groupBy("fingerprint", "family")
            .agg(
                F.min("id").alias("first_id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
            .withColumn("keys", _bucket_keys(hashing, col("vector"), col("family")))
            .withColumn("weight", size("vector"))
            .withColumn("member", monotonically_increasing_id())
        )
        members = store(members)
        verify_pairs = partial(_find_similar_pairs, threshold, hashing.tables)
        self_join = TiledSelfJoin(
            ["family", "bucket"],
            members.drop("fingerprint"),
            verify_pairs,
            block_members,
        )
        link_stats = with_link_stats(
            members, self_join.compare(_explode_bucket_probes(members, hashing.probes))
        )
        link_stats = link_stats.select("fingerprint", "n_links", "component_id")
        component = coalesce("component_id", "id")
        return fingerprinted.join(link_stats, "fingerprint", "left").select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )

    return materialize_with_cleanup(df.sparkSession, build_clusters)
