"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine verification."""

from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from millrace.functions.names import quoted
from millrace.llm.cross_polytope import (
    CrossPolytopeHash,
    get_table_index,
    probes_home_bucket,
)
from millrace.llm.links import compare_in_tiles, group_exact_duplicates, with_components
from millrace.llm.steps import stored, workspace
from millrace.llm.tasks import Rows, map_rows
from millrace.operators.combine import aggregate

_VECTOR_BATCH_SIZE = 1024


def cluster_embeddings(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    chunk_vectors: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``n_links``, ``component_id`` and ``kept`` for each id.

    Vectors that collide in a bucket are linked if their double-precision cosine similarity is at
    least ``min_cosine``. There are no false positives, and a pair at the threshold is found with
    probability ``recall`` regardless of input size. ``component_id`` is the minimum id in the
    connected component, and that vector is marked ``kept``. Identical vectors are hashed once.
    Large buckets are compared in tiles of ``chunk_vectors`` per side and are never truncated.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Rows with a null id are dropped. Rows that share an id
    are deduplicated to the maximum vector. Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    input_df = embeddings.selectExpr(
        f"CAST({quoted(id_column)} AS BIGINT) AS id",
        f"coalesce({quoted(vector_column)}, array()) AS vector",
    ).filter("id IS NOT NULL")
    with workspace(embeddings.sparkSession) as materialize:
        vectors = materialize(aggregate(input_df, ["id"], {"vector": "max(vector)"}))
        fingerprints = materialize(
            map_rows(vectors, _profiles, "id long, length int, digest binary")
        )
        duplicate_groups = materialize(group_exact_duplicates(fingerprints))
        representatives = duplicate_groups.filter(
            "id = original AND digest IS NOT NULL"
        )
        num_vectors, max_length = representatives.selectExpr(
            "count(*)", "coalesce(max(length), 1)"
        ).first()
        hasher = CrossPolytopeHash.for_recall(
            num_vectors, max_length, min_cosine, recall, probes, seed
        )

        unique_vectors = representatives.select("id", "copies").join(vectors, "id")
        schema = f"{unique_vectors.schema.toNullable().toDDL()}, buckets array<long>"
        hashed = materialize(
            map_rows(unique_vectors, partial(_assign_lsh_buckets, hasher), schema)
        )
        bucket_members = hashed.selectExpr(
            "id", "posexplode(buckets) AS (probe, group)"
        ).selectExpr("group", "id", f"probe % {probes} > 0 AS visitor", "1 AS cost")
        verify = partial(_linked, hasher, min_cosine)
        links = materialize(
            compare_in_tiles(bucket_members, hashed, verify, chunk_vectors)
        )
        return stored(
            with_components(duplicate_groups, links, materialize).selectExpr(
                f"id AS {quoted(id_column)}",
                "n_links",
                "component_id",
                "id = component_id AS kept",
            )
        )


def _profiles(rows: Rows) -> Rows:
    for vector_id, vector in rows:
        is_valid = np.isfinite(vector).all() and vector.any()
        yield vector_id, len(vector), xxh3_128_digest(vector) if is_valid else None


def _assign_lsh_buckets(hasher: CrossPolytopeHash, rows: Rows) -> Rows:
    while batch := list(islice(rows, _VECTOR_BATCH_SIZE)):
        buckets = hasher.buckets(
            _to_scaled_matrix([vector for *_, vector in batch], hasher.dimensions)
        )
        yield from (
            (*row, row_buckets.ravel()) for row, row_buckets in zip(batch, buckets)
        )


def _to_scaled_matrix(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Zero-pad and scale by powers of two, which is exact and keeps squares within float range."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _linked(
    hasher: CrossPolytopeHash,
    min_cosine: float,
    bucket: int,
    left: Sequence[tuple],
    right: Sequence[tuple],
) -> np.ndarray:
    """Return a mask of similar pairs that first collide in this bucket, so each is counted once."""
    (left_vectors, left_buckets), (right_vectors, right_buckets) = zip(*left), zip(
        *right
    )
    left_matrix, right_matrix = (
        _to_scaled_matrix(side, hasher.dimensions)
        for side in (left_vectors, right_vectors)
    )
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    is_match = left_matrix @ right_matrix.T / norms >= min_cosine
    if not is_match.any():
        return is_match
    is_match &= np.equal.outer(
        list(map(len, left_vectors)), list(map(len, right_vectors))
    )

    left_idx, right_idx = np.nonzero(is_match)
    shape = (-1, hasher.tables, hasher.probes)
    left_buckets = np.reshape(left_buckets, shape)
    right_buckets = np.reshape(right_buckets, shape)
    for table in range(get_table_index(bucket) + 1):
        left_probes = left_buckets[left_idx, table]
        right_probes = right_buckets[right_idx, table]
        collided_earlier = probes_home_bucket(left_probes, right_probes) & (
            right_probes[:, 0] < bucket
        )
        collided_earlier |= probes_home_bucket(right_probes, left_probes) & (
            left_probes[:, 0] < bucket
        )
        is_match[left_idx[collided_earlier], right_idx[collided_earlier]] = False
        left_idx = left_idx[~collided_earlier]
        right_idx = right_idx[~collided_earlier]
        if not len(left_idx):
            break
    return is_match
