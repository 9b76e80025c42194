"""Multi-probe cross-polytope LSH for angular distance (Andoni et al., 2015).

A vector is rotated pseudo-randomly and hashed to the nearest signed axis. Several such hashes are
concatenated into a bucket id. Probing the next-nearest axes as well requires far fewer tables.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_TABLE_SHIFT = 52
_TRIAL_PAIRS = 2000


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    dimensions = len(vectors)
    result = np.array(vectors / math.sqrt(dimensions), order="C")
    for level in range(dimensions.bit_length() - 1):
        halves = result.reshape(2**level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


def get_table_index(bucket: int) -> int:
    """Return the index of the hash table that a bucket belongs to."""
    return bucket >> _TABLE_SHIFT


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``tables`` tables of ``2 ** bits`` buckets. ``dimensions`` is a power of two."""

    dimensions: int
    bits: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        num_vectors: int,
        vector_length: int,
        min_cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Create a hasher with enough buckets to limit false positives and tables for ``recall``.

        A pair's collision probability depends only on its angle, so it is estimated from random
        pairs at exactly ``min_cosine``. More similar pairs have higher recall.
        """
        # Below 64 dimensions, three rounds of sign flips approximate a random rotation poorly.
        dimensions = max(64, 1 << (vector_length - 1).bit_length())
        trial_hasher = cls(
            dimensions, max(num_vectors, probes).bit_length() + 3, 1, probes, seed
        )
        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, dimensions)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        left_probes = trial_hasher.buckets(left)[:, 0]
        right_probes = trial_hasher.buckets(right)[:, 0]
        collision_prob = (
            (
                probes_home_bucket(left_probes, right_probes)
                | probes_home_bucket(right_probes, left_probes)
            ).sum()
            + 1
        ) / (_TRIAL_PAIRS + 2)
        return replace(
            trial_hasher,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. Probe 0 is the home bucket."""
        columns = np.zeros((self.dimensions, len(vectors)))
        columns[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Beam-search the best buckets one polytope at a time; the last may have fewer axes."""
        rng = np.random.default_rng([self.seed, table])
        num_vectors = columns.shape[1]
        codes = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        bits_per_hash = self.dimensions.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            bits = min(bits_per_hash, self.bits - bit_offset)
            rotated = columns
            for signs in rng.choice([-1.0, 1.0], (3, self.dimensions, 1)):
                rotated = hadamard_transform(rotated * signs)
            coords = rotated[: 2 ** (bits - 1)].T
            axes = np.argsort(-np.abs(coords), axis=1, kind="stable")[:, : self.probes]
            top_coords = np.take_along_axis(coords, axes, axis=1)
            vertices = 2 * axes + (top_coords < 0)
            vertex_costs = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2
            codes = (codes[:, :, None] << bits | vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return table << _TABLE_SHIFT | codes


def probes_home_bucket(
    query_probes: np.ndarray, target_probes: np.ndarray
) -> np.ndarray:
    """Return whether each query probes its paired target's home bucket within one table."""
    return (query_probes == target_probes[:, :1]).any(axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
