"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, CVPR 2011).

For multi-index hashing, each code is split into substrings that serve as keys, one per hash table
(Norouzi, Punjani and Fleet, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martflow.llm.arrays import list_sizes, parent_indices, ranges

ITERATIONS = 20
MIN_COMPONENTS = 64
# Key length scales with the data so that each bucket holds about this many unrelated vectors.
BUCKET_VECTORS = 16
MAX_KEY_BITS, MAX_TABLES = 32, 512
# Number of leading code bits stored per vector for Hamming distance checks.
CHECKED_BITS = 256
# Centring balances the bits but widens angles, without limit as the centre nears the unit sphere.
MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes of ``n_tables`` substrings.

    Candidate pairs share a substring and have a Hamming distance of at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    n_tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float
    ) -> "BinaryCoder":
        """Fit a coder on unit vectors to reach the target ``recall`` for pairs at ``min_cosine``.

        Recall is higher for more similar pairs. ``n_vectors`` is the maximum number of vectors
        per table.
        """
        centre = sample.mean(axis=0)
        centre *= MAX_CENTRE_NORM / max(np.linalg.norm(centre), MAX_CENTRE_NORM)
        centred = sample - centre
        # A bit differs with probability angle / pi, where the angle is measured from the centre.
        norm_p05 = np.quantile(np.linalg.norm(centred, axis=1), 0.05)
        flip_prob = (
            2
            * math.asin(min(1.0, math.sqrt(2 - 2 * min_cosine) / (2 * norm_p05)))
            / math.pi
        )

        key_bits = min(
            max(math.ceil(math.log2(n_vectors / BUCKET_VECTORS)), 0), MAX_KEY_BITS
        )
        while (
            n_tables := _tables_needed((1 - flip_prob) ** key_bits, recall)
        ) > MAX_TABLES:
            key_bits -= 1
        n_checked = min(key_bits * n_tables, CHECKED_BITS)
        radius = math.ceil(
            n_checked * flip_prob
            + 4.5 * math.sqrt(n_checked * flip_prob * (1 - flip_prob))
        )
        return cls(
            centre,
            _fit_projection(centred, key_bits * n_tables),
            key_bits,
            n_tables,
            radius,
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's checked bits, packed into 64-bit words, and its key per table."""
        bits = (unit_vectors - self.centre) @ self.projection > 0
        checked_bits = np.zeros((len(unit_vectors), CHECKED_BITS), bool)
        checked_bits[:, : bits.shape[1]] = bits[:, :CHECKED_BITS]
        substrings = bits.reshape(len(unit_vectors), self.n_tables, self.key_bits)
        keys = substrings @ (1 << np.arange(self.key_bits, dtype=np.int64))
        return np.packbits(checked_bits, axis=1).view(np.int64), keys


def normalize_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in float64, then truncate or zero-pad to ``width``."""
    sizes = list_sizes(vectors)
    rows = parent_indices(sizes)
    columns = ranges(np.zeros_like(sizes), sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Divide by the largest component first to avoid overflow or underflow when squaring.
    values = (
        values / np.maximum.reduceat(np.abs(values), np.flatnonzero(columns == 0))[rows]
    )
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    matrix = np.zeros((len(sizes), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def learn_rotation(points: np.ndarray, initial_rotation: np.ndarray) -> np.ndarray:
    """Learn the ITQ rotation by alternating binary quantisation and orthogonal Procrustes steps."""
    rotation = initial_rotation
    for _ in range(ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ codes)
        rotation = u @ vt
    return rotation


def _fit_projection(centred: np.ndarray, n_bits: int) -> np.ndarray:
    """Fit a PCA projection with enough randomly initialized ITQ rotations to produce ``n_bits``."""
    n_components = min(centred.shape[1], max(n_bits, MIN_COMPONENTS))
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_components:]
    rng = np.random.default_rng(0)
    random_matrices = rng.normal(
        size=(max(1, -(-n_bits // n_components)), n_components, n_components)
    )
    points = centred @ components
    rotations = [
        learn_rotation(points, np.linalg.qr(matrix).Q) for matrix in random_matrices
    ]
    return (components @ np.hstack(rotations))[:, :n_bits]


def _tables_needed(collision_prob: float, recall: float) -> int:
    """Return the number of tables needed for ``recall``, given a pair's key collision probability."""
    if collision_prob >= 1:
        return 1
    return math.ceil(math.log1p(-recall) / math.log1p(-max(collision_prob, 1e-12)))
