"""Binary vector codes using iterative quantisation (ITQ; Gong and Lazebnik, 2011), with hash tables for Hamming search.

Unit vectors are centred and projected onto their principal components. A rotation is then learned that minimises
their distance to the vertices of a hypercube, which spreads the variance evenly and balances each sign bit. A code
concatenates the sign bits of several such rotations, and each hash table is keyed on a different subset of its bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256

_MAX_AXES = 128
_ITERATIONS = 20
_ROWS_PER_BUCKET = 64
_MIN_KEY_BITS, _MAX_KEY_BITS = 8, 40
_MAX_TABLES = 512
_CALIBRATION_PAIRS = 4096
_DENSE_CLUSTER_TRIALS = 512
_DENSE_CLUSTER_SHARE = 0.002


@dataclass(frozen=True)
class CodeIndex:
    """Index parameters fitted on a sample. Their size depends only on the vector dimension."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: np.ndarray
    radius: int
    crowd_centres: np.ndarray
    crowd_cosine: float

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as ``CODE_BITS`` booleans."""
        return (unit_vectors - self.mean) @ self.projection > 0

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in each hash table, computed as ``key * n_tables + table_index``."""
        bit_weights = 1 << np.arange(self.key_bits.shape[1])
        keys = np.stack(
            [bits[:, positions] @ bit_weights for positions in self.key_bits], axis=1
        )
        return keys * len(self.key_bits) + np.arange(len(self.key_bits))

    def key_masks(self) -> np.ndarray:
        """Return a packed bitmask of the key bits for each hash table."""
        masks = np.zeros((len(self.key_bits), CODE_BITS), bool)
        np.put_along_axis(masks, self.key_bits, True, axis=1)
        return pack_bits(masks)

    def crowds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster id, or 0 if none. All pairs in a cluster meet the similarity threshold."""
        in_cluster = unit_vectors @ self.crowd_centres.T >= self.crowd_cosine
        return np.column_stack([np.zeros(len(unit_vectors), bool), in_cluster]).argmax(
            axis=1
        )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words."""
    return np.packbits(bits, axis=1).view(np.uint64)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_index(
    sample: np.ndarray, n_rows: int, threshold: float, recall: float
) -> CodeIndex:
    """Fit an index on ``sample``, sized for ``n_rows`` vectors and the target ``recall`` for pairs at ``threshold``.

    The Hamming radius and hash tables are calibrated by pairing sample vectors with synthetic neighbours at exactly
    that cosine similarity.
    """
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(sample)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_AXES:]
    projected = (centred @ axes).astype(np.float32)
    rotations = [
        learn_rotation(projected, rng)
        for _ in range(math.ceil(CODE_BITS / axes.shape[1]))
    ]
    projection = axes @ np.hstack(rotations)[:, :CODE_BITS]

    bits_a, bits_b = (
        (vectors - mean) @ projection > 0
        for vectors in _make_calibration_pairs(unit_vectors, threshold, rng)
    )
    distances = (bits_a != bits_b).sum(axis=1)
    radius = int(np.quantile(distances, 1 - (1 - recall) / 10, method="higher"))
    key_bits = _choose_hash_tables(bits_a != bits_b, n_rows, recall, rng)
    # Dense cluster members must lie within half the threshold angle of the centre, with a margin for rounding error.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    return CodeIndex(
        mean,
        projection,
        key_bits,
        radius,
        _find_dense_cluster_centres(unit_vectors, threshold, min_cosine),
        min_cosine,
    )


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating between sign quantisation and an orthogonal Procrustes update."""
    n_dims = projected.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((n_dims, n_dims), projected.dtype))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.copysign(1, projected @ rotation))
        rotation = u @ vt
    return rotation


def _make_calibration_pairs(
    unit_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated by the threshold angle along the difference of two random samples."""
    anchors, targets, sources = unit_vectors[
        rng.integers(len(unit_vectors), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = targets - sources + 1e-6 * rng.standard_normal(anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(min=1e-30)
    return anchors, threshold * anchors + math.sqrt(1 - threshold**2) * tangents


def _choose_hash_tables(
    flipped_bits: np.ndarray, n_rows: int, recall: float, rng: np.random.Generator
) -> np.ndarray:
    """Choose each table's key bit positions, with enough bits for small buckets and enough tables for ``recall``."""
    target_width = min(
        max(math.ceil(math.log2(n_rows / _ROWS_PER_BUCKET)), _MIN_KEY_BITS),
        _MAX_KEY_BITS,
    )
    for width in range(target_width, 0, -1):
        tables, unused_bits, has_collision = [], [], np.zeros(len(flipped_bits), bool)
        while len(tables) < _MAX_TABLES:
            unused_bits = (
                unused_bits
                if len(unused_bits) >= width
                else rng.permutation(CODE_BITS).tolist()
            )
            tables.append([unused_bits.pop() for _ in range(width)])
            has_collision |= ~flipped_bits[:, tables[-1]].any(axis=1)
            if has_collision.mean() >= recall:
                return np.array(tables)
    return np.zeros((1, 0), np.int64)


def _find_dense_cluster_centres(
    unit_vectors: np.ndarray, threshold: float, min_cosine: float
) -> np.ndarray:
    """Return the centres of dense clusters that contain a significant fraction of the sample, largest first."""
    min_size = max(_DENSE_CLUSTER_SHARE * len(unit_vectors), 3)
    unassigned = np.ones(len(unit_vectors), bool)
    centres = []
    neighbours = (
        unit_vectors[:_DENSE_CLUSTER_TRIALS].astype(np.float32)
        @ unit_vectors.T.astype(np.float32)
        >= threshold
    )
    for is_neighbour in neighbours[np.argsort(-neighbours.sum(axis=1), kind="stable")]:
        if np.count_nonzero(is_neighbour & unassigned) >= min_size:
            centre = normalize_vectors(
                unit_vectors[is_neighbour & unassigned].mean(axis=0, keepdims=True)
            )[0]
            in_cluster = unassigned & (unit_vectors @ centre >= min_cosine)
            if np.count_nonzero(in_cluster) >= min_size:
                centres.append(centre)
                unassigned &= ~in_cluster
    return np.reshape(centres, (-1, unit_vectors.shape[1]))
