"""Locality-sensitive text fingerprints, based on Oliver et al., "TLSH: A Locality Sensitive Hash" (2013).

Byte triplets from a sliding window are hashed into buckets and counted. A digest consists of a header (checksum,
text length and quartile ratios) followed by the quartile of each bucket's count. A small edit changes the quartile
of only a few buckets, so the distance between two digests estimates how much their texts differ.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, lower, try_to_binary

from tradeloom.llm.batches import matrix_to_binary_array, flatten_bytes, map_texts

BUCKETS = 256
# Unrelated digests have an average distance of 1.625 per bucket, plus a small contribution from the header.
MAX_DISTANCE = 2 * BUCKETS

_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + BUCKETS // 4
_WINDOW = 8
# Each triplet is the current byte plus the two preceding bytes at these offsets.
_TRIPLETS = ((1, 4), (2, 5), (2, 7), (3, 6), (3, 7), (4, 6))
_PEARSON_TABLE = (
    np.argsort([zlib.crc32(b"%d" % byte**3) for byte in range(BUCKETS)])
    .astype(np.uint8)
    .tobytes()
)
_LENGTH_STEPS_PER_DOUBLING = 4
_SHAPE_STEPS = 16
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# Distance penalty for a bucket whose quartile differs by 0, 1, 2 or 3.
_QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a 136-character hex digest of each full text. Identical texts have identical digests.

    Null texts are treated as empty and get an all-zero digest. There is no minimum or maximum text length. Each input
    row produces one output row, including duplicates. An existing ``output_col`` is overwritten.
    """
    return docs.withColumn(
        output_col, lower(F.hex(map_texts(digest_texts, "binary", text_col)))
    )


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DISTANCE`` (unrelated), or null if either digest is invalid."""

    @arrow_udf("int")
    def compute_distances(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        (left_digests, left_valid), (right_digests, right_valid) = _parse_digests(
            left_batch
        ), _parse_digests(right_batch)
        return pa.array(
            digest_distances(left_digests, right_digests),
            pa.int32(),
            mask=~(left_valid & right_valid),
        )

    return compute_distances(
        *(try_to_binary(digest, lit("hex")) for digest in (left, right))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Rescale ``fingerprint_distance`` to a similarity from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digest_texts(texts: pa.Array) -> pa.Array:
    """Compute the binary digest of each text."""
    data, offsets = flatten_bytes(texts)
    contents = [data[start:end] for start, end in pairwise(offsets)]
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    quartile_codes = (counts[:, :, None] > quartiles[:, None, :]).sum(
        axis=2, dtype=np.uint8
    )
    digest_fields = [
        [zlib.crc32(content) & 0xFF for content in contents],
        np.log2(np.diff(offsets) + 1) * _LENGTH_STEPS_PER_DOUBLING,
        _SHAPE_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
        (quartile_codes.reshape(len(texts), -1, 4) << _SHIFTS).sum(axis=2),
    ]
    return matrix_to_binary_array(np.column_stack(digest_fields).astype(np.uint8))


def digest_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise distances between digest matrices, over the checksum, length, quartile ratios and buckets."""
    header_diffs = np.abs(
        left[:, :_HEADER_BYTES].astype(np.int64) - right[:, :_HEADER_BYTES]
    )
    body_distances = _QUARTILE_COSTS[
        np.abs(_unpack_quartiles(left) - _unpack_quartiles(right))
    ].sum(axis=(1, 2), dtype=np.int64)
    return np.minimum(
        (header_diffs[:, 0] > 0) + header_diffs[:, 1:].sum(axis=1) + body_distances,
        MAX_DISTANCE,
    )


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a bucket histogram per text. Texts are left-padded with zeros so that every byte ends a full window."""
    pad_width = _WINDOW - 1
    padded = np.insert(data, np.repeat(offsets[:-1], pad_width), 0)
    lagged = [padded[pad_width - lag : len(padded) - lag] for lag in range(_WINDOW)]
    buckets = np.stack(
        [
            _pearson_step(
                _pearson_step(
                    _pearson_step(lagged[0] ^ np.uint8(41 * salt)) ^ lagged[lag1]
                )
                ^ lagged[lag2]
            )
            for salt, (lag1, lag2) in enumerate(_TRIPLETS)
        ]
    )
    spans = [
        (start + pad_width * i, end + pad_width * i)
        for i, (start, end) in enumerate(pairwise(offsets))
    ]
    return np.stack(
        [
            np.bincount(buckets[:, start:end].ravel(), minlength=BUCKETS)
            for start, end in spans
        ]
    )


def _pearson_step(values: np.ndarray) -> np.ndarray:
    """Apply one step of Pearson hashing."""
    return np.frombuffer(values.tobytes().translate(_PEARSON_TABLE), np.uint8)


def _unpack_quartiles(digests: np.ndarray) -> np.ndarray:
    return ((digests[:, _HEADER_BYTES:, None] >> _SHIFTS) & 3).astype(np.int8)


def _parse_digests(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per value, and a mask marking the valid digests."""
    data, offsets = flatten_bytes(values.fill_null(b""))
    is_valid = np.diff(offsets) == _DIGEST_BYTES
    digests = np.zeros((len(values), _DIGEST_BYTES), np.uint8)
    digests[is_valid] = data[offsets[:-1][is_valid, None] + np.arange(_DIGEST_BYTES)]
    return digests, is_valid
