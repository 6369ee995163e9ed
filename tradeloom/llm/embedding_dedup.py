"""Near-duplicate vector detection using binary quantization, multi-index Hamming search and exact cosine reranking.

1. Exact duplicates are collapsed to one representative with a count.
2. Each representative is quantized and assigned to one bucket per hash table. This shuffles codes, not vectors.
3. Rows with a candidate within the Hamming radius are joined to their vectors and reranked by cosine similarity.

A pair is processed only in the first table where it collides, so links are counted per tile without materialising an
edge list. Members of a dense cluster (``crowd``) are known to be pairwise linked and are counted without comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    greatest,
    isnull,
    lit,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tradeloom.llm.batches import (
    matrix_to_binary_array,
    flatten_bytes,
    map_small_groups,
)
from tradeloom.llm.quantization import (
    CodeIndex,
    fit_index,
    pack_bits,
    normalize_vectors,
)
from tradeloom.llm.tiles import TILE_KEYS, find_component_roots, pairwise_tiles
from tradeloom.llm.workspace import workspace
from tradeloom.operators.components import find_connected_components
from tradeloom.operators.joins import lookup
from tradeloom.scratch import checkpoint, stage_as_parquet


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    sample_rows: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each vector's ``vec_id``, ``n_links``, ``component_id`` (lowest id in its component) and ``kept`` flag.

    Vectors are linked only if their double-precision cosine similarity is at least ``threshold``. The index is
    fitted on at most ``sample_rows`` vectors, but every vector is indexed. It is tuned to reach ``recall`` for pairs
    exactly at the threshold, and recall is higher for more similar pairs.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lowest valid vector, and rows with a null id are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    keyed_vectors = vectors.select(
        col(id_col).alias("id"), col(vector_col).alias("vector")
    ).where(col("id").isNotNull())
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists("vector", isnull)
    with workspace(vectors.sparkSession):
        vectors_by_id = keyed_vectors.groupBy("id").agg(
            F.min(when(is_valid, col("vector"))).alias("vector")
        )
        hash_cols = (
            xxhash64(lit(seed), "vector").alias(f"half_{seed}") for seed in range(2)
        )
        vectors_by_id = stage_as_parquet(
            vectors_by_id.withColumn("digest", struct(*hash_cols))
        )
        distinct_vectors = stage_as_parquet(
            vectors_by_id.where(col("vector").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )

        labels = distinct_vectors.select(
            "digest", (col("copies") - 1).alias("links"), col("id").alias("component")
        )
        n_vectors, dimension = distinct_vectors.agg(
            count("*"), F.max(size("vector"))
        ).first()
        if n_vectors > 1:
            index = fit_index(
                _sample_vectors(distinct_vectors, n_vectors, dimension, sample_rows),
                n_vectors,
                threshold,
                recall,
            )
            labels = _label_components(distinct_vectors, index, threshold)
        component_id = coalesce("component", "id")
        return checkpoint(
            lookup(vectors_by_id, labels, ["digest"]).select(
                col("id").alias("vec_id"),
                zeroifnull("links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("id")).alias("kept"),
            )
        )


def _sample_vectors(
    distinct_vectors: DataFrame, n_vectors: int, dimension: int, sample_rows: int
) -> np.ndarray:
    """Sample at most ``sample_rows`` vectors deterministically, regardless of partitioning."""
    sample_key = pmod("digest.half_0", lit(n_vectors))
    sampled = (
        distinct_vectors.where(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "digest")
        .limit(sample_rows)
    )
    return _to_scaled_matrix(
        sampled.select("vector").toArrow()["vector"].combine_chunks(), dimension
    )


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix.

    Each row is scaled by a power of two so that squaring cannot overflow. Cosine similarities are unaffected.
    """
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _label_components(
    distinct_vectors: DataFrame, index: CodeIndex, threshold: float
) -> DataFrame:
    """Return each distinct vector's ``digest``, with the ``links`` count and ``component`` its duplicates share."""
    quantized = stage_as_parquet(_quantize_vectors(distinct_vectors, index))
    matches = stage_as_parquet(
        _rerank(
            _retrieve_candidates(quantized, index).join(
                distinct_vectors.drop("digest"), "id"
            ),
            index,
            threshold,
        )
    )
    # Small enough to broadcast: one row per cluster centre in the index.
    clusters = (
        quantized.where("crowd > 0")
        .groupBy("crowd")
        .agg(F.min("id").alias("root"), F.sum("copies").alias("members"))
    )
    with_clusters = quantized.join(broadcast(clusters), "crowd", "left")
    components = find_connected_components(
        matches.select("id", "root").union(with_clusters.select("id", "root"))
    )
    with_link_counts = with_clusters.join(
        matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    return with_link_counts.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        "digest",
        (zeroifnull("links") + coalesce("members", "copies") - 1).alias("links"),
        coalesce("component", "id").alias("component"),
    )


def _quantize_vectors(distinct_vectors: DataFrame, index: CodeIndex) -> DataFrame:
    """Replace each vector with its binary ``code``, hash ``buckets`` and dense cluster id (``crowd``)."""

    @arrow_udf("struct<code: binary, buckets: array<bigint>, crowd: bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(_to_scaled_matrix(vectors, len(index.mean)))
        bits = index.bits(unit_vectors)
        buckets = pa.FixedSizeListArray.from_arrays(
            index.buckets(bits).ravel(), len(index.key_bits)
        )
        columns = [
            matrix_to_binary_array(pack_bits(bits)),
            buckets.cast(pa.list_(pa.int64())),
            index.crowds(unit_vectors),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "buckets", "crowd"])

    return distinct_vectors.withColumn("encoded", encode("vector")).select(
        "id", "digest", "copies", "encoded.*"
    )


def _retrieve_candidates(quantized: DataFrame, index: CodeIndex) -> DataFrame:
    """Return the rows of each tile that belong to a candidate pair in that tile."""
    bucketed = quantized.select(
        explode("buckets").alias("bucket"), "id", "code", "crowd"
    )
    largest_clusters = (
        bucketed.where("crowd > 0")
        .groupBy("bucket")
        .agg(mode("crowd", deterministic=True).alias("largest"))
    )
    tiled = pairwise_tiles(
        lookup(bucketed, largest_clusters, ["bucket"]),
        col("crowd").eqNullSafe(col("largest")),
    )
    tiled = tiled.drop("largest")

    def filter_candidates(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        is_candidate = np.zeros(len(batch), bool)
        for tile, left, right in _iter_candidate_pairs(batch, tiles, index):
            is_candidate[tile][left] = is_candidate[tile][right] = True
        return batch.filter(is_candidate)

    return map_small_groups(tiled, TILE_KEYS, filter_candidates, tiled.schema)


def _rerank(candidates: DataFrame, index: CodeIndex, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    For each linked row in a tile, return its link count (including duplicates) and its tile-local component ``root``.
    """

    def count_links(batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        vectors = _to_scaled_matrix(batch["vector"], len(index.mean))
        copy_counts = batch["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for tile, left, right in _iter_candidate_pairs(batch, tiles, index):
            similarities = (
                vectors[tile] @ vectors[tile].T / np.outer(norms[tile], norms[tile])
            )
            adjacency = np.zeros(similarities.shape, bool)
            adjacency[left, right] = adjacency[right, left] = (
                similarities[left, right] >= threshold
            )
            link_counts[tile], roots[tile] = adjacency @ copy_counts[
                tile
            ], tile.start + find_component_roots(adjacency)
        return pa.record_batch(
            {"id": batch["id"], "root": batch["id"].take(roots), "links": link_counts}
        ).filter(link_counts > 0)

    id_type = candidates.schema["id"].dataType.simpleString()
    return map_small_groups(
        candidates,
        TILE_KEYS,
        count_links,
        f"id {id_type}, root {id_type}, links bigint",
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[slice], index: CodeIndex
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs that are within the Hamming radius.

    Pairs in the same dense cluster, or already covered by another tile, are skipped.
    """
    codes = flatten_bytes(batch["code"])[0].view(np.uint64).reshape(len(batch), -1)
    masks = index.key_masks()
    bucket, low_block, high_block, block, cluster = (
        batch[name].to_numpy() for name in (*TILE_KEYS, "block", "crowd")
    )
    for tile in tiles:
        distances = sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.uint16)
            for word in codes[tile].T.copy()
        )
        left, right = np.nonzero(distances <= index.radius)
        if len(left) == len(distances):
            continue
        is_candidate = (left < right) & (
            (cluster[tile][left] != cluster[tile][right]) | (cluster[tile][left] == 0)
        )
        if low_block[tile.start] != high_block[tile.start]:
            is_candidate &= block[tile][left] != block[tile][right]
        left = left[is_candidate]
        right = right[is_candidate]
        for mask in masks[: bucket[tile.start] % len(masks)]:
            if len(left):
                is_candidate = ((codes[tile][left] ^ codes[tile][right]) & mask).any(
                    axis=1
                )
                left = left[is_candidate]
                right = right[is_candidate]
        if len(left):
            yield tile, left, right
