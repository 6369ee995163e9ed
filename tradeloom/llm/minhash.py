"""Near-duplicate document detection using MinHash sketches, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates cost one aggregation.
2. Representatives that share a band are compared on their full sketches. Those that might reach the threshold
   are grouped into candidate buckets.
3. Only candidate texts are fetched, once each, and matches are verified on their full shingle sets.

Both comparison stages run in tiles and emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    substring,
    when,
    xxhash64,
)

from tradeloom.llm import sketching
from tradeloom.llm.batches import (
    matrix_to_binary_array,
    flatten_bytes,
    map_small_groups,
    map_texts,
    sanitize_text,
)
from tradeloom.llm.tiles import (
    TILE_KEYS,
    find_component_roots,
    pairwise_tiles,
    pivot_tiles,
)
from tradeloom.llm.workspace import workspace
from tradeloom.operators.components import find_connected_components
from tradeloom.operators.joins import lookup, repartition_small_input
from tradeloom.scratch import checkpoint, stage_as_parquet

# For tile sizing, a document counts as one row plus one additional row per this many shingles.
_SHINGLES_PER_ROW = 2048

# Takes the contents of several tiles and their slices, and yields a symmetric adjacency matrix per tile.
Comparison = Callable[[pa.Array, list[slice]], Iterator[np.ndarray]]


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and a ``kept`` flag per row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. There are no false
    positives, and the false negative rate at the threshold is about two in a million. Texts are never truncated. Null
    texts and texts without words match nothing. Rows with a null id are kept and have no component. Rows that share
    an id count as one document that can match through any of its texts. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    texts = docs.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("content")
    )
    with workspace(docs.sparkSession):
        sketched = stage_as_parquet(
            _compute_sketches(repartition_small_input(texts, "id"), shingle_words)
        )
        eligible = sketched.where(col("id").isNotNull() & (col("n_shingles") > 0))
        unique_docs = stage_as_parquet(
            eligible.groupBy("digest", "n_shingles", "sketch").agg(
                F.min("id").alias("id")
            )
        )
        candidates = _find_candidate_buckets(unique_docs, threshold).hint(
            "shuffle_hash"
        )
        candidate_texts = stage_as_parquet(texts.join(candidates, "id"))
        verify = partial(
            _similar_sets, Fraction(threshold).limit_denominator(10**6), shingle_words
        )
        components = _find_components(
            candidate_texts.drop("content"),
            candidate_texts.select("id", "content"),
            verify,
        )

        labels = unique_docs.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        labelled = lookup(
            sketched,
            labels.select("digest", coalesce("component", "id").alias("lowest")),
            ["digest"],
        )
        component_id = when(col("id").isNotNull(), coalesce("lowest", "id"))
        result = labelled.select(
            "id", "n_shingles", component_id, component_id.eqNullSafe(col("id"))
        )
        return checkpoint(result.toDF("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows that ``near_duplicates`` keeps, deduplicating those with the same non-null id and text."""
    kept = near_duplicates(docs, threshold, shingle_words, id_col, text_col).where(
        "kept"
    )
    kept_docs = docs.join(kept.select(col("doc_id").alias(id_col)), id_col, "left_semi")
    return docs.where(col(id_col).isNull()).unionByName(
        kept_docs.dropDuplicates([id_col, text_col])
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit ``digest`` of the shingle set and a MinHash ``sketch`` for each text."""

    def sketch_batch(contents: pa.Array) -> pa.Array:
        sets = sketching.shingle_sets(contents, shingle_words)
        columns = [
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            matrix_to_binary_array(sketching.compute_sketches(sets)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "sketch"])

    summary = map_texts(
        sketch_batch,
        "struct<n_shingles: bigint, digest: binary, sketch: binary>",
        "content",
    )
    return texts.select("id", summary.alias("summary")).select("id", "summary.*")


def _find_candidate_buckets(unique_docs: DataFrame, threshold: float) -> DataFrame:
    """Return ``id``, ``bucket`` and ``weight`` for each document that shares an LSH band with a similar sketch."""
    band_width = sketching.band_width(threshold)
    band_starts = range(1, sketching.NUM_BINS - band_width + 2, band_width)
    bands = array(
        *(
            xxhash64(lit(start), substring("sketch", start, band_width))
            for start in band_starts
        )
    )
    banded = unique_docs.select(
        "id", explode(bands).alias("bucket"), lit(1.0).alias("weight")
    )
    compare = partial(_similar_sketches, sketching.min_matching_bins(threshold))
    components = _find_components(
        banded, unique_docs.select("id", col("sketch").alias("content")), compare
    )
    members = components.select(
        explode(array("node", "component")).alias("id"),
        xxhash64("component").alias("bucket"),
    )
    weights = unique_docs.select(
        "id", (1 + col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    )
    return members.distinct().join(weights, "id")


def _similar_sketches(
    least_agreement: int, sketches: pa.Array, tiles: list[slice]
) -> Iterator[np.ndarray]:
    sketch_matrix = flatten_bytes(sketches)[0].reshape(-1, sketching.NUM_BINS)
    return (
        sketching.count_matching_bins(sketch_matrix[tile]) >= least_agreement
        for tile in tiles
    )


def _similar_sets(
    threshold: Fraction, shingle_words: int, texts: pa.Array, tiles: list[slice]
) -> Iterator[np.ndarray]:
    for tile in tiles:
        sets = sketching.shingle_sets(texts[tile], shingle_words)
        sizes = np.array(list(map(len, sets)))
        intersections = sketching.intersection_sizes(sets)
        unions = sizes[:, None] + sizes - intersections
        yield (
            intersections * threshold.denominator >= unions * threshold.numerator
        ) & (intersections > 0)


def _find_components(
    members: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    """Return the connected components of all matches within buckets, as ``node`` and ``component`` columns.

    Each block of a bucket is first compared with block 0, which fully covers buckets of one or two blocks. In larger
    buckets, rows linked to block 0's largest component are already connected, so only the remaining rows need to be
    compared with the whole bucket.
    """
    first_pass = stage_as_parquet(
        _link_in_tiles(pivot_tiles(members, col("weight")), contents, compare)
    )
    edges = first_pass.select("id", "root")
    large_buckets = first_pass.where("in_crowd").select(
        "bucket", "id", "weight", "settled"
    )
    if not large_buckets.where(~col("settled")).isEmpty():
        tiles = pairwise_tiles(large_buckets, col("settled"), col("weight")).withColumn(
            "blocks", lit(0)
        )
        edges = edges.union(
            _link_in_tiles(tiles, contents, compare).select("id", "root")
        )
    return find_connected_components(edges)


def _link_in_tiles(
    tiles: DataFrame, contents: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare the rows in each tile and return matched rows with the ``root`` of their component in that tile.

    Rows of buckets with more than two blocks are also returned, flagged ``in_crowd``. For those, ``settled``
    indicates whether the row is connected to block 0's largest component.
    """

    def link_batch(batch: pa.RecordBatch, slices: list[slice]) -> pa.RecordBatch:
        # Sort so that all tiles of a bucket order block 0 identically and select the same pivot component.
        batch = batch.sort_by(
            [(name, "ascending") for name in (*TILE_KEYS, "block", "id")]
        )
        block_ids = batch["block"].to_numpy()
        is_large_bucket = batch["blocks"].to_numpy() > 2
        roots = np.arange(len(batch))
        is_settled = np.zeros(len(batch), bool)
        for tile, adjacency in zip(slices, compare(batch["content"], slices)):
            roots[tile] = tile.start + find_component_roots(adjacency)
            if is_large_bucket[tile.start] and (
                n_pivots := np.count_nonzero(block_ids[tile] == 0)
            ):
                pivot_root = np.bincount(
                    find_component_roots(adjacency[:n_pivots, :n_pivots])
                ).argmax()
                is_settled[tile] = roots[tile] == roots[tile.start + pivot_root]
        in_large_bucket = is_large_bucket & (
            block_ids == batch["high_block"].to_numpy()
        )
        link_columns = {
            "root": batch["id"].take(roots),
            "in_crowd": in_large_bucket,
            "settled": is_settled,
        }
        result = pa.record_batch(
            {name: batch[name] for name in ("bucket", "id", "weight")} | link_columns
        )
        return result.filter(in_large_bucket | (roots != np.arange(len(batch))))

    id_type = tiles.schema["id"].dataType.simpleString()
    schema = f"bucket bigint, id {id_type}, weight double, root {id_type}, in_crowd boolean, settled boolean"
    return map_small_groups(tiles.join(contents, "id"), TILE_KEYS, link_batch, schema)
