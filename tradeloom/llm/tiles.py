"""Tiled pairwise comparison within potentially skewed buckets.

Each bucket is hash-partitioned into blocks of a few hundred rows, and a tile is a pair of blocks. Every required
pair of rows is compared in exactly one tile, the one formed by their blocks, and no task holds more than one tile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tradeloom.operators.joins import lookup

BLOCK_ROWS = 512
TILE_KEYS = ["bucket", "low_block", "high_block"]


def pairwise_tiles(
    members: DataFrame, settled: Column, weight: Column | None = None
) -> DataFrame:
    """Replicate ``members`` (``bucket``, ``id``, ...) to tiles covering the pairs within each bucket.

    Pairs of two ``settled`` rows are skipped, so the tile count is linear in the size of a cluster whose edges are
    already known. ``weight`` is the number of rows a large member counts as. Adds ``TILE_KEYS`` and ``block``.
    """
    weight = lit(1) if weight is None else weight
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("rows"),
        _block_count(when(~settled, weight)).alias("open_blocks"),
        _block_count(when(settled, weight)).alias("settled_blocks"),
    )
    with_sizes = lookup(
        members, bucket_sizes.where("rows > 1 AND open_blocks > 0"), ["bucket"], "inner"
    )
    block = when(
        settled, col("open_blocks") + _assign_block("settled_blocks")
    ).otherwise(_assign_block("open_blocks"))
    num_partner_blocks = col("open_blocks") + when(settled, 0).otherwise(
        col("settled_blocks")
    )
    return _replicate_to_tiles(with_sizes, members.columns, block, num_partner_blocks)


def pivot_tiles(members: DataFrame, weight: Column) -> DataFrame:
    """Like ``pairwise_tiles``, but pair each block only with block 0. Also adds the bucket's number of ``blocks``."""
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("rows"), _block_count(weight).alias("blocks")
    )
    with_sizes = lookup(members, bucket_sizes.where("rows > 1"), ["bucket"], "inner")
    num_partner_blocks = when(_assign_block("blocks") == 0, col("blocks")).otherwise(1)
    return _replicate_to_tiles(
        with_sizes,
        [*members.columns, "blocks"],
        _assign_block("blocks"),
        num_partner_blocks,
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, given a tile's symmetric adjacency matrix.

    Linking every row to its root preserves the tile's connectivity with at most one edge per row.
    """
    if adjacency[0, 1:].all():
        return np.zeros(len(adjacency), np.int64)
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = unvisited.argmax(keepdims=True)
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _block_count(weight: Column) -> Column:
    return ceil(zeroifnull(F.sum(weight)) / BLOCK_ROWS)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("id"), greatest(num_blocks_col, lit(1)))


def _replicate_to_tiles(
    df: DataFrame, columns: list[str], block: Column, partners: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its block with the first ``partners`` blocks."""
    replicas = df.select(
        *columns,
        block.alias("block"),
        explode(sequence(lit(0), partners - 1)).alias("other"),
    )
    low = least("block", "other").alias("low_block")
    high = greatest("block", "other").alias("high_block")
    return replicas.select(*columns, "block", low, high)
