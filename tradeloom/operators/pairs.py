"""Pair generation within groups. Callers are expected to have filtered their groups to plausible candidates.

A large group's cross product is split into square tiles of bounded size, which are joined independently. Adaptive
query execution wouldn't split it, because it detects skew from a join's input size and here only the output grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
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
    struct,
    xxhash64,
)

from tradeloom.operators.joins import lookup

_TILE_SIDE = 512


def generate_pairs(members: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each group's unordered pairs as ``keys``, ``low`` and ``high``. Requires a ``group_size`` column."""
    all_anchors = members.withColumns(
        {"is_anchor": lit(True), "anchors": col("group_size")}
    )
    return generate_anchor_pairs(all_anchors, keys, id_col)


def generate_anchor_pairs(
    members: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the pairs from ``generate_pairs`` in which at least one member has ``is_anchor`` set.

    ``members`` must also have an ``anchors`` column with the group's anchor count.
    """
    eligible = members.where((col("group_size") > 1) & (col("anchors") > 0))
    anchors = eligible.where("is_anchor").select(
        *keys,
        _tile_id(id_col, "anchors").alias("row"),
        _explode_tile_ids("group_size").alias("column"),
        id_col,
    )
    candidates = eligible.select(
        *keys,
        _explode_tile_ids("anchors").alias("row"),
        _tile_id(id_col, "group_size").alias("column"),
        id_col,
        "is_anchor",
    )
    return (
        anchors.withColumnRenamed(id_col, "anchor")
        .hint("merge")
        .join(candidates, [*keys, "row", "column"])
        .where(~col("is_anchor") | (col("anchor") < col(id_col)))
        .select(
            *keys,
            least("anchor", id_col).alias("low"),
            greatest("anchor", id_col).alias("high"),
        )
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be heavily skewed on both sides. Non-key column names must not overlap."""
    key_counts = (
        left.groupBy(*keys)
        .agg(count("*").alias("lefts"))
        .join(right.groupBy(*keys).agg(count("*").alias("rights")), list(keys))
    )
    left_tiled = lookup(left, key_counts, keys, "inner").select(
        *left.columns,
        _tile_id(struct(*left.columns), "lefts").alias("row"),
        _explode_tile_ids("rights").alias("column"),
    )
    right_tiled = lookup(right, key_counts, keys, "inner").select(
        *right.columns,
        _explode_tile_ids("lefts").alias("row"),
        _tile_id(struct(*right.columns), "rights").alias("column"),
    )
    return (
        left_tiled.hint("merge")
        .join(right_tiled, [*keys, "row", "column"])
        .drop("row", "column")
    )


def _tile_count(size: str) -> Column:
    return ceil(col(size) / _TILE_SIDE)


def _tile_id(hash_key: Column | str, size: str) -> Column:
    return pmod(xxhash64(hash_key), greatest(_tile_count(size), lit(1)))


def _explode_tile_ids(size: str) -> Column:
    return explode(sequence(lit(0), _tile_count(size) - 1))
