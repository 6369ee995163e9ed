"""Skew-tolerant joins, deduplication and per-key row selection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 8 << 20
BROADCAST_LIMIT_KEYS = 1 << 20
ROWS_PER_TASK = 500_000
_BYTES_PER_CORE = 8 << 20
_NUM_SALT_BUCKETS = 256
_HOT_KEY_SAMPLE_FRACTION = _HOT_SHARE = 0.01


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if they are unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether a stored table, or a simple selection from one, is small enough to broadcast."""
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if ``rows`` passes ``is_small``; otherwise return it unchanged for a shuffle join.

    If given, ``bounded_by`` is measured instead. ``rows`` must then have at most one row per row of that table.
    """
    return (
        broadcast(rows)
        if is_small(rows if bounded_by is None else bounded_by)
        else rows
    )


def prefilter(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop ``rows`` whose key isn't in ``wanted``, if a broadcast semi join can do so without shuffling them.

    This is only an optimization. It broadcasts one hash per distinct key, provided their count is within the limit.
    """
    if not is_small(wanted.select(*keys)):
        return rows
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in keys]
    key_hashes = wanted.select(xxhash64(*typed_keys).alias("_wanted")).distinct()
    if key_hashes.count() > BROADCAST_LIMIT_KEYS:
        return rows
    return rows.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table`` on ``keys``, which must have the same types on both sides.

    Adaptive query execution (AQE) splits a skewed join only if both sides were shuffled for that join and nothing
    downstream relies on its partitioning. That rules out the most common case, a ``table`` just grouped by
    ``keys``. Adding a hash of the keys to the join key gives the join its own partitioning, so it can always
    be split. Spark still broadcasts a side that turns out to be small.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = table.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return up to 100 values of ``key``, including all that make up 1% of a sample. Small tables are skipped."""
    if is_small(rows):
        return []
    return (
        rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .freqItems([key], _HOT_SHARE)
        .first()[0]
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence,
    salt_by: str,
) -> DataFrame:
    """Run an inner ``lookup``, salting the ``hot_keys`` values of the first join key with a hash of ``salt_by``.

    AQE splits only very large partitions. Salting handles the remaining skew and replicates only the rows of
    ``table`` that have a hot key. The choice of ``hot_keys`` does not affect the result.
    """
    if not hot_keys:
        return lookup(rows, table, keys, "inner")
    num_buckets = (
        when(col(keys[0]).isin(*hot_keys), _NUM_SALT_BUCKETS).otherwise(1).cast("long")
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), num_buckets))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return lookup(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")


def anti_join(
    rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key isn't in ``existing``, which may be ``None`` and must not have hot keys."""
    return (
        rows
        if existing is None
        else lookup(rows, existing.select(*keys), keys, "left_anti")
    )


def union_all(*dfs: DataFrame | None) -> DataFrame | None:
    """Union the non-``None`` DataFrames using the first one's columns. Return ``None`` if there are none."""
    first, *others = [df for df in dfs if df is not None] or [None]
    return reduce(DataFrame.union, (df.select(first.columns) for df in others), first)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key``. Duplicate keys are found first, and only their rows are deduplicated."""
    dup_keys = rows.groupBy(key).count().where(col("count") > 1).select(key)
    if dup_keys.isEmpty():
        return rows
    return union_all(
        rows.join(dup_keys, key, "left_anti"),
        rows.join(dup_keys, key, "left_semi").dropDuplicates([key]),
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the lowest ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the highest ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key(rows, keys, order_by, max_by)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, sorted by ``order_by`` with nulls last and ranked in ``position``.

    The limit is first applied per salt bucket, so the final ranking sees a bounded number of rows for any group size.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*order_by), lit(_NUM_SALT_BUCKETS)))
    candidates = top_per_bounded_group(salted, ["_salt", *keys], order_by, limit).drop(
        "_salt"
    )
    return top_per_bounded_group(candidates, keys, order_by, limit)


def top_per_bounded_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Compute ``top_per_group`` without salting, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(
        *(asc_nulls_last(name) for name in order_by)
    )
    return rows.withColumn("position", row_number().over(window)).where(
        col("position") <= limit
    )


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition input that is costly to process but too small for the scan to split. Large input isn't shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) > cores * _BYTES_PER_CORE:
        return rows
    return rows.repartition(cores, key)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, scaling the number of partitions rather than their size.

    AQE only coalesces the configured number of partitions, and does so based on their compressed size.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(row_count // ROWS_PER_TASK + 1, cores), *keys)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*")
