"""Compute which feed run will publish each pending product, assuming runs repeat until the queue is empty.

With a store's rows sorted in feed order, ``first_place`` is the position of a product's earliest row per region.
A run starts at the first position ``s`` of the oldest unsent product. It skips products whose first position
is before ``s``, since their change marks are already acknowledged, and stops after ``limit`` other rows. Each
run's start thus depends on the previous one, and the run count grows with the catalogue, so sequential
simulation does not scale.

Two properties allow a parallel prefix scan. The run from ``s`` is full at a row if and only if ``s`` is at most
the ``limit``-th highest first position among the preceding rows. A run that is still open there must have
started at one of those top ``limit`` positions. The queue is therefore split into slices, and each slice builds
a transition table that maps each candidate start to the number of runs starting in the slice and the start of
the last one. These tables, with ``limit`` entries each, are composed in a tree to find each slice's actual start.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    to_json,
)

from tradeloom.operators.feed import FEED_ORDER
from tradeloom.operators.joins import salted_join, broadcast_if_small
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.operators.scans import SUMMARY_SCHEMA, exclusive_prefix_scan
from tradeloom.scratch import checkpoint

# Pickle this module's helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_POSITION_SENTINEL = -1
_MAX_SLICE_ROWS = 1 << 20
_SLICE_KEY = ["key", "slice"]


def schedule_backlog(
    feed_rows: DataFrame,
    storefronts: DataFrame,
    limit: int,
    hot_products: Sequence[int] = (),
) -> DataFrame:
    """Return ``run_no`` (1-based) and ``rows_sent`` for each store, product and region in the regional ``feed_rows``.

    Stores with the same regions share one schedule. ``hot_products`` lists the product ids known to cause skew.
    """

    def summarize_slice(key: tuple, queue_slice: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, _top_k_positions(limit, queue_slice["first_place"].to_numpy()))]
        )

    schedule_key = to_json(array_sort(array_distinct("regions"))).alias("key")
    stores = storefronts.select("store", "regions", schedule_key)
    schedules = stores.select("key", explode("regions").alias("region")).distinct()
    queue = _assign_queue_positions(feed_rows, limit, hot_products).join(
        broadcast_if_small(schedules, bounded_by=storefronts), "region"
    )
    positions_by_slice = queue.select(*_SLICE_KEY, "place", "first_place").groupBy(
        _SLICE_KEY
    )

    top_positions = exclusive_prefix_scan(
        positions_by_slice.applyInPandas(summarize_slice, SUMMARY_SCHEMA),
        partial(_top_k_positions, limit),
    )
    sentinels = array_repeat(lit(_MIN_POSITION_SENTINEL).cast("long"), limit)
    candidates = checkpoint(
        top_positions.select(
            *_SLICE_KEY, coalesce("summary", sentinels).alias("candidates")
        )
    )
    transitions = positions_by_slice.cogroup(
        candidates.groupBy(_SLICE_KEY)
    ).applyInPandas(_build_transition_table, SUMMARY_SCHEMA)
    entry_states = exclusive_prefix_scan(transitions, _compose_transitions).join(
        candidates, _SLICE_KEY
    )
    return (
        queue.groupBy(_SLICE_KEY)
        .cogroup(entry_states.groupBy(_SLICE_KEY))
        .applyInPandas(
            _assign_run_numbers,
            "key string, product_id bigint, region string, run_no int",
        )
        .groupBy("key", "product_id", "region", "run_no")
        .agg(count("*").cast("int").alias("rows_sent"))
        .join(broadcast_if_small(stores, bounded_by=storefronts), "key")
        .select("store", "product_id", "region", "run_no", "rows_sent")
    )


def _assign_queue_positions(
    feed_rows: DataFrame, limit: int, hot_products: Sequence[int]
) -> DataFrame:
    """Assign each row a ``slice``, a position (``place``) increasing in feed order, and its product's ``first_place``.

    A product's run is full once ``limit`` newer products have appeared in its region. Its rows past that
    cutoff, which make up most of a long queue, can never be sent and are pruned.
    """
    sort_order = [asc_nulls_last(name) for name in FEED_ORDER]
    keys = ["product_id", "region"]
    sorted_rows = (
        feed_rows.select(FEED_ORDER)
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
    )
    positions = checkpoint(
        sorted_rows.select(*keys, monotonically_increasing_id().alias("place"))
    )
    first_positions = positions.groupBy(keys).agg(F.min("place").alias("first_place"))
    ranked = checkpoint(
        OrderedGroups.of(first_positions, ["region"], ["first_place"])
        .index("rank")
        .rows
    )
    cutoffs = ranked.select(
        "region",
        (col("rank") - limit).alias("rank"),
        col("first_place").alias("horizon"),
    )
    with_cutoff = salted_join(
        positions,
        ranked.join(cutoffs, ["region", "rank"], "left"),
        keys,
        hot_products,
        "place",
    )
    eligible_rows = with_cutoff.where(
        col("horizon").isNull() | (col("place") < col("horizon"))
    )
    # Positions have gaps between partitions, so each slice is a whole partition or a chunk of an oversized one.
    return checkpoint(
        eligible_rows.drop("rank", "horizon").withColumn(
            "slice", expr(f"place div {_MAX_SLICE_ROWS}")
        )
    )


def _top_k_positions(limit: int, *first_places: np.ndarray) -> np.ndarray:
    """Return the ``limit`` highest first positions in ascending order, left-padded with the sentinel."""
    return np.sort(
        np.concatenate([np.full(limit, _MIN_POSITION_SENTINEL), *first_places])
    )[-limit:]


def _latest_full_run_starts(
    queue_slice: pd.DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """For each row, return the latest start whose run is already full at that row. The result is non-decreasing.

    This is the ``limit``-th highest first position before the row. The selection is vectorized over all rows, one rank
    bit at a time: values are partitioned by that bit, and each row's range narrows to the half containing its result.
    """
    values, ranks = np.unique(
        np.concatenate([candidates, queue_slice["first_place"]]), return_inverse=True
    )
    ends = np.arange(len(candidates), len(ranks))
    starts, result_ranks, remaining_k = (
        np.zeros_like(ends),
        np.zeros_like(ends),
        np.full_like(ends, len(candidates)),
    )
    for bit in reversed(range(len(values).bit_length())):
        is_high = (ranks >> bit) & 1 == 1
        high_prefix_sum = np.append(0, np.cumsum(is_high))
        high_counts = high_prefix_sum[ends] - high_prefix_sum[starts]
        in_high_half = high_counts >= remaining_k
        result_ranks = 2 * result_ranks + in_high_half
        remaining_k = np.where(in_high_half, remaining_k, remaining_k - high_counts)
        starts, ends = (
            np.where(
                in_high_half,
                high_prefix_sum[bound],
                high_prefix_sum[-1] + bound - high_prefix_sum[bound],
            )
            for bound in (starts, ends)
        )
        ranks = np.concatenate([ranks[is_high], ranks[~is_high]])
    return values[result_ranks]


def _scan(
    queue_slice: pd.DataFrame, candidates: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the sorted slice with ``full_up_to``, plus the ``place`` and ``full_up_to`` of each possible run start."""
    rows = queue_slice.sort_values("place")
    rows["full_up_to"] = _latest_full_run_starts(rows, candidates)
    start_rows = rows[rows["place"] == rows["first_place"]]
    return rows, start_rows["place"].to_numpy(), start_rows["full_up_to"].to_numpy()


def _build_transition_table(
    key: tuple, queue_slice: pd.DataFrame, entry: pd.DataFrame
) -> pd.DataFrame:
    """Build the slice's flattened transition table: candidate starts, resulting last starts, then new run counts."""
    candidates = entry["candidates"].iloc[0]
    _, positions, full_up_to = _scan(queue_slice, candidates)
    starts = candidates.copy()
    run_counts = np.zeros_like(candidates)
    while True:
        successors = np.searchsorted(full_up_to, starts)
        in_slice = successors < len(positions)
        if not in_slice.any():
            return pd.DataFrame(
                [(*key, np.concatenate([candidates, starts, run_counts]))]
            )
        starts[in_slice] = positions[successors[in_slice]]
        run_counts += in_slice


def _compose_transitions(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Compose the transition tables of two adjacent queue segments."""
    candidates, intermediate_starts, run_counts = earlier.reshape(3, -1)
    later_candidates, last_starts, later_run_counts = later.reshape(3, -1)
    # A start below all candidates maps to the lowest candidate, since both belong to full runs.
    indices = np.searchsorted(later_candidates, intermediate_starts)
    return np.concatenate(
        [candidates, last_starts[indices], run_counts + later_run_counts[indices]]
    )


def _assign_run_numbers(queue_slice: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
    candidates = entry["candidates"].iloc[0]
    transitions = entry["summary"].iloc[0]
    start, run_offset = (
        (_MIN_POSITION_SENTINEL, 0)
        if transitions is None
        else transitions.reshape(3, -1)[1:, 0]
    )
    rows, positions, full_up_to = _scan(queue_slice, candidates)
    starts = [candidates[np.searchsorted(candidates, start)]]
    while (successor := np.searchsorted(full_up_to, starts[-1])) < len(positions):
        starts.append(positions[successor])
    run_indices = np.searchsorted(starts, rows["place"].to_numpy(), side="right") - 1
    row_run_starts = np.array(starts)[run_indices]
    rows["run_no"] = run_offset + run_indices
    is_sent = (rows["full_up_to"] < row_run_starts) & (
        row_run_starts <= rows["first_place"]
    )
    return rows.loc[is_sent, ["key", "product_id", "region", "run_no"]]
