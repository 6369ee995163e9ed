"""Distributed prefix scans with any associative operation, for inputs too large for a single task."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tradeloom.scratch import checkpoint

FAN_IN = 1024
SUMMARY_SCHEMA = "key string, slice bigint, summary array<bigint>"


def exclusive_prefix_scan(
    summaries: DataFrame, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace each summary with the combination of its key's preceding slices, or null for the first slice.

    Input and output follow ``SUMMARY_SCHEMA``. Blocks of ``FAN_IN`` slices are first reduced and their totals
    scanned recursively, so no task handles more than ``FAN_IN`` summaries at a time.
    """

    def reduce_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, reduce(combine, block.sort_values("slice")["summary"]))]
        )

    def scan_block(block: pd.DataFrame, prefix: pd.DataFrame | None) -> pd.DataFrame:
        acc = None if prefix is None else prefix["summary"].iloc[0]
        result = []
        for row in block.sort_values("slice").itertuples():
            result.append((row.key, row.slice, acc))
            acc = row.summary if acc is None else combine(acc, row.summary)
        return pd.DataFrame(result)

    summaries = checkpoint(summaries)
    if summaries.groupBy("key").count().where(col("count") > FAN_IN).isEmpty():
        return summaries.groupBy("key").applyInPandas(
            lambda block: scan_block(block, None), SUMMARY_SCHEMA
        )
    blocks = summaries.withColumn("run", expr(f"slice div {FAN_IN}")).groupBy(
        "key", "run"
    )
    block_prefixes = exclusive_prefix_scan(
        blocks.applyInPandas(reduce_block, SUMMARY_SCHEMA), combine
    )
    return blocks.cogroup(block_prefixes.groupBy("key", "slice")).applyInPandas(
        scan_block, SUMMARY_SCHEMA
    )
