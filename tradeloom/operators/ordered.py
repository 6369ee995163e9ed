"""Running aggregates over ordered groups of any size.

A window partitioned by a key sends all of that key's rows to one task. This module range-partitions by key
and sort order instead, splitting a large group into consecutive partitions (slices). Windows run within each
slice, and their results are combined with a one-row aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tradeloom.functions.conditions import zero_if_null
from tradeloom.scratch import checkpoint


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted by ``order``, which must be unique within a group."""

    sliced: DataFrame
    slices: int
    keys: tuple[str, ...]
    order: tuple[str, ...]
    edges: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        many_groups: bool = False,
    ) -> OrderedGroups:
        """Range-partition ``df`` into slices. Checkpointing keeps the sampled boundaries stable in later passes.

        Each running aggregate's slice summaries recompute the earlier aggregates. Set ``many_groups`` when slices hold
        many groups, to summarize only each slice's first and last group (``edges``). No others can span a boundary.
        """
        sliced = checkpoint(
            df.repartitionByRange(*keys, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        num_slices = sliced.rdd.getNumPartitions()
        edges = None
        if num_slices > 1:
            if many_groups:
                edges = checkpoint(_get_boundary_groups(sliced, keys)).repartitionById(
                    num_slices, "_slice"
                )
            # Checkpointing loses partitioning metadata, and hash partitioning would put several slices in one task.
            sliced = sliced.repartitionById(num_slices, "_slice")
        return cls(sliced, num_slices, tuple(keys), tuple(order), edges)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return self._extend(lambda df: df.withColumn(name, value))

    def index(self, name: str) -> OrderedGroups:
        """Add each row's zero-based index within its group."""
        return self.sum_before(name, lit(1))

    def index_from_end(self, name: str) -> OrderedGroups:
        """Add the number of following rows in each row's group."""
        return self._scan(name, lit(1), count("*"), F.sum, _null_safe_add, desc)

    def sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value`` over the group's preceding rows; 0 for the first row."""
        return self._scan(name, value, F.sum(value), F.sum, _null_safe_add)

    def last_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among the group's preceding rows; null if there is none."""
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._scan(
            name, value, last_in_slice, partial(last, ignorenulls=True), coalesce
        )

    def _scan(
        self,
        name: str,
        value: Column,
        slice_summary: Column,
        agg_func: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> OrderedGroups:
        """Aggregate the slice's preceding values and the preceding slices' summaries, then ``combine`` the two."""
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        local_agg = agg_func(value).over(
            preceding.partitionBy(*self.keys, "_slice").orderBy(
                *map(direction, self.order)
            )
        )
        if self.slices <= 1:
            return self.with_column(name, combine(local_agg, lit(None)))

        prefix_agg = agg_func(col("_summary")).over(
            preceding.partitionBy(*self.keys).orderBy(direction("_slice"))
        )
        group_key = struct(*self.keys).alias("_group")
        # At most one group spans each slice boundary, so the result has fewer than `self.slices` rows.
        slice_prefixes = (
            (self.sliced if self.edges is None else self.edges)
            .groupBy(*self.keys, "_slice")
            .agg(slice_summary.alias("_summary"))
            .select("_slice", group_key, prefix_agg.alias("_carried"))
            .where(col("_carried").isNotNull())
        )
        return self._extend(
            lambda df: df.select("*", group_key)
            .join(broadcast(slice_prefixes), ["_slice", "_group"], "left")
            .withColumn(name, combine(local_agg, col("_carried")))
            .drop("_group", "_carried")
        )

    def _extend(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return replace(
            self,
            sliced=transform(self.sliced),
            edges=None if self.edges is None else transform(self.edges),
        )


def _get_boundary_groups(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each slice's first and last group."""
    keyed = sliced.withColumn("_group", struct(*keys))
    slice_bounds = keyed.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    boundary_keys = slice_bounds.select("_slice", explode("_ends").alias("_group"))
    return keyed.join(broadcast(boundary_keys), ["_slice", "_group"], "left_semi").drop(
        "_group"
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return zero_if_null(near) + zero_if_null(far)
