"""Context managers that limit a multi-step operator's disk usage to what its current step needs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from tradeloom.scratch import staging_area

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPARTITION_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files once its table is staged, and delete the staged tables on exit.

    Use ``checkpoint`` for any result that must outlive the context.
    """
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"), staging_area(spark):
        yield


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle when both sides are co-partitioned on a subset of the join keys."""
    return _temporary_conf(spark, _COPARTITION_ALL_KEYS_SETTING, "false")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
