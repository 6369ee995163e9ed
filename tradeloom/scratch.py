"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")
_staged_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="tradeloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/tradeloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, *partition_by: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, so that downstream plans have accurate size statistics.

    A checkpoint inherits its plan's size estimate, which multiplies with every join and is therefore unusable for
    broadcast decisions. Filters on the ``partition_by`` columns benefit from partition pruning.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    _staged_paths.get([]).append(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_path_by_df[staged_df] = path
    return staged_df


def discard(df: DataFrame) -> None:
    """Delete the files of a ``stage_as_parquet`` result, which must not be read again. No-op for other DataFrames."""
    if df in _staged_path_by_df:
        _delete_path(df.sparkSession, _staged_path_by_df.pop(df))


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged within the block so that they don't accumulate in a long-running stream."""
    token = _staged_paths.set([])
    try:
        yield
    finally:
        for location in _staged_paths.get():
            _delete_path(spark, location)
        _staged_paths.reset(token)


def _delete_path(spark: SparkSession, location: str) -> None:
    filesystem, path = get_filesystem_and_path(spark, location)
    filesystem.delete(path, True)
