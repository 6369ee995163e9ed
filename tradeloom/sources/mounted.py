"""List and read large numbers of small files on the executors, from a directory mounted on all of them.

Spark's file sources keep the entire file index in a single process and scan it for every query plan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, zeroifnull

from tradeloom.operators.joins import union_all
from tradeloom.scratch import get_filesystem_and_path, stage_as_parquet

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modificationTime": pa.timestamp("us", "UTC"),
    }
)
_ENTRY_SPARK_SCHEMA = (
    "path string, is_folder boolean, length bigint, modificationTime timestamp"
)
_MAX_LENGTH_CONF_KEY = "spark.sql.sources.binaryFile.maxLength"
_FILES_PER_TASK = 20_000
_BYTES_PER_TASK = 64 << 20


def is_mounted(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` is accessible through the OS filesystem, without a Hadoop connector."""
    filesystem, _ = get_filesystem_and_path(spark, directory)
    return filesystem.getUri().getScheme() == "file"


def list_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modificationTime`` of files ending in ``suffix``.

    As with Spark's built-in readers, ``directory`` may be a glob pattern, and hidden and empty files are skipped.
    """
    filesystem, pattern = get_filesystem_and_path(spark, directory)
    root_paths = [
        status.getPath().toUri().getPath()
        for status in filesystem.globStatus(pattern) or []
    ]
    if not root_paths:
        raise FileNotFoundError(f"Path does not exist: {directory}")
    directories_df = spark.range(1).select(explode(lit(root_paths)).alias("path"))
    listings = []
    while not directories_df.isEmpty():
        listings.append(
            stage_as_parquet(
                _list_entries(
                    directories_df.repartition(spark.sparkContext.defaultParallelism)
                )
            )
        )
        directories_df = listings[-1].where("is_folder").select("path")
    files_df = (
        union_all(*listings).where("NOT is_folder AND length > 0").drop("is_folder")
    )
    return files_df.where(col("path").endswith(suffix))


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column to a file listing. Files are read lazily, only when that column is used."""
    spark = files_df.sparkSession
    max_length = int(spark.conf.get(_MAX_LENGTH_CONF_KEY))

    def read_file(path: str) -> bytes:
        with open(path, "rb", buffering=0) as file:
            if os.fstat(file.fileno()).st_size > max_length:
                raise ValueError(
                    f"{path} is longer than {_MAX_LENGTH_CONF_KEY} allows."
                )
            return file.read()

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    num_files, total_bytes = files_df.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    num_partitions = max(
        num_files // _FILES_PER_TASK + 1,
        total_bytes // _BYTES_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    return files_df.repartition(num_partitions, "path").withColumn(
        "content", read_content("path")
    )


def _list_entries(directories_df: DataFrame) -> DataFrame:
    """List the direct children of each ``path``, streaming to support any directory size. A file yields itself."""

    def is_hidden(name: str) -> bool:
        return (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def iter_entries(directory: str) -> Iterator[dict]:
        entries = [(directory, False)]
        if not os.path.isfile(directory):
            entries = (
                (entry.path, entry.is_dir())
                for entry in os.scandir(directory)
                if not is_hidden(entry.name)
            )
        for path, is_dir in entries:
            # An uploaded file may be renamed while its directory is being listed.
            with suppress(FileNotFoundError):
                status = os.stat(path)
                yield dict(
                    zip(
                        _ENTRY_ARROW_SCHEMA.names,
                        (
                            path,
                            is_dir,
                            status.st_size,
                            status.st_mtime_ns // 10**6 * 1000,
                        ),
                    )
                )

    def scan_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for directory in batch["path"].to_pylist()
            for row in iter_entries(directory)
        )
        while chunk := list(islice(rows, _FILES_PER_TASK)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_ARROW_SCHEMA)

    return directories_df.mapInArrow(scan_directories, _ENTRY_SPARK_SCHEMA)
