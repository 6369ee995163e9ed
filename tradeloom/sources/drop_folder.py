"""Read Latin-1 message files from a drop folder laid out as ``DROP/TYPE/MESSAGE_ID.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, regexp_extract

ENCODING = "ISO-8859-1"
SUFFIX = ".csv"
_SPLITS_PER_TASK = 16
_PATH_PATTERN = r"/([A-Z]+)/(-?[0-9]+)\.csv\z"


def list_message_files(spark: SparkSession, drop_dir: str) -> DataFrame:
    """List the CSV files in a drop folder. File contents are read lazily."""
    return spark.read.load(
        str(drop_dir),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{SUFFIX}",
    )


def coalesce_file_splits(files: DataFrame) -> DataFrame:
    """Coalesce input partitions so that each task reads more small files.

    Spark estimates an open cost of several megabytes per file, which would limit each task to a few dozen messages.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(
        max(files.rdd.getNumPartitions() // _SPLITS_PER_TASK, parallelism)
    )


def read_message_files(files: DataFrame) -> DataFrame:
    """Read each file as one message, preserving line endings and quotes. Skip paths that don't match the layout."""
    messages = files.select(
        regexp_extract("path", _PATH_PATTERN, 2).try_cast("long").alias("message_id"),
        regexp_extract("path", _PATH_PATTERN, 1).alias("type"),
        col("length").alias("byte_count"),
        decode("content", ENCODING).alias("body"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
    )
    return messages.where(col("message_id").isNotNull())
