"""Key lookups on an append-only table without scanning the output of every run.

Every few runs, the recent runs are compacted into a segment that is hash-partitioned by key. An older segment is
merged into the next one once that is at least as large, so the number of segments is logarithmic. A lookup reads the
uncompacted runs and, from each segment, only the buckets that its keys hash to. Per-run files are never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tradeloom.operators.joins import union_all
from tradeloom.scratch import get_filesystem_and_path
from tradeloom.sources.outputs import JobOutput, Run, writer_with_success_marker

RUNS_PER_SEGMENT = 8
ROWS_PER_BUCKET = 100_000
_MAX_BUCKETS = 1 << 16


class Segment(NamedTuple):
    """Metadata for the compacted runs ``first`` through ``last``, encoded in the segment's directory name."""

    first: int
    last: int
    rows: int
    buckets: int
    path: str


@dataclass(frozen=True)
class Ledger:
    """An append-only output ``table`` that later runs query by ``keys``.

    ``fold`` is applied during compaction to rows that include their ``run_id``. It may drop columns and superseded
    rows that no lookup needs.
    """

    table: str
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def earlier(
        self, run: Run, lookup_keys: DataFrame | None = None
    ) -> DataFrame | None:
        """Compact if needed, then return rows from earlier runs, or ``None`` if there are no earlier runs.

        The result includes the rows matching ``lookup_keys`` but may also contain others.
        """
        self._compact(run)
        return self.read(run.output, lookup_keys, run.run_id)

    def read(
        self,
        output: JobOutput,
        lookup_keys: DataFrame | None = None,
        before: int | None = None,
    ) -> DataFrame | None:
        """Look up rows like ``earlier``, but from any job's output and without compacting."""
        segments = self._segments(output, before)
        uncompacted_df = output.read(
            self.table, before, after=segments[-1].last if segments else None
        )
        max_buckets = max((segment.buckets for segment in segments), default=1)
        bucket_ids = range(max_buckets)
        if lookup_keys is not None and max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in lookup_keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        paths = {
            f"{segment.path}/bucket={bucket % segment.buckets}"
            for segment in segments
            for bucket in bucket_ids
        }
        existing_paths = sorted(path for path in paths if _path_exists(output, path))
        if existing_paths:
            return union_all(
                output.spark.read.option("recursiveFileLookup", "true").parquet(
                    *existing_paths
                ),
                uncompacted_df,
            )
        if segments and uncompacted_df is None:
            return output.read(self.table, before, after=segments[-1].last - 1).limit(0)
        return uncompacted_df

    def _compact(self, run: Run) -> None:
        output = run.output
        segments = self._segments(run.output, run.run_id)
        last_compacted_run = segments[-1].last if segments else None
        uncompacted_runs = output.runs(self.table, run.run_id, last_compacted_run)
        if len(uncompacted_runs) < RUNS_PER_SEGMENT:
            return
        first_run = uncompacted_runs[0]
        merged_df = self.fold(output.read(self.table, run.run_id, last_compacted_run))
        row_count = merged_df.count()
        while segments and segments[-1].rows <= row_count:
            older_segment = segments.pop()
            first_run = older_segment.first
            row_count = row_count + older_segment.rows
            merged_df = self.fold(
                union_all(
                    merged_df,
                    output.spark.read.schema(merged_df.schema).parquet(
                        older_segment.path
                    ),
                )
            )
        num_buckets = min(
            1 << (row_count // ROWS_PER_BUCKET).bit_length(), _MAX_BUCKETS
        )
        path = f"{self._folder(output)}/{first_run}-{uncompacted_runs[-1]}-{row_count}-{num_buckets}-{uuid.uuid4().hex}"
        bucketed_df = merged_df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer_with_success_marker(bucketed_df).partitionBy("bucket").parquet(path)

    def _segments(self, output: JobOutput, before: int | None) -> list[Segment]:
        """Return the committed segments that have not been merged into a later one, oldest first."""
        names = (
            parts[-2] for parts in output.glob(f"{self._folder(output)}/*/_SUCCESS")
        )
        committed_segments = [
            Segment(*map(int, name.split("-")[:4]), f"{self._folder(output)}/{name}")
            for name in names
        ]
        active_segments: list[Segment] = []
        for segment in sorted(committed_segments, key=lambda s: s.last, reverse=True):
            if before is None or segment.last < before:
                active_segments.insert(0, segment)
                before = segment.first
        return active_segments

    def _folder(self, output: JobOutput) -> str:
        return f"{output.folder}/compacted/{self.table}"

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))


def _path_exists(output: JobOutput, location: str) -> bool:
    filesystem, path = get_filesystem_and_path(output.spark, location)
    return filesystem.exists(path)
