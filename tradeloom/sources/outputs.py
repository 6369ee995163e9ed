"""Job output tables, stored as plain Parquet under ``OUTPUT/JOB/TABLE/run_id=N``.

A run writes only its own partitions and reads only those of earlier runs. Restarting with the same id is
idempotent: committed tables are reused and the rest are written, so nothing is published twice. A stream
uses its micro-batch ids as run ids, which gives the same guarantee when a batch is replayed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tradeloom.operators.joins import last_per_key
from tradeloom.scratch import get_filesystem_and_path, staging_area

_MAX_CONCURRENT_STEPS = 16

log = logging.getLogger(__name__)


class RunOrderError(RuntimeError):
    """Raised when a run would depend on incomplete output, or change output that later runs depend on."""


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster has them disabled."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class JobOutput:
    """The output tables of ``job``, stored under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str, job: str) -> None:
        self.spark = spark
        self.root = str(output_dir).rstrip("/")
        self.job = job
        self.folder = f"{self.root}/{job}"
        self.schemas: dict[str, StructType] = {}

    def runs(
        self, table: str, before: int | None = None, after: int | None = None
    ) -> list[int]:
        """Return the sorted ids of the runs that have committed ``table``. Both bounds are exclusive."""
        success_markers = self.glob(f"{self.folder}/{table}/run_id=*/_SUCCESS")
        ids = sorted(
            int(parts[-2].removeprefix("run_id=")) for parts in success_markers
        )
        return [
            run_id
            for run_id in ids
            if (before is None or run_id < before) and (after is None or run_id > after)
        ]

    def run_ids(self, state: str) -> set[int]:
        """Return the ids of the runs with a marker for ``state`` (``started`` or ``finished``)."""
        return {
            int(parts[-1].split(".")[0])
            for parts in self.glob(f"{self.folder}/_runs/*.{state}")
        }

    def has(self, table: str, run_id: int) -> bool:
        """Return whether the given run has committed ``table``."""
        filesystem, marker = get_filesystem_and_path(
            self.spark, f"{self.path(table, run_id)}/_SUCCESS"
        )
        return filesystem.exists(marker)

    def read(
        self, table: str, before: int | None = None, after: int | None = None
    ) -> DataFrame | None:
        """Read an append-only table across runs, including ``run_id``. Return ``None`` if no run wrote it."""
        return self._read_runs(table, self.runs(table, before, after))

    def latest(self, table: str, before: int | None = None) -> DataFrame | None:
        """Return the latest version of a versioned table, or ``None`` if no run wrote it."""
        df = self._read_runs(table, self.runs(table, before)[-1:])
        return None if df is None else df.drop("run_id")

    def current(self, table: str, keys: Sequence[str]) -> DataFrame | None:
        """Return the latest row per key of an upserted table, or ``None`` if no run wrote it."""
        if len(self.runs(table)) <= 1:
            return self.latest(table)
        return last_per_key(self.read(table), keys, ["run_id"]).drop("run_id")

    def other_jobs(self, table: str) -> list[JobOutput]:
        """Return the other jobs in the same output directory that have a table with this name."""
        jobs = {parts[-2] for parts in self.glob(f"{self.root}/*/{table}")} - {self.job}
        return [JobOutput(self.spark, self.root, job) for job in sorted(jobs)]

    def path(self, table: str, run_id: int) -> str:
        """Return the path of a run's partition of ``table``."""
        return f"{self.folder}/{table}/run_id={run_id:d}"

    def reader(self, table: str) -> DataFrameReader:
        """Return a reader that skips schema inference if this instance cached the table's schema on write."""
        return (
            self.spark.read.schema(self.schemas[table])
            if table in self.schemas
            else self.spark.read
        )

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the paths matching a glob pattern, each split into its components."""
        filesystem, path = get_filesystem_and_path(self.spark, pattern)
        return [
            status.getPath().toString().split("/")
            for status in filesystem.globStatus(path) or []
        ]

    @contextmanager
    def run(self, run_id: int, replace: bool = False) -> Iterator[Run]:
        """Start or restart a run, and mark it finished when the block exits without an error.

        Run ids must increase, and an interrupted run must finish before the next one starts. With
        ``replace``, a restart overwrites all of the run's tables instead of reusing the committed ones.
        """
        self._check_order(run_id)
        restarted = not self._mark(run_id, "started")
        with staging_area(self.spark), ThreadPoolExecutor(
            _MAX_CONCURRENT_STEPS
        ) as pool:
            run = Run(self, run_id, restarted, replace, pool)
            yield run
            run.wait()
        self._mark(run_id, "finished")

    def _check_order(self, run_id: int) -> None:
        if run_id < 0:
            raise ValueError(f"A run id can't be negative: {run_id}")
        started_ids = self.run_ids("started")
        unfinished_ids = started_ids - self.run_ids("finished") - {run_id}
        if unfinished_ids:
            raise RunOrderError(
                f"Run {min(unfinished_ids)} of {self.job} is unfinished; restart it first."
            )
        if run_id in started_ids:
            return
        if run_id < max(started_ids, default=0):
            raise RunOrderError(
                f"Run {run_id} of {self.job} would come before run {max(started_ids)}."
            )
        if self.glob(self.path("*", run_id)):
            raise RunOrderError(
                f"{self.folder} holds files for run {run_id}, which was never started there."
            )

    def _read_runs(self, table: str, run_ids: Sequence[int]) -> DataFrame | None:
        if not run_ids:
            return None
        reader = self.reader(table).option("basePath", f"{self.folder}/{table}")
        return reader.parquet(*(self.path(table, run_id) for run_id in run_ids))

    def _mark(self, run_id: int, state: str) -> bool:
        """Create the marker file for a run's state. Return ``False`` if it already exists."""
        filesystem, path = get_filesystem_and_path(
            self.spark, f"{self.folder}/_runs/{run_id:d}.{state}"
        )
        return filesystem.createNewFile(path)


class Run:
    """One run of a job, or one micro-batch of a stream."""

    def __init__(
        self,
        output: JobOutput,
        run_id: int,
        restarted: bool,
        replace: bool,
        pool: ThreadPoolExecutor,
    ) -> None:
        self.output = output
        self.run_id = run_id
        self.restarted = restarted
        self._replace = replace
        self._pool = pool
        self._steps: list[Future] = []

    def keeps(self, table: str) -> bool:
        """Return whether an earlier attempt of this run committed ``table`` and this attempt should reuse it."""
        return (
            self.restarted and not self._replace and self.output.has(table, self.run_id)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Commit this run's partition of ``table``, unless it is reused (see ``keeps``), and read it back.

        Only files from an earlier attempt of the same run are ever overwritten.
        """
        path = self.output.path(table, self.run_id)
        if self.keeps(table):
            log.info("Keeping %s from an earlier attempt", path)
        else:
            writer_with_success_marker(df).parquet(
                path, "overwrite" if self.restarted else "error"
            )
            log.info("Wrote %s", path)
        self.output.schemas[table] = df.schema
        return self.read(table)

    def produce(self, table: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Build and ``write`` a DataFrame, skipping the build if a restart reuses the committed partition.

        Use this when building the plan is itself expensive, for example when it involves a checkpoint.
        """
        return self.write(table, self.read(table) if self.keeps(table) else build_df())

    def write_alongside(self, table: str, df: DataFrame) -> None:
        """Asynchronously ``write`` a table that no later step depends on."""
        self.alongside(lambda: self.write(table, df))

    def alongside(self, step: Callable[[], object]) -> Future:
        """Submit an independent step to the thread pool. The run waits for it before finishing."""
        future = self._pool.submit(
            copy_context().run, inheritable_thread_target(self.output.spark)(step)
        )
        self._steps.append(future)
        return future

    def wait(self) -> None:
        """Wait for the concurrent steps, re-raising the exception if one failed."""
        while self._steps:
            self._steps.pop(0).result()

    def read(self, table: str) -> DataFrame:
        """Read this run's partition of ``table``."""
        return self.output.reader(table).parquet(self.output.path(table, self.run_id))

    def earlier(self, table: str) -> DataFrame | None:
        """Return the rows that all earlier runs wrote to ``table``, with their ``run_id``, or ``None``."""
        return self.output.read(table, before=self.run_id)

    def previous(self, table: str) -> DataFrame | None:
        """Return the latest version of ``table`` before this run, or ``None``."""
        return self.output.latest(table, before=self.run_id)
