"""Helpers for starting streaming queries that process micro-batches as job runs."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, input_file_name, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tradeloom.scratch import checkpoint
from tradeloom.sources.outputs import JobOutput, Run

RUNS_PER_BATCH = 1000


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a stream. Neither setting affects the results for the pending files.

    With an ``interval`` such as ``"1 minute"``, the stream runs indefinitely; otherwise it stops after processing
    all available input.
    """

    interval: str | None = None
    max_files_per_batch: int | None = None


@dataclass(frozen=True)
class StreamHandle:
    """A running streaming query and its output tables."""

    query: StreamingQuery
    output: JobOutput

    def finish(self) -> JobOutput:
        """Wait for the query to terminate and return its output, or raise its error if it failed."""
        self.query.awaitTermination()
        return self.output


def start(
    stream_df: DataFrame,
    output: JobOutput,
    pace: Pace,
    handler: Callable[[Run, DataFrame], object],
) -> StreamHandle:
    """Call ``handler`` on each micro-batch of ``stream_df``, inside a run of ``output`` whose ID is the batch ID."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with output.run(batch_id) as run:
            handler(run, batch_df)

    return _start(stream_df, output, pace, on_batch)


def start_ordered_stream(
    stream_df: DataFrame,
    output: JobOutput,
    pace: Pace,
    key: str,
    handler: Callable[[Run, DataFrame, Column], object],
    read_once: bool = False,
) -> StreamHandle:
    """Like ``start``, but process rows in order of a unique ``key``, regardless of which files contain them.

    ``stream_df`` reads all pending files in one micro-batch. The batch is split into ascending key ranges, each
    roughly the size of ``max_files_per_batch`` files. For each range, ``handler`` receives the full batch and a
    filter selecting all rows up to that range's upper bound. Range ``n`` of micro-batch ``b`` has run ID
    ``b * RUNS_PER_BATCH + n``.

    Spark rereads all columns of a micro-batch's files each time the batch is used. ``read_once`` checkpoints the
    batch instead, which is worthwhile when ``stream_df`` selects only a subset of the data in those files.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_run_id, num_ranges = batch_id * RUNS_PER_BATCH, 1
        if pace.max_files_per_batch:
            num_files = batch_df.select(input_file_name()).distinct().count()
            num_ranges = min(
                math.ceil(num_files / pace.max_files_per_batch), RUNS_PER_BATCH
            )
        # A replay must cover every run started by the first attempt, even if the trigger config has since changed.
        num_ranges = max(
            num_ranges, 1, max(output.run_ids("started"), default=0) - first_run_id + 1
        )
        if read_once:
            batch_df = checkpoint(batch_df)
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        upper_bounds = (
            batch_df.agg(percentile_approx(key, quantiles)).first()[0]
            if quantiles
            else []
        )
        for range_index, key_filter in enumerate(
            [*(col(key) <= bound for bound in upper_bounds), lit(True)]
        ):
            with output.run(first_run_id + range_index) as run:
                handler(run, batch_df, key_filter)

    return _start(stream_df, output, pace, on_batch)


def _start(
    stream_df: DataFrame,
    output: JobOutput,
    pace: Pace,
    on_batch: Callable[[DataFrame, int], None],
) -> StreamHandle:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return StreamHandle(
        writer.start(checkpointLocation=f"{output.folder}/_checkpoint"), output
    )
