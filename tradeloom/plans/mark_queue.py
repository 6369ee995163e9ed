"""Per-store queues of change marks, with one version per feed run.

Each run writes its new ``marks`` once, regardless of how many stores subscribe to their region, and records the
dequeued keys in ``cleared``. Versions are reconstructed on read, so a run's write volume is proportional to its own
input and output. The remaining marks are compacted into a new ``queue_base`` snapshot only once at least half of
the stored marks have been cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradeloom.operators.feed import QUEUE_COLUMNS, QUEUE_KEY
from tradeloom.operators.joins import lookup, broadcast_if_small, union_all
from tradeloom.operators.master import get_subscriptions
from tradeloom.sources.outputs import JobOutput, Run

RUNS_PER_REVIEW = 8


def enqueue(run: Run, marks: DataFrame, storefronts: DataFrame) -> None:
    """Asynchronously write new regional ``marks`` and the stores' current region subscriptions."""
    run.write_alongside("marks", marks)
    run.write_alongside("subscriptions", get_subscriptions(storefronts))


def commit_dequeue(run: Run, sent_rows: DataFrame) -> None:
    """Commit this run's queue version, removing the marks for ``sent_rows`` from each store's queue."""
    run.wait()
    run.write("cleared", sent_rows.select(QUEUE_KEY))
    output, before = run.output, run.run_id + 1
    runs_since_base = len(
        output.runs("cleared", before, _get_latest_base_run(output, before))
    )
    if runs_since_base and runs_since_base % RUNS_PER_REVIEW == 0:
        remaining_marks = read_version(output, run.run_id)
        if 2 * remaining_marks.count() <= _read_enqueued_marks(output, before).count():
            run.write("queue_base", remaining_marks)


def read_version(output: JobOutput, run_id: int) -> DataFrame | None:
    """Return each store's queued marks as of ``run_id``, or ``None`` if there are no runs up to that id."""
    before = run_id + 1
    marks = _read_enqueued_marks(output, before)
    cleared_keys = output.read("cleared", before, _get_latest_base_run(output, before))
    if cleared_keys is not None:
        last_sent = cleared_keys.groupBy(QUEUE_KEY).agg(
            F.max("run_id").alias("last_sent")
        )
        marks = lookup(
            marks, broadcast_if_small(last_sent, bounded_by=cleared_keys), QUEUE_KEY
        )
        marks = marks.where(
            col("last_sent").isNull() | (col("last_sent") < col("run_id"))
        )
    return None if marks is None else marks.select(QUEUE_COLUMNS)


def _get_latest_base_run(output: JobOutput, before: int) -> int | None:
    return max(output.runs("queue_base", before), default=None)


def _read_enqueued_marks(output: JobOutput, before: int) -> DataFrame | None:
    """Read the latest base snapshot and each store's marks enqueued since, with their ``run_id``."""
    base_run_id = _get_latest_base_run(output, before)
    marks = output.read("marks", before, base_run_id)
    if marks is not None:
        marks = marks.join(
            broadcast_if_small(output.read("subscriptions", before, base_run_id)),
            ["run_id", "region"],
        )
    return union_all(
        marks,
        (
            None
            if base_run_id is None
            else output.read("queue_base", before, base_run_id - 1)
        ),
    )
