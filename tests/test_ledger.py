"""Test that ledger lookups return all prior rows for their keys and that read volume stays bounded across runs."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import values
from tradeloom.sources import ledger
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.outputs import JobOutput


def test_read_volume_stays_bounded_over_thirty_runs(spark, out, monkeypatch):
    monkeypatch.setattr(ledger, "RUNS_PER_SEGMENT", 3)
    monkeypatch.setattr(ledger, "ROWS_PER_BUCKET", 100)
    seen_ledger = Ledger("seen", ["id"])
    output = JobOutput(spark, out, "job")
    rows_read = {}
    for run_id in range(1, 31):
        with output.run(run_id) as run:
            history_df = seen_ledger.earlier(run, spark.range(100, 101))
            if run_id % 9 == 3:
                assert values(history_df.where(col("id") == 100), "run_id") == list(
                    range(1, run_id)
                )
                rows_read[run_id] = history_df.count()
            batch_df = spark.range(100 * run_id, 100 * run_id + 100, numPartitions=1)
            run.write("seen", batch_df.selectExpr("if(id % 100 = 0, 100, id) AS id"))
    assert rows_read[3] == 200 and max(rows_read.values()) <= 3 * rows_read[3]
    assert seen_ledger.read(output).count() == 3000
    assert seen_ledger.read(output, before=5).count() == 400
