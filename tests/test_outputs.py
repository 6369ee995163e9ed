from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import make_df, values
from tradeloom.scratch import stage_as_parquet
from tradeloom.sources.outputs import JobOutput, RunOrderError


@pytest.fixture
def output(spark, out) -> JobOutput:
    return JobOutput(spark, out, "job")


def write(output: JobOutput, run_id: int, *rows, replace: bool = False):
    with output.run(run_id, replace) as run:
        run.write("table", make_df(output.spark, "key string, value int", rows))
    return run


def test_table_supports_append_snapshot_and_upsert_reads(output):
    assert output.read("table") is None
    write(output, 9, ("a", 1), ("b", 1))
    run = write(output, 10, ("a", 2))

    assert values(output.read("table")) == [("a", 1, 9), ("a", 2, 10), ("b", 1, 9)]
    assert values(output.latest("table")) == [("a", 2)]
    assert values(output.current("table", ["key"])) == [("a", 2), ("b", 1)]
    assert values(run.previous("table")) == [("a", 1), ("b", 1)]


def test_restart_preserves_committed_tables_unless_replace_is_set(output):
    write(output, 1, ("a", 1))
    assert values(write(output, 1, ("a", 2)).read("table")) == [("a", 1)]
    assert values(write(output, 1, replace=True).read("table")) == []


def test_restart_does_not_recompute_committed_tables(output):
    write(output, 1, ("a", 1))
    with output.run(1) as run:
        assert values(run.produce("table", pytest.fail)) == [("a", 1)]


def write_partial_file(output: JobOutput) -> Path:
    """Write a dummy truncated Parquet file to run 1's output path to simulate a crash during commit."""
    partial_file = Path(output.path("table", 1)) / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    return partial_file


def test_uncommitted_tables_are_ignored_and_rewritten(output):
    with pytest.raises(InterruptedError), output.run(1):
        write_partial_file(output)
        raise InterruptedError
    assert output.read("table") is None
    assert values(write(output, 1, ("a", 1)).read("table")) == [("a", 1)]


def test_run_does_not_overwrite_externally_written_files(output):
    external_file = write_partial_file(output)
    for _ in range(2):
        with pytest.raises(RunOrderError, match="never started"):
            write(output, 1)
    assert external_file.exists()


def test_run_cleans_up_only_its_own_staged_tables(spark, output):
    external_df = stage_as_parquet(spark.range(1))
    with output.run(1) as run:
        [staged_file] = (
            run.alongside(lambda: stage_as_parquet(spark.range(0, 1, 1, 1)))
            .result()
            .inputFiles()
        )
    assert not Path(staged_file.removeprefix("file:")).exists()
    assert external_df.count() == 1


def test_runs_must_finish_in_order(output):
    with pytest.raises(ZeroDivisionError), output.run(5) as run:
        run.alongside(lambda: 1 / 0)
    with pytest.raises(RunOrderError, match="Run 5 of job is unfinished"):
        write(output, 6)
    write(output, 5)
    with pytest.raises(RunOrderError, match="would come before run 5"):
        write(output, 4)
