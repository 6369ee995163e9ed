"""Incremental processing state: track what earlier runs processed and select the input for the current run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, xxhash64

from tradeloom.operators.joins import is_small, lookup, prefilter, union_all, anti_join
from tradeloom.scratch import stage_as_parquet
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.outputs import Run
from tradeloom.sources.tables import Tables

OUTBOX = "outbox"
CLAIMS_LEDGER = Ledger("claimed_messages", ["message_id"])

_FILE_CLAIMS_TABLE = "claimed_files"
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size)"
_SEQUENCE_LEDGER = Ledger(
    OUTBOX,
    ["backend_id"],
    lambda outbox: outbox.groupBy("backend_id").agg(
        F.max("sequence_no").alias("sequence_no")
    ),
)


def claim_messages(
    run: Run, tables: Tables, messages: DataFrame, share: Column | None = None
) -> Tables:
    """Claim unclaimed ``messages``, optionally filtered by ``share``, and return ``tables`` with them as the inbox.

    The claim is persisted first, so a restart processes the same messages even if more have arrived since.
    """
    if run.keeps(CLAIMS_LEDGER.table):
        return tables.using(
            inbox_messages=lookup(
                messages, run.read(CLAIMS_LEDGER.table), ["message_id"], "left_semi"
            )
        )
    messages = messages if share is None else messages.where(share)
    previous_claims = CLAIMS_LEDGER.earlier(run, messages)
    if previous_claims is not None:
        messages = anti_join(
            messages,
            prefilter(previous_claims, messages, ["message_id"]),
            ["message_id"],
        )
    run.write(CLAIMS_LEDGER.table, messages.select("message_id"))
    return tables.using(inbox_messages=messages)


def claim_files(run: Run, *sources: DataFrame | None) -> list[DataFrame]:
    """Claim the new files of each non-``None`` source and return their rows. Previously claimed files aren't opened.

    Use this for rows without an id. Rewritten files count as new, as do all rows of a table that isn't file-backed.
    The claim is persisted first, so a restart defers any files that have arrived since to the next run.
    """
    tables = [(df, len(df._jdf.inputFiles()) > 0) for df in sources if df is not None]
    if run.keeps(_FILE_CLAIMS_TABLE):
        file_filter = _is_claimed_file(run.read(_FILE_CLAIMS_TABLE))
    else:
        previous_claims = run.earlier(_FILE_CLAIMS_TABLE)
        file_filter = (
            lit(True) if previous_claims is None else ~_is_claimed_file(previous_claims)
        )
        fingerprints = (
            df.where(file_filter).selectExpr(f"{_FILE_FINGERPRINT_EXPR} AS stamp")
            for df, is_file_backed in tables
            if is_file_backed
        )
        run.write(
            _FILE_CLAIMS_TABLE,
            union_all(
                run.output.spark.range(0).toDF("stamp"), *fingerprints
            ).distinct(),
        )
    return [
        df.where(file_filter) if is_file_backed else df for df, is_file_backed in tables
    ]


def claim_listed_files(run: Run, files: DataFrame) -> DataFrame:
    """Claim new files from a listing of mounted files, like ``claim_files``. A join allows any number of claims."""
    fingerprinted_files = files.withColumn(
        "stamp", xxhash64(concat(lit("file:"), "path"), "modificationTime", "length")
    )
    claims = run.write(
        _FILE_CLAIMS_TABLE,
        anti_join(
            fingerprinted_files.select("stamp"),
            run.earlier(_FILE_CLAIMS_TABLE),
            ["stamp"],
        ),
    )
    return stage_as_parquet(
        lookup(fingerprinted_files, claims, ["stamp"], "left_semi").drop("stamp")
    )


def filter_tables_by_keys(
    tables: Tables, get_referenced_keys: Callable[[], DataFrame], **key_columns: str
) -> Tables:
    """Prefilter each table named in ``key_columns`` to the keys returned by ``get_referenced_keys``.

    This avoids shuffling an entire catalogue or ledger for a few messages. There is no benefit when the inbox is
    large or the table is small, so the table is then left unchanged.
    """
    large_table_keys = {
        name: key
        for name, key in key_columns.items()
        if not is_small(getattr(tables, name))
    }
    if not large_table_keys or not is_small(tables.inbox_messages):
        return tables
    referenced_keys = stage_as_parquet(
        get_referenced_keys().select(sorted(set(large_table_keys.values()))).distinct()
    )
    return tables.using(
        **{
            name: prefilter(getattr(tables, name), referenced_keys, [key])
            for name, key in large_table_keys.items()
        }
    )


def get_last_sequence_numbers(run: Run) -> DataFrame | None:
    """Return the ``last_number`` used per backend. All jobs in an output directory share each backend's sequence."""
    outboxes = [
        _SEQUENCE_LEDGER.earlier(run),
        *map(_SEQUENCE_LEDGER.read, run.output.other_jobs(OUTBOX)),
    ]
    sequence_numbers = union_all(
        *(
            outbox.select("backend_id", "sequence_no")
            for outbox in outboxes
            if outbox is not None
        )
    )
    return (
        None
        if sequence_numbers is None
        else stage_as_parquet(
            _SEQUENCE_LEDGER.fold(sequence_numbers).withColumnRenamed(
                "sequence_no", "last_number"
            )
        )
    )


def _is_claimed_file(claims: DataFrame) -> Column:
    """Build a predicate that Spark pushes down to file listing. Like the listing, it holds one entry per file."""
    fingerprints = ", ".join(
        f"{fingerprint}L"
        for fingerprint in claims.select("stamp").toArrow()["stamp"].to_pylist()
    )
    return (
        expr(f"{_FILE_FINGERPRINT_EXPR} IN ({fingerprints})")
        if fingerprints
        else lit(False)
    )
