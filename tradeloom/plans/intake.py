"""Data ingestion and validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tradeloom.operators import call_reports, quality
from tradeloom.operators.joins import broadcast_if_small, anti_join
from tradeloom.plans.bookkeeping import claim_files, claim_listed_files
from tradeloom.scratch import stage_as_parquet
from tradeloom.sources import mounted
from tradeloom.sources.drop_folder import (
    SUFFIX,
    coalesce_file_splits,
    list_message_files,
    read_message_files,
)
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.messages import read_order_messages, read_payment_messages
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.responses import classify_responses
from tradeloom.sources.tables import Tables

_MASTER_TABLES = (
    "products",
    "partners",
    "pricelists",
    "price_cache",
    "warehouse_stock",
    "stock_marks",
)
_LOADED_MESSAGES_LEDGER = Ledger(
    "messages", ["message_id"], lambda messages: messages.select("message_id")
)
_READERS = {"ORDER": read_order_messages, "PAYMENT": read_payment_messages}


def ingest_message_files(
    spark: SparkSession, drop_dir: str, output_dir: str, run_id: int
) -> Run:
    """Append new files from the drop folder to ``messages``, leaving the folder unmodified.

    An ingested file is read again only if it has been rewritten, and even then its message is not duplicated.
    """
    with JobOutput(spark, output_dir, "message_files").run(run_id) as run:
        messages = read_message_files(_claim_drop_files(run, str(drop_dir)))
        loaded_ids = _LOADED_MESSAGES_LEDGER.earlier(run, messages)
        if loaded_ids is not None:
            loaded_ids = broadcast_if_small(
                stage_as_parquet(
                    messages.select("message_id")
                    .join(loaded_ids, "message_id", "left_semi")
                    .distinct()
                )
            )
        run.write("messages", anti_join(messages, loaded_ids, ["message_id"]))
    return run


def report_failed_calls(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int
) -> Run:
    """Write the storefront calls that have never succeeded, with their latest error message, to ``failed_calls``."""
    with JobOutput(spark, output_dir, "call_errors").run(run_id) as run:
        run.write(
            "failed_calls",
            call_reports.find_failed_calls(
                classify_responses(Tables(spark, input_dir).api_responses)
            ),
        )
    return run


def parse_messages(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int, message_type: str
) -> Run:
    """Parse order or payment messages into typed ``rows`` and write malformed records' raw text to ``quarantine``."""
    parsed = _READERS[message_type](
        Tables(spark, input_dir).inbox_messages.select("message_id", "type", "body")
    )
    with JobOutput(spark, output_dir, f"{message_type.lower()}_rows").run(
        run_id
    ) as run:
        rows = run.write(
            "rows",
            parsed.withColumn("raw_record", when(col("malformed"), col("raw_record"))),
        )
        run.write(
            "quarantine",
            rows.where("malformed").select("message_id", "row_idx", "raw_record"),
        )
    return run


def load_master_data(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int
) -> Run:
    """Validate the master table schemas, then write data quality violations to ``findings``, plus a ``summary``."""
    tables = Tables(spark, input_dir)
    tables.verify(*_MASTER_TABLES)
    checks = quality.build_master_data_checks(tables)
    with JobOutput(spark, output_dir, "master_data").run(run_id) as run:
        violations = run.write("findings", quality.get_violations(checks))
        run.write("summary", quality.summarize_checks(checks, violations, tables))
    return run


def _claim_drop_files(run: Run, drop_dir: str) -> DataFrame:
    """Claim this run's files. Mounted directories are listed on executors; other storage uses Spark's file source."""
    spark = run.output.spark
    if mounted.is_mounted(spark, drop_dir):
        return mounted.with_content(
            claim_listed_files(run, mounted.list_files(spark, drop_dir, SUFFIX))
        )
    return coalesce_file_splits(*claim_files(run, list_message_files(spark, drop_dir)))
