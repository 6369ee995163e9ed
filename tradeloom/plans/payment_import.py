"""Payment message import jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import payments
from tradeloom.plans.bookkeeping import claim_messages, filter_tables_by_keys
from tradeloom.settings import PaymentSettings
from tradeloom.sources.messages import read_payment_messages
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables


def import_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: PaymentSettings = PaymentSettings(),
) -> Run:
    """Create one payment per order in each new payment message.

    See ``run_payments`` for the output tables.
    """
    with JobOutput(spark, output_dir, "payments").run(run_id) as run:
        run_payments(run, _claim_payments(run, Tables(spark, input_dir)), settings)
    return run


def import_last_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: PaymentSettings = PaymentSettings(),
) -> Run:
    """Write ``payments`` for only the last order in each new message, to reconcile with accounts kept that way."""
    with JobOutput(spark, output_dir, "last_order_payments").run(run_id) as run:
        outcomes = payment_outcomes(_claim_payments(run, Tables(spark, input_dir)))
        run.write(
            "payments",
            payments.build_payments(
                payments.keep_last_order_per_message(outcomes), settings
            ),
        )
    return run


def run_payments(run: Run, tables: Tables, settings: PaymentSettings) -> DataFrame:
    """Write the inbox's ``payment_outcomes``, split them into ``payments`` and ``payment_rejects``, and return them."""
    outcomes = run.write("payment_outcomes", payment_outcomes(tables))
    run.write_alongside(
        "payments", payments.build_payments(payments.filter_created(outcomes), settings)
    )
    run.write_alongside("payment_rejects", payments.payment_rejects(outcomes))
    return outcomes


def payment_outcomes(tables: Tables) -> DataFrame:
    """Return every payment in the inbox with its status, customer, currency and amount."""
    payment_rows = read_payment_messages(tables.inbox_messages)
    tables = filter_tables_by_keys(
        tables, lambda: payment_rows.withColumnRenamed("account", "ref"), partners="ref"
    )
    return payments.get_payment_outcomes(
        payment_rows, tables.partners, tables.master_records
    )


def _claim_payments(run: Run, tables: Tables) -> Tables:
    return claim_messages(
        run, tables, tables.inbox_messages.where(col("type") == "PAYMENT")
    )
