"""Batch job that processes all inbox message types."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import inbox
from tradeloom.operators.joins import union_all
from tradeloom.operators.orders import ACCEPTED
from tradeloom.operators.payments import CREATED
from tradeloom.operators.sync import FAILED, SYNC_MODES
from tradeloom.plans.bookkeeping import claim_messages
from tradeloom.plans.order_import import run_orders
from tradeloom.plans.payment_import import run_payments
from tradeloom.plans.price_books import run_prices
from tradeloom.plans.stock_sync import run_sync
from tradeloom.scratch import checkpoint
from tradeloom.settings import Settings
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables


def process_inbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: Settings = Settings(),
) -> Run:
    """Route every new message through its flow. The flows are independent and run concurrently.

    Writes the output tables of all four flows, unrouted messages to ``quarantine``, and finally
    ``message_status``. Each message is claimed by exactly one run, so it has one status row across all runs.
    """
    status = col("status")
    with JobOutput(spark, output_dir, "inbox").run(run_id) as run:
        source_tables = Tables(spark, input_dir)
        tables = claim_messages(run, source_tables, source_tables.inbox_messages)
        # Checkpoint because each read of the claimed messages scans the whole inbox and all earlier runs' claims.
        envelopes = checkpoint(tables.inbox_messages.drop("body"))
        envelope_tables = tables.using(inbox_messages=envelopes)
        flows = [
            (
                run.alongside(lambda: run_orders(run, tables, settings.orders)),
                status == ACCEPTED,
            ),
            (
                run.alongside(lambda: run_payments(run, tables, settings.payments)),
                status == CREATED,
            ),
            (
                run.alongside(
                    lambda: run_prices(run, envelope_tables, settings.prices)
                ),
                status == "ok",
            ),
            (
                run.alongside(
                    lambda: run_sync(run, tables, SYNC_MODES, settings.sync, envelopes)
                ),
                status != FAILED,
            ),
        ]
        routed_messages = inbox.route_messages(
            tables.inbox_messages, tables.storefronts
        )
        run.write(
            "quarantine",
            routed_messages.where(col("flow") == inbox.UNROUTED).drop("flow"),
        )
        flow_results = union_all(
            *(
                inbox.to_verdicts(future.result(), is_success)
                for future, is_success in flows
            )
        )
        run.wait()
        run.write(
            "message_status",
            inbox.compute_message_states(
                inbox.route_messages(envelopes, tables.storefronts), flow_results
            ),
        )
    return run
