"""The command line: run a batch job, start a stream, or compute a query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tradeloom.models import demand, late_delivery, prices
from tradeloom.operators.sync import CHANGED, FULL
from tradeloom.plans import (
    history,
    inbox,
    intake,
    order_import,
    order_repair,
    payment_import,
    price_books,
    stock_feed,
    stock_sync,
    sync_follow_up,
)
from tradeloom.queries.registry import QUERIES
from tradeloom.session import build_session
from tradeloom.settings import Settings
from tradeloom.streaming import flows, monitors
from tradeloom.streaming.runner import Pace

JOBS: dict[str, Callable] = {
    "publish_stock_feed": stock_feed.publish_stock_feed,
    "publish_backlog": partial(stock_feed.publish_stock_feed, take_marks=False),
    "render_stock_feed": stock_feed.render_stock_feed,
    "requeue_lost_changes": stock_feed.requeue_lost_changes,
    "sync_changed_stock": stock_sync.sync_changed_stock,
    "sync_all_stock": stock_sync.sync_all_stock,
    "sync_current_stock": sync_follow_up.sync_current_stock,
    "export_changed_audit": partial(sync_follow_up.export_audit_logs, mode=CHANGED),
    "export_full_audit": partial(sync_follow_up.export_audit_logs, mode=FULL),
    "review_batches": sync_follow_up.review_batches,
    "apply_stock_adjustments": sync_follow_up.apply_stock_adjustments,
    "publish_price_books": price_books.publish_price_books,
    "import_orders": order_import.import_orders,
    "import_whole_messages": order_import.import_whole_messages,
    "extend_address_book": order_import.extend_address_book,
    "export_order_documents": order_import.export_order_documents,
    "repair_rejected_orders": order_repair.repair_rejected_orders,
    "import_payments": payment_import.import_payments,
    "import_last_payments": payment_import.import_last_payments,
    "process_inbox": inbox.process_inbox,
    "ingest_message_files": intake.ingest_message_files,
    "parse_order_messages": partial(intake.parse_messages, message_type="ORDER"),
    "parse_payment_messages": partial(intake.parse_messages, message_type="PAYMENT"),
    "load_master_data": intake.load_master_data,
    "report_failed_calls": intake.report_failed_calls,
    "update_stock_history": history.update_stock_history,
    "summarize_marks": history.summarize_marks,
    "predict_late_delivery": late_delivery.predict_late_delivery,
    "forecast_product_demand": demand.forecast_product_demand,
    "estimate_cache_prices": prices.estimate_cache_prices,
}

STREAMS: dict[str, Callable] = {
    "stock_feed": flows.stream_stock_feed,
    "stock_sync": flows.stream_stock_sync,
    "price_requests": flows.stream_price_requests,
    "orders": flows.stream_orders,
    "payments": flows.stream_payments,
    "variant_snapshot": flows.stream_variant_snapshot,
    "mark_rates": monitors.stream_mark_rates,
    "change_bursts": monitors.stream_change_bursts,
    "api_failure_alerts": monitors.stream_api_failure_alerts,
    "order_payment_match": monitors.stream_order_payment_match,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        _print_catalogue()
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tradeloom").setLevel(logging.INFO)
        options.handler(build_session(), options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    run = job(
        spark,
        options.input,
        options.output,
        options.run_id,
        **_load_job_settings(job, options.settings),
    )
    print(f"Run {run.run_id} is in {run.output.folder}")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = STREAMS[options.name]
    trigger = Pace(options.interval, options.max_files)
    stream(
        spark,
        options.input,
        options.output,
        pace=trigger,
        **_load_job_settings(stream, options.settings),
    ).finish()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _load_job_settings(job: Callable, path: Path | None) -> dict[str, object]:
    """Return kwargs with the settings section matching the type of the job's ``settings`` parameter, if any."""
    parameter = inspect.signature(job).parameters.get("settings")
    if path is None or parameter is None:
        return {}
    settings = Settings.from_json(path.read_text(encoding="utf-8"))
    sections_by_type = {
        type(section): section for section in (settings, *vars(settings).values())
    }
    return {"settings": sections_by_type[type(parameter.default)]}


def _print_catalogue() -> None:
    for command, entries in (("run", JOBS), ("stream", STREAMS), ("query", QUERIES)):
        for name, function in entries.items():
            summary = (
                inspect.getdoc(getattr(function, "func", function))
                .splitlines()[0]
                .replace("``", "")
            )
            bound_args = "".join(
                f" With {key}={value}."
                for key, value in getattr(function, "keywords", {}).items()
            )
            print(f"{command:6} {name:29} {summary}{bound_args}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs, streams and queries")

    def add_command(
        name: str, summary: str, registry: dict, handler: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument(
            "name", choices=registry, metavar="NAME", help="see the list command"
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of the input tables, or catalog:NAMESPACE",
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command("run", "run a batch job", JOBS, _run_job)
    run_parser.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="a rising number; repeat it to restart a run",
    )
    stream_parser = add_command(
        "stream", "start or resume a stream", STREAMS, _run_stream
    )
    stream_parser.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; default: catch up and stop',
    )
    stream_parser.add_argument("--max-files", type=int, help="input files per batch")
    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--output", required=True, help="folder for the output tables"
        )
        subparser.add_argument(
            "--settings", type=Path, help="JSON file with business parameters"
        )
    query_parser = add_command("query", "compute one result", QUERIES, _run_query)
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    return parser
