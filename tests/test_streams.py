"""Streaming results must match batch results, regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import inline, input_file_name, spark_partition_id

from tests.messy import MessyDataGenerator
from tests.support import (
    THURSDAY,
    Folder,
    assert_matches_expected,
    crash_before,
    connect_duckdb,
    feed_message,
    stock_lot,
    stock_mark,
    order_message,
    order_record,
    parse_csv,
    payment_message,
    payment_record,
    product,
    master_record,
    response,
    storefront,
    values,
    variant,
)
from tradeloom.operators import pairs
from tradeloom.operators.catalogue import compute_ledger_balances
from tradeloom.plans.price_books import current_documents
from tradeloom.queries import expected, streams
from tradeloom.settings import FeedSettings
from tradeloom.sources import ledger
from tradeloom.streaming import flows, monitors
from tradeloom.streaming.runner import Pace


@dataclass(frozen=True)
class Case:
    start: Callable
    table: str
    result: Callable
    by_id: bool = False


def table(name: str) -> Callable:
    return lambda output: output.read(name)


def current(name: str, *keys: str) -> Callable:
    return lambda output: output.current(name, keys)


def sent_stock(output):
    return (
        output.read("outbox")
        .select("store", inline("rows"))
        .drop("date_added")
        .distinct()
    )


def stock_balances(output):
    return compute_ledger_balances(output.read("stock_ledger"))


STREAM_CASES = {
    "feed": Case(flows.stream_stock_feed, "stock_marks", sent_stock),
    "sync": Case(flows.stream_stock_sync, "inbox_messages", stock_balances, by_id=True),
    "prices": Case(flows.stream_price_requests, "inbox_messages", current_documents),
    "orders": Case(
        flows.stream_orders, "inbox_messages", table("sales_orders"), by_id=True
    ),
    "payments": Case(flows.stream_payments, "inbox_messages", table("payments")),
    "variants": Case(
        flows.stream_variant_snapshot,
        "api_responses",
        current("snapshot", "variant_gid"),
    ),
    "rates": Case(monitors.stream_mark_rates, "stock_marks", monitors.mark_rates),
    "bursts": Case(
        monitors.stream_change_bursts, "stock_marks", monitors.change_bursts
    ),
    "alerts": Case(
        monitors.stream_api_failure_alerts,
        "api_responses",
        current("windows", "store", "window_start"),
    ),
    "match": Case(
        monitors.stream_order_payment_match, "inbox_messages", table("pairs")
    ),
}


def feed_in_three_batches(spark, case: Case, root: Path):
    """Process two shuffled micro-batches, delete the last checkpoint commit, and restart with a third input file."""
    tables = MessyDataGenerator(seed=3).tables()
    rows = tables.pop(case.table)
    batch_size = len(rows) // 3
    shuffle_count = len(rows) - batch_size if case.by_id else len(rows)
    rows[:shuffle_count] = random.Random(1).sample(rows[:shuffle_count], shuffle_count)
    folder = (
        Folder(root / "in")
        .add(**tables)
        .add(**{case.table: rows[:batch_size]})
        .add(**{case.table: rows[batch_size:-batch_size]})
    )

    def run_stream():
        return case.start(
            spark, folder.path, str(root / "out"), pace=Pace(max_files_per_batch=1)
        ).finish()

    commits_dir = Path(run_stream().folder) / "_checkpoint" / "commits"
    last_commit = max(path.name for path in commits_dir.glob("[0-9]"))
    for filename in (last_commit, f".{last_commit}.crc"):
        (commits_dir / filename).unlink()
    folder.add(**{case.table: rows[-batch_size:]})
    return folder, run_stream()


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    # Lower the thresholds so the first two batches are compacted into several buckets before the third runs.
    with mock.patch.multiple(
        ledger, RUNS_PER_SEGMENT=2, ROWS_PER_BUCKET=200
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                feed_in_three_batches, spark, case, tmp_path_factory.mktemp(name)
            )
            for name, case in STREAM_CASES.items()
        }


def assert_final_result(case: Case, folder: Folder, output) -> None:
    name = case.start.__name__
    columns = list(
        connect_duckdb(folder.path).sql(expected.build_statement(name)).columns
    )
    assert_matches_expected(case.result(output).select(columns), name, folder.path)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_batches_and_replays_do_not_change_the_result(finished, name):
    folder, output = finished[name].result()
    assert len(output.run_ids("finished")) == 3
    assert_final_result(STREAM_CASES[name], folder, output)


def test_order_stream_creates_each_address_once(finished):
    _, output = finished["orders"].result()
    new_address_orders = output.read("sales_orders").where("address_key like 'new:%'")
    assert (
        new_address_orders.select("address_key", "run_id").distinct().count()
        > output.read("new_addresses").count()
    )
    assert values(output.read("new_addresses"), "address_key") == sorted(
        set(values(new_address_orders, "address_key"))
    )


def test_feed_stream_paginates_oldest_first_and_keeps_unsent_rows_queued(
    spark, folder, out
):
    folder.add(
        master_records=[master_record(1, "warehouse", region="UK")],
        storefronts=[storefront("shop")],
        products=[product(product_id, f"P{product_id}") for product_id in range(1, 5)],
        warehouse_stock=[stock_lot(product_id, 1) for product_id in (1, 2, 3)],
        stock_marks=[
            stock_mark(1, None),
            stock_mark(2, THURSDAY),
            stock_mark(3, THURSDAY - timedelta(days=1)),
            stock_mark(4, THURSDAY),
        ],
    )

    def run_stream():
        return flows.stream_stock_feed(
            spark, folder.path, out, FeedSettings(row_limit=2)
        ).finish()

    with crash_before("queue"):
        run_stream()
    folder.add(warehouse_stock=[stock_lot(4, 1)])
    assert values(run_stream().latest("queue"), "product_id") == [4]
    folder.add(stock_marks=[stock_mark(9, THURSDAY)])
    output = run_stream()

    sent_pages = [
        (sequence_no, [line[0] for line in parse_csv(body)[1:]])
        for sequence_no, body in values(output.read("outbox"), "sequence_no", "body")
    ]
    assert sent_pages == [(1, ["3", "2"]), (2, ["1"]), (3, ["4"])]
    assert values(output.latest("queue"), "product_id") == [9]


def test_new_snapshot_resets_sync_ledger(spark, folder, out):
    def run_sync(message_id: int, quantity: int):
        folder.add(inbox_messages=[feed_message(message_id, "shop", ("A", quantity))])
        return flows.stream_stock_sync(spark, folder.path, out).finish()

    folder.add(
        storefronts=[storefront("shop")], store_variants=[variant(1, "shop", "A", 4)]
    )
    run_sync(1, 10)
    folder.replace(
        "store_variants",
        [variant(1, "shop", "A", 8, seen_at=THURSDAY + timedelta(days=1))],
    )
    output = run_sync(2, 9)
    assert values(output.read("payloads"), "message_id", "net_delta") == [
        (1, 6),
        (2, 1),
    ]
    assert values(stock_balances(output), "opening_stock", "final_stock") == [(4, 9)]


def test_payment_stream_deduplicates_by_message_id(spark, folder, out):
    payment = payment_message(1, payment_record("R"))
    folder.add(
        partners=[{"partner_id": 1, "ref": "AC1"}], inbox_messages=[payment, payment]
    )
    folder.add(inbox_messages=[payment, {**payment, "message_id": 2}])
    output = flows.stream_payments(
        spark, folder.path, out, pace=Pace(max_files_per_batch=1)
    ).finish()
    assert values(output.read("payments"), "message_id") == [1, 2]


def test_older_stock_never_overwrites_newer(spark, folder, out):
    def run_stream():
        return flows.stream_stock_sync(
            spark, folder.path, out, pace=Pace(max_files_per_batch=1)
        ).finish()

    folder.add(storefronts=[storefront("shop")])
    folder.add(store_variants=[variant(1, "shop", "A", 4), variant(2, "shop", "B", 4)])
    folder.add(inbox_messages=[feed_message(3, "shop", ("A", 9))])
    folder.add(inbox_messages=[feed_message(1, "shop", ("A", 5))])
    run_stream()
    folder.add(inbox_messages=[feed_message(2, "shop", ("A", 7), ("B", 6))])
    output = run_stream()
    assert values(
        output.read("sync_items"), "message_id", "sku", "delta", "reason"
    ) == [
        (1, "A", 1, None),
        (2, "A", None, "superseded"),
        (2, "B", 2, None),
        (3, "A", 4, None),
    ]
    assert values(stock_balances(output), "sku", "final_stock", "last_message_id") == [
        ("A", 9, 3),
        ("B", 6, 2),
    ]
    assert values(output.read("late_messages"), "message_id", "overtaken_by") == [
        (2, 3)
    ]


def test_every_feed_produces_an_audit_message_or_route_error(spark, folder):
    folder.add(
        storefronts=[storefront("shop"), storefront("lost")],
        master_records=[master_record(301, "message_route", "Feed shop", backend_id=9)],
        store_variants=[variant(1, "shop", "A", 4), variant(2, "lost", "A", 4)],
        inbox_messages=[
            feed_message(1, "shop", ("A", 5), ("?", 1)),
            feed_message(2, "lost", ("A", 6)),
            feed_message(3, "shop", backend_id=2),
            feed_message(4, "shop", ("A", 8)),
        ],
    )
    audit_rows = values(streams.stream_audit_outbox(spark, folder.path))
    assert [row[:-1] for row in audit_rows] == [
        (1, "shop", 1, 301, 1, "pending", 2, 1, 1, 1),
        (2, "lost", 1, None, None, "no_route", 1, 0, 1, 2),
        (3, "shop", 2, 301, 1, "pending", 0, 0, 0, 0),
        (4, "shop", 1, 301, 2, "pending", 1, 0, 1, 3),
    ]
    assert [line[3:] for line in parse_csv(audit_rows[3][-1])[1:]] == [
        ["5", "8", "3", "A", "Pending Update", "Pending update"],
        [*["BATCH"] * 4, "Fail", "no_response"],
    ]


def test_sync_stream_reads_each_message_once(spark, folder, out, many_slices):
    feeds = [
        feed_message(1, "shop", ("A", 5)),
        feed_message(2, "shop", ("A", 7)),
        feed_message(3, None, ("A", 9)),
    ]
    folder.add(
        storefronts=[storefront("shop")],
        master_records=[master_record(301, "message_route", "Feed shop")],
        store_variants=[variant(1, "shop", "A", 4)],
        inbox_messages=[*feeds, feeds[0], {**feeds[0], "message_id": 4, "body": None}],
    )
    stream = flows.stream_stock_sync(spark, folder.path, out)
    output = stream.finish()
    assert values(output.read("sync_items"), "message_id", "delta") == [(1, 1), (2, 2)]
    assert values(output.read("outbox"), "message_id", "sequence_no") == [
        (1, 1),
        (2, 2),
        (4, 3),
    ]
    assert sum(progress.numInputRows for progress in stream.query.recentProgress) == 5


def test_audit_messages_do_not_depend_on_batch_boundaries(spark, finished):
    folder, output = finished["sync"].result()
    single_batch_outbox = streams.stream_audit_outbox(spark, folder.path).where(
        "state = 'pending'"
    )
    columns = ["message_id", "backend_id", "sequence_no", "body"]
    assert values(output.read("outbox"), *columns) == values(
        single_batch_outbox, *columns
    )


def test_late_arriving_payments_match_all_duplicate_orders(
    spark, folder, out, monkeypatch
):
    monkeypatch.setattr(pairs, "_TILE_SIDE", 2)
    later_order = order_message(
        9, order_record("R"), received_at=THURSDAY + timedelta(days=31)
    )
    folder.add(
        inbox_messages=[
            later_order,
            *(order_message(message_id, order_record("R")) for message_id in range(5)),
        ]
    )
    folder.add(
        inbox_messages=[
            payment_message(message_id, payment_record("R"))
            for message_id in range(10, 15)
        ]
    )
    stream = monitors.stream_order_payment_match(
        spark, folder.path, out, pace=Pace(max_files_per_batch=1)
    )
    matched = values(
        stream.finish().read("pairs"), "order_message_id", "payment_message_id"
    )
    assert matched == [
        (order, payment) for order in range(5) for payment in range(10, 15)
    ]
    assert not stream.query.lastProgress.stateOperators


def test_late_arriving_api_responses_still_raise_an_alert(spark, folder, out):
    outage_responses = [
        response(i, "stock_write", "0", None, status_code=429 if i < 2 else 200)
        for i in range(8)
    ]
    later_response = response(
        9, "stock_write", "0", None, called_at=THURSDAY + timedelta(days=31)
    )
    folder.add(api_responses=[*outage_responses[1:], later_response])
    folder.add(api_responses=outage_responses[:3])
    stream = monitors.stream_api_failure_alerts(
        spark, folder.path, out, pace=Pace(max_files_per_batch=1)
    )
    windows = stream.finish().current("windows", ["store", "window_start"])
    assert (
        values(windows, "calls", "throttled", "alert")
        == [(1, 0, False)] * 6 + [(8, 2, True)] * 6
    )
    assert not stream.query.lastProgress.stateOperators


def test_prefiltering_large_tables_for_a_small_batch_preserves_results(
    spark, folder, out, large_master_data
):
    output = flows.stream_stock_sync(
        spark, folder.add(**MessyDataGenerator(seed=5).tables()).path, out
    ).finish()
    assert_final_result(STREAM_CASES["sync"], folder, output)


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, folder, out):
    folder.add(
        master_records=[master_record(1, "warehouse", region="UK")],
        stock_marks=[stock_mark(1, None)],
    )
    stream = monitors.stream_mark_rates(
        spark, folder.path, out, Pace(interval="1 second")
    )
    try:
        for timestamp in (None, THURSDAY):
            stream.query.processAllAvailable()
            folder.add(stock_marks=[stock_mark(1, timestamp)])
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert values(monitors.mark_rates(stream.output)) == [("UK", THURSDAY, 1, 1, 1)]


def test_stream_reads_from_catalog_table(spark, folder, out):
    folder.add(
        master_records=[master_record(1, "warehouse", region="UK")],
        stock_marks=[stock_mark(1, THURSDAY)] * 2,
    )
    spark.sql("CREATE DATABASE back_office")
    for name in ("master_records", "stock_marks"):
        spark.catalog.createTable(
            f"back_office.{name}", f"{folder.path}/{name}.parquet"
        )
    output = monitors.stream_change_bursts(spark, "catalog:back_office", out).finish()
    assert values(monitors.change_bursts(output)) == [(1, "UK", THURSDAY, THURSDAY, 2)]


def test_burst_merge_parallelism_scales_with_mark_count(
    spark, folder, out, monkeypatch
):
    monkeypatch.setattr("tradeloom.operators.joins.ROWS_PER_TASK", 100, raising=False)
    times = [THURSDAY + timedelta(minutes=minutes) for minutes in (0, 10, 21)]
    folder.add(master_records=[master_record(1, "warehouse", region="UK")])
    folder.add(
        stock_marks=[
            stock_mark(product_id, time) for product_id in range(400) for time in times
        ]
    )
    output = monitors.stream_change_bursts(spark, folder.path, out).finish()
    bursts = monitors.change_bursts(output)
    expected_spans = [(times[0], times[1], 2), (times[2], times[2], 1)]
    assert values(bursts) == [
        (product_id, "UK", *span)
        for product_id in range(400)
        for span in expected_spans
    ]
    for df, task_key in (
        (output.read("bursts"), input_file_name()),
        (bursts, spark_partition_id()),
    ):
        assert (
            max(row["count"] for row in df.groupBy(task_key).count().collect()) <= 120
        )
