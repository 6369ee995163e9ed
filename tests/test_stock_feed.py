from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests import brute_force
from tests.messy import MessyDataGenerator
from tests.support import (
    assert_matches_sql,
    crash_before,
    connect_duckdb,
    make_df,
    stock_lot,
    stock_mark,
    message,
    product,
    master_record,
    storefront,
    values,
)
from tradeloom.operators import backlog, scans
from tradeloom.operators.backlog import schedule_backlog
from tradeloom.operators.master import fan_out_to_subscribers
from tradeloom.operators.queue_health import estimate_changed_products_by_period
from tradeloom.plans import history, mark_queue, stock_feed
from tradeloom.queries import expected, feed
from tradeloom.settings import FeedSettings
from tradeloom.sources.outputs import JobOutput
from tradeloom.sources.tables import Tables

NINE, TEN, ELEVEN = (datetime(2024, 6, 3, hour) for hour in (9, 10, 11))
ONE_ROW_SETTINGS = FeedSettings(row_limit=1)


def make_aliases(*names: str) -> list[dict]:
    return [{"partner_ref": "CHANNEL", "name": name} for name in names]


def queued(run) -> list[int]:
    return values(mark_queue.read_version(run.output, run.run_id), "product_id")


@pytest.fixture
def shop(folder):
    warehouses = [
        master_record(warehouse_id, "warehouse", region="UK")
        for warehouse_id in (1, 2, 3)
    ]
    return folder.add(master_records=warehouses, storefronts=[storefront("shop")])


@pytest.fixture
def two_products(shop):
    marks = [stock_mark(1, NINE), stock_mark(2, TEN), stock_mark(1, ELEVEN, 2)]
    return shop.add(
        products=[product(1, "X"), product(2, "Y")],
        warehouse_stock=[stock_lot(1, 4), stock_lot(2, 6)],
        stock_marks=marks,
    )


def test_each_change_reports_net_regional_stock(spark, shop):
    stock = [stock_lot(1, "5.5", 1), stock_lot(1, -2, 2), stock_lot(1, None, 3)]
    shop.add(
        products=[product(1, "X")],
        warehouse_stock=stock,
        stock_marks=[stock_mark(1, NINE), stock_mark(1, NINE, 3), stock_mark(1, TEN)],
    )
    feed_df = feed.regional_stock(spark, shop.path)
    assert values(feed_df, "date_added", "potential_qty") == [
        (NINE, Decimal("3.5")),
        (TEN, Decimal("3.5")),
    ]


def test_aliases_replace_sku_and_duplicate_alias_doubles_quantity(spark, shop):
    products = [
        product(1, "X", aliases=make_aliases("A", "B")),
        product(2, "Y", aliases=make_aliases("C", "C")),
    ]
    shop.add(
        products=products,
        warehouse_stock=[stock_lot(1, 4), stock_lot(2, 4)],
        stock_marks=[stock_mark(1, NINE), stock_mark(2, NINE)],
    )
    assert values(
        feed.regional_stock(spark, shop.path), "default_code", "potential_qty"
    ) == [("A", 4), ("B", 4), ("C", 8)]


@pytest.mark.parametrize("limit", [3, 30, 200])
def test_feed_matches_first_rows_of_full_store_backlog(spark, folder, limit):
    tables = Tables(spark, folder.add(**MessyDataGenerator(seed=4).tables()).path)
    marks_df = stock_feed.regional_marks(tables)
    queued_df = fan_out_to_subscribers(
        marks_df.where("warehouse_id = 1"), tables.storefronts
    )
    incoming_tables = tables.using(
        stock_marks=tables.stock_marks.where("warehouse_id <> 1")
    )
    feed_df = stock_feed.feed_rows(
        incoming_tables, FeedSettings(row_limit=limit), queued_df
    )
    assert_matches_sql(
        feed_df,
        f"{expected.build_statement('store_feed_rows')} WHERE position <= {limit}",
        folder.path,
    )


def test_runs_drain_queue_and_retain_its_versions(spark, two_products, out):
    first_run = stock_feed.publish_stock_feed(
        spark, two_products.path, out, 1, ONE_ROW_SETTINGS
    )
    second_run = stock_feed.publish_stock_feed(
        spark, two_products.path, out, 2, ONE_ROW_SETTINGS, take_marks=False
    )

    header = "product_id,potential_qty,default_code,region,date_added,colour\r\n"
    assert values(second_run.output.read("outbox"), "sequence_no", "body") == [
        (1, header + "1,4.000,X,UK,2024-06-03 09:00:00,\r\n"),
        (2, header + "2,6.000,Y,UK,2024-06-03 10:00:00,\r\n"),
    ]
    assert queued(first_run) == [2]
    assert queued(second_run) == []


def test_restart_after_outbox_write_completes_without_duplicate_message(
    spark, two_products, out
):
    with crash_before("cleared"):
        stock_feed.publish_stock_feed(
            spark, two_products.path, out, 1, ONE_ROW_SETTINGS
        )
    output = JobOutput(spark, out, "stock_feed")
    outbox_files = output.read("outbox").inputFiles()

    run = stock_feed.publish_stock_feed(
        spark, two_products.path, out, 1, ONE_ROW_SETTINGS
    )
    assert output.read("outbox").inputFiles() == outbox_files
    assert queued(run) == [2]


def test_incremental_runs_drain_growing_input_and_write_only_new_marks(
    spark, two_products, out, monkeypatch
):
    monkeypatch.setattr(mark_queue, "RUNS_PER_REVIEW", 2)
    runs = [
        stock_feed.publish_stock_feed(
            spark, two_products.path, out, 1, ONE_ROW_SETTINGS
        )
    ]
    two_products.add(stock_marks=[stock_mark(1, ELEVEN)])
    runs += [
        stock_feed.publish_stock_feed(
            spark, two_products.path, out, run_id, ONE_ROW_SETTINGS
        )
        for run_id in (2, 3, 4)
    ]
    assert values(runs[-1].output.read("feed_rows"), "run_id", "product_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert list(map(queued, runs)) == [[2], [1], [], []]
    assert values(runs[-1].output.read("marks"), "run_id") == [1, 1, 1, 2]
    assert values(runs[-1].output.read("queue_base"), "run_id", "product_id") == [
        (2, 1)
    ]


def test_mark_arriving_before_restart_is_sent_in_next_run(spark, two_products, out):
    with crash_before("cleared"):
        stock_feed.publish_stock_feed(spark, two_products.path, out, 1)
    two_products.add(stock_marks=[stock_mark(1, ELEVEN)]).replace(
        "warehouse_stock", [stock_lot(1, 0)]
    )
    for run_id in (1, 2):
        run = stock_feed.publish_stock_feed(spark, two_products.path, out, run_id)
    assert values(run.read("feed_rows"), "product_id", "potential_qty") == [(1, 0)]


def test_lost_change_is_requeued_once_and_sent(spark, shop, out):
    body = "product_id,potential_qty,default_code,region\n1,9,X,UK\n2,9,Y,UK\n3,9,Z,UK\n3,3.5,Z,UK"
    body += "\n01,7,X,UK\n1,7,X,IRE"
    shop.add(
        products=[product(1, "X"), product(2, "Y"), product(3, "Z")],
        warehouse_stock=[stock_lot(1, 1), stock_lot(2, 2), stock_lot(3, 3)],
        stock_marks=[stock_mark(2, None, 3)],
        inbox_messages=[message(5, "STOCK", body)],
    )
    for run_id in (1, 2):
        run = stock_feed.requeue_lost_changes(spark, shop.path, out, run_id, NINE)
    expected_stale_levels = [
        ("shop", 1, "UK", "X", 5, 9, 1, 0, True),
        ("shop", 2, "UK", "Y", 5, 9, 2, 1, False),
    ]
    assert values(run.read("outdated_figures")) == expected_stale_levels
    assert values(run.output.read("requeued_marks")) == [(1, 1, NINE, 1)]
    sent_df = stock_feed.publish_stock_feed(spark, shop.path, out, 1).read("feed_rows")
    assert values(sent_df, "product_id", "date_added") == [(1, NINE), (2, None)]


def test_rerendering_run_overwrites_its_outbox(spark, two_products, out):
    stock_feed.render_stock_feed(spark, two_products.path, out, 1, ONE_ROW_SETTINGS)
    outbox_df = stock_feed.render_stock_feed(
        spark, two_products.path, out, 1
    ).output.read("outbox")
    [(sequence_no, body)] = values(outbox_df, "sequence_no", "body")
    assert (sequence_no, body.count("\r\n")) == (1, 4)


@pytest.mark.parametrize(
    ("limit", "slice_rows"), [(1, 2**20), (7, 2**20), (150, 2**20), (7, 2**33)]
)
def test_backlog_schedule_matches_brute_force_simulation(
    spark, many_slices, monkeypatch, limit, slice_rows
):
    if slice_rows == 2**33:
        # Force one slice per partition and a multi-level tree aggregation of the slice summaries.
        monkeypatch.setattr(backlog, "_MAX_SLICE_ROWS", slice_rows)
        monkeypatch.setattr(scans, "FAN_IN", 2)
    rng = random.Random(limit)
    changes = {
        (
            rng.choice([0, rng.randrange(40), rng.randrange(300)]),
            rng.choice(["UK", "UK", "IRE"]),
            rng.randrange(400),
        )
        for _ in range(1500)
    } | {(1, "GER", 5), (2, "GER", 399)}
    null_date_sentinel = 390
    sorted_changes = sorted(
        {
            (min(minute, null_date_sentinel), product_id, region, sku)
            for product_id, region, minute in changes
            for sku in "AB"[: 1 + product_id % 2]
        }
    )
    rows = [
        (
            None if minute == null_date_sentinel else NINE + timedelta(minutes=minute),
            *rest,
        )
        for minute, *rest in sorted_changes
    ]
    regions_by_store = {
        "one": ["UK"],
        "two": ["IRE", "UK", "UK"],
        "sparse": ["GER"],
        "none": [],
    }

    schedule_df = schedule_backlog(
        make_df(
            spark,
            "date_added timestamp_ntz, product_id bigint, region string, default_code string",
            rows[::-1],
        ),
        make_df(spark, "store string, regions array<string>", regions_by_store.items()),
        limit,
    )
    assert values(schedule_df) == sorted(
        (store, *key, *outcome)
        for store, regions in regions_by_store.items()
        for key, outcome in brute_force.simulate_queue_drain(
            [row[1:3] for row in rows if row[2] in regions], limit
        ).items()
    )


def test_backlog_schedule_matches_simulation_on_sample_data(spark, data_root):
    data_dir, queues = data_root / "sf0.01", {}
    ordered_feed_sql = f"SELECT store, product_id, region FROM ({expected.build_statement('store_feed_rows')}) ORDER BY position"
    for store, product_id, region in (
        connect_duckdb(data_dir).sql(ordered_feed_sql).fetchall()
    ):
        queues.setdefault(store, []).append((product_id, region))
    assert values(feed.drain_stock_queue(spark, str(data_dir))) == sorted(
        (store, *key, *outcome)
        for store, rows in queues.items()
        for key, outcome in brute_force.simulate_queue_drain(rows, 1000).items()
    )


def test_product_estimates_are_close_to_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.01"
    exact_result = connect_duckdb(data_dir).sql(
        f"""
        WITH periods AS (
            SELECT region, product_id, unnest(['day', 'week', 'all']) AS grain,
                   unnest([date_added::DATE, date_trunc('week', date_added)::DATE, NULL]) AS period_start
            FROM ({expected.build_statement("regional_marks")}) WHERE date_added IS NOT NULL)
        SELECT region, grain, period_start, count(*), count(DISTINCT product_id) FROM periods GROUP BY ALL"""
    )
    exact_counts = {row[:4]: row[4] for row in exact_result.fetchall()}
    approx_counts = {
        row[:4]: row[4]
        for row in values(feed.approx_changed_products(spark, str(data_dir)))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_merges_sketches_across_runs(spark, shop, out):
    shop.add(
        stock_marks=[
            stock_mark(1, NINE),
            stock_mark(2, TEN),
            stock_mark(1, NINE + timedelta(days=1)),
            stock_mark(3, None),
            stock_mark(4, NINE, None),
        ]
    )
    history.summarize_marks(spark, shop.path, out, 1)
    shop.add(stock_marks=[stock_mark(1, ELEVEN), stock_mark(5, ELEVEN)])
    sketches_df = history.summarize_marks(spark, shop.path, out, 2).output.read(
        "daily_sketches"
    )
    periods = values(
        estimate_changed_products_by_period(sketches_df),
        "grain",
        "marks",
        "approx_products",
    )
    assert periods == [("all", 5, 3), ("day", 1, 1), ("day", 4, 3), ("week", 5, 3)]


def test_latency_percentiles_are_within_rank_error(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact_result = connect_duckdb(data_dir).sql(f"""
        SELECT f.store, date_trunc('month', received_at)::DATE,
               list((epoch_us(received_at) - epoch_us(date_added)) / 1e6)
        FROM ({expected.build_statement("read_stock_feed")}) f JOIN inbox_messages USING (message_id)
        WHERE date_added IS NOT NULL GROUP BY ALL""")
    latencies_by_group = {
        (store, month): latencies for store, month, latencies in exact_result.fetchall()
    }
    for store, month, count, *estimates in values(
        feed.approx_feed_latency(spark, str(data_dir))
    ):
        latencies = latencies_by_group.pop((store, month))
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in latencies
            assert (
                sum(latency < estimate for latency in latencies)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (quantile - 0.005) * count
            )
    assert not latencies_by_group


def test_latency_includes_negative_values_and_null_stores(spark, folder):
    body = "date_added\n2024-06-03 09:00:01.5\nsoon"
    folder.add(inbox_messages=[message(1, "STOCK", body, store=None, received_at=NINE)])
    latency_df = feed.approx_feed_latency(spark, folder.path)
    assert values(latency_df, "store", "feed_rows", "p99_seconds") == [(None, 1, -1.5)]
