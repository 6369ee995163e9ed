from __future__ import annotations

import itertools
import json
from datetime import timedelta

import pytest

from tests.support import (
    THURSDAY,
    assert_matches_expected,
    crash_before,
    feed_message,
    make_df,
    parse_csv,
    price_line,
    product,
    master_record,
    response,
    storefront,
    values,
    variant,
)
from tradeloom.operators import audit
from tradeloom.operators.sync import SYNC_MODES, reconcile_in_order
from tradeloom.plans import history, stock_sync, sync_follow_up
from tradeloom.settings import SyncSettings
from tradeloom.sources.tables import Tables

SKUS = "ABCDEFGHIJ"
ACCEPTED_RESPONSE = json.dumps(
    {"data": {"inventoryBulkAdjustQuantityAtLocation": {"userErrors": []}}}
)
TWO_ITEM_BATCH_SETTINGS = SyncSettings(batch_size=2)


@pytest.fixture
def stores(folder):
    return folder.add(
        storefronts=[
            storefront("changed", "changed"),
            storefront("full"),
            storefront("lost"),
        ],
        master_records=[master_record(301, "message_route", "Feed full", backend_id=9)],
        partners=[{"partner_id": 1, "ref": "AC1", "pricelist_id": 1}],
        products=[product(product_id, sku) for product_id, sku in enumerate(SKUS)],
        price_cache=[
            price_line(product_id, product_id, 1) for product_id in range(len(SKUS))
        ],
    )


@pytest.fixture
def five_items(stores):
    """Seed three full-sync batches: one accepted twice, one rejected and one with no response."""
    responses = [
        response(1, "stock_write", "0", ACCEPTED_RESPONSE),
        response(2, "stock_write", "0", ACCEPTED_RESPONSE),
        response(3, "stock_write", "1", ACCEPTED_RESPONSE, status_code=500),
    ]
    return stores.add(
        store_variants=[
            variant(variant_id, "full", sku, 1)
            for variant_id, sku in enumerate(SKUS[:5])
        ],
        inbox_messages=[
            feed_message(1, "full", ("unknown", 1), *((sku, 4) for sku in SKUS[:5]))
        ],
        api_responses=responses,
    )


def test_status_and_delta_in_changed_and_full_sync_modes(spark, stores):
    pending, no_change = "Pending Update", "No Change"
    cases = {
        ("7", "", 10): ((pending, -3), (pending, -3)),
        ("7.9", "", 7): ((no_change, None), (pending, 0)),
        ("7", "Unlimited", 7): ((no_change, None), (pending, 0)),
        ("7", "Unlimited", 4): ((pending, -4), (pending, 3)),
        ("7", "Unlimited", 0): ((pending, 0), (pending, 7)),
        ("", "", 2): ((pending, -2), ("bad_quantity", None)),
        ("n/a", "", None): (("bad_quantity", None), ("bad_quantity", None)),
        ("7", "", None): (("no_stock_level", None), ("no_stock_level", None)),
    }
    for index, mode in enumerate(SYNC_MODES):
        stores.add(
            inbox_messages=[
                feed_message(
                    index, mode, *((sku, *case[:2]) for sku, case in zip(SKUS, cases))
                )
            ],
            store_variants=[
                variant(100 * index + ord(sku), mode, sku, case[2])
                for sku, case in zip(SKUS, cases)
            ],
        )
    items_df = stock_sync.sync_items(Tables(spark, stores.path), SYNC_MODES)
    actual_outcomes = [
        (reason or status, delta)
        for _, _, reason, status, delta in values(
            items_df, "sku", "store", "reason", "status", "delta"
        )
    ]
    assert actual_outcomes == [
        outcome for outcomes in cases.values() for outcome in outcomes
    ]


def test_reconcile_in_order_matches_sequential_replay_of_all_short_histories(
    spark, many_slices
):
    possible_updates = list(itertools.product([None, 0, 1, 2], ["Unlimited", "Red"]))
    rows, expected_rows = [], []
    for sku, (mode, initial_stock, *updates) in enumerate(
        itertools.product(SYNC_MODES, [0, 1], *[possible_updates] * 4)
    ):
        stock = initial_stock
        for message_id, (quantity, colour) in enumerate(updates):
            rows.append(
                (
                    "shop",
                    sku,
                    message_id,
                    mode,
                    "gid",
                    initial_stock,
                    quantity,
                    "ok",
                    colour,
                )
            )
            delta = None
            if quantity is not None and (mode == "full" or quantity != stock):
                delta = (
                    0 if (mode, colour) == ("changed", "Unlimited") else quantity
                ) - stock
                stock += delta
            expected_rows.append((sku, message_id, delta))
    schema = (
        "store string, sku int, message_id bigint, sync_mode string, variant_gid string, current_stock bigint, "
        "quantity bigint, quantity_state string, colour string"
    )
    assert (
        values(
            reconcile_in_order(make_df(spark, schema, rows), SyncSettings()),
            "sku",
            "message_id",
            "delta",
        )
        == expected_rows
    )


def test_every_feed_gets_sequenced_audit_message_or_route_error(spark, five_items, out):
    five_items.add(
        inbox_messages=[
            feed_message(2, "full"),
            feed_message(3, "lost", ("A", 1)),
            feed_message(4, "changed"),
        ]
    )
    full_run = stock_sync.sync_all_stock(
        spark, five_items.path, out, 1, TWO_ITEM_BATCH_SETTINGS
    )
    changed_run = stock_sync.sync_changed_stock(spark, five_items.path, out, 1)

    outbox_df = full_run.read("outbox").unionByName(changed_run.read("outbox"))
    envelopes = values(outbox_df, "message_id", "sequence_no", "route_id", "direction")
    assert envelopes == [(1, 1, 301, "out"), (2, 2, 301, "out"), (4, 3, None, "out")]
    assert values(full_run.read("route_errors"), "message_id") == [3]

    full_log, empty_full_log, empty_changed_log = (
        parse_csv(body) for _, body in values(outbox_df, "message_id", "body")
    )
    assert [line[7] for line in full_log[1:]] == [
        "FAILED",
        *["Pending Update"] * 5,
        "Success",
        "Fail",
        "Fail",
    ]
    assert {len(line) for line in full_log} == {9}
    assert (empty_full_log, empty_changed_log) == (
        [audit.FULL_LOG_COLUMNS],
        [audit.CHANGED_LOG_COLUMNS],
    )


def test_restart_and_next_run_do_not_duplicate_payloads(spark, five_items, out):
    with crash_before("outbox"):
        stock_sync.sync_all_stock(
            spark, five_items.path, out, 1, TWO_ITEM_BATCH_SETTINGS
        )
    five_items.add(inbox_messages=[feed_message(2, "full", ("A", 9))])
    for run_id in (1, 2):
        output = stock_sync.sync_all_stock(
            spark, five_items.path, out, run_id, TWO_ITEM_BATCH_SETTINGS
        ).output

    batches = values(
        output.read("payloads"), "run_id", "message_id", "batch_no", "item_count"
    )
    assert batches == [(1, 1, 0, 2), (1, 1, 1, 2), (1, 1, 2, 1), (2, 2, 0, 1)]
    assert values(output.read("outbox"), "run_id", "message_id", "sequence_no") == [
        (1, 1, 1),
        (2, 2, 2),
    ]


def test_failed_batches_are_resent_unchanged(spark, five_items, out):
    run = sync_follow_up.review_batches(
        spark, five_items.path, out, 1, TWO_ITEM_BATCH_SETTINGS
    )
    outcomes = values(run.read("batch_outcomes"), "batch_no", "accepted", "message")
    assert outcomes == [
        (0, 2, "Successfully updated stock"),
        (1, 0, "http_error"),
        (2, 0, "no_response"),
    ]
    sent_df = stock_sync.adjustment_payloads(
        Tables(spark, five_items.path), SYNC_MODES, TWO_ITEM_BATCH_SETTINGS
    )
    assert values(run.read("resend"), *sent_df.columns) == values(sent_df)[1:]
    assert values(run.read("resend"), "batch_no", "status_code", "error_text") == [
        (1, 500, ACCEPTED_RESPONSE),
        (2, None, None),
    ]


def get_stock_levels(catalogue_df) -> list[int]:
    return [stock for _, stock in values(catalogue_df, "sku", "current_stock")]


def test_review_and_apply_use_payloads_sent_across_two_sync_runs(
    spark, five_items, out
):
    stock_sync.sync_all_stock(spark, five_items.path, out, 1, TWO_ITEM_BATCH_SETTINGS)
    five_items.add(inbox_messages=[feed_message(2, "full", ("A", 9))])
    sent_df = (
        stock_sync.sync_all_stock(
            spark, five_items.path, out, 2, TWO_ITEM_BATCH_SETTINGS
        )
        .output.read("payloads")
        .drop("run_id")
    )
    responses = [
        response(4, "stock_write", "2", ACCEPTED_RESPONSE),
        response(5, "stock_write", "0", ACCEPTED_RESPONSE, message_id=2),
    ]
    five_items.add(api_responses=responses)

    resend_df = sync_follow_up.review_batches(spark, five_items.path, out, 1).read(
        "resend"
    )
    assert values(resend_df, *sent_df.columns) == values(
        sent_df.where("payload_id = 'stock/1/1'")
    )
    snapshot_df = sync_follow_up.apply_stock_adjustments(
        spark, five_items.path, out, 1
    ).read("snapshot")
    assert get_stock_levels(snapshot_df) == [9, 4, 1, 1, 4]


def test_sync_current_stock_corrects_each_row_once_with_new_payload_ids(
    spark, five_items, out
):
    def run_sync(run_id: int):
        return sync_follow_up.sync_current_stock(
            spark, five_items.path, out, run_id, TWO_ITEM_BATCH_SETTINGS
        )

    inventory_item = {
        "id": "gid://shop/InventoryItem/1",
        "inventoryLevel": {"available": 3},
    }
    node = {
        "id": "gid://shop/ProductVariant/1",
        "sku": "B",
        "inventoryItem": inventory_item,
    }
    body = json.dumps({"data": {"productVariants": {"edges": [{"node": node}]}}})
    next_day = THURSDAY + timedelta(days=1)
    five_items.add(
        api_responses=[
            response(4, "variant_lookup", "B", body, store="full", called_at=next_day)
        ]
    )
    first_run = run_sync(1)
    assert get_stock_levels(first_run.read("catalogue")) == [4, 3, 1, 1, 1]
    corrections = values(first_run.read("payloads"), "payload_id", "net_delta")
    assert corrections == [("stock/1/3", 1), ("stock/1/4", 6), ("stock/1/5", 3)]

    five_items.add(
        api_responses=[
            response(5, "stock_write", "3", ACCEPTED_RESPONSE, called_at=next_day)
        ]
    )
    second_run = run_sync(2)
    assert get_stock_levels(second_run.read("catalogue")) == [4, 4, 1, 1, 1]
    assert second_run.read("payloads").isEmpty()


def test_payload_is_applied_to_snapshot_exactly_once(spark, five_items, out):
    first_run = sync_follow_up.apply_stock_adjustments(
        spark, five_items.path, out, 1, TWO_ITEM_BATCH_SETTINGS
    )
    responses = [
        response(4, "stock_write", "2", ACCEPTED_RESPONSE),
        response(5, "stock_write", "0", ACCEPTED_RESPONSE, message_id=2),
    ]
    five_items.add(
        inbox_messages=[feed_message(2, "full", ("A", 9))], api_responses=responses
    )
    second_run = sync_follow_up.apply_stock_adjustments(
        spark, five_items.path, out, 2, TWO_ITEM_BATCH_SETTINGS
    )

    assert get_stock_levels(first_run.read("snapshot")) == [4, 4, 1, 1, 1]
    assert get_stock_levels(second_run.read("snapshot")) == [9, 4, 1, 1, 4]
    assert values(second_run.read("applied"), "payload_id") == [
        "stock/1/2",
        "stock/2/0",
    ]


def test_merging_late_arriving_feed_matches_full_history_rebuild(spark, folder, out):
    def make_feed(message_id: int, day_offset: int, *rows):
        return feed_message(
            message_id, "shop", *rows, received_at=THURSDAY + timedelta(days=day_offset)
        )

    folder.add(
        inbox_messages=[
            make_feed(1, 1, ("A", 5), ("B", 1)),
            make_feed(2, 3, ("A", 5)),
            make_feed(5, 4, ("A", 2)),
        ]
    )
    history.update_stock_history(spark, folder.path, out, 1)
    folder.add(
        inbox_messages=[make_feed(3, 2, ("A", 0), ("C", 1)), make_feed(4, 4, ("A", 9))]
    )
    merged_df = history.update_stock_history(spark, folder.path, out, 2).read("history")

    assert_matches_expected(merged_df, "stock_level_history", folder.path)
    assert [
        quantity
        for _, quantity in values(
            merged_df.where("sku = 'A'"), "valid_from", "quantity"
        )
    ] == [5, 0, 5, 2]
