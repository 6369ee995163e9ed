"""Test the reports on small inputs against hand-computed expected rows."""

from __future__ import annotations

import base64
import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    THURSDAY,
    feed_message,
    stock_lot,
    stock_mark,
    message,
    order_message,
    order_record,
    payment_message,
    payment_record,
    price_line,
    product,
    master_record,
    response,
    storefront,
    values,
    variant,
)
from tradeloom.queries.registry import QUERIES

PENDING = "Pending Update"
COMPANY_RESPONSE = json.dumps(
    {"data": {"companies": {"edges": [{"node": {"id": "gid://shop/Company/1"}}]}}}
)


def day(offset: int):
    return THURSDAY + timedelta(days=offset)


def price_write(
    response_id: int, message_id: int, key: str, prices: dict | None = None, **overrides
) -> dict:
    body = json.dumps(
        {
            "data": {
                "metafieldsSet": {
                    "metafields": [{"value": json.dumps(prices)}],
                    "userErrors": [],
                }
            }
        }
    )
    return {
        **response(
            response_id, "price_write", f"pricing_{key}", body, message_id=message_id
        ),
        **overrides,
    }


@pytest.fixture
def report(spark, folder):
    """Seed minimal back-office data and return a function that adds test rows, runs a query and collects the result."""
    folder.add(
        master_records=[
            master_record(1, "warehouse", region="UK", for_orders=True),
            master_record(2, "warehouse", region="IRE"),
            master_record(3, "warehouse"),
            master_record(101, "carrier", ref="NEXT"),
            master_record(201, "currency", "GBP"),
        ],
        storefronts=[storefront("shop"), storefront("dealer", "changed")],
        partners=[
            {"partner_id": 1, "ref": "AC1", "pricelist_id": 1},
            {"partner_id": 2, "ref": "AC2"},
        ],
        pricelists=[
            {
                "pricelist_id": 1,
                "name": "Channel",
                "currency_id": 201,
                "categories": ["chair"],
            }
        ],
        products=[
            product(1, "A", classification="stocked", brand="Oak"),
            product(2, "B"),
        ],
        price_cache=[price_line(1, 1, 10)],
    )
    return lambda name, *columns, **tables: values(
        QUERIES[name](spark, folder.add(**tables).path), *columns
    )


def test_stuck_marks_report_first_matching_reason(report):
    marks = [
        stock_mark(9, day(0), None),
        stock_mark(9, day(0), 3),
        stock_mark(9, day(0), 2),
        stock_mark(9, None),
        stock_mark(3, day(1)),
    ]
    marks += [
        stock_mark(2, None),
        stock_mark(2, day(2)),
        stock_mark(2, day(2)),
        stock_mark(1, day(0)),
    ]
    stock = [stock_lot(1, 0), stock_lot(2, None), stock_lot(2, 5, 2)]
    products = [product(3, "C", published=None)]
    assert report(
        "stuck_marks", stock_marks=marks, warehouse_stock=stock, products=products
    ) == [
        (2, 1, "no_stock_row", 3, day(2)),
        (3, 1, "unpublished", 1, day(1)),
        (9, None, "no_region", 1, day(0)),
        (9, 1, "unknown_product", 1, None),
        (9, 2, "no_subscriber", 1, day(0)),
        (9, 3, "no_region", 1, day(0)),
    ]


def test_heavy_hitter_threshold_is_one_in_500_marks_per_region(report):
    marks = (
        [stock_mark(1, None)] * 997
        + [stock_mark(2, day(0))] * 2
        + [stock_mark(3, None), stock_mark(3, None, 2), stock_mark(3, None, 3)]
    )
    expected_rows = [("IRE", 3, 1, 1), ("UK", 1, 997, 1000), ("UK", 2, 2, 1000)]
    assert report("heavy_hitter_products", stock_marks=marks) == expected_rows


def test_stock_at_order_time_uses_latest_feed_at_or_before_order(report):
    messages = [
        feed_message(n, "shop", ("A", stock), received_at=day(n))
        for n, stock in enumerate([5, 5, 2, 9])
    ]
    messages += [
        order_message(
            11,
            order_record("R", quantity=5),
            order_record("R", sku="B"),
            received_at=day(1),
        ),
        order_message(
            12,
            order_record("R", quantity=3),
            order_record("R", quantity="x"),
            received_at=day(2),
        ),
        order_message(13, order_record("R"), store=None),
    ]
    columns = "message_id row_idx published_stock published_since exceeds_stock".split()
    assert report("stock_at_order_time", *columns, inbox_messages=messages) == [
        (11, 0, 5, day(0), False),
        (11, 1, None, None, None),
        (12, 0, 2, day(2), True),
        (13, 0, None, None, None),
    ]


def test_duplicate_feed_rows_accumulate_deltas_within_message(report):
    feeds = [
        feed_message(1, "shop", ("A", 7), ("A", "x"), ("A", 6)),
        feed_message(2, "shop", ("A", 4)),
    ]
    columns = "message_id row_idx reason delta stock_after overshoot".split()
    variants = [variant(1, "shop", "A", 4)]
    assert report(
        "sync_every_feed_row", *columns, inbox_messages=feeds, store_variants=variants
    ) == [
        (1, 0, None, 3, 7, 0),
        (1, 1, "bad_quantity", None, None, None),
        (1, 2, None, 2, 9, 3),
        (2, 0, None, 0, 4, 0),
    ]


def test_undated_mark_takes_precedence_for_shared_sku(report):
    assert report(
        "sync_marked_stock",
        products=[product(3, "A")],
        warehouse_stock=[stock_lot(1, "-2.9"), stock_lot(2, 1), stock_lot(3, 50)],
        stock_marks=[stock_mark(1, None), stock_mark(3, day(9)), stock_mark(2, day(0))],
        store_variants=[variant(1, "shop", "A", 4), variant(2, "dealer", "A", -2)],
    ) == [
        ("dealer", "A", 1, "UK", -2, -2, None, "No Change", None),
        ("shop", "A", 1, "UK", 4, -2, -6, PENDING, None),
        ("shop", "B", 2, "UK", None, 1, None, "FAILED", "no_variant"),
    ]


def test_eligible_skus_require_active_stockable_product_with_code(report):
    products = [
        product(3, "A"),
        product(4, "a ", published=False),
        product(5, "NULL"),
        product(6, "F", active=None),
    ]
    products += [
        product(7, "G", template=None),
        product(8, "H", template={"type": "service", "active": True}),
    ]
    price_lines = [
        *(price_line(n, n, None) for n in range(3, 10)),
        price_line(10, 2, 1, pricelist_id=77),
    ]
    assert report("eligible_skus", products=products, price_cache=price_lines) == [
        (1, "A"),
        (1, "a "),
        (77, "B"),
    ]


def test_stock_drift_uses_lowest_product_id_and_lexicographically_first_variant(report):
    variant_specs = [
        (10, "A", 3),
        (9, "A", 99),
        (3, "B", 1),
        (4, "C", -1),
        (5, "D", None),
        (6, "Z", None),
        (7, "", 1),
    ]
    rows = report(
        "storefront_stock_drift",
        products=[product(3, "C"), product(4, "D"), product(5, "A")],
        warehouse_stock=[
            stock_lot(1, "4.9"),
            stock_lot(1, -1),
            stock_lot(1, 70, 2),
            stock_lot(5, 8),
        ],
        store_variants=[
            variant(variant_id, "shop", sku, stock)
            for variant_id, sku, stock in variant_specs
        ],
    )
    assert [row[-1] for row in rows[:4]] == ["not_listed"] * 4
    assert [row[1:] for row in rows[4:]] == [
        ("A", 1, 3, 3, "in_step"),
        ("B", 2, 0, 1, "too_high"),
        ("C", 3, 0, -1, "too_low"),
        ("D", 4, 0, None, "no_stock_level"),
        ("Z", None, None, None, "not_published"),
    ]


def test_dropped_row_reason_checks_pricelist_then_product_then_alias(report):
    aliases = [{"partner_ref": "CHANNEL", "name": name} for name in ("B", "web")] + [
        {"partner_ref": "X", "name": "x"}
    ]
    feeds = [
        feed_message(1, "dealer", *((sku, 1) for sku in ("A", "B", "B", "web", "x")))
    ]
    feeds.append(feed_message(2, "dealer", ("B", 1)))
    assert report(
        "dropped_feed_rows",
        storefronts=[storefront("other", "changed", customer_ref="AC2")],
        products=[product(3, "C", aliases=aliases)],
        inbox_messages=[
            *feeds,
            feed_message(3, "other", ("A", 1)),
            feed_message(4, "shop", ("x", 1)),
        ],
    ) == [
        ("dealer", "B", "not_eligible", 3, 2),
        ("dealer", "web", "alias", 1, 1),
        ("dealer", "x", "unknown_sku", 1, 1),
        ("other", "A", "no_pricelist", 1, 3),
    ]


def test_variant_is_unreachable_when_sku_is_missing_or_shadowed(report):
    variant_specs = [
        (10, "shop", "A"),
        *[(9, "shop", "A")] * 2,
        (8, "dealer", "A"),
        (2, "shop", None),
        (3, "shop", ""),
    ]
    variants = [variant(n, store, sku, n) for n, store, sku in variant_specs]
    assert report(
        "unreachable_variants",
        "current_stock",
        "matched_gid",
        "reason",
        store_variants=variants,
    ) == [
        (2, None, "no_sku"),
        (3, None, "no_sku"),
        (9, "gid://shop/ProductVariant/10", "shadowed"),
    ]


def test_bulk_and_item_adjustment_payload_formats(report):
    def encode_gid(resource_type: str, resource_id: int) -> str:
        return base64.b64encode(
            f"gid://shop/{resource_type}/{resource_id}".encode()
        ).decode()

    rows = [("B", 1), ("?", 1), ("A", 4)]
    variant_specs = [
        ("dealer", "A", 0),
        ("dealer", "B", 3),
        ("shop", "A", 4),
        ("shop", "B", 3),
    ]
    [bulk_payload] = report(
        "bulk_adjust_payloads",
        "payload",
        price_cache=[price_line(2, 2, 1)],
        inbox_messages=[
            feed_message(1, "dealer", *rows),
            feed_message(2, "shop", *rows),
        ],
        store_variants=[
            variant(variant_id, *spec)
            for variant_id, spec in enumerate(variant_specs, 1)
        ],
    )
    assert json.loads(bulk_payload) == {
        "locationId": encode_gid("Location", 7),
        "inventoryItemAdjustments": [
            {"inventoryItemId": encode_gid("InventoryItem", 2), "availableDelta": -2},
            {"inventoryItemId": encode_gid("InventoryItem", 1), "availableDelta": 4},
        ],
    }
    assert json.loads(*report("item_adjust_payloads", "payload")) == [
        {"inventoryItemId": "4", "delta": -2, "locationId": "gid://shop/Location/7"},
        {"inventoryItemId": "3", "delta": 0, "locationId": "gid://shop/Location/7"},
    ]


def test_complete_price_publication_requires_all_chunks_and_manifest(report):
    keys_by_message = {
        1: ["0", "1", "master"],
        2: ["0", "2", "master"],
        3: ["master"],
        4: ["0"],
    }
    responses = [
        price_write(10 * n + i, n, key)
        for n in keys_by_message
        for i, key in enumerate(keys_by_message[n])
    ]
    responses += [
        price_write(1, 1, "1", body=None),
        price_write(2, 5, "0", body=None),
        price_write(3, 99, "0"),
    ]
    requests = [message(n, "PRICE", external_id="AC1") for n in range(1, 7)]
    assert report(
        "price_publication_status", inbox_messages=requests, api_responses=responses
    ) == [
        (1, 2, 0, True, "complete"),
        (2, 2, 0, True, "chunks_missing"),
        (3, 0, 0, True, "chunks_missing"),
        (4, 1, 0, False, "manifest_missing"),
        (5, 0, 1, False, "nothing_stored"),
        (6, 0, 0, False, "no_answer"),
    ]


def test_compares_published_chunks_with_current_price_book(report):
    responses = [
        response(1, "company_lookup", "AC1", COMPANY_RESPONSE),
        price_write(2, 1, "0", {"overwritten": {"NEXT": 1}}),
        price_write(3, 1, "1", {"A": {"NEXT": 1}}, called_at=day(5)),
        price_write(
            4,
            1,
            "1",
            {"A": {"NEXT": 2}, "B": {"NEXT": 19.99995, "OLD": 3, "NONE": None}},
            called_at=day(1),
        ),
        price_write(5, 1, "0", {"A": {"NEXT": 11}, "C": {"NEXT": 29}}),
        price_write(6, 1, "2", body=None),
    ]
    assert report(
        "stale_price_documents",
        products=[product(3, "C")],
        price_cache=[price_line(2, 2, 20), price_line(3, 3, 30)],
        inbox_messages=[message(1, "PRICE", external_id="AC1")],
        api_responses=responses,
    ) == [("AC1", "pricing_1", 1, 1, day(5))]
    assert report(
        "published_price_changes",
        "sku",
        "carrier_ref",
        "published_price",
        "current_price",
        "change",
    ) == [
        ("A", "NEXT", 11, 10, "lowered"),
        ("B", "NEXT", 20, 20, "same"),
        ("B", "OLD", 3, None, "withdrawn"),
        ("C", "NEXT", 29, 30, "raised"),
    ]


def test_price_spread_uses_exact_median_and_breaks_ties_by_lowest_pricelist_id(report):
    pricelists = [
        {"pricelist_id": n, "currency_id": 201 + n // 5, "categories": ["chair"]}
        for n in range(2, 6)
    ]
    price_lines = [
        price_line(n, 1, price, pricelist_id=n)
        for n, price in [(2, 5), (3, 0), (4, 0), (5, 99)]
    ]
    assert report("price_spread", pricelists=pricelists, price_cache=price_lines) == [
        (201, "A", "NEXT", 4, 0, 2.5, 10, 3)
    ]


def test_compares_charged_prices_with_price_book(report):
    records = [order_record("R"), order_record("R", price="9.5", quantity=3)]
    records += [order_record("R", price=11, quantity="0.5"), order_record("R", sku="B")]
    messages = [order_message(1, *records, order_record("S", account="AC2"))]
    assert report(
        "order_price_check", "row_idx", "verdict", "difference", inbox_messages=messages
    ) == [
        (0, "equal", 0),
        (1, "undercharged", -1.5),
        (2, "overcharged", 0.5),
        (3, "not_listed", None),
        (4, "no_book", None),
    ]


def test_undated_purchase_is_not_allocated_but_counts_as_on_order(report):
    purchase_specs = [(day(9), 2), (day(3), 1), (None, 4), (day(1), -5), (day(2), None)]
    purchases = [
        {"due": due, "qty": quantity and Decimal(quantity)}
        for due, quantity in purchase_specs
    ]
    records = [
        order_record("R", sku="C", quantity=quantity) for quantity in (2, 2, -1, 2, 5)
    ]
    assert report(
        "allocate_stock_to_orders",
        products=[
            product(n, sku, classification="stocked", purchases=purchases)
            for n, sku in [(3, "C"), (4, "D")]
        ],
        warehouse_stock=[stock_lot(3, 3), stock_lot(3, -9)],
        inbox_messages=[
            order_message(
                1,
                *records,
                order_record("R", sku="D", quantity=7),
                order_record("R", sku="B"),
            )
        ],
    ) == [
        (1, 0, 3, 2, 2, "stock", None),
        (1, 1, 3, 4, 1, "purchase", day(3)),
        (1, 3, 3, 6, 0, "purchase", day(9)),
        (1, 4, 3, 11, 0, "none", None),
        (1, 5, 4, 7, 0, "none", None),
    ]
    assert report("purchase_shortfalls") == [(3, "C", 4, 11, 3, 7, 1)]


def test_order_header_conflicts_report_first_conflicting_value(report):
    city_records = [
        order_record("R", city=city) for city in ("York", "York", "", "Hull")
    ]
    other_records = [
        order_record("S", city="Bath"),
        order_record("R", city="York", account="AC2"),
    ]
    messages = [order_message(1, *city_records, *other_records)]
    assert report("order_header_conflicts", inbox_messages=messages) == [
        (1, "R", "account", "AC1", 1, 5, "AC2"),
        (1, "R", "city", "York", 2, 2, ""),
    ]


def test_rejected_order_matches_resubmission_from_same_customer(report):
    rejected = [order_record(reference, sku="?") for reference in ("R", "S", "")] + [
        order_record("T", account="?")
    ]
    resubmitted = [
        order_record("R"),
        order_record("S", account="AC2"),
        order_record(""),
        order_record("T", account="AC2"),
    ]
    messages = [
        order_message(1, *rejected, received_at=day(3)),
        order_message(2, *resubmitted, received_at=day(1)),
    ]
    assert report("rejected_order_recovery", inbox_messages=messages) == [
        (1, "", "unknown_product", None, None),
        (1, "R", "unknown_product", 2, -2),
        (1, "S", "unknown_product", None, None),
        (1, "T", "unknown_customer", 2, -2),
    ]


def test_carrier_workload_rolling_window_includes_six_preceding_days(report):
    messages = [
        order_message(
            1,
            order_record("R", quantity=2),
            order_record("R", sku="B", quantity="-0.5"),
        ),
        order_message(2, order_record("S", sku="B"), received_at=day(6)),
        order_message(
            3,
            order_record("T", sku="B"),
            order_record("U", sku="B"),
            received_at=day(7),
        ),
    ]
    assert report("carrier_workload", inbox_messages=messages) == [
        ("NEXT", day(1).date(), 1, 2, 1.5, 1, 1),
        ("NEXT", day(7).date(), 1, 1, 1, 0, 2),
        ("NEXT", day(8).date(), 2, 2, 2, 0, 3),
    ]


def test_sales_rollup_distinguishes_null_group_from_subtotal(report):
    records = [order_record("R", quantity=2), order_record("R", sku="B", quantity=-1)]
    january = date(2024, 1, 1)
    assert report(
        "sales_rollup", inbox_messages=[order_message(1, *records, store=None)]
    ) == [
        (0, None, None, None, 1, 1, 10, 20),
        (1, None, None, None, 1, 1, 10, 20),
        (2, None, january, None, 1, 1, 10, 20),
        (3, None, january, None, 1, -1, -10, 0),
        (3, None, january, "Oak", 1, 2, 20, 20),
    ]


def test_duplicate_payments_match_on_amount_even_with_unknown_currency(report):
    cases = [
        {},
        {},
        {"billing_name": "Other"},
        {"total_price": 51},
        {"currency": "GBP"},
    ]
    messages = [
        payment_message(n, payment_record("R", **{"currency": "?", **overrides}))
        for n, overrides in enumerate(cases, 1)
    ]
    expected_rows = [(2, "R", 1, 50, 1, "redelivered"), (3, "R", 1, 50, 1, "repeated")]
    assert report("duplicate_payments", inbox_messages=messages) == expected_rows


def test_reconciliation_rounds_order_total_half_up(report):
    order_records = [
        order_record(reference, price="10.005")
        for reference in ("over", "settled", "under", "unpaid")
    ]
    payment_specs = [
        ("over", 8),
        ("over", 8),
        ("settled", "15.01"),
        ("under", "15.005"),
        ("old", 1),
        ("stray", 1),
    ]
    payments = [
        payment_message(n, payment_record(ref, total_price=total))
        for n, (ref, total) in enumerate(payment_specs, 2)
    ]
    existing_orders = [
        {"order_id": n, "partner_id": n, "client_order_ref": ref}
        for n, ref in [(1, "old"), (2, "stray")]
    ]
    total = Decimal("15.01")
    assert report(
        "reconcile_orders_payments",
        inbox_messages=[order_message(1, *order_records), *payments],
        existing_orders=existing_orders,
    ) == [
        (1, "old", None, 1, 1, "earlier_order"),
        (1, "over", total, 2, 16, "overpaid"),
        (1, "settled", total, 1, total, "settled"),
        (1, "stray", None, 1, 1, "no_order"),
        (1, "under", total, 1, Decimal("15.005"), "underpaid"),
        (1, "unpaid", total, 0, 0, "unpaid"),
    ]


def test_customer_balances_count_late_arriving_payment_on_received_date(report):
    order_records = [
        order_record("R"),
        order_record("S", account="AC2"),
        order_record("T", sku="?"),
    ]
    messages = [
        order_message(1, *order_records, received_at=day(1)),
        payment_message(2, payment_record("R", total_price=4), received_at=day(1)),
        payment_message(3, payment_record("R", total_price=20), received_at=day(0)),
    ]
    assert report("customer_balances", inbox_messages=messages) == [
        (1, day(0).date(), 0, 20, -20),
        (1, day(1).date(), 15, 4, -9),
        (2, day(1).date(), 15, 0, 15),
    ]


def test_lookup_mismatches_include_results_with_missing_key(report):
    def lookup_response(response_id: int, returned_sku: str) -> dict:
        body = json.dumps(
            {
                "data": {
                    "productVariants": {
                        "edges": [{"node": {"id": "V", "sku": returned_sku}}]
                    }
                }
            }
        )
        return response(response_id, "variant_lookup", "A", body)

    responses = [
        lookup_response(1, "A"),
        lookup_response(2, "a"),
        lookup_response(2, "a"),
        lookup_response(3, "a"),
    ]
    responses.append(response(4, "company_lookup", "AC1", COMPANY_RESPONSE))
    assert report("lookup_mismatches", api_responses=responses) == [
        ("company_lookup", "AC1", None, "gid://shop/Company/1", 1, 4),
        ("variant_lookup", "A", "a", "V", 2, 3),
    ]


def test_sequence_gaps_and_duplicates_ignore_leading_zeros_and_price_requests(report):
    envelopes = [
        ("ORDER", "07"),
        (None, "007"),
        ("STOCK", "3"),
        ("PRICE", "5"),
        ("ORDER", "-4"),
        ("ORDER", "8"),
    ]
    messages = [
        message(n, message_type, external_id=external_id)
        for n, (message_type, external_id) in enumerate(envelopes)
    ]
    messages.append(message(9, "ORDER", external_id="5", backend_id=2))
    assert report("message_sequence_gaps", inbox_messages=messages) == [
        (1, 4, 6, "gap", 3),
        (1, 7, 7, "repeat", 2),
    ]


def test_failed_calls_include_storefront_error_text(report):
    # The error and malformed response bodies are synthetic.
    rejected_body = {
        "data": {
            "metafieldsSet": {
                "userErrors": [
                    {"message": "long"},
                    {"message": None},
                    {"message": "long"},
                ]
            }
        }
    }
    accepted_body = '{"data":{"metafieldsSet":{}}}'
    bodies = [
        json.dumps(rejected_body),
        '{"errors":"Not found"}',
        '{"errors":[{"message":"a"},{"message":"b"}]}',
    ]
    bodies += ['{"errors":null}', accepted_body + ',"x":1', None]
    responses = [
        price_write(10 + n, 1, str(n), body=body) for n, body in enumerate(bodies)
    ]
    responses += [responses[0], price_write(1, 1, "0", body="<html>")]
    responses += [price_write(2, 1, "9"), price_write(3, 1, "9", body=None)]
    columns = ["response_id", "attempts", "outcome", "error_text"]
    assert report("failed_storefront_calls", *columns, api_responses=responses) == [
        (10, 2, "user_errors", "long; long"),
        (11, 1, "errors", "Not found"),
        (12, 1, "errors", "a; b"),
        (13, 1, "errors", bodies[3]),
        (14, 1, "not_json", bodies[4]),
        (15, 1, "not_json", None),
    ]
