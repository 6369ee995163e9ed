from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import datetime, time

import pytest

from tests.support import (
    THURSDAY,
    crash_before,
    make_df,
    stock_lot,
    message,
    order_message,
    order_record,
    product,
    values,
)
from tradeloom.operators.baskets import find_frequent_pairs
from tradeloom.plans import order_import
from tradeloom.plans.order_repair import repair_rejected_orders
from tradeloom.queries import orders
from tradeloom.settings import BrandOverride, OrderSettings, ShippingRule
from tradeloom.sources.tables import Tables

# Synthetic recipient details.
SAM = {"contact": "SAM LEE", "street": "1 Way", "phone": "0123"}


def january_timestamp(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


@pytest.fixture
def back_office(folder):
    products = [
        product(1, "A", route_id=401),
        product(2, "BRAND", brand="Brontavo", route_id=401),
        product(3, "MADE", brand="Brontavo", classification="manufactured"),
        product(
            4,
            "DUE",
            classification="stocked",
            purchases=[
                {"due": january_timestamp("25 00:00")},
                {"due": january_timestamp("20 00:00")},
            ],
        ),
        product(5, "GONE", classification="stocked"),
        product(6, "FIVE", classification="stocked"),
    ]
    address = {
        "type": "delivery",
        "is_direct": True,
        "name": "Sam Lee",
        "street": "1 Way",
        "phone": "0123",
        "zip": "AB1 2CD",
    }
    return folder.add(
        products=products,
        partners=[{"partner_id": 1, "ref": "AC1"}, {"partner_id": 2, **address}],
        master_records=[{"record_id": 1, "kind": "warehouse", "for_orders": True}],
        warehouse_stock=[stock_lot(6, 5), stock_lot(6, -2)],
        existing_orders=[
            {
                "order_id": 1,
                "partner_id": 1,
                "client_order_ref": "OLD",
                "ordered_at": THURSDAY,
            }
        ],
    )


def test_promised_dates(spark, back_office):
    installation_title = "Delivery & Installation"
    cases = [
        ("04 16:30:00", "Next Day", ["A"], "", "05 16:30:00"),
        ("04 16:30:01", "Next Day", ["A"], "", "08 16:30:01"),
        ("05 17:00", "Next Day", ["A"], "", "08 17:00"),
        ("04 09:00", "Economy", ["A"], "", "15 09:00"),
        ("04 09:00", "Economy Next Day", ["A"], "", "05 09:00"),
        ("04 09:00", installation_title, ["BRAND", "A"], "", "19 09:00"),
        ("04 09:00", installation_title, ["A", "BRAND"], "", "11 09:00"),
        ("04 09:00", "Next Day", ["MADE"], "", "18 09:00"),
        ("04 09:00", "Next Day", ["DUE"], "", "22 00:00"),
        ("04 09:00", "Next Day", ["GONE"], "", "05 09:00"),
        ("04 09:00", "Next Day", ["A"], "2024-01-20T00:00:00+00:00", "20 00:00"),
        ("04 09:00", "Next Day", ["A"], "2024-01-01T00:00:00+00:00", "05 09:00"),
    ]
    for index, (received, title, skus, requested_date, _) in enumerate(cases):
        records = [
            order_record(
                f"R{index}",
                sku=sku,
                shipping_title=title,
                commitment_date=requested_date,
            )
            for sku in skus
        ]
        back_office.add(
            inbox_messages=[
                order_message(index, *records, received_at=january_timestamp(received))
            ]
        )
    promised_dates = values(
        orders.order_promised_dates(spark, back_office.path),
        "message_id",
        "promised_at",
    )
    assert promised_dates == [
        (index, january_timestamp(case[-1])) for index, case in enumerate(cases)
    ]


def test_cutoff_shipping_rules_and_brand_override_are_configurable(spark, back_office):
    back_office.add(
        inbox_messages=[
            order_message(1, order_record("R", sku="BRAND", shipping_title="By bike"))
        ]
    )
    settings = OrderSettings(
        time(8), (ShippingRule("bike", "BIKE", 2),), BrandOverride(brand="Other")
    )
    orders_df = order_import.get_orders_with_dates(
        Tables(spark, back_office.path), settings
    )
    assert values(orders_df, "carrier_ref", "promised_at") == [
        ("BIKE", january_timestamp("09 09:00"))
    ]


def test_rejection_reason_is_first_failed_validation(spark, back_office):
    records = [
        order_record("OLD", sku="nothing"),
        order_record("short", account="nobody"),
        order_record("stranger", account="nobody", sku="nothing"),
        order_record("fixed", shipping_title="NextDay"),
        order_record("short")[:5],
        order_record("fixed", sku="nothing"),
        order_record("title", shipping_title="next day", commitment_date="soon"),
        order_record("date", commitment_date="2024-01-20T00:00:00+01:00", price=0),
        order_record("free", quantity=-1),
        order_record("free"),
    ]
    resubmissions = [
        order_message(message_id, order_record("fixed")) for message_id in (2, 3)
    ]
    back_office.add(inbox_messages=[order_message(1, *records), *resubmissions])
    validated_df = order_import.validate_inbox_orders(Tables(spark, back_office.path))
    assert values(
        validated_df, "message_id", "client_order_ref", "status", "bad_row"
    ) == [
        (1, "OLD", "duplicate", None),
        (1, "date", "bad_date", None),
        (1, "fixed", "unknown_product", 5),
        (1, "free", "zero_value", None),
        (1, "short", "malformed", 4),
        (1, "stranger", "unknown_customer", None),
        (1, "title", "unknown_shipping", None),
        (2, "fixed", "accepted", None),
        (3, "fixed", "duplicate", None),
    ]


def test_import_writes_accepted_order_outputs_exactly_once(spark, back_office, out):
    records = [
        order_record(
            "B", sku="FIVE", quantity="5.9", postcode="ab1", shipping_price=7, **SAM
        ),
        order_record("A", sku="GONE", postcode="ZZ9", city="First", **SAM),
        order_record("B", sku="BRAND", shipping_price=99),
        order_record(
            "bad", sku="GONE", shipping_title="Collect", postcode="never stored"
        ),
    ]
    back_office.add(inbox_messages=[order_message(1, *records)])
    with crash_before("sales_orders"):
        order_import.import_orders(spark, back_office.path, out, 1)
    order_import.import_orders(spark, back_office.path, out, 1)
    second_batch = [
        order_record("A"),
        order_record("C", postcode="zz9", city="Second", **SAM),
    ]
    back_office.add(inbox_messages=[order_message(2, *second_batch)])
    output = order_import.import_orders(spark, back_office.path, out, 2).output
    read = output.read

    [(new_key, city, address_type)] = values(
        read("new_addresses"), "address_key", "city", "type"
    )
    assert (city, address_type) == ("First", "delivery")
    address_book = order_import.get_current_address_book(
        output, Tables(spark, back_office.path)
    )
    assert values(address_book, "address_key") == [new_key, "partner:1", "partner:2"]
    headers = values(
        read("sales_orders"), "client_order_ref", "message_id", "address_key"
    )
    assert headers == [("A", 1, new_key), ("B", 1, "partner:2"), ("C", 2, new_key)]
    assert values(
        read("sales_lines"), "client_order_ref", "line_ref", "route_id", "is_short"
    ) == [
        ("A", 1, None, True),
        ("B", 0, None, False),
        ("B", 2, None, False),
        ("C", 1, 401, False),
    ]
    assert values(read("delivery_charges"), "client_order_ref", "delivery_charge") == [
        ("A", 5),
        ("B", 7),
        ("C", 5),
    ]
    assert values(read("backorder_notes"), "note") == [
        "No PO found for: GONE!",
        "PO Date: 0!",
    ]
    assert values(read("order_rejects"), "client_order_ref", "reason") == [
        ("A", "duplicate"),
        ("bad", "unknown_shipping"),
    ]


def test_one_invalid_order_quarantines_entire_message(spark, back_office, out):
    mixed_message = order_message(
        1, order_record("good", sku="GONE"), order_record("bad", sku="nothing")
    )
    back_office.add(
        inbox_messages=[
            mixed_message,
            order_message(2, order_record("fine")),
            message(3, "ORDER"),
        ]
    )
    run = order_import.import_whole_messages(spark, back_office.path, out, 1)
    assert values(run.read("message_verdicts"), "message_id", "state") == [
        (1, "error"),
        (2, "done"),
        (3, "empty"),
    ]
    assert values(run.read("quarantine"), "body", "reason") == [
        (mixed_message["body"], "unknown_product")
    ]
    assert run.read("backorder_notes").isEmpty()

    back_office.add(
        inbox_messages=[order_message(4, order_record("good"), order_record("bad"))]
    )
    sales_orders = order_import.import_whole_messages(
        spark, back_office.path, out, 2
    ).output.read("sales_orders")
    assert values(sales_orders, "message_id", "client_order_ref") == [
        (2, "fine"),
        (4, "bad"),
        (4, "good"),
    ]


def test_extend_address_book_is_idempotent(spark, back_office, out):
    other_phone = {**SAM, "phone": "999", "postcode": "AB1"}
    back_office.add(
        inbox_messages=[
            order_message(
                1, order_record("b", **other_phone), order_record("a", **other_phone)
            )
        ]
    )
    first, second = (
        order_import.extend_address_book(spark, back_office.path, out, run_id)
        for run_id in (1, 2)
    )

    assert values(
        first.read("order_addresses"), "client_order_ref", "creates_address"
    ) == [("a", True), ("b", False)]
    address_book = second.read("address_book")
    partners = Tables(spark, back_office.path).partners
    assert values(address_book) == values(first.read("address_book"))
    assert values(address_book.where("partner_id is null"), "phone") == ["999"]
    assert values(
        address_book.where("partner_id is not null"), *partners.columns
    ) == values(partners)


def test_reexport_overwrites_only_the_same_run(spark, back_office, out):
    back_office.add(inbox_messages=[order_message(1, order_record("a"))])
    for run_id in (1, 2):
        order_import.export_order_documents(spark, back_office.path, out, run_id)
    back_office.add(inbox_messages=[order_message(2, order_record("b"))])
    documents = order_import.export_order_documents(
        spark, back_office.path, out, 2
    ).output.read("documents")
    assert values(documents, "run_id", "client_order_ref") == [
        (1, "a"),
        (2, "a"),
        (2, "b"),
    ]


def make_baskets_df(spark, baskets):
    rows = [
        (message_id, "R", [{"product_id": item} for item in basket])
        for message_id, basket in enumerate(baskets)
    ]
    return make_df(
        spark,
        "message_id bigint, client_order_ref string, lines array<struct<product_id: bigint>>",
        rows,
    )


def test_separate_bulk_order_handling_preserves_pair_counts(spark):
    rng = random.Random(4)
    baskets = [
        rng.choices(range(60), k=rng.choice([1, 2, 3, 4, 8, 30])) for _ in range(80)
    ]
    baskets += baskets[:9]
    counts = Counter(
        pair
        for basket in baskets
        for pair in itertools.combinations(sorted(set(basket)), 2)
    )
    pairs = find_frequent_pairs(make_baskets_df(spark, baskets), bulk_size=3)
    assert values(pairs, "product_a", "product_b", "together") == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 3
    )


def test_bulk_orders_avoid_pair_explosion(spark):
    all_products = list(range(100_000))
    baskets = [all_products, all_products, [0, 1], *([item] for item in all_products)]
    pairs = find_frequent_pairs(make_baskets_df(spark, baskets))
    assert values(pairs) == [(0, 1, 3, 4, 4, 3 * len(baskets) / 16)]


def test_repaired_orders_are_resubmitted_once_and_then_accepted(spark, folder, out):
    multiline_text = 'leave "it",\nat the door'
    records = [
        order_record("R", sku="web", delivery_instructions=multiline_text),
        order_record("R", sku="a-1"),
    ]
    records += [
        order_record("R", sku="A1"),
        order_record("S", sku="web"),
        order_record("S", sku="A2"),
    ]
    folder.add(
        partners=[{"partner_id": 1, "ref": "AC1"}],
        products=[
            product(1, "A1", aliases=[{"partner_ref": "CHANNEL", "name": "web"}])
        ],
        inbox_messages=[
            order_message(1, *records, order_record("T", sku="web")),
            order_message(2, order_record("R", sku="web"), order_record("T", sku="A1")),
        ],
    )
    for run_id in (1, 2):
        run = repair_rejected_orders(spark, folder.path, out, run_id)
    assert values(
        run.read("repairs"),
        "message_id",
        "client_order_ref",
        "repaired_rows",
        "unknown_rows",
        "status",
    ) == [
        (1, "R", 2, 0, "accepted"),
        (1, "S", 1, 1, "unknown_product"),
        (2, "R", 1, 0, "duplicate"),
    ]
    assert values(run.read("repair_log"), "old_sku") == ["a-1", "web", "web", "web"]
    [body] = values(run.output.read("resubmissions"), "body")
    folder.add(inbox_messages=[message(3, "ORDER", body)])
    sales_orders = order_import.import_orders(spark, folder.path, out, 1).read(
        "sales_orders"
    )
    assert values(
        sales_orders, "message_id", "line_count", "delivery_instructions"
    ) == [(2, 1, ""), (3, 3, multiline_text)]
