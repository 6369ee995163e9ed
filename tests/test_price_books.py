from __future__ import annotations

import json
import re
from datetime import timedelta
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import (
    THURSDAY,
    crash_before,
    make_df,
    message,
    price_line,
    product,
    master_record,
    response,
    values,
)
from tradeloom.operators import pricing
from tradeloom.plans import price_books
from tradeloom.settings import PriceSettings
from tradeloom.sources.outputs import JobOutput
from tradeloom.sources.tables import Tables

SKUS = ["a", "B", "SKU-2", "SKU-10", 'quo"te\\']
PRICE_BOOK_SCHEMA = "pricelist_id long, sku string, carrier_ref string, price int"
COMPANY_RESPONSE = json.dumps(
    {"data": {"companies": {"edges": [{"node": {"id": "gid://shop/Company/1"}}]}}}
)


@pytest.fixture
def customer(folder):
    pricelists = [
        {
            "pricelist_id": 1,
            "name": "Dealers",
            "currency_id": 201,
            "categories": ["chair"],
        },
        {"pricelist_id": 2, "name": "Channel", "currency_id": 201},
    ]
    return folder.add(
        master_records=[
            master_record(101, "carrier", ref="NEXT"),
            master_record(201, "currency", "GBP"),
        ],
        pricelists=pricelists,
        partners=[{"partner_id": 1, "ref": "AC1", "pricelist_id": 1}],
        products=[product(product_id, sku) for product_id, sku in enumerate(SKUS)],
        price_cache=[
            price_line(9, 0, 9),
            *(price_line(index, index, f"{index}.0001") for index in range(5)),
        ],
        api_responses=[response(1, "company_lookup", "AC1", COMPANY_RESPONSE)],
        inbox_messages=[
            message(1, "PRICE", external_id="AC1"),
            message(2, "PRICE", external_id="nobody"),
        ],
    )


def read_price_documents(run) -> dict[str, dict]:
    documents = values(price_books.current_documents(run.output), "doc_key", "value")
    return {key: json.loads(value, parse_float=Decimal) for key, value in documents}


def test_price_book_is_chunked_in_code_point_order_and_indexed_by_manifest(
    spark, customer, out, many_slices
):
    run = price_books.publish_price_books(
        spark, customer.path, out, 1, PriceSettings(chunk_size=2, key_prefix="p")
    )
    ranges = [("B", "SKU-10"), ("SKU-2", "a"), (SKUS[4], SKUS[4])]
    assert read_price_documents(run) == {
        **{
            f"p_{chunk_no}": {
                sku: {"NEXT": Decimal(f"{SKUS.index(sku)}.0001")} for sku in skus
            }
            for chunk_no, skus in enumerate(ranges)
        },
        "p_master": {
            "date": "2024-01-04 09:00",
            "delivery_methods": [],
            "currency": {"code": "GBP", "symbol": None},
            "data": {
                str(chunk_no): {"first": first, "last": last}
                for chunk_no, (first, last) in enumerate(ranges)
            },
        },
    }
    assert values(run.read("price_rejects")) == [(2, "nobody", "unknown_customer")]


def test_manifest_is_written_last_and_stale_chunks_are_retained(spark, customer, out):
    with crash_before("manifest_documents"):
        price_books.publish_price_books(
            spark, customer.path, out, 1, PriceSettings(chunk_size=2)
        )
    assert JobOutput(spark, out, "price_books").read("chunk_documents").count() == 3
    price_books.publish_price_books(
        spark, customer.path, out, 1, PriceSettings(chunk_size=2)
    )

    customer.add(
        inbox_messages=[
            message(
                3, "PRICE", external_id="AC1", received_at=THURSDAY + timedelta(days=1)
            )
        ]
    )
    documents = read_price_documents(
        price_books.publish_price_books(
            spark, customer.path, out, 2, PriceSettings(chunk_size=5)
        )
    )
    assert list(documents.pop("pricing_master")["data"]) == ["0"]
    assert {key: len(chunk) for key, chunk in documents.items()} == {
        "pricing_0": 5,
        "pricing_1": 2,
        "pricing_2": 1,
    }


def test_null_price_rejects_entire_pricelist_even_if_shadowed(spark, customer, out):
    customer.add(price_cache=[price_line(99, 1, None)])
    run = price_books.publish_price_books(spark, customer.path, out, 1)
    assert read_price_documents(run) == {}
    assert values(run.read("price_rejects"), "reason") == [
        "incomplete",
        "unknown_customer",
    ]


@pytest.mark.parametrize(
    ("required", "status"), [("Channel", "ok"), ("Gone", "no_channel_pricelist")]
)
def test_required_pricelist_must_exist(spark, customer, required, status):
    tables = Tables(spark, customer.path)
    validation = pricing.validate_price_cache(
        tables.pricelists, price_books.price_lines(tables)
    )
    outcomes = price_books.get_request_outcomes(
        tables, validation, PriceSettings(required_pricelist=required)
    )
    assert values(outcomes, "message_id", "status") == [
        (1, status),
        (2, "unknown_customer"),
    ]


def test_small_pricelists_use_one_shuffle_and_only_large_ones_are_sliced(
    spark, many_slices
):
    sku_counts = {0: 400, **{list_id: 4 for list_id in range(1, 30)}, None: 4}
    skus_by_list = {
        list_id: sorted(f"S{index}" for index in range(count))
        for list_id, count in sku_counts.items()
    }
    lines = [
        (list_id, sku, carrier, 1)
        for list_id, skus in skus_by_list.items()
        for sku in skus[::-1]
        for carrier in "ba"
    ]
    with mock.patch.object(
        pricing.OrderedGroups, "of", wraps=pricing.OrderedGroups.of
    ) as ordered_groups_spy:
        chunks = pricing.build_price_chunks(make_df(spark, PRICE_BOOK_SCHEMA, lines), 3)
    assert set(values(ordered_groups_spy.call_args.args[0], "pricelist_id")) == {0}
    small_lists_plan = (
        chunks._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .children()
        .head()
        .toString()
    )
    assert re.findall(r"Exchange \w+", small_lists_plan) == [
        "Exchange hashpartitioning"
    ]

    actual = {
        (row.pricelist_id, row.chunk_no): (*row[2:-1], json.loads(row.prices))
        for row in chunks.collect()
    }
    expected_skus = {
        (list_id, i // 3): skus[i : i + 3]
        for list_id, skus in skus_by_list.items()
        for i in range(0, len(skus), 3)
    }
    assert actual == {
        key: (
            skus[0],
            skus[-1],
            len(skus),
            2 * len(skus),
            {sku: {"a": 1, "b": 1} for sku in skus},
        )
        for key, skus in expected_skus.items()
    }


@pytest.mark.parametrize("sizes", [None, [], [(1, 9)], [(None, 9), (2, 9)]])
def test_chunks_are_independent_of_pricelist_size_hints(spark, sizes):
    price_book = make_df(
        spark,
        PRICE_BOOK_SCHEMA,
        [
            (list_id, *line)
            for list_id in (None, 1)
            for line in (("", "a", None), ("B", "a", 2))
        ],
    )
    sizes_df = (
        None
        if sizes is None
        else make_df(spark, "pricelist_id long, line_count long", sizes)
    )
    assert values(
        pricing.build_price_chunks(price_book, 1, sizes_df),
        "pricelist_id",
        "chunk_no",
        "prices",
    ) == [
        (list_id, *chunk)
        for list_id in (None, 1)
        for chunk in enumerate(['{"":{"a":null}}', '{"B":{"a":2}}'])
    ]
    assert pricing.build_price_chunks(
        make_df(spark, PRICE_BOOK_SCHEMA, []), 1, sizes_df
    ).isEmpty()
