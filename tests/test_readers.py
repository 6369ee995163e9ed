"""Test parsing of message bodies and stored API responses. Malformed inputs are synthetic test data."""

from __future__ import annotations

import json
from decimal import Decimal

from tests.support import csv_text, message, order_record, response, values
from tradeloom.sources import messages, responses
from tradeloom.sources.tables import Tables

RESULT_KEYS = {
    "stock_write": "inventoryBulkAdjustQuantityAtLocation",
    "price_write": "metafieldsSet",
}


def test_order_text_fields_are_preserved_verbatim(spark, folder):
    record = order_record(
        "007",
        phone="0123",
        state="NA",
        city=" ",
        delivery_instructions="a,\r\n\r\nb",
        price="1.00005",
    )
    body = "\n" + csv_text(
        [record, order_record("8", quantity=""), order_record("9")[:-1]], "\r"
    )
    inbox = Tables(
        spark, folder.add(inbox_messages=[message(1, "ORDER", body)]).path
    ).inbox_messages
    columns = "row_idx client_order_ref phone state city delivery_instructions price malformed".split()
    assert values(messages.read_order_messages(inbox), *columns) == [
        (0, "007", "0123", "NA", " ", "a,\r\n\r\nb", Decimal("1.0001"), False),
        (1, "8", "", "", "", "", 10, True),
        (2, "9", None, None, None, None, None, True),
    ]


def test_stock_feed_columns_are_resolved_by_header_name(spark, folder):
    body = "default_code,potential_qty,default_code\nfirst,3.9,last,surplus\nfirst,n/a\nfirst"
    inbox = Tables(
        spark, folder.add(inbox_messages=[message(1, "STOCK", body)]).path
    ).inbox_messages
    assert values(
        messages.read_stock_feed(inbox),
        "row_idx",
        "sku",
        "colour",
        "quantity",
        "quantity_state",
    ) == [
        (0, "last", "", 3, "ok"),
        (1, "", "", None, "invalid"),
        (2, "", "", None, "blank"),
    ]


def test_stock_and_price_write_failures_are_classified_differently(spark, folder):
    cases = [
        (200, '{"data": {"RESULT": {"userErrors": []}}}', "ok", "ok"),
        (500, '{"data": {"RESULT": {}}}', "http_error", "ok"),
        (None, None, "http_error", "not_json"),
        (200, '{"data": {"RESULT": {}}', "not_json", "not_json"),
        (200, '{"errors": ["throttled"]}', "no_data", "errors"),
        (200, "{}", "no_data", "no_result"),
        (
            200,
            '{"data": {"RESULT": {"userErrors": [{}]}}, "errors": null}',
            "errors",
            "errors",
        ),
        (200, '{"data": null}', "no_result", "no_result"),
        (200, '{"data": {"RESULT": null}}', "no_result", "no_result"),
        (200, '{"data": {}}', "ok", "no_result"),
        (
            200,
            '{"data": {"RESULT": {"userErrors": [{"message": "No"}]}}}',
            "user_errors",
            "user_errors",
        ),
    ]
    records = [
        response(
            2 * case_index + kind_index,
            kind,
            "0",
            body and body.replace("RESULT", key),
            status_code=status,
        )
        for case_index, (status, body, *_) in enumerate(cases)
        for kind_index, (kind, key) in enumerate(RESULT_KEYS.items())
    ]
    results = responses.classify_write_results(
        Tables(spark, folder.add(api_responses=records * 2).path).api_responses
    )
    expected = [outcome for case in cases for outcome in case[2:]]
    assert values(results, "response_id", "outcome") == list(enumerate(expected))


def test_variant_lookup_returns_first_match_and_tolerates_malformed_payloads(
    spark, folder
):
    def make_payload(*nodes) -> dict:
        return {
            "data": {"productVariants": {"edges": [{"node": node} for node in nodes]}}
        }

    def make_node(available) -> dict:
        return {
            "id": "v",
            "inventoryItem": {"inventoryLevel": {"available": available}},
        }

    typical = [
        make_payload(make_node(5.0), make_node(9)),
        make_payload({"id": "v"}),
        make_payload(),
        {"data": {}},
    ]
    malformed = [
        make_payload(make_node("many")),
        make_payload(make_node(1e30)),
        make_payload([]),
        {"data": 3},
        {"data": {"productVariants": []}},
    ]
    records = [
        response(index, "variant_lookup", "A", json.dumps(body))
        for index, body in enumerate(typical + malformed)
    ]
    flattened_df = responses.flatten_variant_responses(
        Tables(spark, folder.add(api_responses=records).path).api_responses
    )
    rows = values(flattened_df, "response_id", "outcome", "current_stock")
    assert rows[:4] == [
        (0, "success", 5),
        (1, "success", None),
        (2, "not_found", None),
        (3, "invalid", None),
    ]
    assert len(rows) == len(records)
