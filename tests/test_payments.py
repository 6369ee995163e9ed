from __future__ import annotations

import pytest

from tests.support import (
    crash_before,
    payment_message,
    payment_record,
    master_record,
    values,
)
from tradeloom.plans import payment_import
from tradeloom.settings import PaymentSettings
from tradeloom.sources.tables import Tables


@pytest.fixture
def ledger(folder):
    return folder.add(
        partners=[{"partner_id": 1, "ref": "AC1"}],
        master_records=[master_record(201, "currency", "GBP")],
    )


def test_imports_one_payment_per_order_using_first_row_total(spark, ledger, out):
    records = [
        payment_record("9"),
        payment_record("10", currency="XXX"),
        payment_record("9", total_price=70),
        payment_record("11", account="nobody"),
        payment_record("12", total_price=""),
    ]
    ledger.add(inbox_messages=[payment_message(1, *records)])
    settings = PaymentSettings(destination_account=5)
    with crash_before("payment_rejects"):
        payment_import.import_payments(spark, ledger.path, out, 1, settings)
    for run_id in (1, 1, 2):
        output = payment_import.import_payments(
            spark, ledger.path, out, run_id, settings
        ).output

    payments = values(
        output.read("payments"),
        "payment_reference",
        "ref",
        "amount",
        "currency_id",
        "destination_account",
    )
    assert payments == [("10", "10", 50, None, 5), ("9", "9", 50, 201, 5)]
    rejects = values(output.read("payment_rejects"), "order_number", "reason")
    assert rejects == [("11", "unknown_customer"), ("12", "malformed")]


def test_reads_input_tables_from_catalog(spark, ledger, out):
    tables = Tables(
        spark, ledger.add(inbox_messages=[payment_message(1, payment_record("R"))]).path
    )
    for name in ("inbox_messages", "partners", "master_records"):
        getattr(tables, name).selectExpr(
            "1 AS surplus", "*"
        ).createOrReplaceGlobalTempView(name)
    run = payment_import.import_payments(spark, "catalog:global_temp", out, 1)
    assert values(
        run.read("payments"), "order_number", "partner_id", "currency_id"
    ) == [("R", 1, 201)]


def test_last_order_uses_numeric_sort_only_if_all_order_numbers_are_numeric(
    spark, ledger, out
):
    messages = [
        payment_message(1, payment_record("9"), payment_record("10", account="nobody")),
        payment_message(
            2, payment_record("9"), payment_record("10"), payment_record("1a")
        ),
        payment_message(
            3, payment_record("7"), payment_record("07"), payment_record("x")[:3]
        ),
    ]
    run = payment_import.import_last_payments(
        spark, ledger.add(inbox_messages=messages).path, out, 1
    )
    payments = values(
        run.read("payments"),
        "message_id",
        "order_number",
        "partner_id",
        "orders_left_unpaid",
    )
    assert payments == [(1, "10", None, 1), (2, "9", 1, 2), (3, "7", 1, 1)]
