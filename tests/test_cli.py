from __future__ import annotations

import json
from datetime import time

import pytest

from tests.support import payment_message, payment_record, values
from tradeloom import cli
from tradeloom.settings import BrandOverride, OrderSettings, Settings, ShippingRule


@pytest.fixture
def one_payment(spark, folder, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    folder.add(
        partners=[{"partner_id": 1, "ref": "AC1"}],
        inbox_messages=[payment_message(1, payment_record("R"))],
    )
    return folder.path


@pytest.mark.parametrize(
    ("command", "job"),
    [
        (["run", "import_payments", "--run-id", "1"], "payments"),
        (["stream", "payments"], "payment_stream"),
    ],
)
def test_jobs_and_streams_accept_settings_file(
    spark, one_payment, tmp_path, out, command, job
):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"payments": {"destination_account": 7}}))
    cli.main(
        [
            *command,
            "--input",
            one_payment,
            "--output",
            out,
            "--settings",
            str(settings_path),
        ]
    )
    assert values(
        spark.read.parquet(f"{out}/{job}/payments"), "destination_account"
    ) == [7]


def test_query_command_writes_parquet(spark, one_payment, out):
    cli.main(["query", "payment_total_check", "--input", one_payment, "--output", out])
    assert values(spark.read.parquet(out), "verdict") == ["unreadable"]


def test_list_command_summarizes_all_jobs_streams_and_queries(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.JOBS) + len(cli.STREAMS) + len(cli.QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_nested_settings_are_read_from_json():
    rule = {"text": "bike", "carrier_ref": "BIKE", "lead_days": 2}
    text = json.dumps(
        {
            "orders": {
                "cutoff": "12:00",
                "shipping_rules": [rule],
                "override": {"brand": "X"},
            }
        }
    )
    assert Settings.from_json(text) == Settings(
        orders=OrderSettings(time(12), (ShippingRule(**rule),), BrandOverride("X"))
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"fed": {}}',
        '{"feed": {"rows": 5}}',
        '{"feed": {"row_limit": 0}}',
        '{"models": {"first_week": "2024-06-04"}}',
    ],
)
def test_unknown_and_invalid_settings_are_rejected(text):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_json(text)
