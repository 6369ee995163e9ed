from __future__ import annotations

import json
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.messy import MessyDataGenerator
from tests.support import (
    assert_matches_expected,
    configured,
    crash_before,
    csv_text,
    feed_message,
    stock_mark,
    message,
    order_record,
    parse_csv,
    price_line,
    product,
    master_record,
    recorded_plans,
    response,
    count_file_scans,
    storefront,
    values,
    variant,
)
from tradeloom.operators import audit
from tradeloom.plans import inbox, intake
from tradeloom.plans.price_books import current_documents
from tradeloom.sources.tables import SchemaMismatchError


def test_landing_files_are_ingested_intact_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "drop"
    files = {
        "ORDER/1.csv": b' caf\xe9,"a"\r\n\n\x80\xff\r',
        "PAYMENT/2.csv": b"x",
        "PAYMENT/3.csv": b"x",
        "ORDER/notes.csv": b"y",
    }

    def write_file(name: str, content: bytes) -> None:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)

    for name, content in files.items():
        write_file(name, content)
    intake.ingest_message_files(spark, str(landing_dir), out, 1)
    write_file("ORDER/4.csv", b"late")
    write_file("PAYMENT/3.csv", b"rewritten")
    # The first order file exceeds this limit, so Spark would fail if it read that file again.
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        messages = intake.ingest_message_files(
            spark, str(landing_dir), out, 2
        ).output.read("messages")

    assert values(messages, "message_id", "type", "byte_count", "body") == [
        (1, "ORDER", 15, files["ORDER/1.csv"].decode("latin-1")),
        (2, "PAYMENT", 1, "x"),
        (3, "PAYMENT", 1, "x"),
        (4, "ORDER", 4, "late"),
    ]
    assert all((landing_dir / name).exists() for name in files)


def write_landing_files(landing_dir, *names: str) -> None:
    for name in names:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(name.encode("latin-1"))


def test_distributed_listing_of_mounted_directory_matches_file_source(
    spark, tmp_path, out
):
    landing_dir = tmp_path / "drop"
    write_landing_files(
        landing_dir,
        "ORDER/1.csv",
        "a b/c/PAYMENT/-2.csv",
        "ORDER/3.txt",
        "_tmp/ORDER/4.csv",
        ".old/ORDER/5.csv",
    )
    (landing_dir / "ORDER/6.csv").touch()
    with mock.patch.object(
        DataFrameReader, "load", side_effect=AssertionError("listed in one process")
    ):
        mounted_df = intake.ingest_message_files(
            spark, str(landing_dir), f"{out}/mounted", 1
        ).read("messages")
    with mock.patch("tradeloom.sources.mounted.is_mounted", return_value=False):
        remote_df = intake.ingest_message_files(
            spark, str(landing_dir), f"{out}/remote", 1
        ).read("messages")
    assert values(mounted_df, "message_id", "body") == [
        (-2, "a b/c/PAYMENT/-2.csv"),
        (1, "ORDER/1.csv"),
    ]
    assert mounted_df.dtypes == remote_df.dtypes and values(mounted_df) == values(
        remote_df
    )


def test_restarted_ingestion_defers_new_files_to_next_run(spark, tmp_path, out):
    landing_dir = tmp_path / "drop"
    write_landing_files(landing_dir, "ORDER/1.csv")
    with crash_before("messages"):
        intake.ingest_message_files(spark, str(landing_dir), out, 1)
    write_landing_files(landing_dir, "ORDER/2.csv")
    runs = [
        intake.ingest_message_files(spark, str(landing_dir), out, run_id)
        for run_id in (1, 2, 3)
    ]
    assert [values(run.read("messages"), "message_id") for run in runs] == [
        [1],
        [2],
        [],
    ]


@pytest.mark.parametrize(("kind", "bad_rows"), [("ORDER", [1]), ("PAYMENT", [0, 1])])
def test_malformed_records_are_quarantined_with_raw_text(
    spark, folder, out, kind, bad_rows
):
    # The truncated record is synthetic test data.
    records = [csv_text([order_record("R")], ""), 'R,"cut\noff"']
    run = intake.parse_messages(
        spark,
        folder.add(inbox_messages=[message(1, kind, "\n".join(records))]).path,
        out,
        1,
        kind,
    )
    assert values(run.read("quarantine")) == [
        (1, index, records[index]) for index in bad_rows
    ]


def test_data_quality_findings_identify_each_failing_row(spark, folder, out):
    folder.add(
        products=[product(1, "A"), product(2, "A"), product(3, "NULL")],
        stock_marks=[stock_mark(9, None)] * 2,
    )
    run = intake.load_master_data(spark, folder.path, out, 1)
    findings = [
        (check, json.loads(row)["product_id"])
        for check, row in values(run.read("findings"), "check_name", "record")
    ]
    assert findings == [
        ("orphan_mark", 9),
        ("orphan_mark", 9),
        ("shadowed_sku", 2),
        ("unusable_sku", 3),
    ]
    assert_matches_expected(run.read("summary"), "load_master_data", folder.path)


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, folder, out):
    pq.write_table(
        pa.table({"product_id": ["1"], "warehouse_id": [1]}),
        f"{folder.path}/stock_marks.parquet/first.parquet",
    )
    expected_error = "stock_marks.product_id is string, expected bigint; stock_marks.date_added is missing"
    with pytest.raises(SchemaMismatchError, match=expected_error):
        intake.load_master_data(spark, folder.path, out, 1)


def test_interrupted_inbox_run_resumes_without_duplicate_output(spark, folder, out):
    folder.add(**MessyDataGenerator(seed=2).tables())
    with crash_before("manifest_documents"):
        inbox.process_inbox(spark, folder.path, out, 1)
    run = inbox.process_inbox(spark, folder.path, out, 1)

    status_df = run.read("message_status")
    assert_matches_expected(status_df, "process_inbox", folder.path)
    assert values(run.read("quarantine"), "message_id") == values(
        status_df.where("flow = 'unrouted'"), "message_id"
    )
    succeeded = dict(values(status_df.groupBy("flow").sum("succeeded")))
    assert run.read("sales_orders").count() == succeeded["orders"]
    assert run.read("payments").count() == succeeded["payments"]


def test_prefiltering_large_tables_for_small_inbox_preserves_results(
    spark, folder, out, large_master_data
):
    run = inbox.process_inbox(
        spark, folder.add(**MessyDataGenerator(seed=6).tables()).path, out, 1
    )
    documents = current_documents(run.output).drop("message_id", "requested_at")
    changed_log = audit.parse_logs(
        run.read("outbox").where("sync_mode = 'changed'"), audit.CHANGED_LOG_COLUMNS
    )
    assert_matches_expected(run.read("message_status"), "process_inbox", folder.path)
    assert_matches_expected(run.read("backorder_notes"), "backorder_notes", folder.path)
    assert_matches_expected(documents, "publish_price_books", folder.path)
    assert_matches_expected(changed_log, "changed_sync_audit", folder.path)


def test_flows_share_input_scans(spark, folder, out):
    with recorded_plans() as plans:
        inbox.process_inbox(
            spark, folder.add(**MessyDataGenerator(seed=2).tables()).path, out, 1
        )
    assert (
        count_file_scans(plans, "external_id") == 2
    ), "only the envelopes and the quarantine"
    assert sum("company_lookup" in plan for plan in plans) == 1
    assert sum("message_route" in plan for plan in plans) == 1
    assert count_file_scans(plans, "requested_at") == 1
    assert (
        count_file_scans(plans, "batch_no") == 2
    ), "only the payloads and the list of batches"


def test_routes_duplicate_and_null_key_messages(spark, folder, out):
    company = json.dumps(
        {"data": {"companies": {"edges": [{"node": {"id": "gid://shop/Company/1"}}]}}}
    )
    duplicates = [
        message(1, "PRICE", external_id="AC1"),
        feed_message(3, "shop", ("A", 5)),
    ]
    null_keys = [
        message(2, "PRICE"),
        message(4, "STOCK"),
        message(5, "STOCK", "x", store=None),
        message(6, None, "y"),
    ]
    folder.add(
        storefronts=[storefront("shop")],
        master_records=[
            master_record(101, "carrier", ref="NEXT"),
            master_record(301, "message_route", "Feed shop"),
        ],
        pricelists=[
            {"pricelist_id": number, "categories": ["chair"]} for number in (1, 2)
        ],
        partners=[
            {"partner_id": number, "ref": "AC1", "pricelist_id": number}
            for number in (1, 2)
        ],
        products=[product(1, "A")],
        price_cache=[price_line(1, 1, 7), price_line(2, 1, 8, pricelist_id=2)],
        store_variants=[variant(1, "shop", "A", 4)],
        api_responses=[response(1, "company_lookup", "AC1", company)],
        inbox_messages=[*duplicates, *duplicates, *null_keys],
    )
    run = inbox.process_inbox(spark, folder.path, out, 1)
    assert values(run.read("message_status")) == [
        *[(1, "prices", "done", 2, 0)] * 2,
        (2, "prices", "error", 0, 1),
        *[(3, "full_sync", "done", 1, 0)] * 2,
        (4, "full_sync", "skipped", 0, 0),
        (5, "unrouted", "skipped", 0, 0),
        (6, "unrouted", "skipped", 0, 0),
    ]
    assert values(run.read("quarantine"), "message_id", "body") == [(5, "x"), (6, "y")]
    assert values(run.read("chunk_documents"), "value") == ['{"A":{"NEXT":7.0000}}']
    audits = values(run.read("outbox"), "sequence_no", "message_id", "body")
    assert [(*ids, len(parse_csv(body))) for *ids, body in audits] == [
        (1, 3, 3),
        (2, 3, 3),
        (3, 4, 1),
    ]
