"""Helpers for building input tables and comparing results. All test people, accounts and addresses are synthetic."""

from __future__ import annotations

import csv
import io
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.queries import expected
from tradeloom.sources.outputs import Run
from tradeloom.sources.schemas import ORDER_LAYOUT, PAYMENT_LAYOUT, TABLE_SCHEMAS

THURSDAY = datetime(2024, 1, 4, 9, 0)


class Folder:
    """A directory of Parquet input tables that tests can append to. Omitted columns default to null."""

    def __init__(self, path: Path) -> None:
        self.path = str(path)
        self._files = 0
        for table in TABLE_SCHEMAS:
            (path / f"{table}.parquet").mkdir(parents=True)
            self._write(table, [], "first")
        self._untouched = set(TABLE_SCHEMAS)

    def add(self, **tables: Iterable[dict]) -> Folder:
        """Add one file to each given table, with a later modification time than all previous files."""
        for table, rows in tables.items():
            self._write(
                table,
                list(rows),
                "first" if table in self._untouched else f"part-{self._files}",
            )
            self._untouched.discard(table)
        return self

    def replace(self, table: str, rows: list[dict]) -> None:
        """Overwrite the table's first file with ``rows``."""
        self._write(table, rows, "first")

    def _write(self, table: str, rows: list[dict], file_stem: str) -> None:
        # Write to a hidden file and rename it so that a running stream never reads a partial file.
        temp_path = Path(f"{self.path}/{table}.parquet/.{file_stem}")
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), temp_path
        )
        self._files += 1
        os.utime(temp_path, (1_700_000_000 + self._files,) * 2)
        temp_path.replace(temp_path.with_name(f"{file_stem}.parquet"))


@contextmanager
def crash_before(table: str) -> Iterator[None]:
    """Inject a failure just before ``table`` is written and assert that the enclosed job or stream raises it."""
    original_write = Run.write

    def failing_write(run: Run, name: str, df: DataFrame) -> DataFrame:
        if name == table:
            raise RuntimeError("simulated crash")
        return original_write(run, name, df)

    with mock.patch.object(Run, "write", failing_write), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet or checkpointed within the context."""
    plans = []

    def patch_method(target_class: type, method_name: str, get_df=lambda df: df):
        original = getattr(target_class, method_name)

        def record_plan(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        return mock.patch.object(target_class, method_name, record_plan)

    with patch_method(ClassicDataFrame, "checkpoint"), patch_method(
        DataFrameWriter, "parquet", lambda writer: writer._df
    ):
        yield plans


def count_file_scans(plans: Sequence[str], column: str) -> int:
    """Count the Parquet file scans in ``plans`` that read a column with the given name."""
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", "\n".join(plans)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if one column is requested, sorted ascending with nulls first."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def csv_text(records: Iterable[Sequence], line_terminator: str = "\r\n") -> str:
    def format_record(record: Sequence) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(format_record(record) for record in records)


def parse_csv(body: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(body, newline="")) if record]


def message(
    message_id: int, kind: str | None, body: str | None = None, **envelope
) -> dict:
    defaults = {"store": "shop", "backend_id": 1, "received_at": THURSDAY}
    return {
        "message_id": message_id,
        "type": kind,
        "body": body,
        **defaults,
        **envelope,
    }


def order_record(reference: str, **cells) -> list:
    defaults = {
        "account": "AC1",
        "sku": "A",
        "quantity": 1,
        "price": 10,
        "shipping_title": "Next Day",
    }
    row = {"client_order_ref": reference, "shipping_price": 5, **defaults, **cells}
    return [row.get(name, "") for name in ORDER_LAYOUT.cells]


def payment_record(reference: str, **cells) -> list:
    row = {
        "order_number": reference,
        "account": "AC1",
        "total_price": 50,
        "currency": "GBP",
        **cells,
    }
    return [row.get(name, "") for name in PAYMENT_LAYOUT.cells]


def order_message(message_id: int, *records: list, **envelope) -> dict:
    return message(message_id, "ORDER", csv_text(records), **envelope)


def payment_message(message_id: int, *records: list, **envelope) -> dict:
    return message(message_id, "PAYMENT", csv_text(records), **envelope)


def feed_message(message_id: int, store: str, *records: Sequence, **envelope) -> dict:
    """Build a stock feed message from records of SKU, quantity and optional colour."""
    body = csv_text([("default_code", "potential_qty", "colour"), *records])
    return message(message_id, "STOCK", body, store=store, **envelope)


def product(product_id: int, sku: str | None, **columns) -> dict:
    defaults = {
        "category": "chair",
        "published": True,
        "active": True,
        "classification": "dropship",
    }
    return {
        "product_id": product_id,
        "sku": sku,
        "template": {"type": "product", "active": True},
        **defaults,
        **columns,
    }


def storefront(store: str, sync_mode: str = "full", **columns) -> dict:
    defaults = {
        "feed": f"Feed {store}",
        "regions": ["UK"],
        "location_ref": "7",
        "customer_ref": "AC1",
        "backend_id": 1,
    }
    return {"store": store, "sync_mode": sync_mode, **defaults, **columns}


def variant(
    variant_id: int, store: str, sku: str | None, stock: int | None, **columns
) -> dict:
    gid_types = {
        "variant_gid": "ProductVariant",
        "item_gid": "InventoryItem",
        "product_gid": "Product",
    }
    gids = {name: f"gid://shop/{kind}/{variant_id}" for name, kind in gid_types.items()}
    return {
        **gids,
        "store": store,
        "sku": sku,
        "current_stock": stock,
        "seen_at": THURSDAY,
        **columns,
    }


def master_record(record_id: int, kind: str, name: str = "", **columns) -> dict:
    return {"record_id": record_id, "kind": kind, "name": name, **columns}


def stock_lot(
    product_id: int, quantity: str | int | None, warehouse_id: int = 1
) -> dict:
    return {
        "product_id": product_id,
        "warehouse_id": warehouse_id,
        "potential_qty": _to_decimal(quantity),
    }


def stock_mark(
    product_id: int, date_added: datetime | None, warehouse_id: int | None = 1
) -> dict:
    return {
        "product_id": product_id,
        "warehouse_id": warehouse_id,
        "date_added": date_added,
    }


def price_line(
    line_id: int, product_id: int, price: str | int | None, **columns
) -> dict:
    defaults = {"pricelist_id": 1, "carrier_id": 101}
    return {
        "line_id": line_id,
        "product_id": product_id,
        "fixed_price": _to_decimal(price),
        **defaults,
        **columns,
    }


def response(
    response_id: int, kind: str, request_key: str, body: str | None, **columns
) -> dict:
    defaults = {
        "store": "shop",
        "message_id": 1,
        "called_at": THURSDAY,
        "status_code": 200,
    }
    return {
        "response_id": response_id,
        "kind": kind,
        "request_key": request_key,
        "body": body,
        **defaults,
        **columns,
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` matches the SQL statement's columns and rows, ignoring row order but not duplicates."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    connection = connect_duckdb(data_dir)
    relation = connection.sql(statement)
    assert table.column_names == list(relation.columns)
    actual_rows = Counter(_normalize_value(row) for row in table.to_pylist())
    expected_rows = Counter(_normalize_value(row) for row in relation.fetchall())
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_expected(
    result: DataFrame | pa.Table, query_name: str, data_dir: str | Path
) -> None:
    assert_matches_sql(result, expected.build_statement(query_name), data_dir)


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)
