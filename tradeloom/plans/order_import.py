"""Order message import jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tradeloom.operators import addresses, orders, supply
from tradeloom.operators.joins import union_all
from tradeloom.operators.master import resolve_customer
from tradeloom.plans.bookkeeping import claim_messages, filter_tables_by_keys
from tradeloom.settings import OrderSettings
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.messages import read_order_messages
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

_DELIVERY_FIELDS = (*addresses.ADDRESS_FIELDS, "delivery_instructions")
_ORDERS_LEDGER = Ledger(
    "sales_orders",
    ["client_order_ref"],
    lambda df: df.select(orders.CUSTOMER_REFERENCE),
)
_ADDRESSES_LEDGER = Ledger(
    "new_addresses", ["address_key"], lambda df: df.select("address_key")
)


def import_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: OrderSettings = OrderSettings(),
) -> Run:
    """Import new order messages, rejecting invalid orders individually.

    See ``run_orders`` for the output tables.
    """
    with JobOutput(spark, output_dir, "orders").run(run_id) as run:
        run_orders(run, _claim_orders(run, Tables(spark, input_dir)), settings)
    return run


def import_whole_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: OrderSettings = OrderSettings(),
) -> Run:
    """Import each new order message on an all-or-nothing basis.

    Writes ``message_verdicts`` and, for successful messages, the output tables of ``create_orders``. Failed
    messages are written to ``quarantine`` with their bodies so they can be corrected and resubmitted.
    """
    with JobOutput(spark, output_dir, "whole_message_orders").run(run_id) as run:
        tables = _claim_orders(run, Tables(spark, input_dir))
        outcomes = run.produce(
            "order_outcomes", lambda: _get_order_outcomes(run, tables, settings)
        )
        verdicts = run.write(
            "message_verdicts", orders.message_verdicts(tables.inbox_messages, outcomes)
        )
        failed_messages = verdicts.where(col("state") == "error").select(
            "message_id", "failed_ref", "reason", "bad_row"
        )
        run.write_alongside(
            "quarantine", tables.inbox_messages.join(failed_messages, "message_id")
        )
        create_orders(
            run,
            tables,
            outcomes.join(failed_messages, "message_id", "left_anti"),
            settings,
        )
    return run


def extend_address_book(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: OrderSettings = OrderSettings(),
) -> Run:
    """Write ``order_addresses`` for accepted orders and a new ``address_book`` version that includes them."""
    tables = Tables(spark, input_dir)
    accepted_orders = orders.filter_accepted(
        validate_inbox_orders(tables, settings, header_fields=addresses.ADDRESS_FIELDS)
    )
    matched_orders = addresses.match_addresses(
        accepted_orders.select(*orders.ORDER_KEY, *addresses.ADDRESS_FIELDS),
        tables.partners,
    )
    with JobOutput(spark, output_dir, "addresses").run(run_id) as run:
        prior_addresses = run.earlier("order_addresses")
        created_addresses = (
            None
            if prior_addresses is None
            else addresses.new_addresses(prior_addresses)
        )
        order_addresses = run.write(
            "order_addresses",
            addresses.flag_address_creators(matched_orders, created_addresses),
        )
        created_addresses = union_all(
            addresses.new_addresses(order_addresses), created_addresses
        )
        run.write(
            "address_book", addresses.address_book(tables.partners, created_addresses)
        )
    return run


def export_order_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: OrderSettings = OrderSettings(),
) -> Run:
    """Write accepted orders as nested ``documents``. A rerun overwrites only its own output."""
    tables = Tables(spark, input_dir)
    accepted_orders = orders.filter_accepted(
        get_orders_with_dates(tables, settings, header_fields=_DELIVERY_FIELDS)
    )
    with JobOutput(spark, output_dir, "order_documents").run(
        run_id, replace=True
    ) as run:
        run.write(
            "documents",
            orders.build_order_documents(
                addresses.match_addresses(accepted_orders, tables.partners), settings
            ),
        )
    return run


def run_orders(run: Run, tables: Tables, settings: OrderSettings) -> DataFrame:
    """Import the orders in the inbox and return their outcomes.

    Writes ``order_outcomes``, ``order_rejects`` and the output tables of ``create_orders``.
    """
    outcomes = run.produce(
        "order_outcomes", lambda: _get_order_outcomes(run, tables, settings)
    )
    run.write_alongside("order_rejects", orders.order_rejects(outcomes))
    create_orders(run, tables, orders.filter_accepted(outcomes), settings)
    return outcomes


def create_orders(
    run: Run, tables: Tables, accepted_orders: DataFrame, settings: OrderSettings
) -> None:
    """Write ``sales_orders``, ``sales_lines``, ``delivery_charges``, ``backorder_notes`` and ``new_addresses``."""
    lines = orders.explode_order_lines(accepted_orders, "backend_id").drop(
        "brand_lead_days"
    )
    charges = accepted_orders.select(
        *orders.ORDER_KEY, "carrier_ref", col("shipping_price").alias("delivery_charge")
    )
    run.write_alongside("sales_lines", lines)
    run.write_alongside("delivery_charges", charges)
    run.write_alongside("backorder_notes", supply.backorder_notes(lines))

    matched_orders = addresses.match_addresses(
        accepted_orders.drop("lines"), tables.partners
    )
    orders_with_addresses = addresses.flag_address_creators(
        matched_orders, _ADDRESSES_LEDGER.earlier(run, matched_orders)
    )
    run.write_alongside("new_addresses", addresses.new_addresses(orders_with_addresses))
    run.write_alongside(
        "sales_orders",
        orders.build_order_headers(orders_with_addresses, settings, "line_count"),
    )


def get_current_address_book(output: JobOutput, tables: Tables) -> DataFrame:
    """Return the stored partners plus all addresses added by order import runs."""
    return addresses.address_book(
        tables.partners, output.read("new_addresses").drop("run_id")
    )


def validate_inbox_orders(
    tables: Tables,
    settings: OrderSettings = OrderSettings(),
    header_fields: Sequence[str] = (),
) -> DataFrame:
    """Return every inbox order with its validation status, carrier and nested lines. Stock is not checked."""
    return validate_order_rows(
        read_order_messages(tables.inbox_messages), tables, settings, header_fields
    )


def validate_order_rows(
    order_rows: DataFrame,
    tables: Tables,
    settings: OrderSettings,
    header_fields: Sequence[str] = (),
) -> DataFrame:
    """Validate already parsed order rows. See ``validate_inbox_orders`` for the result."""
    resolved_rows = orders.resolve_product(
        order_rows, supply.build_product_id_lookup(tables.products)
    )
    draft_orders = _build_draft_orders(
        orders.group_orders(resolved_rows, header_fields), tables, settings
    )
    return orders.reject_duplicates(
        orders.validate_orders(draft_orders), tables.existing_orders
    )


def get_orders_with_dates(
    tables: Tables,
    settings: OrderSettings = OrderSettings(),
    header_fields: Sequence[str] = (),
    line_fields: Sequence[str] = (),
) -> DataFrame:
    """Validate inbox orders, adding each line's route and backorder flag and each accepted order's promised date."""
    catalogue = supply.build_order_catalogue(
        get_available_products(tables), tables.master_records, settings.override
    )
    order_rows = supply.flag_backorders(
        orders.resolve_product(read_order_messages(tables.inbox_messages), catalogue)
    )
    draft_orders = _build_draft_orders(
        orders.group_orders(
            order_rows, header_fields, (*orders.SUPPLY_FIELDS, *line_fields)
        ),
        tables,
        settings,
    )
    validated_orders = orders.validate_orders(
        orders.with_promised_dates(draft_orders, settings)
    )
    promised_at = when(col("status") == orders.ACCEPTED, col("promised_at"))
    return orders.reject_duplicates(
        validated_orders, tables.existing_orders
    ).withColumn("promised_at", promised_at)


def get_available_products(tables: Tables) -> DataFrame:
    """Return products with their available-to-promise stock."""
    return supply.with_available_to_promise(
        tables.products, tables.warehouse_stock, tables.master_records
    )


def _build_draft_orders(
    grouped_orders: DataFrame, tables: Tables, settings: OrderSettings
) -> DataFrame:
    return orders.classify_shipping(
        resolve_customer(grouped_orders, tables.partners), settings.shipping_rules
    )


def _claim_orders(run: Run, tables: Tables) -> Tables:
    return claim_messages(
        run, tables, tables.inbox_messages.where(col("type") == "ORDER")
    )


def _get_order_outcomes(run: Run, tables: Tables, settings: OrderSettings) -> DataFrame:
    """Validate inbox orders, rejecting duplicates of existing orders and of those created by earlier runs."""
    get_order_rows = cache(partial(read_order_messages, tables.inbox_messages))
    existing_refs = union_all(
        tables.existing_orders.select(orders.CUSTOMER_REFERENCE),
        _ORDERS_LEDGER.earlier(run, get_order_rows()),
    )
    order_tables = filter_tables_by_keys(
        tables.using(existing_orders=existing_refs),
        get_order_rows,
        products="sku",
        existing_orders="client_order_ref",
    )
    filtered_tables = filter_tables_by_keys(
        order_tables, lambda: order_tables.products, warehouse_stock="product_id"
    )
    return get_orders_with_dates(filtered_tables, settings, _DELIVERY_FIELDS)
