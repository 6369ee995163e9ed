"""Queries for price lists, price books and the prices published to storefronts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models import prices as price_model
from tradeloom.operators import call_reports, orders, price_reports, pricing
from tradeloom.operators.joins import lookup
from tradeloom.plans import order_import, price_books
from tradeloom.plans.price_books import PriceBooks
from tradeloom.scratch import new_scratch_path
from tradeloom.settings import PriceSettings
from tradeloom.sources.responses import (
    get_accepted_price_writes,
    classify_write_results,
)
from tradeloom.sources.tables import Tables

_SETTINGS = PriceSettings()


def publish_price_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price job and return the chunk documents and manifest for each customer served."""
    run = price_books.publish_price_books(spark, data_dir, new_scratch_path(spark), 1)
    return price_books.current_documents(run.output).drop("message_id", "requested_at")


def validate_price_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price list with any cache validation errors that block its publication."""
    tables = Tables(spark, data_dir)
    return pricing.validate_price_cache(
        tables.pricelists, price_books.price_lines(tables)
    )


def price_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price request with its customer, price list and storefront company, and whether it can be served."""
    tables = Tables(spark, data_dir)
    filtered_tables = price_books.filter_requested_pricelists(tables)
    validation = pricing.validate_price_cache(
        filtered_tables.pricelists, price_books.price_lines(filtered_tables)
    )
    outcomes = price_books.get_request_outcomes(tables, validation)
    return outcomes.select(
        "message_id",
        "customer_ref",
        "partner_id",
        "pricelist_id",
        "company_gid",
        "status",
    )


def price_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective price per valid price list, SKU and carrier, flagging conflicts with other lines."""
    return price_books.price_books(Tables(spark, data_dir)).lines


def price_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every valid price list, requested or not, into JSON chunks of consecutive SKUs."""
    return pricing.build_price_chunks(
        price_book_lines(spark, data_dir), _SETTINGS.chunk_size
    )


def price_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for each customer served, which the storefront uses to locate a SKU's chunk."""
    tables = Tables(spark, data_dir)
    books, outcomes = _get_books_and_outcomes(tables)
    requests = pricing.get_latest_requests(outcomes)
    chunks = pricing.build_price_chunks(books.lines, _SETTINGS.chunk_size)
    columns = "customer_ref pricelist_id published currency_code currency_symbol chunk_count manifest".split()
    return pricing.build_price_manifests(
        requests, chunks, tables.pricelists, tables.master_records
    ).select(columns)


def price_publication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request was fully published or left the storefront with a mix of two versions."""
    tables = Tables(spark, data_dir)
    results = classify_write_results(tables.api_responses)
    return call_reports.get_publication_status(
        tables.inbox_messages, results, _SETTINGS.key_prefix
    )


def stale_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale chunks left on a storefront by an earlier, longer version of a customer's price book."""
    books, written_chunks = _get_books_and_written_chunks(Tables(spark, data_dir))
    return price_reports.find_stale_documents(
        written_chunks, books.lines, _SETTINGS.chunk_size
    )


def published_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published prices with current prices to show what republishing would change."""
    books, written_chunks = _get_books_and_written_chunks(Tables(spark, data_dir))
    return price_reports.classify_price_changes(
        price_reports.get_published_prices(written_chunks), books.lines
    )


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's price spread across the valid price lists in each currency."""
    tables = Tables(spark, data_dir)
    return price_reports.price_spread(
        price_books.price_books(tables).lines, tables.pricelists
    )


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted order line's price against the customer's price book."""
    tables = Tables(spark, data_dir)
    accepted_orders = orders.filter_accepted(order_import.validate_inbox_orders(tables))
    orders_with_pricelist = lookup(
        accepted_orders,
        tables.partners.select("partner_id", "pricelist_id"),
        ["partner_id"],
    )
    books = price_books.price_books(tables)
    lines = orders.explode_order_lines(
        orders_with_pricelist, "pricelist_id", "carrier_ref"
    )
    return price_reports.check_order_prices(lines, books.validation, books.lines)


def estimate_cache_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cache line's price with a fitted model, to impute missing prices and detect decimal errors."""
    model = price_model.estimate_cache_prices(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("model")
    estimates = price_model.estimate_prices(Tables(spark, data_dir).price_cache, model)
    return estimates.select("line_id", "fixed_price", "expected_price", "verdict")


def _get_books_and_outcomes(tables: Tables) -> tuple[PriceBooks, DataFrame]:
    books = price_books.price_books(price_books.filter_requested_pricelists(tables))
    return books, price_books.get_request_outcomes(tables, books.validation)


def _get_books_and_written_chunks(tables: Tables) -> tuple[PriceBooks, DataFrame]:
    books, outcomes = _get_books_and_outcomes(tables)
    writes = get_accepted_price_writes(tables.api_responses)
    return books, price_reports.get_written_chunks(
        writes, outcomes, _SETTINGS.key_prefix
    )
