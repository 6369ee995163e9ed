"""Ingestion queries for messages, stored API responses and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import call_reports, catalogue, quality
from tradeloom.plans import inbox, intake
from tradeloom.scratch import new_scratch_path
from tradeloom.settings import SyncSettings
from tradeloom.sources import messages, responses
from tradeloom.sources.tables import Tables


def process_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all flows over the inbox and return one row per message with its flow and processing status."""
    return inbox.process_inbox(spark, data_dir, new_scratch_path(spark), 1).read(
        "message_status"
    )


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load master data and return, per data quality check, the number of rows the flows would silently skip."""
    return intake.load_master_data(spark, data_dir, new_scratch_path(spark), 1).read(
        "summary"
    )


def read_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all order messages into typed, numbered records, flagging and quarantining malformed ones."""
    return (
        intake.parse_messages(spark, data_dir, new_scratch_path(spark), 1, "ORDER")
        .read("rows")
        .drop("raw_record")
    )


def read_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all payment messages into typed, numbered records, flagging and quarantining malformed ones."""
    return (
        intake.parse_messages(spark, data_dir, new_scratch_path(spark), 1, "PAYMENT")
        .read("rows")
        .drop("raw_record")
    )


def read_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feed messages into rows with whole-unit quantities, resolving columns by name."""
    columns = "message_id row_idx store product_ref sku region colour date_added quantity quantity_state".split()
    return messages.read_stock_feed(Tables(spark, data_dir).inbox_messages).select(
        columns
    )


def flatten_variant_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored variant lookup response into its outcome and the returned variant."""
    return responses.flatten_variant_responses(Tables(spark, data_dir).api_responses)


def flatten_company_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored company lookup response into its outcome and the returned company."""
    return responses.flatten_company_responses(Tables(spark, data_dir).api_responses)


def classify_write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored stock or price write by whether the storefront accepted it."""
    return responses.classify_write_results(Tables(spark, data_dir).api_responses)


def failed_storefront_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup or write that never succeeded, with the storefront's last error message."""
    return intake.report_failed_calls(spark, data_dir, new_scratch_path(spark), 1).read(
        "failed_calls"
    )


def lookup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups where the storefront returned a different variant or company than the one requested."""
    variants = flatten_variant_responses(spark, data_dir)
    companies = flatten_company_responses(spark, data_dir)
    return call_reports.lookup_mismatches(variants, companies)


def normalize_remote_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's bare IDs and the encoded IDs used in stock writes."""
    tables = Tables(spark, data_dir)
    return catalogue.normalize_remote_ids(
        tables.store_variants, tables.storefronts, SyncSettings().platform
    )


def message_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each backend's sequence numbers, which indicate lost or duplicated messages."""
    return quality.find_sequence_violations(Tables(spark, data_dir).inbox_messages)
