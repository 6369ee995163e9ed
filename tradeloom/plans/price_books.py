"""Publishing customers' price books."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import pricing
from tradeloom.operators.joins import lookup, prefilter, union_all
from tradeloom.plans.bookkeeping import claim_messages, filter_tables_by_keys
from tradeloom.scratch import checkpoint, stage_as_parquet
from tradeloom.settings import PriceSettings
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.responses import flatten_company_responses
from tradeloom.sources.tables import Tables

_DOCUMENT_TABLES = ("chunk_documents", "manifest_documents")
_PUBLISHED_LEDGER = Ledger(
    "manifest_documents", ["customer_ref"], lambda manifests: manifests.drop("value")
)


@dataclass(frozen=True)
class PriceBooks:
    """Each list's ``validation``, and the effective price ``lines`` of the valid lists."""

    validation: DataFrame
    lines: DataFrame


def publish_price_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: PriceSettings = PriceSettings(),
) -> Run:
    """Answer the new price requests.

    ``run_prices`` names the tables that it writes.
    """
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "price_books").run(run_id) as run:
        run_prices(
            run,
            claim_messages(
                run, tables, tables.inbox_messages.where(col("type") == "PRICE")
            ),
            settings,
        )
    return run


def run_prices(run: Run, tables: Tables, settings: PriceSettings) -> DataFrame:
    """Publish the book of each customer in the inbox once, and return the requests' outcomes.

    Writes ``price_requests``, the refused ones to ``price_rejects``, then ``chunk_documents`` and only after
    them ``manifest_documents``, so that no manifest points at a chunk that isn't there yet.
    """
    refs = tables.inbox_messages.select(
        col("external_id").alias("ref"), col("external_id").alias("request_key")
    )
    tables = filter_tables_by_keys(
        tables, lambda: refs, partners="ref", api_responses="request_key"
    )
    context = checkpoint(_build_request_context(tables))
    requested = filter_requested_pricelists(tables, context)
    books = price_books(
        filter_tables_by_keys(
            requested, lambda: requested.price_cache, products="product_id"
        )
    )
    all_chunks = run.alongside(
        lambda: checkpoint(
            pricing.build_price_chunks(
                books.lines, settings.chunk_size, sizes=books.validation
            )
        )
    )
    outcomes = run.write(
        "price_requests",
        get_request_outcomes(tables, books.validation, settings, context),
    )
    refused = outcomes.where(col("status") != "ok")
    run.write_alongside(
        "price_rejects",
        refused.select("message_id", "customer_ref", col("status").alias("reason")),
    )

    requests = checkpoint(
        pricing.get_latest_requests(outcomes, _PUBLISHED_LEDGER.earlier(run, outcomes))
    )
    chunks = all_chunks.result()
    manifests = pricing.build_price_manifests(
        requests, chunks, tables.pricelists, tables.master_records
    )
    run.write("chunk_documents", pricing.chunk_documents(requests, chunks, settings))
    run.write("manifest_documents", pricing.manifest_documents(manifests, settings))
    return outcomes


def current_documents(output: JobOutput) -> DataFrame:
    """The document last written under each customer and key. Chunks that a shorter book left over stay."""
    return union_all(
        *(output.current(table, pricing.DOCUMENT_KEY) for table in _DOCUMENT_TABLES)
    )


def price_lines(tables: Tables) -> DataFrame:
    """The cache lines that belong to their list."""
    return pricing.get_price_lines(
        tables.pricelists, tables.price_cache, tables.products, tables.master_records
    )


def price_books(tables: Tables) -> PriceBooks:
    """Validate and resolve the price lists in one pass over the cache."""
    entries = checkpoint(pricing.deduplicate_price_lines(price_lines(tables)))
    validation = stage_as_parquet(
        pricing.validate_price_cache(tables.pricelists, entries)
    )
    return PriceBooks(validation, pricing.build_price_book_lines(entries, validation))


def filter_requested_pricelists(
    tables: Tables, customers: DataFrame | None = None
) -> Tables:
    """``tables`` with only the price lists that a request in the inbox may need.

    The requests' ``customers``, with their ``pricelist_id``, are looked up unless they are given.
    """
    if customers is None:
        refs = tables.inbox_messages.where(col("type") == "PRICE").select(
            col("external_id").alias("ref")
        )
        customers = lookup(tables.partners, refs.distinct(), ["ref"], "left_semi")
    wanted = customers.select("pricelist_id").distinct()
    pricelists = stage_as_parquet(
        tables.pricelists.join(wanted, "pricelist_id", "left_semi")
    )
    return tables.using(
        pricelists=pricelists,
        price_cache=prefilter(tables.price_cache, pricelists, ["pricelist_id"]),
    )


def get_request_outcomes(
    tables: Tables,
    validation: DataFrame,
    settings: PriceSettings = PriceSettings(),
    context: DataFrame | None = None,
) -> DataFrame:
    """Each price request with its customer, list, company and status. Its ``context`` is looked up unless given."""
    context = _build_request_context(tables) if context is None else context
    return pricing.validate_requests(context, validation, tables.pricelists, settings)


def _build_request_context(tables: Tables) -> DataFrame:
    companies = flatten_company_responses(tables.api_responses)
    return pricing.build_pricing_context(
        tables.inbox_messages, tables.partners, companies
    )
