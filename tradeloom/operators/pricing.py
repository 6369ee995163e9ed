"""Build price books from the price cache and render them as per-customer JSON chunks with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from tradeloom.functions import dates, json
from tradeloom.functions.conditions import first_match, is_true, zero_if_null
from tradeloom.operators.joins import last_per_key, lookup, broadcast_if_small
from tradeloom.operators.master import get_customers, filter_by_kind
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.scratch import checkpoint
from tradeloom.settings import PriceSettings

BOOK_KEY = ["pricelist_id", "sku", "carrier_ref"]
DOCUMENT_KEY = ["customer_ref", "doc_key"]
MANIFEST_SUFFIX = "master"

# A price list is large if its line count exceeds this fraction of an average shuffle partition.
_LARGE_LIST_FRACTION = 0.1


def get_price_lines(
    pricelists: DataFrame,
    price_cache: DataFrame,
    products: DataFrame,
    master: DataFrame,
) -> DataFrame:
    """Return the price cache lines whose product is in one of their price list's categories.

    Adds ``sku`` and ``carrier_ref``, which is either non-empty or null. ``line_count`` and ``missing_prices``
    are 0/1 indicators that downstream operators sum.
    """
    categories = pricelists.select(
        "pricelist_id", explode("categories").alias("category")
    )
    carriers = (
        filter_by_kind(master, "carrier")
        .where(col("ref") != "")
        .select(col("record_id").alias("carrier_id"), col("ref").alias("carrier_ref"))
    )
    enriched_lines = lookup(
        price_cache,
        products.select("product_id", "sku", "category"),
        ["product_id"],
        "inner",
    )
    matched_lines = lookup(
        enriched_lines, categories, ["pricelist_id", "category"], "left_semi"
    )
    return matched_lines.join(
        broadcast_if_small(carriers), "carrier_id", "left"
    ).select(
        *BOOK_KEY,
        "line_id",
        col("fixed_price").alias("price"),
        lit(1).alias("line_count"),
        col("fixed_price").isNull().cast("int").alias("missing_prices"),
    )


def deduplicate_price_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by price list, SKU and carrier, keeping the price from the lowest ``line_id``."""
    return lines.groupBy(BOOK_KEY).agg(
        F.min("line_id").alias("line_id"),
        min_by("price", "line_id").alias("price"),
        (F.min("price") != F.max("price")).alias("conflicting"),
        F.sum("line_count").alias("line_count"),
        F.sum("missing_prices").alias("missing_prices"),
    )


def validate_price_cache(pricelists: DataFrame, lines: DataFrame) -> DataFrame:
    """Count validation errors per price list from raw or deduplicated lines.

    Only lists whose ``status`` is ``ok`` are published.
    """
    counts = {
        "line_count": col("line_count"),
        "missing_prices": col("missing_prices"),
        "bad_carriers": when(col("carrier_ref").isNull(), col("line_count")),
        "null_skus": when(col("sku").isNull(), col("line_count")),
    }
    metrics = lines.groupBy("pricelist_id").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    status = first_match(
        (col("missing_prices") > 0, "incomplete"),
        (col("line_count").isNull(), "empty"),
        (col("bad_carriers") > 0, "bad_carrier"),
        (col("null_skus") > 0, "null_sku"),
        default="ok",
    )
    joined = pricelists.select("pricelist_id").join(metrics, "pricelist_id", "left")
    return joined.select(
        "pricelist_id",
        status.alias("status"),
        *(zero_if_null(name).alias(name) for name in counts),
    )


def build_price_book_lines(
    deduplicated_lines: DataFrame, validation: DataFrame
) -> DataFrame:
    """Return the effective prices of valid price lists, with the number of duplicate lines each one overrides."""
    valid_lists = validation.where(col("status") == "ok").select("pricelist_id")
    duplicate_count = (col("line_count") - 1).alias("shadowed_lines")
    effective_prices = lookup(
        deduplicated_lines, valid_lists, ["pricelist_id"], "left_semi"
    )
    return effective_prices.select(
        *BOOK_KEY, "line_id", "price", duplicate_count, "conflicting"
    )


def nest_prices(prices: DataFrame) -> DataFrame:
    """Return one row per price list and SKU, with its carriers and prices nested in a ``carriers`` array.

    Aggregating this many small groups would sort them twice. A window sorts once, in the order chunking needs.
    """
    window = Window.partitionBy("pricelist_id", "sku").orderBy("carrier_ref", "price")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carriers = collect_list(struct("carrier_ref", "price")).over(unbounded_window)
    lines = prices.select(
        "pricelist_id",
        "sku",
        carriers.alias("carriers"),
        row_number().over(window).alias("place"),
    )
    return lines.where(col("place") == 1).drop("place")


def chunk_skus(
    nested_prices: DataFrame, chunk_size: int, sliced: bool = True
) -> DataFrame:
    """Add a zero-based ``chunk_no`` that splits each list's SKUs, in code-point order, into chunks of ``chunk_size``.

    ``sliced`` can be disabled when each price list is known to fit in a single task.
    """
    if sliced:
        indexed = (
            OrderedGroups.of(nested_prices, ["pricelist_id"], ["sku"])
            .index("index")
            .rows
        )
    else:
        pricelist_window = Window.partitionBy("pricelist_id").orderBy("sku")
        indexed = nested_prices.withColumn(
            "index", row_number().over(pricelist_window) - 1
        )
    return indexed.withColumn(
        "chunk_no", expr(f"index div {chunk_size:d}").cast("int")
    ).drop("index")


def build_price_chunks(
    prices: DataFrame, chunk_size: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Build one row per chunk, with its SKU range and its ``prices`` as a JSON map of SKU to carrier to price.

    Nesting, indexing and chunking share a single shuffle by price list. Lists large enough to cause skew are
    distributed across tasks instead, at the cost of one shuffle per step. ``sizes`` provides each list's
    ``line_count`` to avoid recomputing it and does not affect the result.
    """
    if sizes is None:
        prices = checkpoint(prices.select(*BOOK_KEY, "price"))
        sizes = prices.groupBy("pricelist_id").agg(F.count("*").alias("line_count"))
    is_large = is_true(col("pricelist_id").isin(_find_large_pricelists(sizes)))
    small_lists = chunk_skus(
        nest_prices(prices.where(~is_large).repartition("pricelist_id")),
        chunk_size,
        sliced=False,
    )
    large_lists = chunk_skus(nest_prices(prices.where(is_large)), chunk_size)
    return _aggregate_chunks(small_lists).union(_aggregate_chunks(large_lists))


def build_pricing_context(
    messages: DataFrame, partners: DataFrame, companies: DataFrame
) -> DataFrame:
    """Enrich each ``PRICE`` request with the customer's partner and most recently resolved storefront company."""
    requests = messages.where(col("type") == "PRICE").select(
        "message_id",
        col("external_id").alias("customer_ref"),
        col("received_at").alias("requested_at"),
    )
    latest_companies = (
        companies.where(col("outcome") == "success")
        .groupBy("customer_ref")
        .agg(max_by("company_gid", "response_id").alias("company_gid"))
    )
    enriched_requests = lookup(
        requests,
        get_customers(partners, "pricelist_id", "carrier_refs"),
        ["customer_ref"],
    )
    return lookup(enriched_requests, latest_companies, ["customer_ref"])


def validate_requests(
    context: DataFrame,
    validation: DataFrame,
    pricelists: DataFrame,
    settings: PriceSettings,
) -> DataFrame:
    """Add ``status`` to each request: ``ok`` or the first rejection reason. Unknown price list IDs are set to null."""
    list_status = col("list_status")
    rejection_rules = [
        (col("partner_id").isNull(), "unknown_customer"),
        (list_status.isNull(), "no_pricelist"),
        (col("company_gid").isNull(), "no_company"),
    ]
    if settings.required_pricelist is not None:
        required_list = pricelists.where(col("name") == settings.required_pricelist)
        rejection_rules.append(
            (required_list.agg(F.count("*")).scalar() == 0, "no_channel_pricelist")
        )
    joined = lookup(
        context,
        validation.select("pricelist_id", col("status").alias("list_status")),
        ["pricelist_id"],
    )
    return joined.withColumns(
        {
            "status": first_match(*rejection_rules, default=list_status),
            "pricelist_id": when(list_status.isNotNull(), col("pricelist_id")),
        }
    ).drop("list_status")


def get_latest_requests(
    outcomes: DataFrame, published: DataFrame | None = None
) -> DataFrame:
    """Return each customer's latest valid request, provided it is newer than any already ``published``."""
    sort_keys = ["requested_at", "message_id"]
    latest_requests = last_per_key(
        outcomes.where(col("status") == "ok").drop("status"),
        ["customer_ref"],
        sort_keys,
    )
    if published is None:
        return latest_requests
    last_published = published.groupBy("customer_ref").agg(
        F.max(struct(*sort_keys)).alias("served")
    )
    is_newer = col("served").isNull() | (struct(*sort_keys) > col("served"))
    return (
        latest_requests.join(last_published, "customer_ref", "left")
        .where(is_newer)
        .drop("served")
    )


def build_price_manifests(
    requests: DataFrame, chunks: DataFrame, pricelists: DataFrame, master: DataFrame
) -> DataFrame:
    """Add a JSON ``manifest`` to each request, with its timestamp, carriers, currency and per-chunk SKU ranges."""
    sku_range = struct(col("first_sku").alias("first"), col("last_sku").alias("last"))
    book_summaries = chunks.groupBy("pricelist_id").agg(
        F.count("*").cast("int").alias("chunk_count"),
        F.min("first_sku").alias("first_sku"),
        F.max("last_sku").alias("last_sku"),
        F.sum("sku_count").alias("sku_count"),
        sort_array(collect_list(struct("chunk_no", sku_range))).alias("ranges"),
    )
    currencies = filter_by_kind(master, "currency").select(
        col("record_id").alias("currency_id"),
        col("name").alias("currency_code"),
        col("symbol").alias("currency_symbol"),
    )
    list_currencies = pricelists.select("pricelist_id", "currency_id").join(
        broadcast_if_small(currencies), "currency_id", "left"
    )
    manifest = struct(
        col("published").alias("date"),
        coalesce("carrier_refs", array().cast("array<string>")).alias(
            "delivery_methods"
        ),
        struct(
            col("currency_code").alias("code"), col("currency_symbol").alias("symbol")
        ).alias("currency"),
        map_from_entries("ranges").alias("data"),
    )
    return (
        lookup(
            requests,
            book_summaries.join(list_currencies, "pricelist_id"),
            ["pricelist_id"],
            "inner",
        )
        .withColumn("published", dates.format_minutes(col("requested_at")))
        .withColumn("manifest", json.to_json_with_nulls(manifest))
        .drop("ranges", "carrier_refs")
    )


def chunk_documents(
    requests: DataFrame, chunks: DataFrame, settings: PriceSettings
) -> DataFrame:
    """Build one document per request and chunk of its price list.

    Each list is chunked once for all its customers. Requests are exploded so that ``chunk_no`` is part of the
    join key, which prevents a large list with many customers from fanning out in a single task.
    """
    last_chunks = chunks.groupBy("pricelist_id").agg(
        F.max("chunk_no").alias("last_chunk")
    )
    chunk_requests = lookup(requests, last_chunks, ["pricelist_id"], "inner")
    chunk_requests = chunk_requests.withColumn(
        "chunk_no", explode(sequence(lit(0), "last_chunk"))
    )
    joined = lookup(chunk_requests, chunks, ["pricelist_id", "chunk_no"], "inner")
    doc_rows = joined.withColumns(
        {"key_suffix": col("chunk_no").cast("string"), "send_order": col("chunk_no")}
    )
    return _build_documents(doc_rows, "prices", settings)


def manifest_documents(manifests: DataFrame, settings: PriceSettings) -> DataFrame:
    """Build one document per manifest, ordered to be sent after the chunks it references."""
    doc_rows = manifests.withColumns(
        {"key_suffix": lit(MANIFEST_SUFFIX), "send_order": col("chunk_count")}
    )
    return _build_documents(doc_rows, "manifest", settings)


def _find_large_pricelists(sizes: DataFrame) -> list:
    """Collect the IDs of the large price lists.

    There are fewer than ``1 / _LARGE_LIST_FRACTION`` per shuffle partition, regardless of how many lists exist.
    """
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = (
        sizes.agg(F.sum("line_count")).scalar() / num_partitions * _LARGE_LIST_FRACTION
    )
    return [
        row[0]
        for row in sizes.where(col("line_count") > threshold)
        .select("pricelist_id")
        .collect()
    ]


def _aggregate_chunks(chunked_skus: DataFrame) -> DataFrame:
    carriers_by_sku = map_from_entries(
        sort_array(collect_list(struct("sku", "carriers")))
    )
    prices = transform_values(
        carriers_by_sku, lambda _, carriers: map_from_entries(carriers)
    )
    return chunked_skus.groupBy("pricelist_id", "chunk_no").agg(
        F.min("sku").alias("first_sku"),
        F.max("sku").alias("last_sku"),
        F.count("*").cast("int").alias("sku_count"),
        F.sum(size("carriers")).alias("price_count"),
        json.to_json_with_nulls(prices).alias("prices"),
    )


def _build_documents(
    df: DataFrame, value_column: str, settings: PriceSettings
) -> DataFrame:
    return df.select(
        "customer_ref",
        concat(lit(f"{settings.key_prefix}_"), "key_suffix").alias("doc_key"),
        col("company_gid").alias("owner_gid"),
        lit(settings.namespace).alias("namespace"),
        lit("json").alias("value_type"),
        "send_order",
        "first_sku",
        "last_sku",
        col("sku_count").cast("long"),
        col(value_column).alias("value"),
        "message_id",
        "requested_at",
    )
