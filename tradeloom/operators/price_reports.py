"""Reports that compare price books with each other, with published storefront prices, and with orders."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    regexp_extract,
    when,
)

from tradeloom.functions import json
from tradeloom.functions.conditions import first_match
from tradeloom.functions.numbers import MONEY_TYPE
from tradeloom.operators.joins import last_per_key, lookup
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.operators.pricing import BOOK_KEY, DOCUMENT_KEY


def get_written_chunks(
    price_writes: DataFrame, outcomes: DataFrame, key_prefix: str
) -> DataFrame:
    """Return the accepted price chunk writes for customers whose price book is currently publishable."""
    chunk_no = regexp_extract(
        "request_key", rf"\A{re.escape(key_prefix)}_([0-9]{{1,9}})\z", 1
    ).try_cast("int")
    chunks = price_writes.withColumn("chunk_no", chunk_no).where(
        col("chunk_no").isNotNull()
    )
    valid_requests = outcomes.where(col("status") == "ok").select(
        "message_id", "customer_ref", "pricelist_id"
    )
    return lookup(
        chunks.withColumnRenamed("request_key", "doc_key"),
        valid_requests,
        ["message_id"],
        "inner",
    )


def find_stale_documents(
    written_chunks: DataFrame, price_book: DataFrame, chunk_size: int
) -> DataFrame:
    """Find written chunks numbered past the last chunk of the current price book.

    Publishing never deletes documents, so these remain on the storefront.
    """
    chunk_count = ceil(count_distinct("sku") / chunk_size).cast("int")
    chunk_counts = price_book.groupBy("pricelist_id").agg(
        chunk_count.alias("chunk_count")
    )
    last_written = F.max("called_at").alias("last_written_at")
    documents = written_chunks.groupBy(*DOCUMENT_KEY, "chunk_no", "pricelist_id").agg(
        last_written
    )
    stale = lookup(documents, chunk_counts, ["pricelist_id"], "inner").where(
        col("chunk_no") >= col("chunk_count")
    )
    return stale.select(*DOCUMENT_KEY, "chunk_no", "chunk_count", "last_written_at")


def get_published_prices(written_chunks: DataFrame) -> DataFrame:
    """Return the storefront price per customer, SKU and carrier, using the latest version of each chunk."""
    chunk_versions = written_chunks.select(
        *DOCUMENT_KEY, "pricelist_id", "response_id", "value"
    )
    id_columns = ["customer_ref", "pricelist_id", "response_id"]
    prices_by_sku = json.parse_strictly(
        col("value"), f"map<string, map<string, {MONEY_TYPE}>>"
    )
    return (
        last_per_key(chunk_versions, DOCUMENT_KEY, ["response_id"])
        .select(*id_columns, explode(prices_by_sku).alias("sku", "carriers"))
        .select(*id_columns, "sku", explode("carriers").alias("carrier_ref", "price"))
        .where(col("price").isNotNull())
        .groupBy("customer_ref", *BOOK_KEY)
        .agg(max_by("price", "response_id").alias("published_price"))
    )


def classify_price_changes(published: DataFrame, price_book: DataFrame) -> DataFrame:
    """Classify how republishing would affect each price: ``same``, ``raised``, ``lowered`` or ``withdrawn``."""
    old = col("published_price")
    new = col("current_price")
    change = first_match(
        (new.isNull(), "withdrawn"),
        (new == old, "same"),
        (new > old, "raised"),
        default="lowered",
    )
    joined = lookup(
        published,
        price_book.select(*BOOK_KEY, col("price").alias("current_price")),
        BOOK_KEY,
    )
    return joined.select(
        "customer_ref", "sku", "carrier_ref", old, new, change.alias("change")
    )


def price_spread(price_book: DataFrame, pricelists: DataFrame) -> DataFrame:
    """Compute the min, median and max price of each SKU and carrier found in multiple price lists of one currency.

    The median is selected by rank, so the prices of a SKU that is on every list are never collected in one task.
    """
    keys = ["sku", "carrier_ref", "currency_id"]
    prices = lookup(
        price_book,
        pricelists.select("pricelist_id", "currency_id"),
        ["pricelist_id"],
        "inner",
    )
    ordered_prices = OrderedGroups.of(
        prices.select(*keys, "price", "pricelist_id"), keys, ["price", "pricelist_id"]
    )
    is_median_row = F.abs(col("rank") - col("dearer")) <= 1
    return (
        ordered_prices.index("rank")
        .index_from_end("dearer")
        .rows.where(col("rank") + col("dearer") > 0)
        .groupBy("currency_id", "sku", "carrier_ref")
        .agg(
            count("*").alias("list_count"),
            F.min("price").alias("min_price"),
            avg(when(is_median_row, col("price"))).cast("double").alias("median_price"),
            F.max("price").alias("max_price"),
            min_by("pricelist_id", "rank").alias("cheapest_pricelist_id"),
        )
    )


def check_order_prices(
    order_lines: DataFrame, validation: DataFrame, price_book: DataFrame
) -> DataFrame:
    """Compare the price charged on each order line with the price book.

    ``order_lines`` must include ``carrier_ref`` and the customer's ``pricelist_id``.
    """
    valid_lists = validation.where(col("status") == "ok").select(
        "pricelist_id", lit(True).alias("has_book")
    )
    prices = price_book.select(*BOOK_KEY, col("price").alias("book_price"))
    charged_price = col("price_unit")
    book_price = col("book_price")
    verdict = first_match(
        (col("has_book").isNull(), "no_book"),
        (book_price.isNull(), "not_listed"),
        (charged_price == book_price, "equal"),
        (charged_price < book_price, "undercharged"),
        default="overcharged",
    )
    return lookup(
        lookup(order_lines, valid_lists, ["pricelist_id"]), prices, BOOK_KEY
    ).select(
        "message_id",
        col("line_ref").alias("row_idx"),
        "sku",
        charged_price.alias("charged_price"),
        book_price,
        verdict.alias("verdict"),
        ((charged_price - book_price) * col("quantity")).alias("difference"),
    )
