"""Stock feed: build each store's feed messages and updated queue from stock change marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tradeloom.functions import dates
from tradeloom.functions.conditions import zero_if_null
from tradeloom.functions.numbers import QUANTITY_TOTAL_TYPE
from tradeloom.operators import outbox
from tradeloom.operators.joins import (
    first_per_key,
    lookup,
    salted_join,
    broadcast_if_small,
    top_per_bounded_group,
    top_per_group,
    union_all,
    anti_join,
)
from tradeloom.operators.master import (
    fan_out_to_subscribers,
    resolve_message_route,
    with_region,
    with_store_settings,
)
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.scratch import checkpoint, stage_as_parquet
from tradeloom.sources.schemas import STOCK_FEED_COLUMNS

FEED_ORDER = ["date_added", "product_id", "region", "default_code"]
QUEUE_COLUMNS = ["store", "product_id", "warehouse_id", "date_added", "region"]
QUEUE_KEY = ["store", "product_id", "region"]


def channel_aliases(channel_ref: str) -> Column:
    """Return a product's non-null alias names on the web channel, including duplicates."""
    return array_compact(
        F.filter("aliases", lambda alias: alias["partner_ref"] == channel_ref)["name"]
    )


def get_channel_codes(products: DataFrame, channel_ref: str) -> DataFrame:
    """Return the codes that published products are sold under: their channel aliases, falling back to their SKU.

    ``listings`` counts the occurrences of each code for the product.
    """
    aliases = channel_aliases(channel_ref)
    codes = when(size(aliases) > 0, aliases).otherwise(array("sku"))
    listing_count = size(
        F.filter("codes", lambda code: code.eqNullSafe(col("default_code")))
    )
    return (
        products.where("published")
        .select("product_id", "colour", codes.alias("codes"))
        .select("*", explode(array_distinct("codes")).alias("default_code"))
        .select("product_id", "default_code", "colour", listing_count.alias("listings"))
    )


def sum_stock_by_region(stock: DataFrame, master: DataFrame) -> DataFrame:
    """Sum signed warehouse stock per product and region, excluding rows with a null quantity."""
    reported_stock = with_region(stock.where(col("potential_qty").isNotNull()), master)
    return reported_stock.groupBy("product_id", "region").agg(
        F.sum("potential_qty").alias("potential_qty")
    )


def get_publishable_stock(
    stock: DataFrame, products: DataFrame, master: DataFrame, channel_ref: str
) -> DataFrame:
    """Return the stock to publish for each product and region, one row per code.

    If the back office lists an alias twice, its stock is counted twice.
    """
    quantity = (col("potential_qty") * col("listings")).cast(QUANTITY_TOTAL_TYPE)
    stock_by_code = sum_stock_by_region(stock, master).join(
        get_channel_codes(products, channel_ref), "product_id"
    )
    return stock_by_code.select(
        "product_id",
        "region",
        "default_code",
        quantity.alias("potential_qty"),
        "colour",
    )


def deduplicate_changes(marks: DataFrame) -> DataFrame:
    """Deduplicate region-tagged change marks, ignoring the warehouse."""
    return marks.drop("warehouse_id").distinct()


def build_regional_feed_rows(
    marks: DataFrame, publishable: DataFrame, hot_products: Sequence[int] = ()
) -> DataFrame:
    """Build feed rows by joining each distinct region-tagged change to the product's total stock in that region."""
    return salted_join(
        deduplicate_changes(marks),
        publishable,
        ["product_id", "region"],
        hot_products,
        "date_added",
    )


def get_oldest_changes(
    marks: DataFrame,
    queue: DataFrame | None,
    publishable: DataFrame,
    storefronts: DataFrame,
    limit: int,
) -> DataFrame:
    """Return each store's ``limit`` oldest rows of ``build_regional_feed_rows``, numbered in ``position``.

    ``marks`` are new to every store, so they are ranked once per region before fanning out to its subscribers.
    ``queue`` holds each ``store``'s pending marks from earlier runs.
    """
    candidates = fan_out_to_subscribers(
        _get_oldest_rows(marks, publishable, "region", limit), storefronts
    )
    if queue is not None:
        candidates = union_all(
            candidates, _get_oldest_rows(queue, publishable, "store", limit)
        ).distinct()
    return top_per_bounded_group(candidates, ["store"], FEED_ORDER, limit).select(
        "store", "position", *STOCK_FEED_COLUMNS
    )


def aggregate_pending_products(
    marks: DataFrame, storefronts: DataFrame, pending: DataFrame | None = None
) -> DataFrame:
    """Aggregate new and pending marks to a count and earliest timestamp per store, product and region."""

    def aggregate_marks(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("date_added").alias("date_added"), F.sum("marks").alias("marks")
        )

    incoming = fan_out_to_subscribers(
        aggregate_marks(marks.withColumn("marks", lit(1)), "product_id", "region"),
        storefronts,
    )
    return (
        incoming
        if pending is None
        else aggregate_marks(
            union_all(incoming, pending), "region", "product_id", "store"
        )
    )


def paginate_queue(
    pending: DataFrame, publishable: DataFrame, page_size: int
) -> DataFrame:
    """Return feed rows for all publishable ``pending`` products, oldest first, in pages of ``page_size`` per store."""
    feed_rows = pending.join(publishable, ["product_id", "region"]).withColumn(
        "undated", col("date_added").isNull()
    )
    numbered = (
        OrderedGroups.of(feed_rows, ["store"], ["undated", *FEED_ORDER])
        .index("index")
        .rows
    )
    page = expr(f"index div {page_size:d}")
    position = (col("index") % page_size + 1).cast("int")
    return numbered.select(
        "store", page.alias("page"), position.alias("position"), *STOCK_FEED_COLUMNS
    )


def build_feed_messages(
    feed: DataFrame,
    storefronts: DataFrame,
    master: DataFrame,
    sent_messages: DataFrame | None,
) -> DataFrame:
    """Build one outbox message for each store with rows in the ``get_oldest_changes`` output."""
    bodies = _with_message_route(
        feed.groupBy("store").agg(_feed_body().alias("body")), storefronts, master
    )
    backend_index = (
        row_number().over(Window.partitionBy("backend_id").orderBy("store")) - 1
    )
    return outbox.with_envelope(
        bodies.withColumn("backend_index", backend_index), "in", sent_messages
    )


def build_page_messages(
    pages: DataFrame,
    storefronts: DataFrame,
    master: DataFrame,
    sent_messages: DataFrame | None,
) -> DataFrame:
    """Build one outbox message per page from ``paginate_queue``.

    ``rows`` holds a typed copy of the body, since CSV can't distinguish a null code from an empty string.
    """
    rows = outbox.collect_in_order(struct(*STOCK_FEED_COLUMNS), "position")
    bodies = checkpoint(
        pages.groupBy("store", "page").agg(
            _feed_body().alias("body"), rows.alias("rows")
        )
    )
    preceding_stores = (
        Window.partitionBy("backend_id")
        .orderBy("store")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stores = _with_message_route(bodies.groupBy("store").count(), storefronts, master)
    stores = stores.withColumn(
        "backend_index", zero_if_null(F.sum("count").over(preceding_stores))
    ).drop("count")
    with_offsets = bodies.join(
        broadcast_if_small(stores, bounded_by=storefronts), "store"
    )
    return outbox.with_envelope(
        with_offsets.withColumn("backend_index", col("backend_index") + col("page")),
        "in",
        sent_messages,
    )


def acknowledge_marks(queue: DataFrame, feed: DataFrame) -> DataFrame:
    """Remove queued marks for each store, product and region in ``feed``, regardless of timestamp or warehouse.

    A feed row contains the region's current total, so it also covers the product's later marks.
    """
    return anti_join(queue, feed, QUEUE_KEY).select(queue.columns)


def get_catalogue_stock(
    stock: DataFrame,
    products: DataFrame,
    master: DataFrame,
    storefronts: DataFrame,
    channel_ref: str,
) -> DataFrame:
    """Return one row per store and published code (``sku``), with the product's total stock in the store's regions."""
    codes = get_channel_codes(products, channel_ref).select(
        col("default_code").alias("sku"), "product_id"
    )
    sku_products = first_per_key(codes.where(col("sku") != ""), ["sku"], ["product_id"])
    all_stores = storefronts.agg(collect_list("store")).scalar()
    totals = (
        fan_out_to_subscribers(with_region(stock, master), storefronts)
        .groupBy("store", "product_id")
        .agg(F.sum("potential_qty").alias("potential_qty"))
    )
    store_skus = sku_products.withColumn("stores", all_stores).select(
        "sku", "product_id", explode("stores").alias("store")
    )
    return store_skus.join(totals, ["store", "product_id"], "left")


def _get_oldest_rows(
    marks: DataFrame, publishable: DataFrame, group_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` feed rows per ``group_col`` without materializing the rest.

    The first pass ranks each product by its oldest mark. Only the top ``limit`` candidates can appear in the
    feed, and only up to the last candidate's timestamp, so the second pass filters out nearly all marks during the scan.
    """
    keys = [
        name for name in marks.columns if name not in ("warehouse_id", "date_added")
    ]
    oldest_marks = marks.groupBy(keys).agg(F.min("date_added").alias("date_added"))
    cutoff_time = F.max(when(col("position") == limit, col("date_added"))).over(
        Window.partitionBy(group_col)
    )
    candidates = (
        top_per_group(
            oldest_marks.join(publishable, ["product_id", "region"]),
            [group_col],
            FEED_ORDER,
            limit,
        )
        .withColumn("horizon", cutoff_time)
        .drop("date_added", "position")
    )
    feed_rows = lookup(
        marks, broadcast_if_small(stage_as_parquet(candidates)), keys, "inner"
    )
    eligible_rows = feed_rows.where(
        col("horizon").isNull() | (col("date_added") <= col("horizon"))
    ).drop("horizon")
    return top_per_group(
        deduplicate_changes(eligible_rows), [group_col], FEED_ORDER, limit
    ).drop("position")


def _feed_body() -> Column:
    cells = [
        dates.format_wall_clock(col(name)) if name == "date_added" else col(name)
        for name in STOCK_FEED_COLUMNS
    ]
    return outbox.csv_body(STOCK_FEED_COLUMNS, outbox.csv_lines(cells, "position"))


def _with_message_route(
    bodies: DataFrame, storefronts: DataFrame, master: DataFrame
) -> DataFrame:
    with_backend = with_store_settings(bodies, storefronts, "feed", "backend_id")
    return resolve_message_route(with_backend, master, same_backend=True).drop("feed")
