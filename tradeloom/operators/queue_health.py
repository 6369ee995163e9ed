"""Health metrics for the stock change queue: stuck marks, heavy hitters, bursts and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    make_dt_interval,
    percentile_approx,
    struct,
)

from tradeloom.functions import dates
from tradeloom.functions.conditions import (
    first_match,
    is_true,
    empty_if_null,
    zero_if_null,
)
from tradeloom.functions.numbers import truncate
from tradeloom.operators.feed import sum_stock_by_region
from tradeloom.operators.joins import (
    repartition_by_row_count,
    last_per_key,
    lookup,
    broadcast_if_small,
    union_all,
)
from tradeloom.operators.master import (
    get_subscriptions,
    get_warehouse_regions,
    with_region,
)

# 2^14 registers keep a sketch within 17 KB, with a standard error below one percent.
_SKETCH_LOG_SIZE = 14
_QUANTILE_ACCURACY = 2000
_BURST_KEY = ["product_id", "region"]


def stuck_marks(
    marks: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    master: DataFrame,
    storefronts: DataFrame,
) -> DataFrame:
    """Find marks that no feed can send and that are never cleared, per product and warehouse, with the reason."""
    subscribed_regions = (
        get_subscriptions(storefronts)
        .select("region", lit(True).alias("subscribed"))
        .distinct()
    )
    product_status = products.select(
        "product_id", is_true(col("published")).alias("published")
    )
    reason = first_match(
        (col("region").isNull(), "no_region"),
        (col("subscribed").isNull(), "no_subscriber"),
        (col("published").isNull(), "unknown_product"),
        (~col("published"), "unpublished"),
        (col("potential_qty").isNull(), "no_stock_row"),
    )
    mark_groups = (
        marks.groupBy("product_id", "warehouse_id")
        .agg(count("*").alias("marks"), F.min("date_added").alias("oldest_at"))
        .join(broadcast_if_small(get_warehouse_regions(master)), "warehouse_id", "left")
        .join(broadcast_if_small(subscribed_regions), "region", "left")
        .join(product_status, "product_id", "left")
        .join(sum_stock_by_region(stock, master), ["product_id", "region"], "left")
    )
    classified = mark_groups.select(
        "product_id", "warehouse_id", reason.alias("reason"), "marks", "oldest_at"
    )
    return classified.where(col("reason").isNotNull())


def outdated_figures(
    feed_rows: DataFrame,
    publishable: DataFrame,
    marks: DataFrame,
    storefronts: DataFrame,
) -> DataFrame:
    """Find where the last stock level sent per store, product, region and SKU differs from the current stock.

    A level is flagged ``lost`` if there is no pending mark to correct it. ``marks`` must include ``region``.
    """
    product_id = col("product_ref").try_cast("long")
    keys = ["product_id", "region"]
    valid = feed_rows.where(
        (col("quantity_state") == "ok")
        & (product_id.cast("string") == col("product_ref"))
    )
    sent_levels = valid.join(
        broadcast_if_small(get_subscriptions(storefronts)), ["store", "region"]
    ).select(
        "store",
        product_id.alias("product_id"),
        "region",
        "sku",
        "message_id",
        "row_idx",
        "quantity",
    )
    last_sent = last_per_key(
        sent_levels, ["store", *keys, "sku"], ["message_id", "row_idx"]
    )
    current_qty = truncate(col("potential_qty"))
    current_levels = publishable.select(
        *keys, empty_if_null("default_code").alias("sku"), current_qty.alias("now")
    )
    stale_levels = lookup(last_sent, current_levels, [*keys, "sku"], "inner").where(
        col("now") != col("quantity")
    )
    return lookup(stale_levels, marks.groupBy(keys).count(), keys).select(
        "store",
        *keys,
        "sku",
        "message_id",
        col("quantity").alias("sent_stock"),
        col("now").alias("erp_stock"),
        zero_if_null("count").alias("pending_marks"),
        col("count").isNull().alias("lost"),
    )


def build_correction_marks(
    levels: DataFrame, master: DataFrame, timestamp: Column
) -> DataFrame:
    """Build one mark per product and region in ``levels``, assigned to the region's lowest ``warehouse_id``."""
    warehouses = (
        get_warehouse_regions(master)
        .groupBy("region")
        .agg(F.min("warehouse_id").alias("warehouse_id"))
    )
    changes = (
        levels.select("product_id", "region")
        .distinct()
        .join(broadcast_if_small(warehouses, bounded_by=master), "region")
    )
    return changes.select("product_id", "warehouse_id", timestamp.alias("date_added"))


def find_heavy_hitters(
    marks: DataFrame, master: DataFrame, threshold_divisor: int = 500
) -> DataFrame:
    """Find the products that account for at least ``1 / threshold_divisor`` of a region's marks.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch.
    """
    counts = (
        with_region(marks, master)
        .groupBy("region", "product_id")
        .agg(count("*").alias("approx_marks"))
    )
    totals = counts.groupBy("region").agg(F.sum("approx_marks").alias("region_marks"))
    with_totals = counts.join(broadcast_if_small(totals, bounded_by=master), "region")
    return with_totals.where(
        col("approx_marks") * threshold_divisor >= col("region_marks")
    )


def build_daily_product_sketches(marks: DataFrame) -> DataFrame:
    """Count marks and build a mergeable HyperLogLog ``sketch`` of their product IDs per region and day."""
    return (
        marks.where(col("date_added").isNotNull())
        .groupBy("region", col("date_added").cast("date").alias("day"))
        .agg(
            count("*").alias("marks"),
            hll_sketch_agg("product_id", _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_changed_products_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into mark counts and distinct product estimates per region, by day, week and overall."""
    starts = {
        "day": col("day"),
        "week": dates.week_start(col("day")),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("region", "marks", "sketch", inline(array(periods)))
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("marks").alias("marks"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_products"),
        )
    )


def estimate_feed_latency(feed_rows: DataFrame) -> DataFrame:
    """Estimate latency percentiles, in seconds from a stock change to its feed message, per store and month."""
    percentiles = (50, 90, 99)
    latency = dates.seconds_between(col("date_added"), col("received_at")).cast(
        "double"
    )
    quantiles = percentile_approx(
        latency, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    columns = [
        col("quantiles")[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percentiles)
    ]
    return (
        feed_rows.where(col("date_added").isNotNull())
        .groupBy("store", dates.month_start(col("received_at")).alias("month_start"))
        .agg(count("*").alias("feed_rows"), quantiles.alias("quantiles"))
        .select("store", "month_start", "feed_rows", *columns)
    )


def aggregate_mark_spans(
    marks: DataFrame, gap_minutes: int, row_count: int
) -> DataFrame:
    """Aggregate up to ``row_count`` marks into one span per product, region and tumbling window of ``gap_minutes``.

    Marks in the same window always belong to the same burst. With at most one span per key and window, the
    partitions of downstream window functions are bounded by the time range rather than by the number of marks.
    """
    window_start = F.window("date_added", f"{gap_minutes:d} minutes")["start"]
    keys = [*_BURST_KEY, "slot"]
    # Repartition first: most marks are alone in their window, so map-side aggregation would hold
    # a whole input split in memory.
    return (
        repartition_by_row_count(
            marks.select(*_BURST_KEY, "date_added", window_start.alias("slot")),
            keys,
            row_count,
        )
        .groupBy(keys)
        .agg(
            F.min("date_added").alias("burst_start"),
            F.max("date_added").alias("burst_end"),
            count("*").alias("marks"),
        )
        .drop("slot")
    )


def merge_bursts(
    new_spans: DataFrame,
    stored_bursts: DataFrame | None,
    gap_minutes: int,
    row_count: int,
) -> DataFrame:
    """Sessionize ``new_spans`` together with ``stored_bursts`` and return only the new or extended bursts.

    ``row_count`` is an upper bound on the number of rows across both inputs.
    """
    intervals = new_spans.withColumn("is_new", lit(True))
    if stored_bursts is not None:
        intervals = union_all(intervals, stored_bursts.withColumn("is_new", lit(False)))
    window = Window.partitionBy(_BURST_KEY).orderBy("burst_start", "burst_end")
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_row_count(intervals, _BURST_KEY, row_count)
        .withColumn(
            "opens",
            col("burst_start")
            > max_previous_end + make_dt_interval(mins=lit(gap_minutes)),
        )
        .withColumn("burst_no", count_if("opens").over(window))
        .groupBy(*_BURST_KEY, "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("marks").alias("marks"),
            bool_or("is_new").alias("is_new"),
        )
        .where("is_new")
        .drop("burst_no", "is_new")
    )


def standing_bursts(bursts: DataFrame) -> DataFrame:
    """Drop superseded bursts from the ``merge_bursts`` output of all runs.

    A burst is superseded when a burst from a later run covers its time range.
    """
    bursts = repartition_by_row_count(bursts, _BURST_KEY, bursts.count())
    window = Window.partitionBy(_BURST_KEY).orderBy("burst_start", desc("run_id"))
    max_previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bursts.withColumn(
        "absorbed", is_true(col("burst_end") <= max_previous_end)
    )
    return flagged.where(~col("absorbed")).drop("absorbed")


def count_marks_per_change(marks: DataFrame) -> DataFrame:
    """Count the marks for each distinct change, identified by region, product and timestamp."""
    return marks.groupBy("region", "product_id", "date_added").agg(
        count("*").alias("marks")
    )


def compute_rate_increments(
    changes: DataFrame, seen_changes: DataFrame | None
) -> DataFrame:
    """Compute increments to the counts per region and hour from the output of ``count_marks_per_change``.

    ``seen_changes`` prevents double-counting changes and products that were already counted for an hour.
    """
    hour = dates.hour_start(col("date_added")).alias("hour_start")
    merged = changes.withColumn("is_new", lit(True))
    if seen_changes is not None:
        merged = (
            union_all(
                merged,
                seen_changes.withColumns({"marks": lit(0), "is_new": lit(False)}),
            )
            .groupBy("region", "product_id", "date_added")
            .agg(F.sum("marks").alias("marks"), bool_and("is_new").alias("is_new"))
        )
    return (
        merged.groupBy("region", hour, "product_id")
        .agg(
            F.sum("marks").alias("marks"),
            count_if("is_new").alias("changes"),
            bool_and("is_new").alias("is_new"),
        )
        .groupBy("region", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("marks", "changes")),
            count_if("is_new").alias("product_count"),
        )
        .where(col("marks") > 0)
    )
