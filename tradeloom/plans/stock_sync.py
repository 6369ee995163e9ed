"""Jobs that sync storefront stock with feed messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeloom.operators import audit, catalogue, outbox, payloads, sync
from tradeloom.operators.joins import union_all
from tradeloom.operators.master import resolve_message_route, with_store_settings
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.operators.sync import CHANGED, FULL, SYNC_MODES
from tradeloom.plans.bookkeeping import (
    OUTBOX,
    claim_messages,
    filter_tables_by_keys,
    get_last_sequence_numbers,
)
from tradeloom.scratch import checkpoint
from tradeloom.settings import SyncSettings
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.messages import read_stock_feed
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.responses import (
    get_accepted_stock_writes,
    classify_write_results,
)
from tradeloom.sources.tables import Tables

LOG_CELLS = {CHANGED: audit.CHANGED_LOG_COLUMNS, FULL: audit.FULL_LOG_COLUMNS}
ITEMS_LEDGER = Ledger("sync_items", ["sku"], payloads.sent_adjustments)


def sync_changed_stock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Adjust the price-listed SKUs whose stock differs from the feed, for stores in changed-only mode.

    See ``run_sync`` for the output tables.
    """
    return _run_sync_job(
        Tables(spark, input_dir), output_dir, run_id, CHANGED, settings
    )


def sync_all_stock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Send a delta for every feed SKU, for stores in full sync mode.

    See ``run_sync`` for the output tables.
    """
    return _run_sync_job(Tables(spark, input_dir), output_dir, run_id, FULL, settings)


def run_sync(
    run: Run,
    tables: Tables,
    modes: Sequence[str],
    settings: SyncSettings,
    envelopes: DataFrame | None = None,
) -> DataFrame:
    """Sync the feeds in the inbox and return the reconciled items.

    Items are reconciled against ``store_variants`` plus the accepted deltas of earlier syncs in the output
    directory. Writes ``sync_items``, ``payloads`` and the output tables of ``address_audits`` and ``write_audits``.
    Callers that have already read the inbox messages without their bodies can pass them as ``envelopes``.
    """
    get_feed_rows = cache(partial(feed_rows, tables, modes))
    responses = tables.api_responses
    tables = filter_tables_by_keys(
        tables,
        get_feed_rows,
        store_variants="sku",
        products="sku",
        api_responses="message_id",
    )
    feeds = get_feed_messages(
        tables if envelopes is None else tables.using(inbox_messages=envelopes), modes
    )
    feeds = with_store_settings(
        feeds.drop("backend_id"), tables.storefronts, "backend_id"
    )
    routed_feeds_future = run.alongside(lambda: address_audits(run, tables, feeds))
    adjusted_tables = with_accepted_deltas(
        tables, _read_sent_adjustments(run, get_feed_rows), responses
    )
    items = run.write(ITEMS_LEDGER.table, sync_items(adjusted_tables, modes, settings))
    run.alongside(
        lambda: run.write(
            "payloads",
            payloads.build_adjustment_payloads(items, tables.storefronts, settings),
        )
    )
    write_audits(run, tables, items, routed_feeds_future.result(), modes)
    return items


def with_accepted_deltas(
    tables: Tables, sent_items: DataFrame | None, responses: DataFrame
) -> Tables:
    """Return ``tables`` with variant stock adjusted by the ``sent_items`` whose batch was accepted."""
    if sent_items is None:
        return tables
    confirmed_adjustments = payloads.get_confirmed_adjustments(
        sent_items, get_accepted_stock_writes(responses)
    )
    adjusted_variants = catalogue.apply_adjustments(
        tables.store_variants, confirmed_adjustments
    )
    return tables.using(store_variants=adjusted_variants.drop("applied_delta"))


def get_feed_messages(tables: Tables, modes: Sequence[str]) -> DataFrame:
    """Return the ``STOCK`` messages for stores in any of the given ``modes``, with their ``sync_mode``."""
    stores = tables.storefronts.where(col("sync_mode").isin(*modes))
    return with_store_settings(
        tables.inbox_messages.where(col("type") == "STOCK"), stores, "sync_mode"
    )


def feed_rows(tables: Tables, modes: Sequence[str]) -> DataFrame:
    """Parse the messages from ``get_feed_messages`` and select the columns that a sync needs."""
    return read_stock_feed(get_feed_messages(tables, modes)).select(sync.ROW_COLUMNS)


def listed_skus(tables: Tables) -> DataFrame:
    """Return each changed-only store with the SKUs on its customer's price list."""
    return sync.get_listed_skus(
        tables.storefronts, tables.partners, tables.price_cache, tables.products
    )


def match_feed_rows(
    tables: Tables, rows: DataFrame, modes: Sequence[str] = SYNC_MODES
) -> DataFrame:
    """Match each store's eligible ``rows`` to its variants. Price lists are read only if a mode needs them."""
    if CHANGED in modes:
        rows = sync.filter_to_listed_skus(rows, listed_skus(tables))
    return sync.match_variants(rows, tables.store_variants)


def sync_items(
    tables: Tables, modes: Sequence[str], settings: SyncSettings = SyncSettings()
) -> DataFrame:
    """Reconcile the eligible feed rows against the snapshot and assign them to batches."""
    rows = feed_rows(tables, modes)
    matched_rows = match_feed_rows(
        tables,
        rows if settings.keep_repeats else sync.get_latest_row_per_sku(rows),
        modes,
    )
    return payloads.batch_adjustments(
        sync.reconcile(matched_rows, settings), settings.batch_size
    )


def adjustment_payloads(
    tables: Tables, modes: Sequence[str], settings: SyncSettings = SyncSettings()
) -> DataFrame:
    """Build the adjustment payloads for the items from ``sync_items``."""
    return payloads.build_adjustment_payloads(
        sync_items(tables, modes, settings), tables.storefronts, settings
    )


def build_audit_log(
    tables: Tables, items: DataFrame, mode: str, batches: DataFrame | None = None
) -> DataFrame:
    """Build audit lines for the ``items`` of one sync mode. ``batches`` are their ``sent_batches`` by ``sync_mode``."""
    mode_filter = col("sync_mode") == mode
    write_results = classify_write_results(tables.api_responses)
    items = items.where(mode_filter)
    batches = None if batches is None else batches.where(mode_filter)
    if mode == CHANGED:
        return audit.changed_sync_audit(
            items, write_results, tables.api_responses, batches
        )
    return audit.full_sync_audit(items, write_results, batches)


def address_audits(run: Run, tables: Tables, feeds: DataFrame) -> DataFrame:
    """Route and number one audit message per feed. A full sync without a route goes to ``route_errors`` instead."""
    feeds = feeds.select("message_id", "store", "sync_mode", "backend_id")
    feeds = with_store_settings(feeds, tables.storefronts, "feed")
    routed_feeds = checkpoint(
        resolve_message_route(feeds, tables.master_records, same_backend=False)
    )
    is_unroutable = (col("sync_mode") == FULL) & col("route_id").isNull()
    errors = routed_feeds.where(is_unroutable).select(
        "message_id", "store", "backend_id", "feed"
    )
    run.write_alongside("route_errors", errors.withColumn("reason", lit("no_route")))
    return (
        OrderedGroups.of(
            routed_feeds.where(~is_unroutable), ["backend_id"], ["message_id"]
        )
        .index("backend_index")
        .rows
    )


def write_audits(
    run: Run,
    tables: Tables,
    items: DataFrame,
    routed_feeds: DataFrame,
    modes: Sequence[str],
) -> None:
    """Write an audit log of ``items`` to ``outbox`` for each of the ``routed_feeds``. The write is asynchronous."""
    batches = (
        checkpoint(audit.sent_batches(items, "sync_mode")) if len(modes) > 1 else None
    )
    logs = [
        audit.render_logs(
            build_audit_log(tables, items, mode, batches),
            routed_feeds.where(col("sync_mode") == mode),
            LOG_CELLS[mode],
        )
        for mode in modes
    ]
    run.write_alongside(
        OUTBOX,
        outbox.with_envelope(union_all(*logs), "out", get_last_sequence_numbers(run)),
    )


def _read_sent_adjustments(
    run: Run, get_feed_rows: Callable[[], DataFrame]
) -> DataFrame | None:
    """Read the adjustments already sent by syncs in the output directory, covering at least the feed's SKUs."""
    other_jobs = run.output.other_jobs(ITEMS_LEDGER.table)
    if not other_jobs and not run.output.runs(ITEMS_LEDGER.table, run.run_id):
        return None
    stored_items = [
        ITEMS_LEDGER.earlier(run, get_feed_rows()),
        *(ITEMS_LEDGER.read(job, get_feed_rows()) for job in other_jobs),
    ]
    return union_all(
        *(ITEMS_LEDGER.fold(items) for items in stored_items if items is not None)
    )


def _run_sync_job(
    tables: Tables, output_dir: str, run_id: int, mode: str, settings: SyncSettings
) -> Run:
    with JobOutput(tables.spark, output_dir, f"{mode}_sync").run(run_id) as run:
        run_sync(
            run,
            claim_messages(
                run, tables, get_feed_messages(tables, [mode]).drop("sync_mode")
            ),
            [mode],
            settings,
        )
    return run
