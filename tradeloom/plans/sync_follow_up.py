"""Post-sync jobs that process storefront responses: audit logs, resends and catalogue updates.

These jobs read the items and payloads written by syncs in the same output directory. For feed messages that no sync
has processed, they infer once what a sync would have sent and persist it as ``assumed_items``, so that payload IDs
stay stable when more feeds arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import audit, call_reports, catalogue, payloads, sync
from tradeloom.operators.joins import union_all, anti_join
from tradeloom.operators.sync import FAILED, SYNC_MODES
from tradeloom.plans import stock_sync
from tradeloom.plans.bookkeeping import CLAIMS_LEDGER, claim_messages
from tradeloom.plans.stock_sync import ITEMS_LEDGER
from tradeloom.scratch import checkpoint
from tradeloom.settings import SyncSettings
from tradeloom.sources import responses
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

_FEED_ROW_KEY = ["message_id", "sku"]


def export_audit_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    mode: str,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Write ``audit_logs``, one CSV per feed message of a sync mode, using all responses stored so far."""
    tables = Tables(spark, input_dir)
    messages = stock_sync.get_feed_messages(tables, [mode]).select(
        "message_id", "store"
    )
    with JobOutput(spark, output_dir, f"{mode}_audit").run(run_id) as run:
        audit_log = stock_sync.build_audit_log(
            tables, _get_known_items(run, tables, [mode], settings), mode
        )
        run.write(
            "audit_logs",
            audit.render_logs(audit_log, messages, stock_sync.LOG_CELLS[mode]),
        )
    return run


def review_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Write ``batch_outcomes`` for all batches, and copy failed batches unchanged to ``resend`` with their error."""
    tables = Tables(spark, input_dir)
    write_responses = tables.api_responses.where(col("kind") == "stock_write")
    with JobOutput(spark, output_dir, "batch_review").run(run_id) as run:
        sync_jobs = run.output.other_jobs("payloads")
        inferred_items = _infer_unclaimed_items(
            run, tables, SYNC_MODES, settings, sync_jobs
        )
        batches = payloads.build_adjustment_payloads(
            inferred_items, tables.storefronts, settings
        )
        batches = union_all(batches, *(job.read("payloads") for job in sync_jobs))
        outcomes = checkpoint(
            payloads.batch_outcomes(
                batches, responses.classify_write_results(write_responses)
            )
        )
        failed_batches = outcomes.where(col("status") == payloads.FAIL).select(
            batches.columns
        )
        errors = call_reports.find_failed_calls(
            responses.classify_responses(write_responses)
        )
        run.write_alongside("resend", payloads.with_last_error(failed_batches, errors))
        run.write("batch_outcomes", outcomes.drop("payload"))
    return run


def apply_stock_adjustments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Merge the deltas of accepted payloads into a new version of the catalogue ``snapshot``.

    Deltas are tracked by payload in ``applied``, so later runs never record or apply a payload twice.
    """
    tables = Tables(spark, input_dir)
    accepted_writes = responses.get_accepted_stock_writes(tables.api_responses)
    with JobOutput(spark, output_dir, "stock_adjustments").run(run_id) as run:
        confirmed_adjustments = payloads.get_confirmed_adjustments(
            _get_known_items(run, tables, SYNC_MODES, settings), accepted_writes
        )
        prior_adjustments = run.earlier("applied")
        new_adjustments = run.write(
            "applied",
            anti_join(confirmed_adjustments, prior_adjustments, ["payload_id"]),
        )
        run.write(
            "snapshot",
            catalogue.apply_adjustments(
                tables.store_variants, union_all(new_adjustments, prior_adjustments)
            ),
        )
    return run


def sync_current_stock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: SyncSettings = SyncSettings(),
) -> Run:
    """Refresh the catalogue from lookups and accepted writes, then sync all feeds against it.

    Writes a new ``catalogue`` version, ``judged_rows``, ``failed_rows``, ``corrections`` and their ``payloads``.
    Corrections continue their message's batch numbering so the next run can match their responses. A feed row is
    corrected again only after its last correction was accepted and its variant has been observed again.
    """
    tables = Tables(spark, input_dir)
    accepted_writes = responses.get_accepted_stock_writes(tables.api_responses)
    observations = catalogue.get_latest_observations(
        responses.flatten_variant_responses(tables.api_responses)
    )
    with JobOutput(spark, output_dir, "current_sync").run(run_id) as run:
        prior_corrections = run.earlier("corrections")
        sent_items = union_all(
            payloads.sent_adjustments(
                _get_known_items(run, tables, SYNC_MODES, settings)
            ),
            prior_corrections,
        )
        base_snapshot = catalogue.build_initial_snapshot(
            tables.store_variants, observations
        ).select(catalogue.VARIANT_COLUMNS)
        snapshot = catalogue.apply_adjustments(
            base_snapshot,
            payloads.get_confirmed_adjustments(sent_items, accepted_writes),
        )
        snapshot = run.write(
            "catalogue", snapshot.withColumnRenamed("applied_delta", "carried_delta")
        )

        items = stock_sync.sync_items(
            tables.using(store_variants=snapshot), SYNC_MODES, settings
        )
        eligible_rows = reconciled_rows = run.write(
            "judged_rows", items.drop("batch_no")
        )
        failed_rows = reconciled_rows.where(col("status") == FAILED).select(
            "store", "sku", "message_id", "row_idx", "reason"
        )
        run.write_alongside("failed_rows", failed_rows)
        if prior_corrections is not None:
            unconfirmed_corrections = anti_join(
                prior_corrections,
                payloads.get_confirmed_adjustments(prior_corrections, accepted_writes),
                payloads.BATCH_KEY,
            )
            eligible_rows = anti_join(
                anti_join(reconciled_rows, unconfirmed_corrections, _FEED_ROW_KEY),
                prior_corrections,
                [*_FEED_ROW_KEY, "variant_gid", "seen_at"],
            )
        batched_items = payloads.batch_adjustments(
            eligible_rows.where(sync.is_pending()), settings.batch_size
        )
        corrections = run.write(
            "corrections",
            payloads.renumber_batches(batched_items, sent_items, tables.api_responses),
        )
        run.write(
            "payloads",
            payloads.build_adjustment_payloads(
                corrections, tables.storefronts, settings
            ),
        )
    return run


def _get_known_items(
    run: Run, tables: Tables, modes: Sequence[str], settings: SyncSettings
) -> DataFrame:
    """Return the items of all feed messages: stored items where a sync has run, inferred items otherwise."""
    sync_jobs = run.output.other_jobs(ITEMS_LEDGER.table)
    return union_all(
        _infer_unclaimed_items(run, tables, modes, settings, sync_jobs),
        *(job.read(ITEMS_LEDGER.table) for job in sync_jobs),
    )


def _infer_unclaimed_items(
    run: Run,
    tables: Tables,
    modes: Sequence[str],
    settings: SyncSettings,
    sync_jobs: Sequence[JobOutput],
) -> DataFrame:
    """Return the items inferred by this and earlier runs for feed messages not claimed by any of the ``sync_jobs``."""
    claimed_messages = union_all(*(job.read(CLAIMS_LEDGER.table) for job in sync_jobs))
    prior_items = run.earlier("assumed_items")
    if prior_items is not None:
        prior_items = anti_join(prior_items, claimed_messages, ["message_id"])
    unclaimed_messages = anti_join(
        stock_sync.get_feed_messages(tables, modes).drop("sync_mode"),
        claimed_messages,
        ["message_id"],
    )
    sent_items = union_all(
        prior_items, *(job.read(ITEMS_LEDGER.table) for job in sync_jobs)
    )
    adjusted_tables = stock_sync.with_accepted_deltas(
        claim_messages(run, tables, unclaimed_messages),
        sent_items,
        tables.api_responses,
    )
    return union_all(
        run.write(
            "assumed_items", stock_sync.sync_items(adjusted_tables, modes, settings)
        ),
        prior_items,
    )
