"""Aggregate reports over stored storefront API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from tradeloom.functions.conditions import first_match, is_true, zero_if_null
from tradeloom.operators.pricing import MANIFEST_SUFFIX
from tradeloom.sources.responses import SUCCESS_OUTCOMES


def lookup_mismatches(
    variant_lookups: DataFrame, company_lookups: DataFrame
) -> DataFrame:
    """Count successful lookups whose returned key differs from the requested key, per request key and result.

    Storefront search is fuzzy and callers use the first result, so these send stock or prices to the wrong record.
    """
    columns = [
        "kind",
        "request_key",
        "found_key",
        "found_gid",
        "outcome",
        "response_id",
    ]
    variants = variant_lookups.select(
        lit("variant_lookup"), "request_key", "remote_sku", "variant_gid", *columns[4:]
    )
    companies = company_lookups.select(
        lit("company_lookup"), "customer_ref", "remote_ref", "company_gid", *columns[4:]
    )
    return (
        variants.union(companies)
        .toDF(*columns)
        .where(
            (col("outcome") == "success")
            & ~col("found_key").eqNullSafe(col("request_key"))
        )
        .groupBy(columns[:4])
        .agg(
            count("*").alias("lookups"), F.max("response_id").alias("last_response_id")
        )
    )


def find_failed_calls(responses: DataFrame) -> DataFrame:
    """Return calls with no success in the ``classify_responses`` output, with their attempt count and last attempt."""
    call_key = ["kind", "store", "message_id", "request_key"]
    last_attempt = max_by(
        struct("response_id", "called_at", "status_code", "outcome", "error_text"),
        "response_id",
    )
    return (
        responses.groupBy(call_key)
        .agg(
            count_distinct("response_id").alias("attempts"),
            last_attempt.alias("last"),
            bool_or(col("outcome").isin(*SUCCESS_OUTCOMES)).alias("succeeded"),
        )
        .where(~col("succeeded"))
        .select(*call_key, "attempts", "last.*")
    )


def get_publication_status(
    messages: DataFrame, write_results: DataFrame, key_prefix: str
) -> DataFrame:
    """Return each price request's publication status. A document counts as stored if any write attempt succeeded.

    Documents are overwritten one by one, so a storefront can be left with new chunks and a stale manifest
    (``manifest_missing``) or a new manifest and a stale chunk (``chunks_missing``). ``complete`` requires the
    manifest and every chunk from 0 to the highest one with a response. A request with no write results is ``no_answer``.
    """
    request_key = col("request_key")
    is_stored = col("stored")
    is_manifest = request_key == f"{key_prefix}_{MANIFEST_SUFFIX}"
    numeric_suffix = substring_index(request_key, "_", -1).try_cast("int")
    chunk_no = when(
        (numeric_suffix >= 0)
        & (request_key == concat(lit(f"{key_prefix}_"), numeric_suffix.cast("string"))),
        numeric_suffix,
    )
    write_summary = (
        write_results.where(col("kind") == "price_write")
        .groupBy("message_id", "request_key")
        .agg(bool_or(col("outcome") == "ok").alias("stored"))
        .groupBy("message_id")
        .agg(
            count(when(is_stored, chunk_no)).alias("chunks_stored"),
            count(when(~is_stored, chunk_no)).alias("chunks_failed"),
            F.max(chunk_no).alias("last_chunk"),
            bool_or(is_manifest & is_stored).alias("manifest_stored"),
        )
    )
    status = first_match(
        (col("manifest_stored").isNull(), "no_answer"),
        (
            col("manifest_stored") & (col("chunks_stored") - 1 == col("last_chunk")),
            "complete",
        ),
        (col("manifest_stored"), "chunks_missing"),
        (col("chunks_stored") > 0, "manifest_missing"),
        default="nothing_stored",
    )
    requests = messages.where(col("type") == "PRICE").select("message_id")
    return requests.join(write_summary, "message_id", "left").select(
        "message_id",
        *(
            zero_if_null(name).alias(name)
            for name in ("chunks_stored", "chunks_failed")
        ),
        is_true(col("manifest_stored")).alias("manifest_stored"),
        status.alias("status"),
    )
