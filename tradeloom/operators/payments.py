"""Payment import: group each message's rows into one inbound payment per order number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    when,
)

from tradeloom.functions.conditions import first_match
from tradeloom.functions.numbers import INVOICE_TOTAL_TYPE, parse_serial_number
from tradeloom.operators.joins import lookup
from tradeloom.operators.master import resolve_currency, resolve_customer
from tradeloom.scratch import checkpoint
from tradeloom.settings import PaymentSettings

PAYMENT_KEY = ["message_id", "order_number"]
CREATED = "created"


def validate_payments(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one row per payment with its ``status``: ``malformed``, ``unknown_customer`` or ``created``.

    Every row repeats the order total, so ``amount`` is taken from the first row rather than summed.
    """
    header = struct("account", "currency", col("total_price").alias("amount"))
    grouped = df.groupBy(*PAYMENT_KEY, "received_at").agg(
        min_by(header, "row_idx").alias("header"),
        bool_or("malformed").alias("malformed"),
    )
    status = first_match(
        (col("malformed") | col("amount").isNull(), "malformed"),
        (col("partner_id").isNull(), "unknown_customer"),
        default=CREATED,
    )
    payments = resolve_customer(
        grouped.select(*PAYMENT_KEY, "received_at", "malformed", "header.*"), partners
    )
    return payments.select(
        *PAYMENT_KEY,
        status.alias("status"),
        "partner_id",
        "currency",
        "amount",
        "received_at",
    )


def get_payment_outcomes(
    df: DataFrame, partners: DataFrame, master: DataFrame
) -> DataFrame:
    """Run ``validate_payments`` and add ``currency_id``. An unknown currency is null and doesn't reject the payment."""
    payments = resolve_currency(validate_payments(df, partners), master)
    return payments.select(
        *PAYMENT_KEY, "status", "partner_id", "currency_id", "amount", "received_at"
    )


def filter_created(outcomes: DataFrame) -> DataFrame:
    """Return the payments that can be posted to the ledger."""
    return outcomes.where(col("status") == CREATED)


def payment_rejects(outcomes: DataFrame) -> DataFrame:
    """Return the rejected payments with their rejection ``reason``."""
    return outcomes.where(col("status") != CREATED).select(
        *PAYMENT_KEY, col("status").alias("reason"), "amount"
    )


def ledger_fields(settings: PaymentSettings) -> dict[str, Column]:
    """Return the constant ledger columns set on every imported payment."""
    return {
        "payment_type": lit("inbound"),
        "is_internal_transfer": lit(False),
        "destination_account": lit(settings.destination_account).cast("long"),
        "allocation_state": lit("allocated"),
    }


def build_payments(outcomes: DataFrame, settings: PaymentSettings) -> DataFrame:
    """Build ledger records, using the order number as both ``payment_reference`` and ``ref``."""
    references = {"payment_reference": col("order_number"), "ref": col("order_number")}
    payments = outcomes.drop("status").withColumnRenamed("received_at", "booked_at")
    return payments.withColumns({**references, **ledger_fields(settings)})


def keep_last_order_per_message(outcomes: DataFrame) -> DataFrame:
    """Keep the well-formed payment whose order number sorts last in each message, even if its customer is unknown.

    This matches an import that posts one payment per message; ``orders_left_unpaid`` counts the valid ones it skips.
    Order numbers sort numerically if all of those in the message are numeric, and lexicographically otherwise.
    """
    number = parse_serial_number(col("order_number"))
    is_created = col("status") == CREATED
    payment = struct(
        "order_number", "status", "partner_id", "currency_id", "amount", "received_at"
    )
    last_by_number = max_by(payment, struct(number, "order_number"))
    last_by_text = max_by(payment, "order_number")
    return (
        outcomes.where(col("status") != "malformed")
        .groupBy("message_id")
        .agg(
            when(bool_and(number.isNotNull()), last_by_number)
            .otherwise(last_by_text)
            .alias("last"),
            count_if(is_created).alias("bookable"),
        )
        .select("message_id", "last.*", "bookable")
        .withColumn("orders_left_unpaid", col("bookable") - is_created.cast("long"))
        .drop("bookable")
    )


def duplicate_payments(payments: DataFrame, messages: DataFrame) -> DataFrame:
    """Return payments that match one from an earlier message on customer, order, currency and amount.

    ``cause`` is ``redelivered`` if the two messages have the same body (by SHA-256), else ``repeated``.
    """
    digests = messages.where(col("type") == "PAYMENT").select(
        "message_id", sha2("body", 256).alias("digest")
    )
    dedup_key = struct("partner_id", "order_number", "currency_id", "amount").alias(
        "identity"
    )
    keyed_payments = checkpoint(
        payments.select("message_id", dedup_key).join(digests, "message_id")
    )
    originals = (
        keyed_payments.groupBy("identity")
        .agg(
            F.min(struct("message_id", "digest")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        lookup(keyed_payments, originals, ["identity"], "inner")
        .where(col("message_id") > col("original.message_id"))
        .select(
            "message_id",
            "identity.order_number",
            "identity.partner_id",
            "identity.amount",
            col("original.message_id").alias("original_message_id"),
            when(col("digest") == col("original.digest"), "redelivered")
            .otherwise("repeated")
            .alias("cause"),
        )
    )


def check_totals(df: DataFrame) -> DataFrame:
    """Reconcile each payment's stated total against its lines plus shipping, and flag whether it was ``captured``."""
    line_total = col("quantity") * col("price")
    is_captured = col("confirmed").rlike(r"(?i)\Atrue\z") & col("payment_status").rlike(
        r"(?i)\Apaid\z"
    )
    payments = df.groupBy(PAYMENT_KEY).agg(
        min_by("total_price", "row_idx").alias("total_price"),
        min_by("shipping_price", "row_idx").alias("shipping_price"),
        min_by(is_captured, "row_idx").alias("captured"),
        when(bool_and(line_total.isNotNull()), F.sum(line_total))
        .cast("decimal(36,7)")
        .alias("goods_total"),
        bool_or("malformed").alias("malformed"),
    )
    diff_cents = F.abs(col("total_price") - col("expected_total")) * 100
    verdict = first_match(
        (diff_cents.isNull(), "unreadable"),
        (diff_cents <= 1, "consistent"),
        default="mismatch",
    )
    return (
        payments.where(~col("malformed"))
        .withColumn(
            "expected_total",
            (col("goods_total") + col("shipping_price")).cast(INVOICE_TOTAL_TYPE),
        )
        .select(
            *PAYMENT_KEY,
            "total_price",
            "expected_total",
            verdict.alias("verdict"),
            "captured",
        )
    )
