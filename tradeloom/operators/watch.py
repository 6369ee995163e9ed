"""Micro-batch transformations for the monitoring streams: sliding-window failure counts and order-payment matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    window,
)

from tradeloom.functions.conditions import zero_if_null
from tradeloom.operators.joins import last_per_key, union_all
from tradeloom.operators.pairs import tiled_join
from tradeloom.sources.messages import read_order_messages, read_payment_messages
from tradeloom.sources.responses import HTTP_OK

HTTP_TOO_MANY_REQUESTS = 429
WINDOW_KEY = ["store", "window_start"]
MATCH_KEY = ["account", "client_order_ref", "period"]

_COUNT_COLUMNS = ("calls", "failures", "throttled")
_PERIOD_DAYS = 8


def count_failures_by_window(calls: DataFrame) -> DataFrame:
    """Count ``calls``, ``failures`` and ``throttled`` calls per store in six-hour windows that slide hourly."""
    return (
        calls.groupBy("store", window("called_at", "6 hours", "1 hour"))
        .agg(
            count("*").alias("calls"),
            count_if(~col("status_code").eqNullSafe(HTTP_OK)).alias("failures"),
            count_if(col("status_code") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        )
        .select("store", col("window.start").alias("window_start"), *_COUNT_COLUMNS)
    )


def evaluate_alerts(
    window_counts: DataFrame,
    stored_counts: DataFrame | None,
    min_calls: int,
    min_failure_rate: float,
) -> DataFrame:
    """Add the latest ``stored_counts`` to the batch's ``window_counts`` and flag windows that meet both thresholds."""
    if stored_counts is not None:
        previous_counts = last_per_key(stored_counts, WINDOW_KEY, ["run_id"]).select(
            *WINDOW_KEY, struct(*_COUNT_COLUMNS).alias("before")
        )
        totals = {
            name: col(name) + zero_if_null(f"before.{name}") for name in _COUNT_COLUMNS
        }
        window_counts = (
            window_counts.join(previous_counts, WINDOW_KEY, "left")
            .withColumns(totals)
            .drop("before")
        )
    calls = col("calls")
    return window_counts.withColumn(
        "alert", (calls >= min_calls) & (col("failures") >= calls * min_failure_rate)
    )


def build_match_entries(
    messages: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Assign each payment to its arrival ``period``, and each order to every period in which it may be paid.

    Including the period in the join key limits fan-out for references that are reused throughout the year.
    """

    def build_entries(
        headers: DataFrame,
        is_order: bool,
        amount: Column,
        first_period: Column,
        last_period: Column,
    ) -> DataFrame:
        valid_headers = headers.where(
            ~col("malformed") & (col("account") != "") & (col("client_order_ref") != "")
        )
        entry_columns = {
            "is_order": lit(is_order),
            "amount": amount,
            "period": explode(sequence(first_period, last_period)),
        }
        return valid_headers.withColumns(entry_columns).select(
            *MATCH_KEY, "is_order", "message_id", "received_at", "amount"
        )

    messages = messages.select("message_id", "type", "received_at", "body")
    orders = read_order_messages(messages, headers_only=True)
    payments = read_payment_messages(messages, headers_only=True).withColumnRenamed(
        "order_number", "client_order_ref"
    )
    return union_all(
        build_entries(payments, False, col("total_price"), _period(0), _period(0)),
        build_entries(
            orders, True, lit(None), _period(-days_before), _period(days_after)
        ),
    )


def find_new_matches(
    new_entries: DataFrame,
    stored_entries: DataFrame | None,
    days_before: int,
    days_after: int,
) -> DataFrame:
    """Match orders to payments in ``build_match_entries`` output, where at least one side is in ``new_entries``."""

    def join_orders_to_payments(
        order_entries: DataFrame, payment_entries: DataFrame
    ) -> DataFrame:
        orders = order_entries.where("is_order").select(
            *MATCH_KEY, "message_id", "received_at"
        )
        payments = payment_entries.where("!is_order").select(
            *MATCH_KEY, "message_id", "received_at", "amount"
        )
        return tiled_join(
            orders.toDF(*MATCH_KEY, "order_message_id", "ordered_at"),
            payments.toDF(*MATCH_KEY, "payment_message_id", "paid_at", "amount"),
            MATCH_KEY,
        )

    candidates = union_all(
        join_orders_to_payments(new_entries, union_all(new_entries, stored_entries)),
        (
            None
            if stored_entries is None
            else join_orders_to_payments(stored_entries, new_entries)
        ),
    )
    earliest, latest = (
        col("ordered_at") + make_dt_interval(lit(days))
        for days in (-days_before, days_after)
    )
    columns = "order_message_id payment_message_id client_order_ref account ordered_at paid_at amount".split()
    return candidates.where(col("paid_at").between(earliest, latest)).select(columns)


def _period(offset_days: int) -> Column:
    return floor(
        (unix_date(col("received_at").cast("date")) + offset_days) / _PERIOD_DAYS
    )
