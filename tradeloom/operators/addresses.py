"""Delivery addresses: match orders against the address book and create each missing address once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)

from tradeloom.functions.conditions import is_true, empty_if_null
from tradeloom.operators.joins import lookup, anti_join
from tradeloom.operators.orders import ORDER_KEY
from tradeloom.scratch import checkpoint

# The order header fields that make up a delivery address.
ADDRESS_FIELDS = tuple(
    "contact company street street2 city state postcode country phone mobile email".split()
)


def match_addresses(orders: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``matched_partner_id`` and an ``address_key`` shared by orders with the same delivery address.

    A direct delivery address matches if company, street and phone are equal and, ignoring case, the name is
    equal and its zip contains the order's postcode. Unmatched orders are keyed by a hash of those five values.
    """
    join_keys = ["recipient", "postcode_part"]
    keyed_orders = orders.withColumns(
        {
            "recipient": _recipient_key("contact"),
            "postcode_part": lower(empty_if_null("postcode")),
        }
    )
    new_key = concat(lit("new:"), sha2(concat(*join_keys), 256))
    matched = lookup(
        keyed_orders, _stored_postcode_substrings(partners, keyed_orders), join_keys
    )
    return matched.withColumn(
        "address_key", coalesce(_stored_address_key("matched_partner_id"), new_key)
    ).drop(*join_keys)


def flag_address_creators(
    matched: DataFrame, created_addresses: DataFrame | None = None
) -> DataFrame:
    """Add ``creates_address``, true for the first order of each new address not already in ``created_addresses``."""
    orders = checkpoint(matched)
    unmatched = orders.where(col("matched_partner_id").isNull())
    first_orders = unmatched.groupBy("address_key").agg(
        F.min(struct(*ORDER_KEY)).alias("creator")
    )
    with_creator = lookup(
        orders,
        anti_join(first_orders, created_addresses, ["address_key"]),
        ["address_key"],
    )
    return with_creator.withColumn(
        "creates_address", is_true(col("creator") == struct(*ORDER_KEY))
    ).drop("creator")


def new_addresses(orders: DataFrame) -> DataFrame:
    """Build address book entries from the headers of orders flagged with ``creates_address``."""
    constant_columns = {
        "type": "delivery",
        "is_direct": True,
        "is_customer": True,
        "is_supplier": False,
    }
    return (
        orders.where("creates_address")
        .select(*ORDER_KEY, "address_key", *ADDRESS_FIELDS)
        .withColumns({name: lit(value) for name, value in constant_columns.items()})
        .withColumnsRenamed({"contact": "name", "postcode": "zip"})
    )


def address_book(partners: DataFrame, created_addresses: DataFrame) -> DataFrame:
    """Union the unchanged stored partners with ``created_addresses``, keyed by ``address_key``."""
    stored_addresses = partners.select(
        _stored_address_key("partner_id").alias("address_key"), "*"
    )
    return stored_addresses.unionByName(created_addresses, allowMissingColumns=True)


def _stored_postcode_substrings(
    partners: DataFrame, keyed_orders: DataFrame
) -> DataFrame:
    """Explode each stored zip into all substrings with the length of an order postcode for the same recipient.

    This turns the "contains" predicate into an equi-join, avoiding a cross product for recipients with many
    orders and many stored addresses.
    """
    lengths = keyed_orders.select(
        "recipient", length("postcode_part").alias("length")
    ).distinct()
    stored_addresses = partners.where(
        (col("type") == "delivery") & col("is_direct")
    ).select(
        "partner_id",
        _recipient_key("name").alias("recipient"),
        lower(empty_if_null("zip")).alias("zip"),
    )
    last_start = length("zip") - col("length") + 1
    return (
        lookup(stored_addresses, lengths, ["recipient"], "inner")
        .withColumn(
            "start", explode(when(last_start >= 1, sequence(lit(1), last_start)))
        )
        .groupBy(
            "recipient",
            col("zip").substr(col("start"), col("length")).alias("postcode_part"),
        )
        .agg(F.min("partner_id").alias("matched_partner_id"))
    )


def _recipient_key(name_col: str) -> Column:
    return to_json(
        array(
            empty_if_null("company"),
            empty_if_null("street"),
            empty_if_null("phone"),
            lower(empty_if_null(name_col)),
        )
    )


def _stored_address_key(partner_id_col: str) -> Column:
    return concat(lit("partner:"), col(partner_id_col).cast("string"))
