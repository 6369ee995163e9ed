"""Expressions for product codes and storefront global ids (``gid://PLATFORM/KIND/NUMBER``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import base64, concat, lit, replace, substring_index

# Sentinel values the back office uses for a missing product code.
PLACEHOLDER_CODES = ("", "NULL")


def is_usable_code(code: Column) -> Column:
    """Check that a SKU or alias is neither null nor a placeholder. Never returns null."""
    return code.isNotNull() & ~code.isin(*PLACEHOLDER_CODES)


def strip_gid_prefix(gid: Column | str) -> Column:
    """Return the part of a global id after the last slash."""
    return substring_index(gid, "/", -1)


def location_gid(location_ref: Column | str, platform: str) -> Column:
    """Build the global id of a stock location."""
    return concat(lit(f"gid://{platform}/Location/"), location_ref)


def location_token(location_ref: Column | str, platform: str) -> Column:
    """Build the base64-encoded stock location id used in bulk writes."""
    return _encode_gid(location_gid(location_ref, platform))


def item_token(item_gid: Column | str, platform: str) -> Column:
    """Build the base64-encoded inventory item id used in bulk writes."""
    return _encode_gid(
        concat(lit(f"gid://{platform}/InventoryItem/"), strip_gid_prefix(item_gid))
    )


def _encode_gid(gid: Column) -> Column:
    # Spark wraps base64 output at 76 characters, so strip the line breaks.
    return replace(base64(gid.cast("binary")), lit("\r\n"), lit(""))
