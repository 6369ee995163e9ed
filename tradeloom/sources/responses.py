"""Parse stored storefront API responses into flat rows with an outcome. Duplicate responses count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    exists,
    explode,
    from_json,
    get,
    get_json_object,
    isnotnull,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from tradeloom.functions import json
from tradeloom.functions.conditions import first_match
from tradeloom.functions.numbers import truncate
from tradeloom.operators.joins import union_all

HTTP_OK = 200
SUCCESS_OUTCOMES = ("success", "ok")

# Schemas of the body's "data" object for each response kind, limited to the fields the pipelines use.
_VARIANT_LOOKUP_SCHEMA = """struct<productVariants: struct<edges: array<struct<node: struct<
    id: string, sku: string,
    inventoryItem: struct<id: string, inventoryLevel: struct<available: decimal(38,18)>>,
    product: struct<id: string, title: string>>>>>>"""
_COMPANY_LOOKUP_SCHEMA = """struct<companies: struct<edges: array<struct<node: struct<
    id: string, externalId: string, name: string>>>>>"""
_STOCK_RESULT_FIELD = "inventoryBulkAdjustQuantityAtLocation"
_WRITE_RESPONSE_SCHEMA = f"""struct<
    {_STOCK_RESULT_FIELD}: struct<userErrors: array<struct<message: string>>>,
    metafieldsSet: struct<metafields: array<struct<value: string>>, userErrors: array<struct<message: string>>>>"""


def flatten_variant_responses(responses: DataFrame) -> DataFrame:
    """Extract the first variant from each lookup response, even if its SKU differs from the requested one.

    ``outcome`` is ``http_error``, ``invalid``, ``not_found`` or ``success``. Variant columns are set only on success.
    """
    outcome = _variant_outcome()
    node = when(
        ~col("http_error"), get("document.data.productVariants.edges", 0)["node"]
    )
    return (
        _parse_responses(responses, ["variant_lookup"], _VARIANT_LOOKUP_SCHEMA)
        .select(
            "response_id",
            "store",
            "request_key",
            "called_at",
            outcome.alias("outcome"),
            node["id"].alias("variant_gid"),
            node["sku"].alias("remote_sku"),
            node["inventoryItem"]["id"].alias("item_gid"),
            node["product"]["id"].alias("product_gid"),
            node["product"]["title"].alias("title"),
            truncate(node["inventoryItem"]["inventoryLevel"]["available"]).alias(
                "current_stock"
            ),
        )
        .distinct()
    )


def flatten_company_responses(responses: DataFrame) -> DataFrame:
    """Extract the first company from each lookup. ``outcome`` is ``http_error``, ``not_found`` or ``success``."""
    outcome = _company_outcome()
    node = when(outcome == "success", _first_company())
    return (
        _parse_responses(responses, ["company_lookup"], _COMPANY_LOOKUP_SCHEMA)
        .select(
            "response_id",
            col("request_key").alias("customer_ref"),
            outcome.alias("outcome"),
            node["id"].alias("company_gid"),
            node["externalId"].alias("remote_ref"),
            node["name"].alias("company_name"),
        )
        .distinct()
    )


def classify_write_results(responses: DataFrame) -> DataFrame:
    """Classify each stock or price write. ``outcome`` is ``ok`` if it was accepted, otherwise the failure reason."""
    columns = [
        "response_id",
        "kind",
        "message_id",
        "request_key",
        "outcome",
        "user_error",
    ]
    return (
        _parse_write_results(responses, ["stock_write", "price_write"])
        .select(columns)
        .distinct()
    )


def get_accepted_stock_writes(responses: DataFrame) -> DataFrame:
    """Return the ``message_id``, ``request_key`` and earliest ``accepted_at`` of each accepted stock write."""
    accepted_df = _parse_write_results(responses, ["stock_write"]).where(
        col("outcome") == "ok"
    )
    return accepted_df.groupBy("message_id", "request_key").agg(
        F.min("called_at").alias("accepted_at")
    )


def get_accepted_price_writes(responses: DataFrame) -> DataFrame:
    """Return the accepted price writes, with the stored document in ``value``. Does not deduplicate."""
    value = get("document.data.metafieldsSet.metafields", 0)["value"]
    accepted_df = _parse_write_results(responses, ["price_write"]).where(
        col("outcome") == "ok"
    )
    return accepted_df.select(
        "response_id", "message_id", "request_key", "called_at", value.alias("value")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return all lookup and write responses with their ``outcome`` and, for failures, an ``error_text``.

    ``error_text`` holds the storefront's error messages, or the full body if there are none. Does not deduplicate.
    """
    common_cols = [
        "kind",
        "store",
        "message_id",
        "request_key",
        "response_id",
        "called_at",
        "status_code",
    ]

    def select_outcome(
        df: DataFrame, outcome: Column, error_message: Column
    ) -> DataFrame:
        error_text = when(
            ~outcome.isin(*SUCCESS_OUTCOMES), coalesce(error_message, "body")
        )
        return df.select(
            *common_cols, outcome.alias("outcome"), error_text.alias("error_text")
        )

    def concat_messages(messages: Column) -> Column:
        return when(exists(messages, isnotnull), array_join(messages, "; "))

    errors = try_variant_get(try_parse_json("body"), "$.errors", "variant")
    api_messages = from_json("body", "errors array<struct<message: string>>")["errors"][
        "message"
    ]
    api_error = when(
        schema_of_variant(errors) == "STRING", errors.cast("string")
    ).otherwise(concat_messages(api_messages))
    outcome = col("outcome")
    write_error = first_match(
        (outcome == "user_errors", concat_messages(_user_errors()["message"])),
        (outcome == "errors", api_error),
    )
    return union_all(
        select_outcome(
            _parse_write_results(responses, ["stock_write", "price_write"]),
            outcome,
            write_error,
        ),
        select_outcome(
            _parse_responses(responses, ["variant_lookup"], _VARIANT_LOOKUP_SCHEMA),
            _variant_outcome(),
            lit(None),
        ),
        select_outcome(
            _parse_responses(responses, ["company_lookup"], _COMPANY_LOOKUP_SCHEMA),
            _company_outcome(),
            lit(None),
        ),
    )


def _variant_outcome() -> Column:
    variants = col("document.data.productVariants")
    return first_match(
        (col("http_error"), "http_error"),
        (variants.isNull(), "invalid"),
        (size(variants["edges"]) > 0, "success"),
        default="not_found",
    )


def _first_company() -> Column:
    return get("document.data.companies.edges", 0)["node"]


def _company_outcome() -> Column:
    not_found = _first_company()["id"].isNull()
    return first_match(
        (col("http_error"), "http_error"), (not_found, "not_found"), default="success"
    )


def _user_errors() -> Column:
    stock_errors, price_errors = (
        col(f"document.data.{field}.userErrors")
        for field in (_STOCK_RESULT_FIELD, "metafieldsSet")
    )
    return when(col("kind") == "stock_write", stock_errors).otherwise(price_errors)


def _parse_write_results(responses: DataFrame, kinds: list[str]) -> DataFrame:
    is_stock = col("kind") == "stock_write"
    stock_result = col(f"document.data.{_STOCK_RESULT_FIELD}")
    price_result = col("document.data.metafieldsSet")
    user_errors = _user_errors()
    # A stock write fails if its result is null, but succeeds if "data" omits the result key entirely.
    has_result_key = array_contains(
        json_object_keys(get_json_object("body", "$.data")), _STOCK_RESULT_FIELD
    )
    no_stock_result = stock_result.isNull() & (
        col("document.data").isNull() | has_result_key
    )
    outcome = first_match(
        (is_stock & col("http_error"), "http_error"),
        (col("document").isNull(), "not_json"),
        (is_stock & ~array_contains("keys", "data"), "no_data"),
        (array_contains("keys", "errors"), "errors"),
        (when(is_stock, no_stock_result).otherwise(price_result.isNull()), "no_result"),
        (size(user_errors) > 0, "user_errors"),
        default="ok",
    )
    return (
        _parse_responses(responses, kinds, _WRITE_RESPONSE_SCHEMA)
        .withColumn("keys", json_object_keys("body"))
        .withColumn("outcome", outcome)
        .withColumn(
            "user_error",
            when(col("outcome") == "user_errors", get(user_errors, 0)["message"]),
        )
    )


def _parse_responses(
    responses: DataFrame, kinds: list[str], data_schema: str
) -> DataFrame:
    document = json.parse_strictly(col("body"), f"struct<data: {data_schema}>")
    # The generator blocks predicate pushdown, so each body is parsed once no matter how many fields filters test.
    return responses.where(col("kind").isin(kinds)).select(
        "*",
        (~col("status_code").eqNullSafe(HTTP_OK)).alias("http_error"),
        explode(array(document)).alias("document"),
    )
