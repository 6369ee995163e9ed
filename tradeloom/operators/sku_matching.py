"""SKU matching: resolve misspelt product codes and group products that share a code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    overlay,
    regexp_replace,
    sequence,
    upper,
    when,
)

from tradeloom.functions import ids
from tradeloom.functions.conditions import zero_if_null
from tradeloom.operators.components import label_components
from tradeloom.operators.joins import first_per_key, is_small, lookup, union_all
from tradeloom.scratch import stage_as_parquet

_WILDCARD = "?"


def suggest_products(order_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest products for each ordered SKU missing from the catalogue, using the first rule that matches.

    The rules, in priority order, are ``alias`` (exact alias match), ``spelling`` (equal after normalizing to
    uppercase alphanumerics) and ``one_edit`` (normalized codes within edit distance 1).
    """
    unknown_skus = stage_as_parquet(
        order_rows.where(~col("malformed") & (col("sku") != ""))
        .groupBy("sku")
        .agg(count("*").alias("line_count"))
        .join(products.select("sku").distinct(), "sku", "left_anti")
        .withColumn("plain", _normalize_code("sku"))
    )
    aliases = products.select(
        "product_id", explode(array_distinct("aliases.name")).alias("sku")
    )
    catalogue_codes = _count_candidates(
        products.withColumn("plain", _normalize_code("sku")).where(col("plain") != ""),
        "plain",
    )
    matches_by_kind = {
        "alias": _count_candidates(aliases, "sku").join(
            unknown_skus, "sku", "left_semi"
        ),
        "spelling": lookup(unknown_skus, catalogue_codes, ["plain"], "inner"),
        "one_edit": lookup(
            unknown_skus,
            _match_within_one_edit(unknown_skus, catalogue_codes),
            ["plain"],
            "inner",
        ),
    }
    ranked_matches = [
        matches.select(
            "sku",
            lit(rank).alias("rank"),
            lit(kind).alias("match_kind"),
            "candidates",
            "product_id",
        )
        for rank, (kind, matches) in enumerate(matches_by_kind.items())
    ]
    return unknown_skus.join(
        first_per_key(union_all(*ranked_matches), ["sku"], ["rank"]), "sku", "left"
    ).select(
        "sku",
        "line_count",
        coalesce("match_kind", lit("none")).alias("match_kind"),
        zero_if_null("candidates").alias("candidates"),
        "product_id",
    )


def repair_skus(order_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Correct unknown SKUs with exactly one alias or spelling match, preserving the original in ``old_sku``."""
    is_unambiguous = col("match_kind").isin("alias", "spelling") & (
        col("candidates") == 1
    )
    canonical_skus = products.where(col("sku") != "").select(
        "product_id", col("sku").alias("own_sku")
    )
    corrections = (
        suggest_products(order_rows, products)
        .where(is_unambiguous)
        .join(canonical_skus, "product_id")
        .select("sku", "own_sku")
    )
    sku_columns = {
        "old_sku": when(col("own_sku").isNotNull(), col("sku")),
        "sku": coalesce("own_sku", "sku"),
    }
    return (
        lookup(order_rows, corrections, ["sku"])
        .withColumns(sku_columns)
        .drop("own_sku")
    )


def find_identity_groups(products: DataFrame) -> DataFrame:
    """Find connected components of products sharing a SKU or alias; members can overwrite each other's stock."""
    all_codes = array_distinct(
        coalesce(array_append("aliases.name", col("sku")), array("sku"))
    )
    codes = products.select("product_id", explode(all_codes).alias("link")).where(
        ids.is_usable_code(col("link"))
    )
    # Each code belongs to exactly one group, so count it once, against its lowest product_id.
    code_counts = (
        codes.groupBy("link")
        .agg(F.min("product_id").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    members = label_components(products.select("product_id"), codes, "product_id")
    group_sizes = (
        members.join(code_counts, "product_id", "left")
        .groupBy("component")
        .agg(
            count("*").alias("group_size"),
            zero_if_null(F.sum("count")).alias("code_count"),
        )
    )
    members_with_sizes = lookup(members, group_sizes, ["component"], "inner")
    return members_with_sizes.select(
        "product_id", col("component").alias("group_id"), "group_size", "code_count"
    )


def _normalize_code(column_name: str) -> Column:
    return upper(regexp_replace(column_name, "[^A-Za-z0-9]+", ""))


def _count_candidates(codes: DataFrame, key: str) -> DataFrame:
    return codes.groupBy(key).agg(
        count("*").alias("candidates"), F.min("product_id").alias("product_id")
    )


def _match_within_one_edit(
    unknown_skus: DataFrame, catalogue_codes: DataFrame
) -> DataFrame:
    """Count the candidates in ``catalogue_codes`` within edit distance 1 of each normalized unknown SKU.

    Catalogue codes are indexed by their exact value and by every single-character wildcard substitution. Each
    unknown code probes the index with every single-character deletion, substitution and insertion. A wildcard
    represents one of 36 characters, so a probe matches at most 36 codes, and no match is missed.
    """
    length = F.length("plain").alias("length")
    candidate_lengths = catalogue_codes.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    query_codes = lookup(
        unknown_skus.where(col("plain") != "").select("plain", length),
        candidate_lengths,
        ["length"],
        "left_semi",
    )
    deletion, substitution, insertion = (
        overlay("plain", lit(replacement), "position", lit(width))
        for replacement, width in (("", 1), (_WILDCARD, 1), (_WILDCARD, 0))
    )
    positions = explode(sequence(lit(1), F.length("plain") + 1)).alias("position")
    in_bounds = col("position") <= F.length("plain")
    edit_patterns = when(in_bounds, array(deletion, substitution, insertion)).otherwise(
        array(insertion)
    )
    probes = stage_as_parquet(
        query_codes.distinct()
        .select("plain", positions)
        .select("plain", explode(edit_patterns).alias("pattern"))
    )
    pattern_index = catalogue_codes.select("*", positions).withColumn(
        "pattern", when(in_bounds, substitution).otherwise(col("plain"))
    )
    # The planner underestimates the exploded catalogue's size and might broadcast it without a join hint.
    return (
        pattern_index.withColumnRenamed("plain", "form")
        .join(
            broadcast(probes) if is_small(probes) else probes.hint("merge"), "pattern"
        )
        .select("plain", "form", "candidates", "product_id")
        .distinct()
        .groupBy("plain")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("product_id").alias("product_id"),
        )
    )
