"""Duplicate and near-duplicate detection for delivery addresses."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tradeloom.functions.conditions import empty_if_null
from tradeloom.operators.components import label_components
from tradeloom.operators.joins import lookup, repartition_small_input
from tradeloom.operators.pairs import generate_pairs, generate_anchor_pairs
from tradeloom.scratch import stage_as_parquet

MIN_SIMILARITY = Fraction(4, 5)

# A pair at the threshold shares one of 40 bands of 8 hashes with probability 1 - (1 - 0.8^8)^40 > 0.999.
_BANDS, _HASHES_PER_BAND = 40, 8


def address_clusters(partners: DataFrame) -> DataFrame:
    """Transitively cluster delivery addresses that share a phone number, an email, or both name and zip."""
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    name = _normalize_text(col("name"))
    zip_code = _normalize_text(col("zip"))
    # Normalized text has no spaces, so a space is a safe delimiter between name and zip.
    match_keys = array(
        when(phone_digits.rlike("[1-9]"), concat(lit("phone "), phone_digits)),
        when(col("email") != "", concat(lit("email "), lower("email"))),
        when(
            (name != "") & (zip_code != ""), concat_ws(" ", lit("name"), name, zip_code)
        ),
    )
    addresses = _delivery_addresses(partners)
    links = addresses.select("partner_id", explode(match_keys).alias("link")).where(
        col("link").isNotNull()
    )
    members = label_components(addresses.select("partner_id"), links, "partner_id")
    cluster_sizes = members.groupBy("component").agg(count("*").alias("cluster_size"))
    with_sizes = lookup(members, cluster_sizes, ["component"], "inner")
    return with_sizes.select(
        "partner_id", col("component").alias("cluster_id"), "cluster_size"
    )


def near_duplicate_addresses(partners: DataFrame, crowd: int = 64) -> DataFrame:
    """Find pairs of delivery addresses whose name, street and zip have a trigram Jaccard similarity of at least 0.8.

    Identical texts are deduplicated before comparison. Candidates come from MinHash LSH and are verified exactly. A
    bucket with more than ``crowd`` texts (e.g. one office block) is split further without losing any matching pair.
    """
    text = _normalize_text(
        concat(*(empty_if_null(name) for name in ("name", "street", "zip")))
    )
    addresses = (
        _delivery_addresses(partners)
        .select("partner_id", text.alias("text"))
        .where(length("text") >= 3)
    )
    distinct_texts = addresses.groupBy("text").agg(
        F.min("partner_id").alias("text_id"), count("*").alias("group_size")
    )
    # A checkpoint would inherit the size estimate of the source addresses and be broadcast despite being much larger.
    # Ids and trigrams compress so well that even their Parquet size is an underestimate, hence the merge join hints.
    texts = stage_as_parquet(
        repartition_small_input(distinct_texts, "text").withColumn(
            "trigrams", _trigrams(col("text"))
        )
    )
    partner_text_ids = stage_as_parquet(
        lookup(addresses, texts.drop("trigrams").hint("merge"), ["text"], "inner").drop(
            "text"
        )
    )

    similar_pairs = _verify_candidates(_find_candidate_pairs(texts, crowd), texts)
    for side in ("low", "high"):
        side_partners = partner_text_ids.select(
            col("text_id").alias(side), "partner_id"
        ).hint("merge")
        similar_pairs = (
            lookup(side_partners, similar_pairs, [side], "inner")
            .drop(side)
            .withColumnRenamed("partner_id", side)
        )
    exact_pairs = generate_pairs(partner_text_ids, ["text_id"], "partner_id").select(
        "low", "high", lit(1.0).alias("similarity")
    )
    return exact_pairs.unionByName(similar_pairs).select(
        least("low", "high").alias("partner_a"),
        greatest("low", "high").alias("partner_b"),
        "similarity",
    )


def _delivery_addresses(partners: DataFrame) -> DataFrame:
    return partners.where(col("type") == "delivery")


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit(" "), lit(""))


def _trigrams(text: Column) -> Column:
    return array_distinct(
        transform(
            sequence(lit(1), length(text) - 2), lambda pos: text.substr(pos, lit(3))
        )
    )


def _band_keys(trigrams: Column) -> Column:
    """Compute one LSH bucket key per MinHash band. The trigram set must be non-empty."""
    shape = (_BANDS, _HASHES_PER_BAND)
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, shape, dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def band_keys(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        keys = np.zeros((len(multipliers), len(sets)), dtype=np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key += np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1] - offsets[0]
                )
        key_offsets = np.arange(len(sets) + 1, dtype=np.int32) * len(multipliers)
        return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64))

    return band_keys(transform(trigrams, lambda trigram: xxhash64(trigram)))


def _find_candidate_pairs(texts: DataFrame, crowd: int) -> DataFrame:
    bucketed = _filter_shared_buckets(
        texts.select("text_id", explode(_band_keys(col("trigrams"))).alias("bucket"))
    )
    pairs = generate_pairs(
        bucketed.where(col("group_size") <= crowd), ["bucket"], "text_id"
    )
    hot_bucket_rows = bucketed.where(col("group_size") > crowd)
    if not hot_bucket_rows.isEmpty():
        prefix_trigrams = _rarest_trigrams(
            texts.join(hot_bucket_rows.hint("merge"), "text_id", "left_semi")
        )
        with_prefixes = hot_bucket_rows.hint("merge").join(prefix_trigrams, "text_id")
        members = with_prefixes.select(
            "text_id", "is_anchor", xxhash64("bucket", "trigram").alias("bucket")
        )
        with_anchor_counts = _filter_shared_buckets(
            members, count_if("is_anchor").alias("anchors")
        )
        pairs = pairs.union(
            generate_anchor_pairs(with_anchor_counts, ["bucket"], "text_id")
        )
    return pairs.select("low", "high").distinct()


def _filter_shared_buckets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    members = stage_as_parquet(members)
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(count("*").alias("group_size"), *extra_aggs)
        .where(col("group_size") > 1)
    )
    return stage_as_parquet(lookup(members, bucket_sizes, ["bucket"], "inner"))


def _rarest_trigrams(texts: DataFrame) -> DataFrame:
    """Select each text's rarest trigrams using the prefix filter of Xiao et al. (2008), "Efficient Similarity Joins".

    For two texts with similarity t, the fraction of unshared trigrams is at most 1 - t in either, and at most
    (1 - t) / (1 + t) in the shorter. Their rarest shared trigram is therefore in both prefixes, and is flagged
    ``is_anchor`` in at least one.
    """
    trigrams = texts.select("text_id", explode("trigrams").alias("trigram"))
    with_counts = lookup(
        trigrams, trigrams.groupBy("trigram").count(), ["trigram"], "inner"
    )
    text_window = Window.partitionBy("text_id")
    rank = row_number().over(text_window.orderBy("count", "trigram")) - 1
    num_trigrams = count("*").over(text_window)

    def is_in_prefix(fraction: Fraction) -> Column:
        return rank * fraction.denominator <= num_trigrams * fraction.numerator

    max_distance = 1 - MIN_SIMILARITY
    flags = {
        "is_rare": is_in_prefix(max_distance),
        "is_anchor": is_in_prefix(max_distance / (1 + MIN_SIMILARITY)),
    }
    return (
        with_counts.withColumns(flags)
        .where("is_rare")
        .select("text_id", "trigram", "is_anchor")
    )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    for side in ("low", "high"):
        trigram_sets = texts.select(
            col("text_id").alias(side), col("trigrams").alias(f"{side}_set")
        )
        candidates = lookup(candidates, trigram_sets.hint("merge"), [side], "inner")
    intersection_size = size(array_intersect("low_set", "high_set"))
    similarity = intersection_size / (
        size("low_set") + size("high_set") - intersection_size
    )
    scored_pairs = candidates.select("low", "high", similarity.alias("similarity"))
    return scored_pairs.where(col("similarity") >= float(MIN_SIMILARITY))
