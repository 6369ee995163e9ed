"""Test that the skew-safe operators match their naive equivalents and spread hot keys across partitions."""

from __future__ import annotations

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.brute_force import connected_components
from tests.support import make_df, values
from tradeloom import scratch
from tradeloom.operators import joins
from tradeloom.operators.components import label_components
from tradeloom.operators.joins import (
    find_hot_keys,
    lookup,
    salted_join,
    broadcast_if_small,
    top_per_group,
)
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.operators.pairs import generate_pairs, generate_anchor_pairs


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]) for _ in range(600)
    ]
    rows = [
        (key, position, rng.randrange(9) if rng.random() < 0.02 else None)
        for position, key in enumerate(keys)
    ]
    return make_df(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("many_groups", [False, True])
def test_running_aggregates_match_window_functions_across_partitions(
    skewed, many_slices, many_groups
):
    groups = OrderedGroups.of(skewed, ["key"], ["place"], many_groups)
    assert groups.sliced.where("key = 'hot'").select("_slice").distinct().count() >= 4

    value = col("value")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        count("*").over(preceding_window),
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        last(value, True).over(preceding_window),
        count("*").over(preceding_window.rowsBetween(1, Window.unboundedFollowing)),
    )
    result_df = (
        groups.index("index")
        .sum_before("total", value)
        .last_before("last", value)
        .index_from_end("later")
        .rows
    )
    assert values(
        result_df, "key", "place", "value", "index", "total", "last", "later"
    ) == values(expected_df)


def test_only_groups_at_partition_boundaries_are_summarized(spark, many_slices):
    df = spark.range(3000).select("id", (col("id") % 1000).alias("key"))
    groups = OrderedGroups.of(df, ["key"], ["id"], many_groups=True)
    assert 0 < groups.edges.count() <= 2 * 3 * groups.slices

    chained = (
        groups.index("index")
        .with_column("number", col("index") + 1)
        .sum_before("total", col("number"))
    )
    assert values(chained.rows, "id", "total") == [
        (row_id, (0, 1, 3)[row_id // 1000]) for row_id in range(3000)
    ]


def test_running_aggregates_are_stable_after_executor_loss(spark, skewed, many_slices):
    indexed_df = OrderedGroups.of(skewed, ["key"], ["place"]).index("index").rows
    expected_rows = set(indexed_df.collect())

    jsc = spark.sparkContext._jsc
    assert jsc.getPersistentRDDs().isEmpty()
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    assert set(indexed_df.collect()) == expected_rows


def test_top_per_group_sorts_nulls_last(skewed):
    rank = row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("value"), "place")
    )
    expected_df = skewed.withColumn("position", rank).where("position <= 7")
    assert values(top_per_group(skewed, ["key"], ["value", "place"], 7)) == values(
        expected_df
    )


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).select(
        "id", when(col("id") % 5 > 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(10_000).groupBy((col("id") % 5000).alias("key")).count()
    assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup(df, lookup_df, ["key"]))


def test_hot_keys_are_detected_and_salted(spark, configure, many_slices):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(900_000).select(
        "id", when(col("id") % 3 == 0, 7).otherwise(col("id") % 999).alias("key")
    )
    lookup_df = spark.range(999).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    hot_keys = find_hot_keys(df, "key")
    assert 7 in hot_keys and len(hot_keys) <= 100

    joined_df = salted_join(df, lookup_df, ["key"], hot_keys, "id").where(
        "double = key * 2"
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 900_000 / 5


def test_only_small_tables_get_broadcast_hint(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_join_plan(size: int) -> str:
        return (
            spark.range(10)
            .join(broadcast_if_small(spark.range(size)), "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(10**9)


def test_label_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    links = [
        (node, f"chain {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [
        (node, f"line {node + offset}")
        for node in range(2000, 2040)
        for offset in (0, 1)
    ]
    links += [(node, "star") for node in range(3000, 3200)] * 2
    links += [
        (rng.randrange(-50, 200), f"random {rng.randrange(200)}") for _ in range(250)
    ]
    nodes = sorted({node for node, _ in links} | {9999})
    components_df = label_components(
        make_df(spark, "id bigint", zip(nodes)),
        make_df(spark, "id bigint, link string", links),
        "id",
    )
    assert dict(values(components_df)) == connected_components(nodes, links)


def test_generate_pairs_returns_all_pairs_for_large_groups(spark):
    group_sizes = {"one": 1, "few": 3, "many": 800}
    members = [
        (group, member, size)
        for group, size in group_sizes.items()
        for member in range(size)
    ]
    pairs_df = generate_pairs(
        make_df(spark, "name string, id bigint, group_size bigint", members),
        ["name"],
        "id",
    )
    assert values(pairs_df.where("name = 'few'"), "low", "high") == list(
        itertools.combinations(range(3), 2)
    )
    assert values(
        pairs_df.groupBy("name").agg(count("*"), count_distinct("low", "high"))
    ) == [
        ("few", 3, 3),
        ("many", 319_600, 319_600),
    ]


def test_generate_anchor_pairs_returns_only_pairs_with_an_anchor(spark):
    members_df = spark.range(200_000).selectExpr(
        "id % 2 AS name",
        "id",
        "id IN (2, 4) AS is_anchor",
        "2 - id % 2 * 2 AS anchors",
        "100000 AS group_size",
    )
    pairs_df = generate_anchor_pairs(members_df, ["name"], "id")
    assert (
        pairs_df.count()
        == pairs_df.where("low IN (2, 4) OR high IN (2, 4)").distinct().count()
        == 2 * 99_998 + 1
    )


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_prefilter_broadcasts_distinct_keys_only_within_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_KEYS", 3)
    df = spark.range(10)
    filtered_df = joins.prefilter(
        df, spark.range(9000).selectExpr("int(id % 3) AS id"), ["id"]
    )
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 2]
    assert (
        "HashAggregate"
        in filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("BroadcastExchange")[2]
    )
    assert joins.prefilter(df, spark.range(4), ["id"]) is df
