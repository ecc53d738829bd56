"""Tests for the code paths that handle skewed keys and lookup tables too large to broadcast."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ovenroute.operators import baskets, corrections, grouping, joins, menu, tickets
from ovenroute.operators.grouping import with_running_totals
from ovenroute.operators.territories import connected_components
from ovenroute.queries import all_queries
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable auto-broadcast and partition coalescing to mimic large joins on a cluster."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """90,000 rows: a third with key 6, a third with a null key, and a third with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN id END AS key"
    return spark.range(90_000, numPartitions=8).selectExpr("id", key_expr)


def test_detects_skewed_keys_including_null(skewed):
    assert set(joins.busy_keys(skewed, "key")) == {6, None}
    assert joins.busy_keys(skewed, "id") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_join_lookup_spreads_skewed_keys_across_partitions(
    spark, skewed, no_automatic_broadcast
):
    joined_df = joins.join_lookup(
        skewed, spark.range(90_000).toDF("key"), "key", "left"
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 10_000


def test_group_totals_match_with_and_without_skew_handling(skewed):
    non_null_df = skewed.filter("key IS NOT NULL")
    skew_handled_df, windowed_df = (
        joins.with_group_totals(non_null_df, "key", skewed_keys, total="sum(id)")
        for skewed_keys in ([6], [])
    )
    assert collect_sorted_rows(skew_handled_df) == collect_sorted_rows(windowed_df)


def test_joins_lookup_too_large_to_broadcast(spark, skewed):
    lookup_df = spark.range(2 * joins.SMALL_ROWS).toDF("key")
    assert joins.join_with_auto_broadcast(skewed, lookup_df, "key").count() == 60_000


def test_is_broadcastable_checks_row_count_and_byte_size(spark):
    assert joins.is_broadcastable(spark.range(100))
    assert not joins.is_broadcastable(spark.range(joins.SMALL_ROWS + 1))
    assert not joins.is_broadcastable(
        spark.range(9).selectExpr("repeat('x', 1048576) AS text")
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_tickets",
        "line_ingredient_lists",
        "frequent_extra_sets",
        "validate_raw_tables",
    ],
)
def test_falls_back_to_join_when_toppings_exceed_inline_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(menu, "INLINE_TOPPINGS", 3)
    assert_matches_sql(all_queries()[name](spark, awkward_dir), name, awkward_dir)


def test_running_totals_are_exact_and_spread_across_partitions(
    skewed, no_automatic_broadcast
):
    totals_df = with_running_totals(skewed, ["key", "id"], ["id"])
    rows = collect_sorted_rows(totals_df.select("key", "id", "id_so_far"))
    assert [row[2] for row in rows] == list(accumulate(row[1] for row in rows))
    skewed_key_partitions_df = (
        totals_df.filter("key = 6").select(F.spark_partition_id()).distinct()
    )
    assert skewed_key_partitions_df.count() > 1


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain_df = spark.range(500).selectExpr("id", "id + 1")
    star_df = spark.range(1001, 31_001).selectExpr("id", "1000L")
    components_df = connected_components(chain_df.union(star_df))
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(stats_df.drop("component")) == [
        (0, 500, 501),
        (1000, 31_000, 30_001),
    ]


def test_pair_generation_is_parallelized_for_large_order(spark):
    basket_df = spark.range(1).selectExpr("sequence(1L, 3000L) AS ids", "1L AS weight")
    pairs_df = baskets.count_pairs(basket_df)
    assert pairs_df.count() == 3000 * 2999 // 2
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    post_repartition_plan, _, _ = plan.partition("REPARTITION_BY_NUM")
    assert (
        post_repartition_plan.count("Generate explode")
        == 2
        < plan.count("Generate explode")
    )


def test_version_history_and_receipts_match_sql_with_skewed_orders(
    spark, awkward_dir, monkeypatch
):
    def get_top_keys(df, key):
        return [
            row[key] for row in df.groupBy(key).count().orderBy(F.desc("count")).take(5)
        ]

    for module, name in (
        (corrections, "run_version_history"),
        (tickets, "order_receipts"),
    ):
        monkeypatch.setattr(module, "busy_keys", get_top_keys)
        assert_matches_sql(all_queries()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", ["order_receipts", "order_tickets"])
@pytest.mark.parametrize("busy_count", [0, 3])
def test_partition_count_scales_with_line_count(
    spark, awkward_dir, monkeypatch, name, busy_count
):
    def get_top_keys(df, key):
        return [
            row[key] for row in df.groupBy(key).count().sort("count").tail(busy_count)
        ]

    line_count = spark.read.parquet(f"{awkward_dir}/customer_orders.parquet").count()
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", line_count // 20)
    monkeypatch.setattr(tickets, "busy_keys", get_top_keys)
    result_df = all_queries()[name](spark, awkward_dir)
    assert result_df.rdd.getNumPartitions() >= 20
    assert_matches_sql(result_df, name, awkward_dir)
