"""Market basket analysis of pizzas in an order and extras on a pizza.

Both analyses pre-aggregate identical baskets, so downstream cost depends on the number of distinct
baskets rather than on order volume.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import SMALL_ROWS
from ovenroute.operators.menu import ToppingMap, known_topping_ids_sql
from ovenroute.sources.scratch import materialize_with_metrics

_IDS_PER_BLOCK = 256


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``chosen`` itemset by one id, emitting a row per ``remaining`` id in its basket.

    Ids are added in ascending order, so each subset of a basket is generated exactly once.
    """
    exploded = itemsets.selectExpr("*", "posexplode(remaining) AS (position, id)")
    return exploded.selectExpr(
        "array_append(chosen, id) AS chosen",
        "slice(remaining, position + 2, size(remaining)) AS remaining",
        "weight",
    )


def _init_itemsets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Return an empty itemset per distinct basket, and the total weight of non-empty baskets."""
    baskets, metrics = materialize_with_metrics(
        baskets.select("remaining", "weight"),
        weight="coalesce(sum(IF(size(remaining) > 0, weight, 0)), 0)",
    )
    return (
        baskets.withColumn("chosen", F.expr("CAST(array() AS ARRAY<BIGINT>)")),
        metrics["weight"],
    )


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Sum the basket ``weight`` for each pair of co-occurring ids ``a`` < ``b``.

    A basket is an ascending array of distinct ``ids``. To support baskets of any size, each is
    split into blocks, and block pairs are repartitioned across tasks before their ids are paired.
    """
    last_block = f"(size(ids) - 1) div {_IDS_PER_BLOCK}"
    block_pairs = (
        baskets.filter("size(ids) > 1")
        .selectExpr("*", f"explode(sequence(0, {last_block})) AS low")
        .selectExpr("*", f"explode(sequence(low, {last_block})) AS high")
        .selectExpr(
            "weight",
            *(
                f"slice(ids, {x} * {_IDS_PER_BLOCK} + 1, {_IDS_PER_BLOCK}) AS {x}"
                for x in ("low", "high")
            ),
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        block_pairs.repartition(num_partitions, "low", "high")
        .selectExpr("weight", "high", "explode(low) AS a")
        .selectExpr("weight", "a", "explode(high) AS b")
    )
    return summarise(pairs.filter("a < b"), "a", "b", weight="sum(weight)")


def pizza_pair_affinity(lines: DataFrame) -> DataFrame:
    """Return order counts and lift for each pair of pizzas ordered together."""
    orders = summarise(
        lines.filter("order_id IS NOT NULL AND pizza_id IS NOT NULL"),
        "order_id",
        ids="sort_array(collect_set(pizza_id))",
    )
    baskets, metrics = materialize_with_metrics(
        summarise(orders, "ids", weight="count(*)"), orders="coalesce(sum(weight), 0)"
    )
    total_orders = metrics["orders"]
    items = baskets.selectExpr("explode(ids) AS pizza_id", "weight")
    item_counts = summarise(items, "pizza_id", orders="sum(weight)")
    pairs = count_pairs(baskets).toDF("pizza_a", "pizza_b", "orders_both")
    return (
        pairs.join(item_counts.toDF("pizza_a", "orders_a"), "pizza_a")
        .join(item_counts.toDF("pizza_b", "orders_b"), "pizza_b")
        .selectExpr(
            "pizza_a",
            "pizza_b",
            "orders_both",
            "orders_a",
            "orders_b",
            f"double(orders_both) * {total_orders} / (double(orders_a) * orders_b) AS lift",
        )
    )


def frequent_extra_sets(
    lines: DataFrame, toppings: DataFrame, min_support: float = 0.005, max_size: int = 4
) -> DataFrame:
    """Find sets of 2 to ``max_size`` extras meeting ``min_support`` among pizzas with known extras.

    As in Apriori, itemsets grow one topping at a time and infrequent ones are pruned, so a very
    long list of extras is fully counted without enumerating all its subsets. FP-growth has no size
    limit and would enumerate them whenever such a list was itself frequent.
    """
    if max_size < 2:
        raise ValueError("a set of extras has at least two toppings")
    extra_lists = summarise(
        lines,
        F.expr("sort_array(array_distinct(extra_ids)) AS listed"),
        weight="count(*)",
    )
    known_ids = F.expr(f"sort_array({known_topping_ids_sql('listed')})")
    baskets = (
        ToppingMap(toppings)
        .attach(extra_lists, "listed")
        .withColumn("remaining", known_ids)
    )
    itemsets, total_baskets = _init_itemsets(baskets)
    min_count = math.ceil(Fraction(str(min_support)) * total_baskets)
    frequent_by_size = []
    for size in range(1, max_size + 1):
        itemsets = _extend_itemsets(itemsets)
        counts = summarise(itemsets, "chosen", pizzas="sum(weight)")
        frequent = counts.filter(f"pizzas >= {min_count}")
        if size < max_size:
            frequent, metrics = materialize_with_metrics(frequent, sets="count(*)")
            frequent_lookup = (
                F.broadcast(frequent) if metrics["sets"] <= SMALL_ROWS else frequent
            )
            itemsets = itemsets.join(frequent_lookup, "chosen", "left_semi")
        frequent_by_size.append(frequent)
    return reduce(DataFrame.unionByName, frequent_by_size[1:]).selectExpr(
        "array_join(CAST(chosen AS ARRAY<STRING>), ',') AS topping_ids",
        "size(chosen) AS set_size",
        "pizzas",
        f"try_divide(pizzas, {total_baskets}) AS support",
    )
