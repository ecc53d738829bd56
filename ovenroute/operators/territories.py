"""Delivery territories derived from the courier-customer graph rather than from addresses."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import (
    busy_keys,
    join_lookup,
    hint_sort_merge,
    with_group_totals,
)
from ovenroute.sources.scratch import materialize, materialize_with_metrics


def delivery_territories(
    lines: DataFrame, runs: DataFrame, min_runs: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Group couriers who are directly or transitively connected through regular customers.

    A customer is a courier's regular if they share at least ``min_runs`` runs, making up at least
    ``min_share`` of the customer's runs. Returns one row per courier with a regular, containing
    the territory id (its lowest courier id) and the territory's courier and customer counts.
    """
    courier_groups = materialize(
        _get_courier_groups(lines, runs, min_runs, Fraction(str(min_share)))
    )
    # Connect each group by linking its couriers to the first one, which carries the customer count.
    members = courier_groups.selectExpr(
        "team[0] AS first_id", "explode(team) AS runner_id", "customers"
    )
    components = connected_components(members.select("first_id", "runner_id"))
    couriers, metrics = materialize_with_metrics(
        summarise(
            members, "runner_id", regulars="sum(IF(runner_id = first_id, customers, 0))"
        )
        .join(components.withColumnRenamed("node", "runner_id"), "runner_id", "left")
        .withColumn("component", F.expr("coalesce(component, runner_id)")),
        rows="count(*)",
    )
    return with_group_totals(
        couriers,
        "component",
        busy_keys(couriers, "component", metrics["rows"]),
        territory_id="min(runner_id)",
        couriers="count(*)",
        customers="sum(regulars)",
    ).select("runner_id", "territory_id", "couriers", "customers")


def _get_courier_groups(
    lines: DataFrame, runs: DataFrame, min_runs: int, min_share: Fraction
) -> DataFrame:
    """Group customers by their full set of regular couriers and count the ``customers`` per set.

    Set size is bounded: at most ``1 / min_share`` couriers can each have ``min_share`` of a
    customer's runs.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    order_runs = aggregate_to_orders(lines).join(hint_sort_merge(runs), "order_id")
    pair_counts, metrics = materialize_with_metrics(
        summarise(
            order_runs.filter("customer_id IS NOT NULL AND runner_id IS NOT NULL"),
            "customer_id",
            "runner_id",
            shared_runs="count(*)",
        ),
        rows="count(*)",
    )
    hot_keys = busy_keys(pair_counts, "customer_id", metrics["rows"])
    regular_pairs = (
        with_group_totals(
            pair_counts, "customer_id", hot_keys, all_runs="sum(shared_runs)"
        )
        .filter(f"shared_runs >= {min_runs:d}")
        .filter(
            f"shared_runs * {min_share.denominator} >= all_runs * {min_share.numerator}"
        )
    )
    couriers_by_customer = summarise(
        regular_pairs, "customer_id", team="sort_array(collect_list(runner_id))"
    )
    return summarise(couriers_by_customer, "team", customers="count(*)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the id of a representative node.

    ``edges`` has two id columns. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each iteration merges every node into the lowest-hash node among itself and its neighbours. The
    graph shrinks by a constant fraction each time, so even a long chain takes O(log n) iterations.
    """
    edges = edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    contractions = []
    while True:
        distinct_edges = edges.filter("node <> neighbour").distinct()
        edges, metrics = materialize_with_metrics(distinct_edges, rows="count(*)")
        if not metrics["rows"]:
            break
        endpoint_exprs = (
            f"struct(xxhash64({len(contractions)}, {endpoint}) AS hash, {endpoint} AS id)"
            for endpoint in edges.columns
        )
        hashed_edges = edges.withColumn(
            "lower_end", F.expr(f"least({', '.join(endpoint_exprs)})")
        )
        hot_keys = busy_keys(edges, "node", metrics["rows"])
        contractions.append(
            (summarise(hashed_edges, "node", leader="min(lower_end).id"), hot_keys)
        )
        contracted = with_group_totals(
            hashed_edges, "node", hot_keys, near="min(lower_end)"
        )
        contracted = with_group_totals(
            contracted, "neighbour", hot_keys, far="min(lower_end)"
        )
        edges = contracted.selectExpr("near.id AS node", "far.id AS neighbour")

    components = edges.selectExpr("node", "node AS component").filter("false")
    for leaders, hot_keys in reversed(contractions):
        leader_components = components.withColumnRenamed("node", "leader")
        components = join_lookup(
            leaders, leader_components, "leader", "left", hot_keys
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components
