"""Comparison of weekly profit across what-if scenarios."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import HAS_DISTANCE, KM_RATE
from ovenroute.functions.times import WEEK_ANCHOR, week_start
from ovenroute.operators.grouping import aggregate_to_orders, summarise
from ovenroute.operators.joins import hint_sort_merge
from ovenroute.operators.pricing import (
    EXTRA_FEE,
    cents_to_amount_sql,
    to_cents,
    with_prices,
)
from ovenroute.sources.scratch import materialize

_DECIMAL_TYPE = "DECIMAL(22,4)"


@dataclass(frozen=True)
class Scenario:
    """Scenario parameters: courier pay per km, fee per extra topping, the anchor date for week
    starts, and the number of largest orders to list per week."""

    name: str
    km_rate: Decimal = KM_RATE
    extra_fee: Decimal = EXTRA_FEE
    anchor: date = WEEK_ANCHOR
    top: int = 1


SCENARIOS = (
    Scenario("standard"),
    Scenario("trial", Decimal("0.45"), Decimal("1.50"), date(2021, 1, 4), 3),
)


def weekly_scenario_report(
    lines: DataFrame,
    runs: DataFrame,
    prices: DataFrame,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Summarise runs with a distance per scenario and pickup week: run count, loss-making run
    count, revenue, courier pay, profit and the ids of the largest orders.

    Lines and runs are joined once for all scenarios. Each task shuffles only its partial sums and
    local top orders, so a high-volume week never ends up in a single task.
    """
    if not scenarios or len({scenario.name for scenario in scenarios}) < len(scenarios):
        raise ValueError("there must be scenarios, each with a name of its own")
    orders = aggregate_to_orders(
        with_prices(lines, prices),
        cents="sum(cents)",
        extras="sum(size(extra_ids)) FILTER (WHERE cents IS NOT NULL)",
    )
    billable_runs = runs.filter(HAS_DISTANCE).join(
        hint_sort_merge(orders), "order_id", "left"
    )
    facts = billable_runs.select(
        "order_id", "pickup_time", "distance", "pizza_count", "cents", "extras"
    )
    scenario_runs = materialize(facts.fillna(0)).select(
        "order_id",
        "pizza_count",
        F.inline(F.array(*map(_evaluate_scenario, scenarios))),
    )
    weekly_totals = summarise(
        scenario_runs,
        "week",
        runs="count(*)",
        loss_runs="count_if(100 * cost > cents)",
        earned=cents_to_amount_sql("sum(cents)"),
        runner_pay=f"CAST(sum(cost) AS {_DECIMAL_TYPE})",
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY week ORDER BY pizza_count DESC, order_id)"
    )
    # Spark can only push the rank limit below the shuffle if the bound is a literal.
    top_candidates = scenario_runs.withColumn("place", rank).filter(
        f"place <= {max(s.top for s in scenarios):d}"
    )
    ranked_ids_sql = "sort_array(collect_list(struct(place, order_id))).order_id"
    largest_orders = summarise(
        top_candidates.filter("place <= top"), "week", largest_orders=ranked_ids_sql
    )
    return weekly_totals.join(largest_orders, "week", "left").selectExpr(
        *("week.*", "runs", "loss_runs", "earned", "runner_pay"),
        f"CAST(earned - runner_pay AS {_DECIMAL_TYPE}) AS profit",
        "coalesce(largest_orders, array()) AS largest_orders",
    )


def _evaluate_scenario(scenario: Scenario) -> Column:
    """Return a struct of a run's ``week`` grouping key, revenue, cost and top-N limit."""
    pickup_week = week_start("pickup_time", scenario.anchor)
    return F.struct(
        F.struct(
            F.lit(scenario.name).alias("scenario"), pickup_week.alias("week_start")
        ).alias("week"),
        (F.col("cents") + to_cents(scenario.extra_fee) * F.col("extras")).alias(
            "cents"
        ),
        (F.col("distance") * Decimal(str(scenario.km_rate))).alias("cost"),
        F.lit(scenario.top).alias("top"),
    )
