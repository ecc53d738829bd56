"""Human-readable order item labels, kitchen tickets and customer receipts."""

from collections.abc import Mapping
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import HAS_DISTANCE
from ovenroute.operators.grouping import repartition_by_row_count, summarise
from ovenroute.operators.joins import (
    busy_keys,
    join_lookup,
    join_with_auto_broadcast,
    split_hot_keys,
    with_group_totals,
)
from ovenroute.operators.menu import ToppingMap
from ovenroute.operators.pricing import EXTRA_FEE, cents_to_amount_sql, with_charges

# Overrides of the menu name used on receipts, keyed by pizza id.
DISPLAY_NAMES = MappingProxyType({1: "Meat Lovers", 2: "Veg Lovers"})

_VARIANT_COLUMNS = ("order_id", "pizza_id", "exclusion_ids", "extra_ids")


def _label_section_sql(title: str, ids: str) -> str:
    """Build the SQL for one label section, which is empty if none of its toppings has a name."""
    topping_names_sql = (
        f"array_join(transform({ids}, id -> concat(', ', topping_map[id])), '')"
    )
    return f"IF(size({ids}) = 0, '', regexp_replace({topping_names_sql}, '^,', ' - {title}'))"


def _with_labels(
    pizzas: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    display_names: Mapping[int, str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``pizza_name`` from the menu and add the ``orderitem`` label column."""
    name_col = F.col("pizza_name")
    if display_names:
        display_name_map = F.map_from_arrays(
            F.lit(list(display_names)), F.lit(list(display_names.values()))
        )
        name_col = F.coalesce(
            F.try_element_at(display_name_map.cast("map<bigint, string>"), "pizza_id"),
            name_col,
        )
    sections = F.expr(_label_section_sql("Exclude", "exclusion_ids")), F.expr(
        _label_section_sql("Extra", "extra_ids")
    )
    return (
        ToppingMap(toppings)
        .attach(
            join_with_auto_broadcast(pizzas, names, "pizza_id", how),
            "concat(exclusion_ids, extra_ids)",
        )
        .withColumn("orderitem", F.concat(name_col, *sections))
    )


def order_item_labels(
    lines: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    display_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Label each line whose pizza is on the menu: ``Harbour - Exclude Olive - Extra Basil, Leek``.

    A label starts with the pizza's display name if it has one. Topping order and duplicates are
    preserved. The lines are not shuffled.
    """
    return _with_labels(lines, names, toppings, display_names).select(
        "order_id", "pizza_id", "pizza_name", "exclusions", "extras", "orderitem"
    )


def order_receipts(
    lines: DataFrame,
    runs: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    prices: DataFrame,
    display_names: Mapping[int, str] = DISPLAY_NAMES,
    extra_fee: Decimal = EXTRA_FEE,
) -> DataFrame:
    """Build receipts for orders whose run has a distance: one row per order, pizza and label,
    with the quantity, the ``amount`` including extras, and the ``order_total``.

    Pizzas missing from the menu are included. Lines of orders that are not hot keys are shuffled
    once, into enough partitions to bound the rows per task.
    """
    hot_keys = [
        order_id for order_id in busy_keys(lines, "order_id") if order_id is not None
    ]
    runs_with_distance = runs.filter(HAS_DISTANCE).select("order_id")
    group_keys = ("order_id", "pizza_id", "pizza_name", "orderitem")

    def build_receipts(
        pizzas: DataFrame, runs_with_distance: DataFrame, hot_keys: list
    ) -> DataFrame:
        priced = with_charges(
            join_lookup(pizzas, runs_with_distance, "order_id", busy=hot_keys),
            prices,
            extra_fee,
        )
        labelled = _with_labels(priced, names, toppings, display_names, "left")
        line_items = summarise(
            labelled, *group_keys, pizzas="count(*)", cents="sum(cents)"
        )
        return with_group_totals(
            line_items, "order_id", hot_keys, total="sum(cents)"
        ).selectExpr(
            *group_keys,
            "pizzas",
            f"{cents_to_amount_sql('cents')} AS amount",
            f"{cents_to_amount_sql('total')} AS order_total",
        )

    hot_lines, normal_lines = split_hot_keys(
        lines.select(*_VARIANT_COLUMNS), "order_id", hot_keys
    )
    # Co-partition the runs, or the join would reshuffle the lines to match the runs' partitioning.
    line_count = lines.count()
    copartitioned = (
        repartition_by_row_count(df, "order_id", line_count)
        for df in (normal_lines, runs_with_distance)
    )
    receipts = build_receipts(*copartitioned, [])
    return (
        receipts.union(build_receipts(hot_lines, runs_with_distance, hot_keys))
        if hot_keys
        else receipts
    )


def order_tickets(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Build one ticket string per order, such as ``2 x Harbour; 1 x Harbour - Extra Basil``.

    Identical pizzas are counted first, so only the ticket entries are collected for each order.
    Rows are shuffled as ids, into enough partitions to bound the rows per task, and labelled after
    the shuffle. Only orders that are hot keys are also pre-aggregated before the shuffle.
    """
    pizzas = lines.filter("order_id IS NOT NULL").select(*_VARIANT_COLUMNS)
    hot_keys = busy_keys(pizzas, "order_id")
    hot_lines, partial_counts = split_hot_keys(
        pizzas.withColumn("pizzas", F.lit(1)), "order_id", hot_keys
    )
    if hot_keys:
        partial_counts = partial_counts.union(
            summarise(hot_lines, *_VARIANT_COLUMNS, pizzas="count(*)")
        )
    repartitioned = repartition_by_row_count(partial_counts, "order_id", lines.count())
    variants = summarise(repartitioned, *_VARIANT_COLUMNS, pizzas="sum(pizzas)")
    labelled = _with_labels(variants, names.filter("pizza_name IS NOT NULL"), toppings)
    entries = summarise(
        labelled, "order_id", "orderitem", pizzas="sum(pizzas)"
    ).withColumn("entry", F.expr("concat(pizzas, ' x ', orderitem)"))
    return summarise(
        entries,
        "order_id",
        pizzas="sum(pizzas)",
        ticket="array_join(sort_array(collect_list(struct(orderitem, entry))).entry, '; ')",
    )
