"""Topping metrics: recipe contents, customer changes and ingredient usage.

A pizza gets one portion of each recipe topping that is not excluded, plus one portion for each
occurrence of a topping in its extras.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.functions.runs import IS_PICKED_UP
from ovenroute.functions.text import id_list
from ovenroute.functions.times import WEEK_ANCHOR, week_start
from ovenroute.operators.grouping import summarise
from ovenroute.operators.joins import join_lookup, join_with_auto_broadcast
from ovenroute.operators.menu import (
    ToppingMap,
    known_topping_ids_sql,
    get_recipe_topping_ids,
)


def standard_ingredients(
    recipes: DataFrame, toppings: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the pizza and topping name for each known topping in each menu pizza's recipe."""
    recipe_toppings = recipes.select(
        "pizza_id", F.explode(id_list("toppings")).alias("topping_id")
    )
    joined = recipe_toppings.join(toppings, "topping_id").join(names, "pizza_id")
    return joined.select("pizza_name", "topping_name").orderBy(
        "pizza_name", "topping_name"
    )


def _count_topping_frequency(
    lines: DataFrame, toppings: DataFrame, ids_col: str
) -> DataFrame:
    exploded = lines.selectExpr(f"explode_outer({ids_col}) AS topping_id")
    counts = summarise(exploded, "topping_id", frequency="count(*)").join(
        toppings, "topping_id"
    )
    most_common_sql = "frequency = max(frequency) OVER () AS most_common"
    return counts.selectExpr("topping_id", "topping_name", "frequency", most_common_sql)


def extra_frequency(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count extras per known topping, including cancelled orders, and flag the most common."""
    return _count_topping_frequency(lines, toppings, "extra_ids").withColumnsRenamed(
        {"topping_id": "extras", "topping_name": "extratopping"}
    )


def exclusion_frequency(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count exclusions per known topping, including cancelled orders, and flag the most common."""
    return _count_topping_frequency(
        lines, toppings, "exclusion_ids"
    ).withColumnsRenamed(
        {"topping_id": "exclusions", "topping_name": "excludedtopping"}
    )


def line_ingredient_lists(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return each order line's ingredient list, such as ``Basil, 2xOlive``, and portion count."""
    topping_map = ToppingMap(toppings.filter("topping_name IS NOT NULL"))
    recipe_summaries = _with_ingredient_summary(
        get_recipe_topping_ids(recipes), "recipe_ids", topping_map
    ).withColumnsRenamed(
        {"ingredients": "standard_ingredients", "portions": "standard_portions"}
    )
    # Most pizzas are ordered unchanged, so they reuse the summary computed once per recipe.
    portion_ids_sql = (
        "concat(array_except(coalesce(recipe_ids, array()), exclusion_ids), extra_ids)"
    )
    enriched_lines = (
        join_with_auto_broadcast(lines, recipe_summaries, "pizza_id", "left")
        .withColumn("changed", F.expr("size(exclusion_ids) + size(extra_ids) > 0"))
        .withColumn("portion_ids", F.expr(f"IF(changed, {portion_ids_sql}, array())"))
    )
    return _with_ingredient_summary(
        enriched_lines, "portion_ids", topping_map
    ).selectExpr(
        "order_id",
        "pizza_id",
        "IF(changed, ingredients, coalesce(standard_ingredients, '')) AS ingredients",
        "IF(changed, portions, coalesce(standard_portions, 0)) AS portions",
    )


def _with_ingredient_summary(
    rows: DataFrame, ids_col: str, topping_map: ToppingMap
) -> DataFrame:
    """Add ``ingredients`` and ``portions`` from an array column with one topping id per portion."""
    with_known_ids = topping_map.attach(rows, ids_col).withColumn(
        "used",
        F.expr(f"IF(size({ids_col}) = 0, array(), {known_topping_ids_sql(ids_col)})"),
    )
    occurrences_sql = (
        f"transform(used, id -> size({ids_col}) - size(array_remove({ids_col}, id)))"
    )
    portion_counts_sql = f"IF(size(used) = size({ids_col}), array_repeat(1, size(used)), {occurrences_sql})"
    label_sql = "concat(IF(n > 1, concat(n, 'x'), ''), topping_map[id])"
    return with_known_ids.withColumn("helpings", F.expr(portion_counts_sql)).selectExpr(
        *rows.columns,
        f"array_join(zip_with(used, helpings, (id, n) -> {label_sql}), ', ') AS ingredients",
        "aggregate(helpings, 0L, (total, n) -> total + n) AS portions",
    )


def _count_changes(lines: DataFrame, *keys: str) -> DataFrame:
    """Count, per group and topping, the lines that exclude it and its occurrences as an extra.

    Each line also emits a null-topping sentinel, so the same pass counts the group's lines. That
    total is ``line_count`` in the row whose ``topping_id`` is null.
    """
    exploded = lines.withColumn(
        "exclusion_ids", F.array_distinct("exclusion_ids")
    ).selectExpr(
        *keys,
        "size(exclusion_ids) AS last_exclusion",
        "posexplode(concat(array(NULL), exclusion_ids, extra_ids)) AS (position, topping_id)",
    )
    return summarise(
        exploded,
        *keys,
        "topping_id",
        line_count="count_if(position = 0)",
        exclusions="count_if(position BETWEEN 1 AND last_exclusion)",
        extras="count_if(position > last_exclusion)",
    )


def weekly_ingredient_usage(
    lines: DataFrame,
    runs: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    anchor: date = WEEK_ANCHOR,
) -> DataFrame:
    """Return the portions of each topping used per pickup week, for purchasing.

    Only exclusions and extras are counted per line. Recipes are exploded once per week and pizza.
    """
    pickup_week = week_start("pickup_time", anchor).alias("week_start")
    picked_up_lines = join_lookup(
        lines.select("order_id", "pizza_id", "exclusion_ids", "extra_ids"),
        runs.filter(IS_PICKED_UP).select("order_id", pickup_week),
        "order_id",
    )
    change_counts = _count_changes(picked_up_lines, "week_start", "pizza_id")
    excluded_portions_sql = "IF(array_contains(recipe_ids, topping_id), exclusions, 0)"
    portions = change_counts.join(
        get_recipe_topping_ids(recipes), "pizza_id", "left"
    ).selectExpr(
        "week_start",
        f"line_count + extras - {excluded_portions_sql} AS portions",
        "extras",
        "explode(IF(topping_id IS NULL, recipe_ids, array(topping_id))) AS used_id",
    )
    usage = summarise(
        portions,
        "week_start",
        F.expr("used_id AS topping_id"),
        portions="sum(portions)",
        extra_portions="sum(extras)",
    )
    return (
        usage.filter("portions > 0")
        .join(toppings, "topping_id")
        .select(
            "week_start", "topping_id", "topping_name", "portions", "extra_portions"
        )
    )


def top_changes_per_pizza(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame, top: int = 3
) -> DataFrame:
    """Return each pizza's ``top`` extras and exclusions by line count, to inform recipe changes."""
    pizza_lines = lines.filter("pizza_id IS NOT NULL").withColumn(
        "extra_ids", F.array_distinct("extra_ids")
    )
    change_counts = (
        _count_changes(pizza_lines, "pizza_id")
        .join(toppings.selectExpr("topping_id", "true AS known"), "topping_id", "left")
        .filter("known OR topping_id IS NULL")
        .withColumn("all_lines", F.expr("sum(line_count) OVER (PARTITION BY pizza_id)"))
        .unpivot(
            ["pizza_id", "topping_id", "all_lines"],
            ["exclusions", "extras"],
            "list_name",
            "pizzas",
        )
    )
    rank_sql = "row_number() OVER (PARTITION BY pizza_id, list_name ORDER BY pizzas DESC, topping_id)"
    top_changes = (
        change_counts.filter("pizzas > 0")
        .withColumn("place", F.expr(rank_sql))
        .filter(f"place <= {top:d}")
    )
    return top_changes.join(
        get_recipe_topping_ids(recipes), "pizza_id", "left"
    ).selectExpr(
        "pizza_id",
        "list_name",
        "place",
        "topping_id",
        "pizzas",
        "pizzas / all_lines AS share",
        "coalesce(array_contains(recipe_ids, topping_id), false) AS in_recipe",
    )
