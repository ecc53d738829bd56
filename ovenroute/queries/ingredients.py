"""Topping reports, item labels, kitchen tickets and receipts."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.functions.times import WEEK_ANCHOR
from ovenroute.operators import baskets, ingredients, sketches, tickets
from ovenroute.operators.pricing import EXTRA_FEE


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topping names for each recipe."""
    data = Dataset(spark, data_dir)
    return ingredients.standard_ingredients(data.recipes, data.toppings, data.names)


def extra_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each topping is added as an extra."""
    data = Dataset(spark, data_dir)
    return ingredients.extra_frequency(data.lines, data.toppings)


def exclusion_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each topping is excluded."""
    data = Dataset(spark, data_dir)
    return ingredients.exclusion_frequency(data.lines, data.toppings)


def line_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingredients for each order line after applying extras and exclusions."""
    data = Dataset(spark, data_dir)
    return ingredients.line_ingredient_lists(data.lines, data.recipes, data.toppings)


def weekly_ingredient_usage(
    spark: SparkSession, data_dir: str, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Sum the portions used in dispatched orders by topping and week."""
    data = Dataset(spark, data_dir)
    return ingredients.weekly_ingredient_usage(
        data.lines, data.runs, data.recipes, data.toppings, anchor
    )


def top_changes_per_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most common extras and exclusions for each pizza."""
    data = Dataset(spark, data_dir)
    return ingredients.top_changes_per_pizza(data.lines, data.recipes, data.toppings)


def order_item_labels(
    spark: SparkSession, data_dir: str, display_names: Mapping[int, str] | None = None
) -> DataFrame:
    """Label each order line with its pizza name and customisations."""
    data = Dataset(spark, data_dir)
    return tickets.order_item_labels(
        data.lines, data.names, data.toppings, display_names
    )


def order_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order as a single kitchen ticket."""
    data = Dataset(spark, data_dir)
    return tickets.order_tickets(data.lines, data.names, data.toppings)


def order_receipts(
    spark: SparkSession,
    data_dir: str,
    display_names: Mapping[int, str] = tickets.DISPLAY_NAMES,
    extra_fee: Decimal = EXTRA_FEE,
) -> DataFrame:
    """Itemise each charged order with pizza display names, quantities, amounts and a total."""
    data = Dataset(spark, data_dir)
    return tickets.order_receipts(
        data.lines,
        data.runs,
        data.names,
        data.toppings,
        data.prices,
        display_names,
        extra_fee,
    )


def frequent_extra_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of extras that could be sold as bundles."""
    data = Dataset(spark, data_dir)
    return baskets.frequent_extra_sets(data.lines, data.toppings)


def approx_popular_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customised pizzas ordered frequently enough to be menu candidates."""
    return sketches.approx_popular_variants(Dataset(spark, data_dir).lines)
