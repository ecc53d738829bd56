"""Order and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.operators import baskets, customers, orders, sketches


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas in all orders."""
    return orders.items_ordered(Dataset(spark, data_dir).lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return orders.unique_orders(Dataset(spark, data_dir).lines)


def successful_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that were picked up."""
    return orders.successful_orders(Dataset(spark, data_dir).runs)


def successful_orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picked-up orders per courier."""
    return orders.successful_orders(Dataset(spark, data_dir).runs, by_runner=True)


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uncancelled pizzas by pizza ID."""
    data = Dataset(spark, data_dir)
    return orders.delivered_by_product(data.lines, data.brief_runs)


def customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's pizzas by menu name."""
    data = Dataset(spark, data_dir)
    return orders.customer_product_mix(data.lines, data.names)


def largest_delivered_order(
    spark: SparkSession, data_dir: str, top: int = 1
) -> DataFrame:
    """Return the ``top`` largest picked-up orders."""
    data = Dataset(spark, data_dir)
    return orders.largest_delivered_order(data.lines, data.runs, top)


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's picked-up pizzas with and without customisations."""
    data = Dataset(spark, data_dir)
    return orders.customer_change_counts(data.lines, data.runs)


def customer_double_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's picked-up pizzas with both an exclusion and an extra."""
    data = Dataset(spark, data_dir)
    return orders.customer_double_changes(data.lines, data.runs)


def double_changed_pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all picked-up pizzas with both an exclusion and an extra."""
    data = Dataset(spark, data_dir)
    return orders.customer_double_changes(data.lines, data.runs, total=True)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by hour of day."""
    return orders.volume_by_hour(Dataset(spark, data_dir).lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by day of week."""
    return orders.volume_by_weekday(Dataset(spark, data_dir).lines)


def daily_volume_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pizzas and orders, including zero-order days, with a 7-day moving average."""
    return orders.daily_volume_calendar(Dataset(spark, data_dir).lines)


def order_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each order was placed, picked up and delivered."""
    data = Dataset(spark, data_dir)
    return orders.order_event_log(data.lines, data.brief_runs)


def pizza_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for pairs of pizzas that occur in the same order."""
    return baskets.pizza_pair_affinity(Dataset(spark, data_dir).lines)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, spend, longest gap between orders and favourite pizza."""
    data = Dataset(spark, data_dir)
    return customers.customer_summary(data.lines, data.runs, data.prices)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts grouped by first order month."""
    return customers.customer_cohort_retention(Dataset(spark, data_dir).lines)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per day, per month and overall."""
    return sketches.approx_distinct_customers(Dataset(spark, data_dir).lines)
