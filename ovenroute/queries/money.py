"""Revenue and profit reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.functions.runs import KM_RATE
from ovenroute.operators import pricing
from ovenroute.operators import scenarios as what_if
from ovenroute.operators.pricing import EXTRA_FEE


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue at menu prices."""
    data = Dataset(spark, data_dir)
    return pricing.revenue(data.lines, data.runs, data.prices)


def revenue_with_extras(
    spark: SparkSession, data_dir: str, extra_fee: Decimal = EXTRA_FEE
) -> DataFrame:
    """Compute total revenue, including a fee for each extra."""
    data = Dataset(spark, data_dir)
    return pricing.revenue_with_extras(
        data.lines, data.runs, data.prices, extra_fee=extra_fee
    )


def net_profit(
    spark: SparkSession, data_dir: str, km_rate: Decimal = KM_RATE
) -> DataFrame:
    """Compute net profit as revenue minus courier pay."""
    data = Dataset(spark, data_dir)
    return pricing.net_profit(data.lines, data.runs, data.prices, km_rate=km_rate)


def daily_profit(
    spark: SparkSession,
    data_dir: str,
    extra_fee: Decimal = EXTRA_FEE,
    km_rate: Decimal = KM_RATE,
) -> DataFrame:
    """Compute revenue, fees, courier pay, profit and cumulative profit by pickup date."""
    data = Dataset(spark, data_dir)
    return pricing.daily_profit(data.lines, data.runs, data.prices, extra_fee, km_rate)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, label and pizza, with subtotals."""
    data = Dataset(spark, data_dir)
    return pricing.revenue_rollup(data.lines, data.runs, data.prices)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the menu value of all orders with revenue."""
    data = Dataset(spark, data_dir)
    return pricing.revenue_reconciliation(data.lines, data.brief_runs, data.prices)


def weekly_scenario_report(
    spark: SparkSession,
    data_dir: str,
    scenarios: Sequence[what_if.Scenario] = what_if.SCENARIOS,
) -> DataFrame:
    """Compare weekly profit, loss-making runs and largest orders across what-if scenarios."""
    data = Dataset(spark, data_dir)
    return what_if.weekly_scenario_report(data.lines, data.runs, data.prices, scenarios)
