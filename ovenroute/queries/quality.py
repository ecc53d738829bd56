"""Data quality reports for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.operators import audits, cleaning, corrections


def normalize_unit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the units in each run's distance and duration strings."""
    return cleaning.normalize_unit_text(Dataset(spark, data_dir).raw("runner_orders"))


def list_tokens_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the exclusion and extra lists into one row per token, with its position."""
    return cleaning.explode_list_tokens(Dataset(spark, data_dir).raw("customer_orders"))


def text_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare value lengths in the free-text columns with their declared widths."""
    data = Dataset(spark, data_dir)
    return audits.text_width_profile(
        data.raw("customer_orders"), data.raw("runner_orders")
    )


def list_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines that naive string matching on a topping would misclassify."""
    data = Dataset(spark, data_dir)
    return audits.list_match_audit(data.lines, data.toppings)


def delivered_test_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the four predicates for a delivered order disagree."""
    data = Dataset(spark, data_dir)
    return audits.delivered_test_matrix(data.lines, data.brief_runs)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of late-arriving corrections without applying them."""
    data = Dataset(spark, data_dir)
    return corrections.correction_impact(
        data.brief_runs, data.raw("runner_order_changes")
    )
