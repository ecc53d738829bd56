"""Resumable pipeline that loads and cleans the source tables and builds every standard report."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from ovenroute.dataset import Dataset
from ovenroute.operators import (
    couriers,
    deliveries,
    ingredients,
    kitchen,
    orders,
    pricing,
    ratings,
    tickets,
)
from ovenroute.plans.loading import CORE_TABLES, clean_in_place, load_tables
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace

LINES_TABLE = "customer_orders"
RUNS_TABLE = "runner_orders"
NAMES_TABLE = "pizza_names"
PRICES_TABLE = "pizza_prices"
TOPPINGS_TABLE = "pizza_toppings"

LOADED_TABLES = (*CORE_TABLES, "ratings", PRICES_TABLE)


@dataclass(frozen=True)
class Report:
    """A report definition: an operator and the names of its input tables or upstream reports."""

    topic: str
    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.operator.__name__


REPORTS = (
    Report("orders", orders.items_ordered, (LINES_TABLE,)),
    Report("orders", orders.unique_orders, (LINES_TABLE,)),
    Report("orders", orders.successful_orders, (RUNS_TABLE,)),
    Report("orders", orders.delivered_by_product, (LINES_TABLE, RUNS_TABLE)),
    Report("orders", orders.customer_product_mix, (LINES_TABLE, NAMES_TABLE)),
    Report("orders", orders.largest_delivered_order, (LINES_TABLE, RUNS_TABLE)),
    Report("orders", orders.customer_change_counts, (LINES_TABLE, RUNS_TABLE)),
    Report("orders", orders.customer_double_changes, (LINES_TABLE, RUNS_TABLE)),
    Report("orders", orders.volume_by_hour, (LINES_TABLE,)),
    Report("orders", orders.volume_by_weekday, (LINES_TABLE,)),
    Report("experience", couriers.weekly_signups, ("runners",)),
    Report("experience", deliveries.runner_pickup_time, (LINES_TABLE, RUNS_TABLE)),
    Report("experience", kitchen.order_prep_time, (LINES_TABLE, RUNS_TABLE)),
    Report("experience", kitchen.prep_time_by_size, (LINES_TABLE, RUNS_TABLE)),
    Report("experience", deliveries.customer_avg_distance, (LINES_TABLE, RUNS_TABLE)),
    Report("experience", deliveries.delivery_time_spread, (RUNS_TABLE,)),
    Report("experience", deliveries.delivery_speed, (RUNS_TABLE,)),
    Report("experience", couriers.runner_success_rate, (RUNS_TABLE,)),
    Report(
        "ingredients",
        ingredients.standard_ingredients,
        ("pizza_recipes", TOPPINGS_TABLE, NAMES_TABLE),
    ),
    Report("ingredients", ingredients.extra_frequency, (LINES_TABLE, TOPPINGS_TABLE)),
    Report(
        "ingredients", ingredients.exclusion_frequency, (LINES_TABLE, TOPPINGS_TABLE)
    ),
    Report(
        "ingredients",
        tickets.order_item_labels,
        (LINES_TABLE, NAMES_TABLE, TOPPINGS_TABLE),
    ),
    Report("pricing", pricing.revenue, (LINES_TABLE, RUNS_TABLE, PRICES_TABLE)),
    Report(
        "pricing", pricing.revenue_with_extras, (LINES_TABLE, RUNS_TABLE, PRICES_TABLE)
    ),
    Report("pricing", ratings.order_ratings, ("ratings", RUNS_TABLE)),
    Report(
        "pricing", ratings.delivery_report, (LINES_TABLE, RUNS_TABLE, "order_ratings")
    ),
    Report("pricing", pricing.net_profit, (LINES_TABLE, RUNS_TABLE, PRICES_TABLE)),
)


def load_clean_analyse(dataset: Dataset, output: Namespace) -> DataFrame:
    """Write the clean tables under ``tables`` and the reports under ``results``.

    Returns the stored ``summary``: each report's name, topic and row count. The summary is written
    last, and every other table records the summary version it belongs to. Resuming an interrupted
    run therefore skips the completed tables, while a run after a complete one starts from scratch.
    """
    tables = output.child("tables")
    results = output.child("results")
    summary = output.table("summary")
    run_metadata = {"run": summary.latest.number + 1, "source": dataset.folder}

    pending_tables = [
        name for name in LOADED_TABLES if tables.table(name).notes != run_metadata
    ]
    load_tables(dataset, tables, pending_tables, **run_metadata)
    clean_in_place(tables)

    dfs_by_name = {name: tables.read(name) for name in LOADED_TABLES}

    def save_report(report: Report) -> DataFrame:
        table = results.table(report.name)
        if table.notes != run_metadata:
            table.replace(
                report.operator(*(dfs_by_name[name] for name in report.inputs)),
                **run_metadata,
            )
        dfs_by_name[report.name] = table.read()
        return dfs_by_name[report.name].selectExpr(
            f"'{report.name}' AS result_name",
            f"'{report.topic}' AS topic",
            "count(*) AS row_count",
        )

    base_reports = [
        report for report in REPORTS if set(report.inputs) <= set(LOADED_TABLES)
    ]
    dependent_reports = [report for report in REPORTS if report not in base_reports]
    row_counts = []
    for stage in (base_reports, dependent_reports):
        row_counts += run_concurrently(
            dataset.spark, [partial(save_report, report) for report in stage]
        )
    summary.replace(
        reduce(DataFrame.union, row_counts).hint("rebalance"), **run_metadata
    )
    return summary.read()
