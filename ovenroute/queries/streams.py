"""Streaming jobs that process all available input and then stop.

Each job stores its tables and checkpoints in its own directory under ``output_dir``. When rerun
with the same directory, it resumes from the checkpoint and processes only new files.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.functions.runs import KM_RATE
from ovenroute.functions.times import WEEK_ANCHOR
from ovenroute.plans.corrections import CorrectedRuns
from ovenroute.plans.totals import RunTotals, SuccessRates, WeeklyPay
from ovenroute.session import with_shuffle_partitions
from ovenroute.sources.namespace import ID_RANGE_WIDTH, Namespace
from ovenroute.streaming.arrivals import read_source_streams
from ovenroute.streaming.overdue import OverdueOrders
from ovenroute.streaming.pickups import OrderPickups
from ovenroute.streaming.runs import CleanRuns, CorrectedTotals
from ovenroute.streaming.sales import STATE_PARTITIONS, ExtraTrends, HourlySales
from ovenroute.streaming.shifts import RunnerShifts


def stream_clean_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Clean incoming dispatch records and write them deduplicated by order."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child("stream_clean_runs")
    return CleanRuns(namespace).catch_up(
        *read_source_streams(data, namespace, "runner_orders")
    )


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Aggregate the count and menu value of ordered pizzas in hourly tumbling windows."""
    data = Dataset(with_shuffle_partitions(spark, state_partitions), data_dir)
    namespace = Namespace(spark, output_dir).child("stream_hourly_sales")
    return HourlySales(namespace, data.prices).catch_up(
        *read_source_streams(data, namespace, "customer_orders")
    )


def stream_extra_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Count extras and exclusions per topping over a 7-day window with a 1-day slide."""
    data = Dataset(with_shuffle_partitions(spark, state_partitions), data_dir)
    namespace = Namespace(spark, output_dir).child("stream_extra_trends")
    return ExtraTrends(namespace, data.toppings).catch_up(
        *read_source_streams(data, namespace, "customer_orders")
    )


def stream_order_pickups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Join each incoming order line to a pickup within two hours after the order time."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child(
        "stream_order_pickups"
    )
    return OrderPickups(namespace).catch_up(
        *read_source_streams(data, namespace, "customer_orders", "runner_orders")
    )


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Track uncancelled orders that were not picked up within 30 minutes."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child(
        "stream_overdue_orders"
    )
    return OverdueOrders(namespace).catch_up(
        *read_source_streams(data, namespace, "customer_orders", "runner_orders")
    )


def stream_runner_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Sessionise each courier's pickups into shifts, splitting on gaps of over two hours."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child(
        "stream_runner_shifts"
    )
    return RunnerShifts(namespace).catch_up(
        *read_source_streams(data, namespace, "runner_orders")
    )


def stream_runner_success(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Maintain each courier's success rate as corrections cancel, reassign and delete runs."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child(
        "stream_runner_success"
    )
    return _run_corrections_stream(data, namespace, SuccessRates(namespace))


def stream_runner_pay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
    km_rate: Decimal = KM_RATE,
    anchor: date = WEEK_ANCHOR,
) -> DataFrame:
    """Maintain weekly courier pay as corrections insert, update, reassign and delete runs."""
    data = Dataset(spark, data_dir)
    namespace = Namespace(spark, output_dir, id_range_width).child("stream_runner_pay")
    return _run_corrections_stream(
        data, namespace, WeeklyPay(namespace, km_rate, anchor)
    )


def _run_corrections_stream(
    data: Dataset, namespace: Namespace, totals: RunTotals
) -> DataFrame:
    runs = CorrectedRuns(namespace)
    runs.start_from(data.runs, data.fingerprint("runner_orders"))
    job = CorrectedTotals(namespace, runs, totals)
    return job.catch_up(*read_source_streams(data, namespace, "runner_order_changes"))
