"""Batch jobs that write tables under ``output_dir`` and return the persisted results."""

from datetime import date
from decimal import Decimal
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from ovenroute.dataset import Dataset
from ovenroute.functions.runs import KM_RATE
from ovenroute.functions.times import WEEK_ANCHOR
from ovenroute.operators import audits, cleaning, pricing, ratings, validation
from ovenroute.plans import full_run, loading, uploads
from ovenroute.plans.corrections import CorrectedRuns, RunHistory, split_into_batches
from ovenroute.plans.facts import OrderFacts
from ovenroute.plans.parallel import run_concurrently
from ovenroute.plans.ratings import RatingStore
from ovenroute.plans.totals import WeeklyPay
from ovenroute.sources.namespace import ID_RANGE_WIDTH, Namespace
from ovenroute.sources.schemas import (
    CLEAN_LINES_SCHEMA,
    CLEAN_RUNS_SCHEMA,
    SOURCE_SCHEMAS,
)
from ovenroute.sources.stored import partition_by_month

BATCHES = 2


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_namespace: str | None = None,
) -> DataFrame:
    """Load the order system's six tables unchanged into a namespace and profile each column."""
    namespace = Namespace(spark, output_dir)
    loading.load_tables(Dataset(spark, data_dir), namespace, loading.CORE_TABLES)
    if catalog_namespace:
        namespace.publish(catalog_namespace, loading.CORE_TABLES)
    profiles = {
        name: audits.profile_columns(namespace.read(name))
        for name in loading.CORE_TABLES
    }
    return audits.union_with_table_name(profiles)


def clean_customer_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order lines with their exclusion and extra lists normalised and parsed."""
    lines = cleaning.clean_lines(
        Dataset(spark, data_dir, checked=True).raw("customer_orders")
    )
    return Namespace(spark, output_dir).save("clean_lines", lines, CLEAN_LINES_SCHEMA)


def clean_runner_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one dispatch record per order, with timestamp and numeric columns parsed."""
    runs = cleaning.clean_runs(
        Dataset(spark, data_dir, checked=True).raw("runner_orders")
    )
    return Namespace(spark, output_dir).save("clean_runs", runs, CLEAN_RUNS_SCHEMA)


def clean_tables_in_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw lines and runs, overwrite them with cleaned data and compare null counts."""
    return loading.load_and_clean(
        Dataset(spark, data_dir), Namespace(spark, output_dir)
    )


def load_clean_analyse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and clean the data, then write all 27 standard reports, resuming an interrupted job."""
    return full_run.load_clean_analyse(
        Dataset(spark, data_dir), Namespace(spark, output_dir)
    )


def validate_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that fail primary key, foreign key or format checks, and count them per check."""
    data = Dataset(spark, data_dir, checked=True)
    failures = validation.find_failures(
        data.raw("customer_orders"),
        data.raw("runner_orders"),
        data.runners,
        data.ratings,
        data.names,
        data.toppings,
    )
    return validation.count_failures(
        Namespace(spark, output_dir).save("failures", failures)
    )


def order_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid ratings (1 to 5) for uncancelled orders."""
    data = Dataset(spark, data_dir, checked=True)
    valid_ratings = ratings.order_ratings(data.raw("ratings"), data.brief_runs)
    return Namespace(spark, output_dir).save(
        "order_ratings", valid_ratings, SOURCE_SCHEMAS["ratings"]
    )


def order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    km_rate: Decimal = KM_RATE,
) -> DataFrame:
    """Write a fact table with one row per order, partitioned by order month."""
    data = Dataset(spark, data_dir, checked=True)
    facts = pricing.order_facts(data.lines, data.brief_runs, data.prices, km_rate)
    partitioning = partition_by_month("order_time", "order_month")
    return Namespace(spark, output_dir).save(
        "order_facts", facts, partitioning=partitioning
    )


def load_order_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded CSV records as typed order lines and quarantine invalid records."""
    records = Dataset(spark, data_dir, checked=True).raw("order_uploads")
    return uploads.load_uploads(records, Namespace(spark, output_dir))


def append_order_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append uploaded lines to the order line table, skipping files already loaded."""
    data = Dataset(spark, data_dir, checked=True)
    store = uploads.OrderLineStore(Namespace(spark, output_dir))
    store.start_from(data.raw("customer_orders"))
    store.add(data.raw("order_uploads"))
    return store.lines()


def merge_run_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Write the cleaned runs and merge late-arriving corrections into them in batches."""
    data = Dataset(spark, data_dir, checked=True)
    runs = CorrectedRuns(Namespace(spark, output_dir, id_range_width))
    runs.start_from(data.runs, data.fingerprint("runner_orders"))
    for changes in split_into_batches(data.raw("runner_order_changes"), batches):
        runs.apply(changes)
    return runs.read()


def refresh_runner_pay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_range_width: int = ID_RANGE_WIDTH,
    km_rate: Decimal = KM_RATE,
    anchor: date = WEEK_ANCHOR,
) -> DataFrame:
    """Write weekly pay per courier and refresh it with new runs and late-arriving corrections."""
    data = Dataset(spark, data_dir, checked=True)
    namespace = Namespace(spark, output_dir, id_range_width)
    runs = CorrectedRuns(namespace)
    pay = WeeklyPay(namespace, km_rate, anchor)
    runs.start_from(data.runs, data.fingerprint("runner_orders"))
    pay.refresh(runs)
    runs.apply(data.raw("runner_order_changes"))
    pay.refresh(runs)
    return pay.read()


def refresh_order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    id_range_width: int = ID_RANGE_WIDTH,
    km_rate: Decimal = KM_RATE,
) -> DataFrame:
    """Write the per-order fact table and refresh it with uploads and late-arriving corrections."""
    data = Dataset(spark, data_dir, checked=True)
    facts = OrderFacts(
        Namespace(spark, output_dir, id_range_width), data.prices, km_rate
    )
    facts.start_from(data.lines, data.fingerprint("customer_orders", "pizza_prices"))
    facts.runs.start_from(data.runs, data.fingerprint("runner_orders"))
    facts.refresh()
    upload_batches = split_into_batches(data.raw("order_uploads"), batches, "record_id")
    change_batches = split_into_batches(data.raw("runner_order_changes"), batches)
    for tasks in zip_longest(
        (partial(facts.add_uploads, batch) for batch in upload_batches),
        (partial(facts.runs.apply, batch) for batch in change_batches),
    ):
        run_concurrently(spark, filter(None, tasks))
        facts.refresh()
    return facts.read()


def run_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Write every version of each dispatch record with its validity interval (SCD Type 2)."""
    data = Dataset(spark, data_dir, checked=True)
    history = RunHistory(Namespace(spark, output_dir, id_range_width))
    history.start_from(data.runs, data.fingerprint("runner_orders"))
    for changes in split_into_batches(data.raw("runner_order_changes"), batches):
        history.add(changes)
    return history.read()


def append_order_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    id_range_width: int = ID_RANGE_WIDTH,
) -> DataFrame:
    """Append new valid ratings to the ratings table and quarantine invalid ones."""
    data = Dataset(spark, data_dir, checked=True)
    store = RatingStore(Namespace(spark, output_dir, id_range_width))
    runs = data.brief_runs
    for batch in split_into_batches(data.ratings, batches, "order_id"):
        store.add(batch, runs)
    return store.outcomes()
