"""Load source tables into a namespace and clean them in place."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenroute.dataset import Dataset
from ovenroute.functions.constants import list_constant
from ovenroute.operators.audits import count_nulls, union_with_table_name
from ovenroute.operators.cleaning import clean_lines, clean_runs
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import (
    CLEAN_LINES_SCHEMA,
    CLEAN_RUNS_SCHEMA,
    SOURCE_SCHEMAS,
    enforce_schema,
)
from ovenroute.sources.stored import StoredTable

# The order system's own tables; ratings and prices are maintained elsewhere.
CORE_TABLES = (
    "customer_orders",
    "runner_orders",
    "runners",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
)

_CLEANERS = {"customer_orders": clean_lines, "runner_orders": clean_runs}
_CLEAN_SCHEMAS = {
    "customer_orders": CLEAN_LINES_SCHEMA,
    "runner_orders": CLEAN_RUNS_SCHEMA,
}
_CLEANED_COLUMNS = {
    "customer_orders": ("exclusions", "extras"),
    "runner_orders": ("pickup_time", "distance", "duration", "cancellation"),
}


def load_tables(
    dataset: Dataset, namespace: Namespace, table_names: Sequence[str], **notes
) -> None:
    """Load the named source tables unchanged, overwriting any previous load.

    All schemas are validated before anything is written. The namespace is created if it is missing.
    """
    validated_dataset = replace(dataset, checked=True)
    sources = run_concurrently(
        dataset.spark, [partial(validated_dataset.raw, name) for name in table_names]
    )
    write_jobs = [
        partial(namespace.table(name).replace, source, **notes)
        for name, source in zip(table_names, sources)
    ]
    run_concurrently(dataset.spark, write_jobs)


def load_and_clean(dataset: Dataset, namespace: Namespace) -> DataFrame:
    """Load the order lines and dispatch records into working tables and clean them in place.

    The sources may be raw or already clean. Sources unchanged since the last load are skipped, and
    reloading a clean table never exposes raw data to its readers.
    """
    sources = {name: _read_raw_or_clean(dataset, name) for name in _CLEANERS}

    def load_if_changed(name: str) -> None:
        table = namespace.table(name)
        fingerprint = dataset.fingerprint(name)
        if table.notes.get("source") == fingerprint:
            return
        if table.exists and _has_clean_schema(table.read(), name):
            _write_clean_table(table, name, sources[name], source=fingerprint)
        else:
            table.replace(sources[name], source=fingerprint)

    run_concurrently(
        dataset.spark, [partial(load_if_changed, name) for name in _CLEANERS]
    )
    return clean_in_place(namespace, as_loaded=True)


def clean_in_place(namespace: Namespace, as_loaded: bool = False) -> DataFrame:
    """Overwrite the stored order lines and dispatch records with their cleaned versions.

    Tables that already have the clean schema are not rewritten. Returns the row and null counts of
    each cleaned column, before and after. "Before" is the table's state at the start of this call
    or, with ``as_loaded``, its state as originally loaded, before any cleaning.
    """
    jobs = [
        partial(_clean_table, namespace.table(name), name, as_loaded)
        for name in _CLEANERS
    ]
    return union_with_table_name(
        dict(zip(_CLEANERS, run_concurrently(namespace.spark, jobs)))
    )


def _has_clean_schema(rows: DataFrame, name: str) -> bool:
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in _CLEAN_SCHEMAS[name]
    }
    return expected_dtypes <= set(rows.dtypes)


def _read_raw_or_clean(dataset: Dataset, name: str) -> DataFrame:
    rows = dataset.spark.read.parquet(dataset.path(name))
    return enforce_schema(
        rows,
        _CLEAN_SCHEMAS[name] if _has_clean_schema(rows, name) else SOURCE_SCHEMAS[name],
        name,
    )


def _write_clean_table(table: StoredTable, name: str, rows: DataFrame, **notes) -> None:
    """Commit the clean rows with their pre-cleaning counts, since the raw rows are overwritten."""
    counts = [
        row.asDict() for row in count_nulls(rows, _CLEANED_COLUMNS[name]).collect()
    ]
    clean_rows = (
        rows
        if _has_clean_schema(rows, name)
        else _CLEANERS[name](enforce_schema(rows, SOURCE_SCHEMAS[name], name))
    )
    table.replace(clean_rows, **notes, counts_as_loaded=counts)


def _clean_table(table: StoredTable, name: str, as_loaded: bool) -> DataFrame:
    existing = table.read()
    columns = _CLEANED_COLUMNS[name]
    if not _has_clean_schema(existing, name):
        _write_clean_table(table, name, existing, **table.notes)
    counts_before = count_nulls(existing, columns)
    if as_loaded and "counts_as_loaded" in table.notes:
        saved_counts = table.notes["counts_as_loaded"]
        array_type = f"array<{counts_before.schema.simpleString()}>"
        counts_before = table.spark.range(1).select(
            F.inline(list_constant(saved_counts, array_type))
        )
    counts_after = count_nulls(table.read(), columns).toDF(
        "column_name", "rows_after", "nulls_after"
    )
    return counts_before.toDF("column_name", "rows_before", "nulls_before").join(
        counts_after, "column_name"
    )
