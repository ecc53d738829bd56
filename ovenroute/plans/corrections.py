"""Stored dispatch tables that support late-arriving corrections."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.operators.corrections import (
    CDC_RUNS_SCHEMA,
    build_version_history,
    compute_upsert_deltas,
    filter_active_runs,
    runs_to_cdc_records,
    changes_to_cdc_records,
)
from ovenroute.operators.joins import broadcast_if_small, hint_sort_merge
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, build_schema
from ovenroute.sources.stored import MOST_FOLDERS, StoredTable

_WEIGHTED_RUNS_SCHEMA = StructType([*CDC_RUNS_SCHEMA, *build_schema(weight=BIGINT)])


def split_into_batches(
    rows: DataFrame, batches: int, key: str = "change_id"
) -> Iterator[DataFrame]:
    """Split the rows into consecutive ranges of ``key``. Null keys go in the first batch."""
    min_id, max_id = rows.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()
    range_size = (max_id - min_id) // batches + 1
    for start in range(min_id, max_id + 1, range_size):
        in_range = f"{key} BETWEEN {start} AND {min(start + range_size - 1, max_id)}"
        yield rows.filter(
            f"{in_range} OR {key} IS NULL" if start == min_id else in_range
        )


def append_unseen(table: StoredTable, rows: DataFrame, key: list[str], **notes) -> None:
    """Append the rows whose ``key`` is not yet in ``table``, checking only the target partitions."""
    existing_keys = (
        hint_sort_merge(table.read(table.partitions_of(rows)))
        .select(key)
        .alias("stored")
    )
    join_condition = F.expr(
        " AND ".join(f"offered.{name} <=> stored.{name}" for name in key)
    )
    incoming = rows.dropDuplicates(key).alias("offered")
    table.append(incoming.join(existing_keys, join_condition, "left_anti"), **notes)
    table.compact(MOST_FOLDERS)


class CorrectedRuns:
    """Merge-on-read table of clean runs with corrections applied, range-partitioned by order id.

    Batches are append-only: each upserted run is written with ``weight`` 1, and the run it
    supersedes is retracted with -1. A retraction cancels its original row on read, and both are
    removed permanently when the partition is compacted.
    """

    def __init__(self, namespace: Namespace):
        self.table = namespace.table(
            "corrected_runs", _WEIGHTED_RUNS_SCHEMA, namespace.by_id("order_id")
        )

    def start_from(self, runs: DataFrame, source: str | None = None) -> None:
        """Load the uncorrected runs of all orders that are not yet in the table.

        ``source`` is a fingerprint of the runs; if it matches the previous load, they are not read.
        """
        if not self.table.exists:
            self.table.replace(
                runs_to_cdc_records(runs).withColumn("weight", F.expr("1L")),
                source=source,
            )
        elif source is None or source != self.table.notes.get("source"):
            self._offer(runs_to_cdc_records(runs), source=source)

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of raw changes atomically."""
        self._offer(changes_to_cdc_records(changes))

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        return filter_active_runs(self._standing(partitions).drop("weight"))

    def _offer(self, cdc_records: DataFrame, **notes) -> None:
        existing = self.table.read(self.table.partitions_of(cdc_records))
        self.table.append(compute_upsert_deltas(existing, cdc_records), **notes)
        if fragmented_partitions := self.table.scattered(MOST_FOLDERS):
            self.table.replace_partitions(
                fragmented_partitions, self._standing(fragmented_partitions)
            )

    def _standing(self, partitions: set[str] | None) -> DataFrame:
        rows = self.table.read(partitions)
        retractions = rows.filter("weight < 0").selectExpr(
            "order_id AS id", "last_change_id AS change"
        )
        is_retracted = F.expr("order_id = id AND last_change_id <=> change")
        return rows.filter("weight > 0").join(
            broadcast_if_small(retractions), is_retracted, "left_anti"
        )


class RunHistory:
    """The full version history of each dispatch record (SCD Type 2).

    The table is append-only. Version numbers and validity end points are derived from version order
    on read, so a late-arriving change does not require rewriting later versions.
    """

    _KEY = ["order_id", "last_change_id"]

    def __init__(self, namespace: Namespace):
        self.table = namespace.table(
            "run_versions", CDC_RUNS_SCHEMA, namespace.by_id("order_id")
        )

    def start_from(self, runs: DataFrame, source: str | None = None) -> None:
        """Load the initial versions, unless the ``source`` fingerprint matches the previous load."""
        if not self.table.exists:
            self.table.replace(runs_to_cdc_records(runs), source=source)
        elif source is None or source != self.table.notes.get("source"):
            append_unseen(
                self.table, runs_to_cdc_records(runs), self._KEY, source=source
            )

    def add(self, changes: DataFrame) -> None:
        """Atomically append the raw changes that are not already stored."""
        append_unseen(self.table, changes_to_cdc_records(changes), self._KEY)

    def read(self) -> DataFrame:
        return build_version_history(self.table.read())
