"""Run aggregate tables, maintained incrementally as corrections are applied."""

from abc import ABC, abstractmethod
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ovenroute.functions.decimals import TOTAL_KM_TYPE, percentage
from ovenroute.functions.runs import (
    HAS_DISTANCE,
    KM_RATE,
    IS_NOT_CANCELLED,
    courier_pay,
)
from ovenroute.functions.times import WEEK_ANCHOR, week_start
from ovenroute.operators.corrections import filter_active_runs
from ovenroute.operators.grouping import summarise
from ovenroute.plans.corrections import CorrectedRuns
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, DATE, TOTAL_DECIMAL, build_schema
from ovenroute.sources.scratch import cached
from ovenroute.sources.stored import RETAINED_VERSIONS, StoredTable, partition_by_month


class RunTotals(ABC):
    """An aggregate table of ``sums`` grouped by ``keys``; ``sums`` must include a ``runs`` count.

    The table records the last runs version it processed. A refresh adds the rows written since
    then and subtracts the rows they replaced, so repeated or skipped refreshes never double-count.
    The table is fully rebuilt if its business parameters (``terms``) have changed.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...]
    terms: str = ""
    table: StoredTable

    @abstractmethod
    def amounts(self, runs: DataFrame) -> DataFrame:
        """Return the grouping keys, ``weight`` and values to sum for each eligible run."""

    @abstractmethod
    def finish(self, totals: DataFrame) -> DataFrame:
        """Derive the output columns from the grouping keys and sums."""

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self, runs: CorrectedRuns) -> None:
        """Refresh the aggregates, overwriting only partitions that contain a changed group."""
        latest = runs.table.latest
        old_metadata = self.table.notes
        metadata = dict(runs_version=latest.number, terms=self.terms)
        last_processed = (
            old_metadata.get("runs_version")
            if old_metadata.get("terms") == self.terms
            else None
        )
        if last_processed == latest.number:
            return
        if last_processed is None or latest.number - last_processed > RETAINED_VERSIONS:
            full_totals = self._add_up(self._signed(runs.table.read(version=latest), 1))
            self.table.replace(self.finish(full_totals), **metadata)
            return

        previous = runs.table.version(last_processed)
        added = runs.table.read(version=latest.without(previous))
        removed = runs.table.read(version=previous.without(latest))
        deltas = self._add_up(
            self._signed(added, 1).unionByName(self._signed(removed, -1))
        )
        with cached(
            deltas.filter(" OR ".join(f"{name} <> 0" for name in self.sums))
        ) as changes:
            affected_partitions = self.table.partitions_of(changes)
            existing = self.table.read(affected_partitions).select(
                *self.keys, *self.sums
            )
            updated = self._add_up(existing.unionByName(changes)).filter("runs > 0")
            self.table.replace_partitions(
                affected_partitions, self.finish(updated), **metadata
            )

    def _signed(self, runs: DataFrame, sign: int) -> DataFrame:
        amounts = self.amounts(filter_active_runs(runs))
        signed_exprs = (f"{sign} * weight * {name} AS {name}" for name in self.sums)
        return amounts.selectExpr(*self.keys, *signed_exprs)

    def _add_up(self, amounts: DataFrame) -> DataFrame:
        return summarise(
            amounts, *self.keys, **{name: f"sum({name})" for name in self.sums}
        )


class WeeklyPay(RunTotals):
    """Run count, kilometres and pay per courier and pickup week, including cancelled runs."""

    keys = ("runner_id", "week_start")
    sums = ("runs", "total_km")

    def __init__(
        self,
        namespace: Namespace,
        km_rate: Decimal = KM_RATE,
        anchor: date = WEEK_ANCHOR,
    ):
        schema = build_schema(
            runner_id=BIGINT,
            week_start=DATE,
            runs=BIGINT,
            total_km=TOTAL_DECIMAL,
            pay=DecimalType(20, 3),
        )
        self.table = namespace.table(
            "runner_pay", schema, partition_by_month("week_start")
        )
        self.km_rate, self.anchor = km_rate, anchor
        self.terms = f"{km_rate} for a km, weeks from {anchor}"

    def amounts(self, runs: DataFrame) -> DataFrame:
        weekly = runs.filter(HAS_DISTANCE).withColumn(
            "week_start", week_start("pickup_time", self.anchor)
        )
        return weekly.selectExpr(
            *self.keys, "weight", "1L AS runs", "distance AS total_km"
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        typed = totals.withColumn(
            "total_km", F.expr(f"CAST(total_km AS {TOTAL_KM_TYPE})")
        )
        return typed.withColumn("pay", courier_pay("total_km", self.km_rate))


class SuccessRates(RunTotals):
    """Run count, uncancelled run count and success percentage per courier."""

    keys = ("runner_id",)
    sums = ("runs", "uncancelled_runs")

    def __init__(self, namespace: Namespace):
        schema = build_schema(
            runner_id=BIGINT,
            runs=BIGINT,
            uncancelled_runs=BIGINT,
            successful_delivery_percentage=DecimalType(5, 2),
        )
        self.table = namespace.table(
            "runner_success", schema, namespace.by_id("runner_id")
        )

    def amounts(self, runs: DataFrame) -> DataFrame:
        return runs.selectExpr(
            "runner_id",
            "weight",
            "1L AS runs",
            f"IF({IS_NOT_CANCELLED}, 1L, 0L) AS uncancelled_runs",
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        rate = percentage("uncancelled_runs", "runs")
        return totals.withColumn("successful_delivery_percentage", rate)
