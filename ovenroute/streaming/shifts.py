"""Streaming sessionization of pickups into runner shifts."""

from pyspark.sql import DataFrame

from ovenroute.functions.runs import IS_PICKED_UP
from ovenroute.functions.times import month_start
from ovenroute.operators.grouping import summarise
from ovenroute.operators.shifts import BREAK_MINUTES, merge_shifts, build_partial_shifts
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, TIMESTAMP_NTZ, TOTAL_DECIMAL, build_schema
from ovenroute.sources.stored import partition_by_month
from ovenroute.streaming.job import StreamingJob
from ovenroute.streaming.logs import RunLog

_SHIFTS_SCHEMA = build_schema(
    runner_id=BIGINT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    runs=BIGINT,
    total_km=TOTAL_DECIMAL,
)


class RunnerShifts(StreamingJob):
    """Maintains a table of each runner's shifts from a stream of dispatch records.

    The table always includes every shift seen so far, so none is left pending when the input ends.
    New pickups can extend a shift, and a late-arriving pickup can merge two shifts.
    """

    def __init__(self, namespace: Namespace, break_minutes: int = BREAK_MINUTES):
        super().__init__(namespace)
        self.runs = RunLog(namespace)
        self.shifts = namespace.table(
            "runner_shifts", _SHIFTS_SCHEMA, partition_by_month("last_pickup")
        )
        self.break_minutes = break_minutes

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.shifts.notes.get("batch_id") == batch_id:
            return
        batch_partitions = self.runs.table.partitions_of(batch_df)
        self.runs.add_unseen(batch_df, batch_id, batch_partitions)
        new_runs = self.runs.table.read(batch_partitions).filter(
            f"batch_id = {batch_id:d}"
        )
        affected_months = self._months_in_reach(new_runs)
        partial_shifts = self.shifts.read(affected_months).unionByName(
            build_partial_shifts(new_runs, self.break_minutes)
        )
        merged_shifts = merge_shifts(partial_shifts, self.break_minutes)
        self.shifts.replace_partitions(
            affected_months, merged_shifts, batch_id=batch_id
        )

    def _months_in_reach(self, new_runs: DataFrame) -> set[str]:
        """Return partitions with a shift within ``break_minutes`` of any month's new pickup range.

        Shifts are partitioned by end month and can span months, so later partitions are also
        scanned, using file statistics. They are rewritten only if they contain such a shift.
        """
        session_gap = f"INTERVAL {self.break_minutes:d} MINUTES"
        time_ranges = summarise(
            new_runs.filter(IS_PICKED_UP),
            month_start("pickup_time"),
            opens=f"string(min(pickup_time) - {session_gap})",
            closes=f"string(max(pickup_time) + {session_gap})",
        ).collect()
        candidate_months = {
            m
            for m in self.shifts.partitions
            if any(m >= row.opens[:7] for row in time_ranges)
        }
        if not candidate_months:
            return candidate_months
        overlap_predicate = " OR ".join(
            f"last_pickup >= TIMESTAMP_NTZ'{start}' AND first_pickup <= TIMESTAMP_NTZ'{end}'"
            for _, start, end in time_ranges
        )
        return self.shifts.partitions_of(
            self.shifts.read(candidate_months).filter(overlap_predicate)
        )

    def read(self) -> DataFrame:
        return self.shifts.read()
