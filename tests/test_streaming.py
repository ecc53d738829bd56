"""Tests for streaming jobs across micro-batches: late-arriving data and restarts."""

from pathlib import Path

import pytest

from ovenroute.dataset import Dataset
from ovenroute.queries import streams
from ovenroute.sources.namespace import Namespace
from ovenroute.streaming import logs
from ovenroute.streaming.arrivals import read_source_streams
from ovenroute.streaming.overdue import OverdueOrders
from ovenroute.streaming.pickups import OrderPickups
from ovenroute.streaming.runs import CleanRuns
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    MENU_TABLES,
    make_timestamp,
    make_change,
    make_deletion,
    line,
    run,
    write_file,
)


class LandingZone:
    """Source table directories that tests write files to incrementally."""

    def __init__(self, spark, base_dir: Path):
        self.data = Dataset(spark, str(base_dir / "landing"))
        self.output = str(base_dir / "output")
        self.files = 0
        for table in ("customer_orders", "runner_orders", "runner_order_changes"):
            Path(self.data.path(table)).mkdir(parents=True)
        self.drop(**MENU_TABLES)

    def drop(self, **rows) -> None:
        for table, new_rows in rows.items():
            self.files += 1
            write_file(
                Path(self.data.path(table)) / f"{self.files}.parquet", table, new_rows
            )

    def after(self, query, **rows) -> list[tuple]:
        """Write ``rows`` to the source tables, restart ``query`` and return its sorted result."""
        self.drop(**rows)
        return collect_sorted_rows(
            query(self.data.spark, self.data.folder, self.output)
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_log_compaction_does_not_duplicate_matches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(logs, "MOST_FOLDERS", 1)
    result = streams.stream_order_pickups(spark, awkward_dir)
    assert_matches_sql(result, "stream_order_pickups", awkward_dir)


def test_running_job_ingests_new_files_and_drops_late_duplicates(landing, namespace):
    job = CleanRuns(namespace)
    query = job.start(*read_source_streams(landing.data, namespace, "runner_orders"))
    try:
        for new_rows, expected_ids in (
            ([run(1), run(1)], [1]),
            ([run(900), run(1)], [1, 900]),
        ):
            landing.drop(runner_orders=new_rows)
            query.processAllAvailable()
            assert [row[0] for row in collect_sorted_rows(job.read())] == expected_ids
    finally:
        query.stop()


def test_hourly_sales_includes_order_line_arriving_months_late(landing):
    months_later = make_timestamp(60 * 24 * 120)
    query = streams.stream_hourly_sales
    landing.after(query, customer_orders=[line(1), line(2, time=months_later)])
    assert landing.after(query, customer_orders=[line(3, time=make_timestamp(59))]) == [
        (make_timestamp(0), 1, 2, 24),
        (months_later, 1, 1, 12),
    ]


def test_pickup_join_matches_regardless_of_arrival_order(landing):
    query = streams.stream_order_pickups
    assert landing.after(query, customer_orders=[line(1)], runner_orders=[run(2)]) == []
    matches = landing.after(
        query, customer_orders=[line(1), line(2)], runner_orders=[run(1), run(2)]
    )
    assert [(row[0], row[-1]) for row in matches] == [(1, 600), (1, 600), (2, 600)]


def test_pickup_join_pushes_batch_filter_down_to_scans(spark, landing):
    landing.after(
        streams.stream_order_pickups, customer_orders=[line(1)], runner_orders=[run(1)]
    )
    job = OrderPickups(Namespace(spark, f"{landing.output}/stream_order_pickups"))
    query_execution = job.new_matches({"0"}, 7)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    assert (plan.count("EqualTo(batch_id,7)"), plan.count("LessThan(batch_id,7)")) == (
        2,
        1,
    )


def test_later_batches_can_clear_and_restore_overdue_status(landing):
    def get_overdue_reasons(**rows) -> list[str]:
        return [row[-1] for row in landing.after(streams.stream_overdue_orders, **rows)]

    assert get_overdue_reasons(customer_orders=[line(1)]) == ["no_run"]
    assert get_overdue_reasons(runner_orders=[run(1, pickup=make_timestamp(30))]) == []
    assert get_overdue_reasons(
        customer_orders=[line(1, time=make_timestamp(seconds=-1))]
    ) == ["late_pickup"]


def test_open_order_is_overdue_after_deadline_or_end_of_input(landing, namespace):
    landing.drop(customer_orders=[line(1)])
    job = OverdueOrders(namespace)
    final_df = job.catch_up(
        *read_source_streams(
            landing.data, namespace, "customer_orders", "runner_orders"
        )
    )
    assert [
        job.read(now).count() for now in (make_timestamp(30), make_timestamp(30, 1))
    ] == [0, 1]
    assert final_df.count() == 1


def test_late_arriving_pickup_merges_shifts_across_month_boundary(landing):
    midnight = 60 * (12 + 24 * 28)
    query = streams.stream_runner_shifts
    evening_run = run(1, pickup=make_timestamp(midnight - 60))
    night_run = run(2, pickup=make_timestamp(midnight + 180))
    assert len(landing.after(query, runner_orders=[evening_run, night_run])) == 2
    assert landing.after(
        query, runner_orders=[run(3, pickup=make_timestamp(midnight + 60)), night_run]
    ) == [(1, make_timestamp(midnight - 60), make_timestamp(midnight + 180), 3, 15)]


def test_runner_is_removed_when_all_runs_are_reassigned_or_deleted(landing):
    query = streams.stream_runner_success
    assert landing.after(query, runner_orders=[run(1), run(2)]) == [(1, 2, 2, 100)]
    changes = [
        make_change(1, make_timestamp(0), run(1, runner=None, cancellation="Storm")),
        make_deletion(2, make_timestamp(0), 2),
    ]
    assert landing.after(query, runner_order_changes=changes) == [(None, 1, 0, 0)]
