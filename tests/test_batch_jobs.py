"""Tests for batch job output, idempotency and independence from batch order."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from ovenroute.dataset import Dataset
from ovenroute.operators.uploads import parse_uploads
from ovenroute.plans import loading
from ovenroute.plans.corrections import CorrectedRuns, split_into_batches
from ovenroute.plans.totals import WeeklyPay
from ovenroute.plans.uploads import OrderLineStore
from ovenroute.queries import tables as jobs
from ovenroute.sources.schemas import SchemaError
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


def test_schema_mismatch_fails_before_any_table_is_overwritten(
    spark, tables, namespace
):
    dataset = tables()
    write_file(Path(dataset.path("pizza_toppings")), "ratings", [])
    with pytest.raises(
        SchemaError, match="pizza_toppings: column topping_id is missing"
    ):
        jobs.load_raw_tables(spark, dataset.folder, namespace.folder)
    assert not namespace.table("customer_orders").exists


def test_load_raw_tables_is_idempotent(spark, awkward_dir, namespace):
    for _ in range(2):
        jobs.load_raw_tables(spark, awkward_dir, namespace.folder, "loaded_twice")
    dataset = Dataset(spark, awkward_dir)
    for name in loading.CORE_TABLES:
        assert collect_sorted_rows(
            spark.table(f"loaded_twice.{name}")
        ) == collect_sorted_rows(dataset.raw(name))


def test_already_clean_tables_are_not_rewritten(spark, awkward_dir, namespace):
    jobs.clean_tables_in_place(spark, awkward_dir, namespace.folder)
    versions_before = [
        namespace.table(name).latest for name in ("customer_orders", "runner_orders")
    ]
    report = loading.clean_in_place(namespace).collect()
    assert [
        namespace.table(name).latest for name in ("customer_orders", "runner_orders")
    ] == versions_before
    assert all(row.nulls_before == row.nulls_after for row in report)
    assert_matches_sql(
        namespace.read("customer_orders"), "clean_customer_orders", awkward_dir
    )
    assert_matches_sql(
        namespace.read("runner_orders"), "clean_runner_orders", awkward_dir
    )


def test_order_facts_are_partitioned_by_month(spark, tables, namespace):
    dataset = tables(
        customer_orders=[line(1), line(2, time=make_timestamp(60 * 24 * 30))],
        runner_orders=[run(3)],
    )
    jobs.order_facts(spark, dataset.folder, namespace.folder)
    assert sorted(
        Path(partition).name for partition in namespace.table("order_facts").folders
    ) == [
        "order_month=2021-06",
        "order_month=2021-07",
        "order_month=undated",
    ]
    rerun_df = jobs.order_facts(
        spark, tables(customer_orders=[line(9)]).folder, namespace.folder
    )
    assert [row.order_id for row in rerun_df.collect()] == [9]


def test_validation_failures_are_stored_with_check_name(spark, tables, namespace):
    dataset = tables(
        customer_orders=[line(1, pizza=404)], ratings=[(1, 9)], **MENU_TABLES
    )
    jobs.validate_raw_tables(spark, dataset.folder, namespace.folder)
    failure_rows = namespace.read("failures").collect()
    failures = {row.check_name: json.loads(row.record) for row in failure_rows}
    assert failures.keys() == {
        "line_unknown_pizza",
        "order_without_run",
        "rating_invalid",
    }
    assert failures["line_unknown_pizza"]["pizza_id"] == 404
    assert failures["rating_invalid"] == {"order_id": 1, "rating": 9}


def test_rejected_uploads_are_stored_with_raw_text_and_reason(spark, tables, namespace):
    # Synthetic malformed records.
    expected_reasons = {
        "": "the record is empty",
        '1,2,3,"4': "a quote is misplaced or left open",
        "1,2,3": "6 fields are needed, found 3",
        "1,walk-in,3,,,": "customer_id is not a 64-bit integer",
        "1,2,3,,,tonight": "order_time is not a real time written yyyy-MM-dd HH:mm:ss",
    }
    records = [*expected_reasons, '"1",,"","","a ""b"", c",']
    dataset = tables(
        order_uploads=[(n, "desk.csv", text) for n, text in enumerate(records)]
    )
    results = jobs.load_order_uploads(spark, dataset.folder, namespace.folder).collect()
    assert all(row.accepted == (row.reject_reason is None) for row in results)
    rejected = namespace.read("rejected_uploads").collect()
    assert {row.record_text: row.reject_reason for row in rejected} == expected_reasons
    assert collect_sorted_rows(namespace.read("uploaded_lines")) == [
        (5, "desk.csv", 1, None, None, "", 'a "b", c', None)
    ]


def test_long_records_are_parsed_without_truncation(tables):
    records = ['1,2,3,,"' + '""x,' * 50_000 + '",', "1," * 50_000]
    dataset = tables(
        order_uploads=[(n, "desk.csv", text) for n, text in enumerate(records)]
    )
    parsed_df = parse_uploads(dataset.raw("order_uploads")).select(
        "record_id", "accepted", "extras"
    )
    assert collect_sorted_rows(parsed_df) == [
        (0, True, '"x,' * 50_000),
        (1, False, None),
    ]


def test_file_ingestion_is_idempotent_across_overlapping_batches(
    spark, awkward_dir, namespace
):
    dataset = Dataset(spark, awkward_dir)
    store = OrderLineStore(namespace)
    store.start_from(dataset.raw("customer_orders"))
    for files in (
        "'desk2.csv'",
        "'desk2.csv', 'desk0.csv'",
        "'desk1.csv', 'desk0.csv'",
    ):
        store.add(dataset.raw("order_uploads").filter(f"file_name IN ({files})"))
    assert_matches_sql(store.lines(), "append_order_uploads", awkward_dir)


def test_out_of_order_batches_and_deferred_refresh_match_reference_sql(
    spark, awkward_dir, namespace
):
    dataset = Dataset(spark, awkward_dir)
    runs = CorrectedRuns(namespace)
    pay = WeeklyPay(namespace)
    runs.start_from(dataset.runs)
    pay.refresh(runs)
    for batch_df in reversed(
        list(split_into_batches(dataset.raw("runner_order_changes"), 4))
    ):
        runs.apply(batch_df)
    pay.refresh(runs)
    assert_matches_sql(runs.read(), "merge_run_changes", awkward_dir)
    assert_matches_sql(pay.read(), "refresh_runner_pay", awkward_dir)


def test_stale_upsert_does_not_restore_deleted_order(tables, namespace):
    runs = CorrectedRuns(namespace)
    runs.start_from(tables(runner_orders=[run(1)]).runs)
    for change in (
        make_deletion(1, make_timestamp(60), 1),
        make_change(2, make_timestamp(30), run(1)),
    ):
        runs.apply(tables(runner_order_changes=[change]).raw("runner_order_changes"))
    assert collect_sorted_rows(runs.read()) == []


def test_correction_rewrites_only_affected_partitions(tables, namespace):
    september_ts = make_timestamp(60 * 24 * 120)
    dataset = tables(
        runner_orders=[run(1), run(500, pickup=september_ts)],
        runner_order_changes=[
            make_change(
                1, september_ts, run(500, runner=2, pickup=september_ts, distance="1")
            )
        ],
    )
    runs = CorrectedRuns(namespace)
    pay = WeeklyPay(namespace)
    runs.start_from(dataset.runs)
    pay.refresh(runs)
    partitions_before = {*runs.table.folders, *pay.table.folders}
    runs.apply(dataset.raw("runner_order_changes"))
    pay.refresh(runs)
    unchanged = partitions_before & {*runs.table.folders, *pay.table.folders}
    assert {Path(partition).name for partition in partitions_before - unchanged} == {
        "month=2021-09"
    }
    assert (
        runs.table.read(
            version=runs.table.latest.without(runs.table.version(1))
        ).count()
        == 2
    )
    pay_rows = collect_sorted_rows(pay.read().select("runner_id", "pay"))
    assert pay_rows == [(1, Decimal("1.5")), (2, Decimal("0.3"))]
