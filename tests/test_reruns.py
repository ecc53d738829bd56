"""Tests for rerunning jobs on the same output directory with changed or unchanged sources."""

from pathlib import Path

import pytest

from ovenroute.plans import corrections
from ovenroute.queries import all_queries, streams
from ovenroute.queries import tables as jobs
from ovenroute.session import with_shuffle_partitions
from ovenroute.sources.stored import RETAINED_VERSIONS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_timestamp,
    make_change,
    make_deletion,
    line,
    run,
    write_tables,
)

QUERIES = all_queries()
INCREMENTAL_QUERIES = [
    "merge_run_changes",
    "refresh_runner_pay",
    "refresh_order_facts",
    "run_version_history",
    "append_order_ratings",
    "clean_tables_in_place",
]
STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
MINUTES_PER_MONTH = 60 * 24 * 31

INITIAL_DATA = dict(
    customer_orders=[line(1, extras="1"), line(2), line(3)],
    runner_orders=[run(1)],
    runner_order_changes=[
        make_deletion(1, make_timestamp(60), 3),
        make_change(2, make_timestamp(70), run(4, distance="9")),
    ],
    order_uploads=[(1, "a.csv", f"1,1,2,,,{make_timestamp(5)}")],
    ratings=[(1, 5), (2, 4)],
)
INCREMENTAL_DATA = dict(
    customer_orders=[line(1, extras="1"), line(5)],
    runner_orders=[run(2, runner=2), run(3), run(4), run(1)],
    runner_order_changes=[
        make_change(3, make_timestamp(65), run(4, distance="1")),
        make_deletion(4, make_timestamp(80), 1),
    ],
    order_uploads=[(2, "b.csv", f"2,0,2,,,{make_timestamp(-MINUTES_PER_MONTH)}")],
    ratings=[(1, 5), (1, 2), (2, 9)],
)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_upload_moves_order_to_another_month_partition(spark, tables, namespace):
    data = tables(
        customer_orders=[line(1), line(900)],
        runner_orders=[run(2)],
        runner_order_changes=[make_deletion(1, make_timestamp(60), 2)],
        order_uploads=[(1, "a.csv", f"1,0,2,,,{make_timestamp(-MINUTES_PER_MONTH)}")],
    )
    jobs.refresh_order_facts(spark, data.folder, namespace.folder, id_range_width=100)
    fact_table = namespace.table("current_order_facts")
    assert fact_table.partitions == {"2021-05/0", "2021-06/9"}
    assert set(
        fact_table.latest.without(fact_table.version(1)).partition_of_folder.values()
    ) == {"2021-05/0"}


def test_stream_rejects_source_missing_previously_streamed_rows(
    spark, tmp_path, namespace
):
    source_dir = tmp_path / "source"
    streams.stream_clean_runs(
        spark, write_tables(source_dir, runner_orders=[run(1)]), namespace.folder
    )
    modified_dir = write_tables(source_dir, runner_orders=[run(2), run(3)])
    with pytest.raises(ValueError, match="lost streamed rows"):
        streams.stream_clean_runs(spark, modified_dir, namespace.folder)


def test_shuffle_partition_override_does_not_modify_caller_session(spark):
    stream_session = with_shuffle_partitions(spark, 3)
    assert [
        s.conf.get("spark.sql.shuffle.partitions") for s in (stream_session, spark)
    ] == ["3", "8"]
    assert stream_session.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_rate_change_recomputes_runner_pay(spark, tables, namespace):
    data = tables(runner_orders=[run(1)])
    for rate in (1, 2):
        pay_df = jobs.refresh_runner_pay(
            spark, data.folder, namespace.folder, km_rate=rate
        )
        assert collect_sorted_rows(pay_df.select("pay")) == [(5 * rate,)]


def test_compaction_drops_only_superseded_runs(
    spark, awkward_dir, namespace, monkeypatch
):
    monkeypatch.setattr(corrections, "MOST_FOLDERS", 1)
    pay_df = jobs.refresh_runner_pay(spark, awkward_dir, namespace.folder)
    assert_matches_sql(pay_df, "refresh_runner_pay", awkward_dir)
    assert namespace.read("corrected_runs").filter("weight < 0").isEmpty()


def test_widely_spaced_ids_are_written_to_separate_partitions(spark, tables, namespace):
    data = tables(runner_orders=[run(1 + (n << 28)) for n in (0, 1, 16, 4096)])
    jobs.merge_run_changes(spark, data.folder, namespace.folder)
    assert len(namespace.table("corrected_runs").partitions) == 4


def test_in_place_cleaning_accepts_clean_sources_and_never_reverts_to_raw_schema(
    spark, awkward_dir, namespace, tmp_path
):
    jobs.clean_tables_in_place(spark, awkward_dir, namespace.folder)
    for name in ("customer_orders", "runner_orders"):
        namespace.read(name).write.parquet(str(tmp_path / "clean" / f"{name}.parquet"))
    for output_dir in (None, namespace.folder):
        report = jobs.clean_tables_in_place(
            spark, str(tmp_path / "clean"), output_dir
        ).collect()
        assert [row.nulls_before == row.nulls_after for row in report] == [True] * 6
    assert_matches_sql(
        namespace.read("runner_orders"), "clean_runner_orders", awkward_dir
    )
    jobs.clean_tables_in_place(spark, awkward_dir, namespace.folder)
    runs_table = namespace.table("runner_orders")
    distance_types = [
        dict(runs_table.read(version=runs_table.version(n)).dtypes)["distance"]
        for n in (1, 2, 3, 4)
    ]
    assert distance_types == ["string"] + ["decimal(10,2)"] * 3


def test_folders_expire_when_unreferenced_by_retained_versions(spark, namespace):
    written_folders = []
    for _ in range(RETAINED_VERSIONS + 3):
        namespace.save("numbers", spark.range(0, 1, 1, 1))
        written_folders += namespace.table("numbers").folders
    assert namespace.table("numbers").expired_folders() == sorted(written_folders[:2])
