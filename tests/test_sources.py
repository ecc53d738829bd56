"""Tests for schema validation, stored tables and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ovenroute.sources.files import HadoopFileSystem
from ovenroute.sources.schemas import BIGINT, SchemaError, build_schema
from ovenroute.sources.scratch import materialize_with_metrics, get_checkpoint_dir
from ovenroute.sources.stored import RETAINED_VERSIONS, StoredTable
from tests.comparing import collect_sorted_rows

ID_SCHEMA = build_schema(id=BIGINT)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_schema_validation_reports_all_mismatches(tables):
    data = tables()
    pq.write_table(pa.table({"order_id": ["1"]}), data.path("ratings"))
    expected_message = (
        "ratings: column order_id is string, not bigint; column rating is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        data.check("ratings")


def test_table_with_declared_schema_is_empty_before_first_write(namespace):
    assert namespace.table("numbers", ID_SCHEMA).read().schema == ID_SCHEMA
    assert ids(namespace.table("numbers", ID_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        namespace.read("numbers")


def test_failed_write_leaves_table_unchanged(spark, namespace):
    table = namespace.table("numbers")
    table.replace(spark.range(3), step=1)
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('no more'), id) AS id"
    )
    with pytest.raises(Exception, match="no more"):
        table.replace(failing_df, step=2)
    reopened_table = namespace.table("numbers")
    assert (ids(reopened_table.read()), reopened_table.notes) == (
        [0, 1, 2],
        {"step": 1},
    )


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, namespace):
    table = namespace.table("pairs")
    table.replace(spark.sql("SELECT 1 AS a, 2 AS b"))
    existing_files = set(table.read().inputFiles())
    table.append(spark.sql("SELECT 2 AS b, 1 AS a"))
    assert collect_sorted_rows(table.read()) == [(1, 2), (1, 2)]
    assert existing_files < set(table.read().inputFiles())
    with pytest.raises(SchemaError):
        table.append(spark.sql("SELECT 'one' AS a, 2 AS b"))


def test_replace_partitions_overwrites_only_specified_partitions(spark, namespace):
    table = namespace.table("numbers", ID_SCHEMA, namespace.by_id("id"))
    table.replace(spark.range(0, 300, 50))
    previous_version = table.latest
    table.replace_partitions({"1", "2"}, spark.range(101, 102))
    assert ids(table.read()) == [0, 50, 101]
    assert ids(table.read({"0"})) == [0, 50]
    assert ids(table.read(version=table.latest.without(previous_version))) == [101]
    assert ids(table.read(version=previous_version.without(table.latest))) == [
        100,
        150,
        200,
        250,
    ]


def test_compaction_merges_folders_only_in_fragmented_partitions(spark, namespace):
    table = namespace.table("numbers", ID_SCHEMA, namespace.by_id("id"))
    for batch, end_id in enumerate([101, 101, 1]):
        table.append(spark.range(0, end_id, 100), batch=batch)
    table.compact(most_folders=2)
    assert sorted(table.latest.partition_of_folder.values()) == ["0", "1", "1"]
    assert (ids(table.read()), table.notes) == ([0, 0, 0, 100, 100], {"batch": 2})


def test_append_rejects_mismatched_partitioning(spark, namespace):
    namespace.table("numbers", ID_SCHEMA, namespace.by_id("id")).replace(spark.range(3))
    namespace.id_range_width += 1
    with pytest.raises(ValueError, match="is partitioned by"):
        namespace.table("numbers", ID_SCHEMA, namespace.by_id("id")).append(
            spark.range(3)
        )


def test_write_conflict_fails_without_overwriting_concurrent_commit(
    spark, namespace, monkeypatch
):
    slow_writer = namespace.table("numbers", ID_SCHEMA)
    fast_writer = namespace.table("numbers", ID_SCHEMA)

    def write_with_concurrent_commit(df):
        fast_writer.append(spark.range(1))
        return StoredTable._write(slow_writer, df)

    monkeypatch.setattr(slow_writer, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(5, 6))
    assert ids(slow_writer.read()) == [0]


def test_writer_deletes_only_its_own_expired_folders(spark, namespace):
    namespace.table("numbers").replace(spark.range(1))
    table = namespace.table("numbers")
    folders = list(table.folders)
    for _ in range(RETAINED_VERSIONS + 2):
        table.replace(spark.range(1))
        folders += table.folders
    assert [Path(f).exists() for f in folders] == [True, False] + [True] * (
        RETAINED_VERSIONS + 1
    )
    assert namespace.table("numbers").latest.number == RETAINED_VERSIONS + 3


def test_remove_own_rejects_unowned_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark, str(tmp_path)).remove_own(str(tmp_path))


def test_published_tables_can_be_queried_by_name(spark, namespace):
    namespace.save("numbers", spark.range(3))
    namespace.save("nothing", spark.range(0), partitioning=namespace.by_id("id"))
    namespace.publish("published", ["numbers", "nothing"])
    assert ids(spark.sql("SELECT * FROM published.numbers")) == [0, 1, 2]
    assert ids(spark.sql("SELECT * FROM published.nothing")) == []


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df, metrics = materialize_with_metrics(spark.range(4), total="sum(id)")
    assert metrics == {"total": 6}
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
