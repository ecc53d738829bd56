"""Streaming readers for the source tables."""

import math
from functools import partial

from pyspark.sql import DataFrame

from ovenroute.dataset import Dataset
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.files import HadoopFileSystem
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import SOURCE_SCHEMAS
from ovenroute.sources.stored import StoredTable

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_CHUNKS_PER_BATCH = 2


def read_source_streams(
    data: Dataset, namespace: Namespace, *tables: str, batches: int = BACKLOG_BATCHES
) -> list[DataFrame]:
    """Read source tables as streams, splitting the backlog into about ``batches`` micro-batches.

    A directory source is read in place, including files added later. Spark cannot split a file
    across micro-batches, so a single-file source is staged in chunks in the job's ``namespace``.
    Rows added to that file are picked up on the next run. Raises ``ValueError`` if any staged rows
    were deleted or modified in the source, because a stream cannot retract them.
    """
    read_tasks = [
        partial(_read_stream, data, namespace, table, batches) for table in tables
    ]
    return run_concurrently(data.spark, read_tasks)


def _read_stream(
    data: Dataset, namespace: Namespace, table: str, batches: int
) -> DataFrame:
    source_path = data.path(table)
    if HadoopFileSystem(data.spark, source_path).is_folder(source_path):
        num_files = len(data.raw(table).inputFiles())
        if num_files:
            data.check(table)
    else:
        staging_table = _stage_in_chunks(
            data, namespace, table, batches * _CHUNKS_PER_BATCH
        )
        dir_names = ",".join(path.rpartition("/")[2] for path in staging_table.folders)
        source_path = f"{staging_table.path}/data/{{{dir_names}}}"
        num_files = len(staging_table.read().inputFiles())
    files_per_batch = math.ceil(num_files / batches) or MAX_FILES_PER_BATCH
    return (
        data.spark.readStream.schema(SOURCE_SCHEMAS[table])
        .option("maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH))
        .parquet(source_path)
    )


def _stage_in_chunks(
    data: Dataset, namespace: Namespace, table: str, num_chunks: int
) -> StoredTable:
    """Stage new rows, keeping existing files because a resumed stream tracks them by path."""
    staging_name = f"arrived_{table}"
    fingerprint = data.fingerprint(table)
    if namespace.table(staging_name).notes.get("source") == fingerprint:
        return namespace.table(staging_name)
    data.check(table)
    df = data.raw(table)
    staging_table = namespace.table(
        staging_name,
        SOURCE_SCHEMAS[table],
        maxRecordsPerFile=math.ceil(df.count() / num_chunks),
    )
    if staging_table.exists:
        if not staging_table.read().exceptAll(df).isEmpty():
            raise ValueError(
                f"{data.path(table)} has lost streamed rows; use a new output folder"
            )
        df = df.exceptAll(staging_table.read())
    staging_table.append(df, source=fingerprint)
    return staging_table
