"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ovenroute.llm.ragged import lengths_to_offsets, find_runs
from ovenroute.sources.files import HadoopFileSystem
from ovenroute.sources.scratch import get_checkpoint_dir

# Intermediate arrays use about 30 times as much memory as the input text.
_SLICE_BYTES = 2 << 20

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        checkpoint_dir = get_checkpoint_dir(spark)
        fs = HadoopFileSystem(spark, checkpoint_dir)
        path = f"{fs.new_path(checkpoint_dir)}.zip"
        fs.create(path, buffer.getvalue())
        fs.remove_own(path, at_exit=True)
        sc.addPyFile(fs.qualified(path))
        _shipped_app_ids.add(sc.applicationId)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, length)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``function`` to each partition's batches. It must yield dicts of columns."""
    ship_library(rows.sparkSession)
    schema, arrow_schema = _parse_schemas(schema)

    def process_partition(batches):
        for columns in function(batches):
            yield from pa.table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``function`` to small, non-empty batches. It must return a dict of columns."""
    return map_partitions(
        rows, lambda batches: map(function, slice_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], dict],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``function`` to each group of ``rows``. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    schema, arrow_schema = _parse_schemas(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(function(group), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_numbered_groups(
    rows: DataFrame,
    key: str,
    count: int,
    function: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for ``count`` similarly sized groups numbered by an INT ``key``.

    Groups are assigned to partitions round-robin to avoid the skew of hash partitioning.
    """
    n_partitions = min(
        count, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_groups(rows.repartitionById(n_partitions, key), [key], function, schema)


def map_runs(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, list[slice]], dict],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for many small groups where per-call overhead would dominate.
    ``function`` receives a batch and a slice for each complete group in it."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            starts = find_runs(*(batch[key].to_numpy() for key in keys))[0].tolist()
            yield function(batch, [slice(*bounds) for bounds in pairwise(starts)])
            carryover = [batch[starts[-1] :]]
        yield from (
            function(last_group, [slice(0, len(last_group))])
            for last_group in carryover
        )

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def _parse_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)
