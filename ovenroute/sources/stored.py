"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before writing, and its append mode exposes files one at a time, so
a failed job leaves a partially written table. Here each write goes to a new directory and is
committed by creating a small manifest that lists the table's data directories::

    <table>/data/<write>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

The manifest also holds commit metadata (``notes``), such as the last applied batch, so a job's
progress is always consistent with its data. A table supports only one writer at a time.
"""

import json
from collections import Counter, deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.sources.files import HadoopFileSystem
from ovenroute.sources.schemas import enforce_schema

# A version stays readable for this many subsequent commits, so in-flight reads can finish.
RETAINED_VERSIONS = 8
# Each batch adds a directory to the partitions it writes. Above this count, jobs compact them.
MOST_FOLDERS = 16

_WHOLE_TABLE = ""


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: a column name and a SQL expression that must never evaluate to null.

    ``inner`` optionally defines subpartitions.
    """

    name: str
    expression: str
    inner: "Partitioning | None" = None

    @property
    def levels(self) -> dict[str, str]:
        return {self.name: self.expression} | (self.inner.levels if self.inner else {})

    @property
    def key(self) -> str:
        """The SQL expression for a row's partition key."""
        if not self.inner:
            return self.expression
        return f"concat({self.expression}, '/', {self.inner.key})"


def partition_by_month(
    column: str, name: str = "month", inner: Partitioning | None = None
) -> Partitioning:
    """Partition by the ``yyyy-MM`` of a date or timestamp column, with nulls in ``undated``."""
    month_expr = f"coalesce(left(CAST(date({column}) AS STRING), 7), 'undated')"
    return Partitioning(name, month_expr, inner)


def partition_by_id_range(column: str, width: int) -> Partitioning:
    """Partition by ranges of ``width`` consecutive IDs.

    IDs increase monotonically, so a batch spans only a few ranges, whereas hash partitioning would
    spread it across the whole table. Old and new orders never share a partition.
    """
    return Partitioning(f"{column}_range", f"coalesce({column}, 0) div {width:d}")


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 is the empty state before the first write."""

    number: int = 0
    schema: dict | None = None
    partitioned_by: str | None = None
    partition_of_folder: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def without(self, other: "Version") -> "Version":
        """Return a version containing only the directories that are not in ``other``.

        ``new.without(old)`` gives the data added, and ``old.without(new)`` the data it replaced.
        """
        diff = self.partition_of_folder.items() - other.partition_of_folder.items()
        return Version(
            self.number, self.schema, self.partitioned_by, dict(sorted(diff))
        )


class StoredTable:
    """A versioned table at ``path``. If ``schema`` is given, writes are validated against it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        **write_options,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._partitioned_by = partitioning.key if partitioning else None
        self._declared = schema
        self._write_options = write_options
        self._files = HadoopFileSystem(spark, path)
        self._retired: deque[set[str]] = deque()
        self._latest = Version()

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(**json.loads(self._files.read_text(self._version_file(number))))

    @property
    def latest(self) -> Version:
        """The latest version. Numbers are contiguous, so no directory listing is needed."""
        number, stride = self._latest.number, 1
        while stride:
            if self._files.exists(self._version_file(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._latest.number:
            self._latest = self.version(number)
        return self._latest

    @property
    def exists(self) -> bool:
        return self.latest.number > 0

    @property
    def notes(self) -> dict:
        return self.latest.notes

    @property
    def partitions(self) -> set[str]:
        return set(self.latest.partition_of_folder.values())

    @property
    def folders(self) -> list[str]:
        """The Parquet directories in the latest version, for external readers."""
        return [f"{self.path}/{folder}" for folder in self.latest.partition_of_folder]

    def expired_folders(self) -> list[str]:
        """Return the directories referenced only by expired versions, which are safe to delete.

        A job only cleans up data written in the same run, so the operator must delete these.
        """
        oldest_retained = max(self.latest.number - RETAINED_VERSIONS, 0)
        candidates = set().union(
            *(self.version(n).partition_of_folder for n in range(oldest_retained))
        )
        expired = sorted(
            candidates - self.version(oldest_retained).partition_of_folder.keys()
        )
        return list(
            filter(self._files.exists, (f"{self.path}/{folder}" for folder in expired))
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read ``version`` (the latest by default), optionally pruned to ``partitions``."""
        version = version or self.latest
        schema = self._schema(version)
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in version.partition_of_folder.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return self.spark.range(0).drop("id").to(schema).filter("false")
        return self.spark.read.schema(schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition keys of ``rows``."""
        keys_df = rows.selectExpr(self.partitioning.key).distinct()
        return {str(row[0]) for row in keys_df.collect()}

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows`` and its commit metadata with ``notes``."""
        if self._declared:
            rows = enforce_schema(rows, self._declared, self.path)
        self._commit(self.latest, rows, {}, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows``, matching columns by name. Existing files are not modified."""
        self.replace_partitions((), rows, **notes)

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, **notes
    ) -> None:
        """Drop the given partitions and append ``rows`` in one atomic commit."""
        base = self.latest
        if base.number and base.partitioned_by != self._partitioned_by:
            raise ValueError(f"{self.path} is partitioned by {base.partitioned_by}")
        retained = {
            folder: partition
            for folder, partition in base.partition_of_folder.items()
            if partition not in partitions
        }
        self._commit(
            base,
            enforce_schema(rows, self._schema(base), self.path),
            retained,
            base.notes | notes,
        )

    def scattered(self, most_folders: int) -> set[str]:
        """Return the partitions fragmented across more than ``most_folders`` directories."""
        folder_counts = Counter(self.latest.partition_of_folder.values())
        return {
            partition
            for partition, count in folder_counts.items()
            if count > most_folders
        }

    def compact(self, most_folders: int) -> None:
        """Compact each fragmented partition into a single directory."""
        if fragmented := self.scattered(most_folders):
            self.replace_partitions(fragmented, self.read(fragmented))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _schema(self, version: Version) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema)
        if self._declared:
            return self._declared
        raise FileNotFoundError(f"no table has been stored at {self.path}")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = self._files.new_path("data")
        output_path = f"{self.path}/{folder}"
        if not self.partitioning:
            rows.write.options(**self._write_options).parquet(output_path)
            return {folder: _WHOLE_TABLE}
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        partition_cols = {
            name: F.expr(sql) for name, sql in self.partitioning.levels.items()
        }
        rebalanced_df = rows.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        rebalanced_df.write.options(**self._write_options).partitionBy(
            *partition_cols
        ).parquet(output_path)
        partition_dirs = {folder: ()}
        for name in partition_cols:
            partition_dirs = {
                f"{parent}/{entry}": (*values, entry.removeprefix(f"{name}="))
                for parent, values in partition_dirs.items()
                for entry in self._files.names_in(f"{self.path}/{parent}")
                if entry.startswith(f"{name}=")
            }
        if not partition_dirs:
            self._files.remove_own(output_path)
        return {path: "/".join(values) for path, values in partition_dirs.items()}

    def _commit(
        self, base: Version, rows: DataFrame, retained: dict[str, str], notes: dict
    ) -> None:
        written = self._write(rows)
        if (
            base.number
            and not written
            and (retained, notes) == (base.partition_of_folder, base.notes)
        ):
            return
        schema = rows.schema.toNullable().jsonValue()
        new_version = Version(
            base.number + 1, schema, self._partitioned_by, retained | written, notes
        )
        self._files.create_text(
            self._version_file(new_version.number), json.dumps(asdict(new_version))
        )
        self._latest = new_version
        self._retire(base.partition_of_folder.keys() - retained.keys())

    def _retire(self, replaced_folders: set[str]) -> None:
        """Delete replaced directories once past retention, but only those this instance wrote."""
        self._retired.append(set(filter(self._files.is_own, replaced_folders)))
        if len(self._retired) > RETAINED_VERSIONS:
            for folder in self._retired.popleft():
                self._files.remove_own(f"{self.path}/{folder}")
