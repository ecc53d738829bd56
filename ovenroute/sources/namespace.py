"""A directory of stored tables that can also be registered in the catalog for SQL access."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ovenroute.sources.scratch import new_scratch_path
from ovenroute.sources.stored import Partitioning, StoredTable, partition_by_id_range

ID_RANGE_WIDTH = 1 << 20


class Namespace:
    """A collection of tables under ``folder``, which is created on the first write.

    ``folder`` defaults to a new path in the shared checkpoint directory. To resume or update its
    previous output, a job must be given the same ``folder`` again.

    Incrementally updated tables are partitioned into ranges of ``id_range_width`` IDs. Set it to
    roughly the number of new orders per batch, and use the same value when reopening the namespace.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        id_range_width: int = ID_RANGE_WIDTH,
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        self.id_range_width = id_range_width

    def child(self, name: str) -> "Namespace":
        return Namespace(self.spark, f"{self.folder}/{name}", self.id_range_width)

    def by_id(self, column: str) -> Partitioning:
        return partition_by_id_range(column, self.id_range_width)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        **write_options,
    ) -> StoredTable:
        path = f"{self.folder}/{name}"
        return StoredTable(self.spark, path, schema, partitioning, **write_options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads the saved data."""
        table = self.table(name, schema, partitioning)
        table.replace(df)
        return table.read()

    def publish(self, catalog_namespace: str, table_names: Iterable[str]) -> None:
        """Register the current snapshot of each table as ``<catalog_namespace>.<name>``.

        Tables are registered as views because replacing a view is atomic and never deletes data.
        """
        prefix = _quote_identifier(catalog_namespace)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {prefix}")
        for name in table_names:
            query = _empty_select_sql(self.table(name))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {prefix}.{_quote_identifier(name)} AS {query}"
            )


def _empty_select_sql(table: StoredTable) -> str:
    scans = [
        f"SELECT * FROM parquet.{_quote_identifier(path)}" for path in table.folders
    ]
    if scans:
        return " UNION ALL ".join(scans)
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.read().dtypes
    )
    return f"SELECT {null_columns} WHERE false"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
