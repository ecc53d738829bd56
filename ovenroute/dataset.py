"""A folder of source tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ovenroute.operators.cleaning import (
    brief_runs,
    clean_lines,
    clean_runs,
    parse_run_fields,
)
from ovenroute.sources.schemas import SOURCE_SCHEMAS, enforce_schema


@dataclass(frozen=True)
class Dataset:
    """Reader for the source tables in one folder. ``lines`` and ``runs`` are cleaned on read.

    If ``checked`` is true, each read first validates the files against the declared schema and
    raises ``SchemaError`` on a mismatch. Jobs that write tables enable this so that a bad export
    never overwrites a valid table.
    """

    spark: SparkSession
    folder: str
    checked: bool = False

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def check(self, table: str) -> None:
        enforce_schema(
            self.spark.read.parquet(self.path(table)), SOURCE_SCHEMAS[table], table
        )

    def fingerprint(self, *tables: str) -> str:
        """Fingerprint the tables' file metadata to detect changes without opening any file."""
        files_df = self.spark.read.load(
            [self.path(table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        fingerprint_sql = "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
        return files_df.selectExpr(fingerprint_sql).first()[0]

    def raw(self, table: str) -> DataFrame:
        """Read a source table with its declared schema, without cleaning it."""
        if self.checked:
            self.check(table)
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path(table))

    @property
    def lines(self) -> DataFrame:
        return clean_lines(self.raw("customer_orders"))

    @property
    def runs(self) -> DataFrame:
        return clean_runs(self.raw("runner_orders"))

    @property
    def run_records(self) -> DataFrame:
        """Parsed runs without deduplication, for analyses that duplicates cannot affect."""
        return parse_run_fields(self.raw("runner_orders"))

    @property
    def brief_runs(self) -> DataFrame:
        """Runs for analyses that need the cancellation status but not the reason."""
        return brief_runs(self.raw("runner_orders"))

    @property
    def ratings(self) -> DataFrame:
        return self.raw("ratings")

    @property
    def runners(self) -> DataFrame:
        return self.raw("runners")

    @property
    def names(self) -> DataFrame:
        return self.raw("pizza_names")

    @property
    def prices(self) -> DataFrame:
        return self.raw("pizza_prices")

    @property
    def recipes(self) -> DataFrame:
        return self.raw("pizza_recipes")

    @property
    def toppings(self) -> DataFrame:
        return self.raw("pizza_toppings")
