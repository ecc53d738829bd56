"""Ingestion of order lines uploaded by phone desks as CSV records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.operators.joins import join_with_auto_broadcast
from ovenroute.operators.uploads import parse_uploads
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, SOURCE_SCHEMAS, TEXT, build_schema

_LINE_SCHEMA = SOURCE_SCHEMAS["customer_orders"]
_ACCEPTED_SCHEMA = StructType(
    [*build_schema(record_id=BIGINT, file_name=TEXT), *_LINE_SCHEMA]
)
_REJECTED_SCHEMA = StructType(
    [*SOURCE_SCHEMAS["order_uploads"], *build_schema(reject_reason=TEXT)]
)
_LINE_WITH_FILE_SCHEMA = StructType([*_LINE_SCHEMA, *build_schema(file_name=TEXT)])


def load_uploads(uploads: DataFrame, namespace: Namespace) -> DataFrame:
    """Write valid records to ``uploaded_lines`` and invalid records to ``rejected_uploads``.

    Rejected records include the raw text, file name and reject reason so they can be fixed and
    resubmitted. Returns the status of every record, read back from the two tables.
    """
    parsed = parse_uploads(uploads)
    accepted, rejected = run_concurrently(
        namespace.spark,
        [
            partial(
                namespace.save,
                "uploaded_lines",
                parsed.filter("accepted"),
                _ACCEPTED_SCHEMA,
            ),
            partial(
                namespace.save,
                "rejected_uploads",
                parsed.filter("NOT accepted"),
                _REJECTED_SCHEMA,
            ),
        ],
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "record_id",
        "file_name",
        "reject_reason IS NULL AS accepted",
        *_LINE_SCHEMA.names,
        "reject_reason"
    )


class OrderLineStore:
    """An order line table that ingests each uploaded file exactly once.

    Identical lines represent separate pizzas, so duplicate loads cannot be detected by comparing
    rows. Instead, each appended line stores its ``file_name`` to track which files were loaded.
    """

    def __init__(self, namespace: Namespace):
        self.table = namespace.table("order_book", _LINE_WITH_FILE_SCHEMA)

    def start_from(self, raw_lines: DataFrame) -> None:
        """Initialise the table from ``raw_lines`` if it does not exist."""
        if not self.table.exists:
            self.table.replace(
                raw_lines.withColumn("file_name", F.expr("string(NULL)"))
            )

    def loaded_files(self) -> DataFrame:
        """Return the names of the ingested files without scanning the initial load."""
        appended = self.table.read(
            version=self.table.latest.without(self.table.version(1))
        )
        return appended.select("file_name").distinct()

    def add(self, uploads: DataFrame) -> None:
        """Atomically append the accepted records from all files not yet loaded."""
        new_uploads = join_with_auto_broadcast(
            uploads, self.loaded_files(), "file_name", "left_anti"
        )
        self.table.append(parse_uploads(new_uploads).filter("accepted"))

    def lines(self) -> DataFrame:
        return self.table.read().drop("file_name")
