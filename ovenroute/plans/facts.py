"""The order fact table, refreshed incrementally from uploads and dispatch corrections."""

from decimal import Decimal

from pyspark.sql import DataFrame

from ovenroute.functions.runs import KM_RATE
from ovenroute.operators.grouping import summarise
from ovenroute.operators.pricing import build_order_facts, aggregate_priced_orders
from ovenroute.operators.uploads import parse_uploads
from ovenroute.plans.corrections import CorrectedRuns, append_unseen
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import BIGINT, TIMESTAMP_NTZ, build_schema
from ovenroute.sources.scratch import Workspace
from ovenroute.sources.stored import partition_by_month

_UPLOADED_LINES_SCHEMA = build_schema(
    record_id=BIGINT,
    order_id=BIGINT,
    customer_id=BIGINT,
    pizza_id=BIGINT,
    order_time=TIMESTAMP_NTZ,
)


class OrderFacts:
    """Fact table with one row per order, partitioned by order month and then by order id range.

    Its inputs are also partitioned by id range: the ``placed`` orders, the ``uploaded`` lines and
    the corrected ``runs``. The table records which input versions it reflects, and :meth:`refresh`
    recomputes only the orders written since. Feeds can therefore be batched, reordered,
    interrupted and replayed in any way.
    """

    def __init__(
        self, namespace: Namespace, prices: DataFrame, km_rate: Decimal = KM_RATE
    ):
        id_partitioning = namespace.by_id("order_id")
        self.placed = namespace.table("placed_orders", partitioning=id_partitioning)
        self.uploaded = namespace.table(
            "uploaded_order_lines", _UPLOADED_LINES_SCHEMA, id_partitioning
        )
        self.runs = CorrectedRuns(namespace)
        month_partitioning = partition_by_month(
            "order_time", "order_month", id_partitioning
        )
        self.table = namespace.table(
            "current_order_facts", partitioning=month_partitioning
        )
        self.prices, self.km_rate = prices, km_rate

    def start_from(self, lines: DataFrame, source: str | None = None) -> None:
        """Aggregate and store the order system's lines, unless ``source``, a fingerprint of the
        lines and prices, matches the previous load."""
        if source is None or source != self.placed.notes.get("source"):
            self.placed.replace(
                aggregate_priced_orders(lines, self.prices), source=source
            )

    def add_uploads(self, uploads: DataFrame) -> None:
        """Append the accepted records that have an order id, deduplicated by ``record_id``."""
        lines = parse_uploads(uploads).filter("accepted AND order_id IS NOT NULL")
        with Workspace(uploads.sparkSession) as workspace:
            parsed = workspace.store(lines.select(_UPLOADED_LINES_SCHEMA.names))
            append_unseen(self.uploaded, parsed, ["record_id"])

    def refresh(self) -> None:
        feeds = {"uploaded": self.uploaded, "runs": self.runs.table}
        base_fingerprint = (
            f"orders of version {self.placed.latest.number}, {self.km_rate} for a km"
        )
        checkpoint = {
            "basis": base_fingerprint,
            **{name: feed.latest.number for name, feed in feeds.items()},
        }
        last_checkpoint = self.table.notes
        if last_checkpoint.get("basis") != base_fingerprint:
            self.table.replace(
                self._facts(self._parts(), self.runs.read()), **checkpoint
            )
        elif last_checkpoint != checkpoint:
            deltas = {
                feed: feed.latest.without(feed.version(last_checkpoint[name]))
                for name, feed in feeds.items()
            }
            id_ranges = {
                partition
                for delta in deltas.values()
                for partition in delta.partition_of_folder.values()
            }
            lines, runs = (
                feed.read(version=delta).select("order_id")
                for feed, delta in deltas.items()
            )
            self._renew(lines.union(runs).distinct(), id_ranges, checkpoint)

    def read(self) -> DataFrame:
        return self.table.read()

    def _renew(
        self, order_ids: DataFrame, id_ranges: set[str], checkpoint: dict
    ) -> None:
        """Recompute the facts for ``order_ids``, overwriting their old and new month partitions."""
        with Workspace(order_ids.sparkSession) as workspace:
            order_ids = workspace.store(order_ids)
            candidate_partitions = {
                name
                for name in self.table.partitions
                if name.partition("/")[2] in id_ranges
            }
            partial_aggregates, runs, old_facts = (
                df.join(order_ids, "order_id", "left_semi")
                for df in (
                    self._parts(id_ranges),
                    self.runs.read(id_ranges),
                    self.table.read(candidate_partitions),
                )
            )
            new_facts = workspace.store(self._facts(partial_aggregates, runs))
            affected_partitions = self.table.partitions_of(old_facts.union(new_facts))
            unchanged_facts = self.table.read(affected_partitions).join(
                order_ids, "order_id", "left_anti"
            )
            self.table.replace_partitions(
                affected_partitions, unchanged_facts.union(new_facts), **checkpoint
            )

    def _parts(self, id_ranges: set[str] | None = None) -> DataFrame:
        uploaded_orders = aggregate_priced_orders(
            self.uploaded.read(id_ranges), self.prices
        )
        return self.placed.read(id_ranges).unionByName(uploaded_orders)

    def _facts(self, partial_aggregates: DataFrame, runs: DataFrame) -> DataFrame:
        orders = summarise(
            partial_aggregates,
            "order_id",
            **{name: f"min({name})" for name in ("customer_id", "order_time")},
            **{name: f"sum({name})" for name in ("line_count", "cents")},
        )
        return build_order_facts(orders, runs, self.km_rate)
