"""A stored ratings table that is loaded incrementally in batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ovenroute.operators.grouping import summarise
from ovenroute.operators.ratings import validate_ratings
from ovenroute.plans.corrections import append_unseen
from ovenroute.plans.parallel import run_concurrently
from ovenroute.sources.namespace import Namespace
from ovenroute.sources.schemas import SOURCE_SCHEMAS, TEXT, build_schema
from ovenroute.sources.scratch import Workspace

_RATING_SCHEMA = SOURCE_SCHEMAS["ratings"]
_QUARANTINE_SCHEMA = StructType([*_RATING_SCHEMA, *build_schema(outcome=TEXT)])


class RatingStore:
    """Stores deduplicated valid ratings and quarantines invalid ones with their ``outcome``."""

    def __init__(self, namespace: Namespace):
        id_partitioning = namespace.by_id("order_id")
        self.valid = namespace.table("ratings", _RATING_SCHEMA, id_partitioning)
        self.set_aside = namespace.table(
            "set_aside_ratings", _QUARANTINE_SCHEMA, id_partitioning
        )

    def add(self, ratings: DataFrame, runs: DataFrame) -> None:
        """Validate a batch and append its new ratings. Existing ratings are never modified."""
        with Workspace(ratings.sparkSession) as workspace:
            validated = workspace.store(validate_ratings(ratings, runs))
            is_valid = F.col("outcome") == "stored"
            append_jobs = [
                partial(
                    append_unseen,
                    self.valid,
                    validated.filter(is_valid),
                    _RATING_SCHEMA.names,
                ),
                partial(
                    append_unseen,
                    self.set_aside,
                    validated.filter(~is_valid),
                    _QUARANTINE_SCHEMA.names,
                ),
            ]
            run_concurrently(ratings.sparkSession, append_jobs)

    def outcomes(self) -> DataFrame:
        """Return the outcome of each rating submitted so far. A rating that arrived before its run
        and was resubmitted after it gets the later outcome."""
        valid_ratings = self.valid.read().withColumn("outcome", F.lit("stored"))
        latest_outcome_sql = (
            "max_by(outcome, struct(outcome = 'stored', outcome <> 'no_run'))"
        )
        return summarise(
            valid_ratings.union(self.set_aside.read()),
            *_RATING_SCHEMA.names,
            outcome=latest_outcome_sql
        )
