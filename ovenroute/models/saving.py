"""Model persistence, so that a model can be trained once and reused by later jobs."""

from dataclasses import fields

from pyspark.sql import DataFrame

from ovenroute.sources.namespace import Namespace


class SavedModel:
    """Persistence base class for dataclasses with one or more DataFrame fields and plain values."""

    def save(self, namespace: Namespace) -> None:
        """Write each DataFrame to a table in ``namespace``, with the plain values as metadata."""
        table_names = self._table_names()
        values = {
            name: value for name, value in vars(self).items() if name not in table_names
        }
        model_version = namespace.table(table_names[0]).latest.number + 1
        for name in table_names:
            namespace.table(name).replace(
                getattr(self, name), fit=model_version, values=values
            )

    @classmethod
    def load(cls, namespace: Namespace):
        """Load the most recently saved model from ``namespace``."""
        tables = {name: namespace.table(name) for name in cls._table_names()}
        dataframes = {name: table.read() for name, table in tables.items()}
        first_metadata, *other_metadata = (table.notes for table in tables.values())
        if any(metadata != first_metadata for metadata in other_metadata):
            raise ValueError(f"the model in {namespace.folder} was only partly saved")
        return cls(**dataframes, **first_metadata["values"])

    @classmethod
    def _table_names(cls) -> list[str]:
        return [field.name for field in fields(cls) if field.type is DataFrame]
