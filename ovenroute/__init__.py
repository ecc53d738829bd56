"""Order and delivery analytics on PySpark.

``queries`` provides one entry point for each report or job. These are built from
``sources`` (reading and writing tables), ``functions`` (column expressions), ``operators`` and
``models`` (DataFrame transformations), ``plans`` (restartable batch jobs) and ``streaming``.
"""

__version__ = "0.1.0"
