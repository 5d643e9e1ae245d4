"""Validate, repair and score tables with Spark.

``rules`` and ``contracts`` define the constraints a table must satisfy. Each package below builds on the previous ones:

- ``functions`` and ``runtime``: column expressions, and helpers for the Spark session and scratch storage.
- ``operators``: validation, repair and profiling for any DataFrame.
- ``sources``: readers and writers for tables, configuration and history.
- ``plans`` and ``streaming``: jobs for the datasets defined in ``shop``.
"""

__version__ = "0.1.0"
