"""eventweave: event analytics on Spark DataFrames.

Parameterised ``DataFrame -> DataFrame`` operators for event streams and
tables (windows, running aggregates, range joins, de-duplication, ordered
per-key patterns), ready-made analytics built from them, and ingestion jobs
that land logs, change feeds and snapshots.
"""

__version__ = "0.1.0"
