"""tapline: paged JSON feeds to trusted analytical tables on Apache Spark.

Subpackages: ``functions`` (column rules), ``sources`` (landing tables,
record scan, paged fetcher, table storage), ``operators`` (accounting,
gates, merge, aggregates, history, profiles), ``plans`` (the ingest, curate
and publish jobs), ``streaming`` (their streaming forms). Runnable queries
are in :mod:`tapline.entrypoints`.
"""

__version__ = "0.1.0"
