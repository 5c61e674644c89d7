"""starloom: dimensional ETL and analytics on PySpark.

The package turns raw listening logs, song catalogues, border-arrival records and their code
lists into checked star schemas and query-shaped tables, and answers analytic questions over
them. Everything is expressed with DataFrames and Spark SQL so that Catalyst plans it and the
work scales with the cluster.

Layout:

- ``functions``  Column -> Column helpers (calendar parts, epoch conversions, code cleaning).
- ``sources``    readers, staging loaders and sinks (JSON, CSV, Parquet, catalog tables).
- ``operators``  generic relational building blocks (keyed dedup, upserts, lookups, ids,
                 top-k, set difference, quality checks).
- ``plans``      the data products: music stars in four profiles, listening history,
                 the arrivals star and the analytic reports over them.
- ``streaming``  incremental file ingestion and streaming aggregates.
- ``jobs``       one function per named job taking ``(spark, root)`` where ``root`` holds the
                 input tables as ``<root>/<table>.parquet``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
