"""lakeops: incremental table pipelines and table maintenance on stock Spark and Parquet.

The package turns raw inventory messages into raw, refined and daily-total layers,
keeps tables current with update, delete, merge and keyed-upsert operators, enforces
and evolves schemas, and answers history, time-travel and incremental queries over
change logs. Everything is written with the DataFrame, SQL and Structured Streaming
APIs, so Catalyst plans every step and the work scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
