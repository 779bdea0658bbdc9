"""strata: configuration-driven, incremental data layers on Apache Spark.

The library ingests landed JSON lines and append-only change feeds, deduplicates
them, applies named data-quality rules (drop, quarantine, count), refines data
through raw, bronze and silver layers, maintains type 1 and type 2 slowly
changing dimensions from out-of-order change feeds and refreshes joined gold
views. Everything is expressed with DataFrames, Spark SQL expressions and
Structured Streaming over Parquet.
"""

__version__ = "0.1.0"
