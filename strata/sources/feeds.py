"""Append-only change feeds stored as Parquet files in a folder.

Each producer run appends whole rows (new files); nothing is updated in place.
A feed is read incrementally with Spark's file stream source, which remembers
the files it has processed in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def feed_schema(spark: SparkSession, folder: str, glob: str | None = None) -> StructType:
    """The feed's schema, read once from the Parquet footers of its current files."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder).schema


def stream_feed(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)
