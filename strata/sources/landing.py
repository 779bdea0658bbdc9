"""Landed JSON lines: one row per line of a landed file.

A landing folder holds Parquet files whose rows are the lines of landed JSON
files: ``file_path`` (the landed file), ``line_no`` (1-based), ``landed_at``
(when the file became visible; the arrival order of files) and ``body`` (the
line's text). New deliveries are new Parquet files in the folder, so the
folder can be read incrementally by Spark's file stream source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.entities import ARRIVAL_ORDER
from strata.functions.json_typing import type_records

#: First byte of the part of a file that one task reads.
BLOCK = "__block"

#: Tasks per core that list the landed files, however many there are.
LISTINGS_PER_CORE = 4

LINES_SCHEMA = "file_path STRING, line_no INT, landed_at TIMESTAMP, body STRING"


def read_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Batch read of every landed line in ``folder`` (optionally files matching ``glob``)."""
    reader = spark.read.schema(LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_lines(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of landed lines: each new file of ``folder`` is read once."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over every core when it arrives in fewer partitions.

    JSON typing is CPU-bound; a landing file stored as one Parquet row group is a
    single split, which would leave one task parsing every line. Large inputs
    already have enough splits and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def typed_lines(lines: DataFrame, schema: Sequence[tuple[str, str]],
                keep: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Arrival columns, typed record fields, ``_rescued_data`` and ``__is_object``."""
    return type_records(spread(lines), "body", schema, keep=keep)


def stream_json_files(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON files as landed lines, read incrementally, without ``line_no``.

    Drops are folders of part files, so the folder is searched recursively. Large files
    are split over several tasks. A file's modification time is the time it landed.
    ``number_lines`` adds the line numbers to a micro-batch.
    """
    # A drop is a folder of its own: without a bound, every one of them is listed by a separate task.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism))
    reader = _text_files(spark.readStream, glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_lines(reader.load(folder))


def read_json_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every landed line of the JSON files in ``folder``, numbered."""
    return number_lines(_file_lines(_text_files(spark.read, glob).load(folder)))


def _text_files(reader, glob: str | None):
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", glob) if glob else reader


def _file_lines(files: DataFrame) -> DataFrame:
    return files.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_modification_time").cast("timestamp").alias("landed_at"),
                        F.col("_metadata.file_block_start").alias(BLOCK), F.col("value").alias("body"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace the block in which each line was read by ``line_no``, its number in the whole file.

    A block is read by one task in order. So a line's number is its place in the block
    after all lines of the file's earlier blocks, which one count per block tells.
    """
    each = lines.withColumn("__place", F.monotonically_increasing_id())
    blocks = each.groupBy("file_path", BLOCK).agg(F.min("__place").alias("__first"), F.count("*").alias("__lines"))
    earlier = Window.partitionBy("file_path").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", BLOCK, (F.coalesce(F.sum("__lines").over(earlier), F.lit(0))
                                                - F.col("__first") + 1).alias("__shift"))
    return each.join(blocks, ["file_path", BLOCK]).select(
        "file_path", (F.col("__place") + F.col("__shift")).cast("int").alias("line_no"), "landed_at", "body")
