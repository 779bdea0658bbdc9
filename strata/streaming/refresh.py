"""Bronze and silver layers: triggered stream-to-table refreshes.

Each refresh reads only the upstream files not yet processed (Spark's file
stream source) and applies the configured projection and quality rules. A
micro-batch stores its rows and its rule counts in partitions named after it: one
repeated after a crash replaces what its first attempt wrote, so no row and no
count is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.config import Rule
from strata.operators.quality import apply_drop_rules, quarantine_match, violation_counts
from strata.streaming.tables import RUN_COLUMN


def project(df: DataFrame, select_columns: Sequence[str]) -> DataFrame:
    """Apply a configured select list of ``*`` and aliased SQL expressions."""
    return df.selectExpr(*select_columns)


def quarantine_frame(df: DataFrame, select_columns: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    return project(df, select_columns).where(quarantine_match(rules))


def byte_count(size: str | int) -> int:
    """Bytes of a size such as ``"8g"``, ``"512m"`` or ``1000``."""
    text = str(size).strip().lower().removesuffix("b")
    power = "kmgt".find(text[-1:]) + 1 if text[-1:].isalpha() else 0
    return int(text[:-1] if power else text) << (10 * power)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_bytes_per_trigger: str | int | None = None) -> DataFrame:
    """Incremental read of a stored table folder; only new committed files each refresh.

    ``max_bytes_per_trigger`` (for example ``"8g"``) splits a large backlog, such
    as a first backfill, into several micro-batches of bounded size.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", byte_count(max_bytes_per_trigger))
    df = reader.parquet(path)
    return df.drop(RUN_COLUMN) if RUN_COLUMN in df.columns else df


def cluster_for_partitions(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Shuffle rows by output partition, so that not every task writes into every partition.

    Adaptive execution evens out the tasks: a hot hour or brand above its
    advisory partition size is written by several tasks, small ones share one.
    """
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def store_run(df: DataFrame, path: str, run: int, partition_cols: Sequence[str] = ()) -> None:
    """Write the rows of micro-batch ``run`` to its own partition, replacing an earlier attempt's."""
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{path}/{RUN_COLUMN}={run}")


def run_batches(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                query_name: str | None = None) -> None:
    """Hand every micro-batch not yet processed to ``process``, then stop (``availableNow``)."""
    writer = (df.writeStream.foreachBatch(lambda batch, run: process(batch, int(run)))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    _finish(writer, query_name)


def run_to_table(df: DataFrame, target: str, checkpoint: str, query_name: str | None = None) -> None:
    """Append a streaming frame to ``target`` through the exactly-once file sink, then stop."""
    writer = (df.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))
    _finish(writer, query_name)


def _finish(writer, query_name: str | None) -> None:
    query = (writer.queryName(query_name) if query_name else writer).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def refresh_layer(spark: SparkSession, source_path: str, source_schema: StructType, target: str,
                  checkpoint: str, select_columns: Sequence[str], rules: Sequence[Rule] = (),
                  partition_cols: Sequence[str] = (), quarantine: bool = False,
                  query_name: str | None = None,
                  max_bytes_per_trigger: str | int | None = None,
                  metrics_path: str | None = None, refresh_label: str | None = None) -> None:
    """Refresh one bronze or silver table from its upstream table folder.

    With ``metrics_path``, the violations of every enabled rule among a
    micro-batch's rows are stored there, marked with ``refresh_label``.
    """
    def process(batch: DataFrame, run: int) -> None:
        counted = metrics_path and any(r.enabled for r in rules)
        if counted:
            batch = batch.persist()          # counting reads the upstream files, storing the rows does not again
        rows = project(batch, select_columns)
        if counted:
            counts = violation_counts(rows, rules).withColumn("refresh", F.lit(refresh_label).cast("string"))
            store_run(counts, metrics_path, run)
        kept = rows.where(~quarantine_match(rules)) if quarantine else rows
        kept = cluster_for_partitions(apply_drop_rules(kept, rules), partition_cols)
        store_run(kept, target, run, partition_cols)
        if counted:
            batch.unpersist()

    run_batches(stream_table(spark, source_path, source_schema, max_bytes_per_trigger), process, checkpoint,
                query_name)


def refresh_quarantine(spark: SparkSession, source_path: str, source_schema: StructType, target: str,
                       checkpoint: str, select_columns: Sequence[str], rules: Sequence[Rule],
                       query_name: str | None = None,
                       max_bytes_per_trigger: str | int | None = None) -> None:
    """Refresh a quarantine table: upstream rows matching the enabled quarantine rule."""
    run_batches(stream_table(spark, source_path, source_schema, max_bytes_per_trigger),
                lambda batch, run: store_run(quarantine_frame(batch, select_columns, rules), target, run),
                checkpoint, query_name)


def output_schema(spark: SparkSession, upstream: StructType, select_columns: Sequence[str]) -> StructType:
    """The schema a select list produces over an upstream schema (resolved by Spark)."""
    return project(spark.createDataFrame([], upstream), select_columns).schema


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch snapshot of a layer table in its declared column order and types.

    Passing the schema keeps partition values typed as declared (a brand that
    looks like a number stays text).
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])
