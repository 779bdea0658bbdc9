"""Raw layer: incremental, deduplicated ingest of landed JSON lines.

One triggered streaming query per landing folder. Each micro-batch is typed
(``_rescued_data`` keeps misfits), reduced to its first-arriving line per record
id, and checked against the ids already stored by earlier refreshes. Rows are
written under a partition named after the micro-batch id with dynamic partition
overwrite, so a retried micro-batch replaces its own earlier attempt instead of
appending twice: the refresh is exactly-once.

Dedup state is the stored table itself. For every run the least and greatest id are
kept. Only the runs whose range holds an id of the micro-batch are read, the id column
alone, and semi-joined to the micro-batch's cached ids. Spark broadcasts those while their
measured size is below its threshold and shuffles both sides beyond it. With a horizon
(``dedup_horizon_seconds``), only state younger than the horizon is consulted,
which bounds both state and work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.entities import ARRIVAL_ORDER
from strata.functions.json_typing import spark_type
from strata.operators.dedup import first_arrival, null_safe_on, within_horizon
from strata.sources.landing import BLOCK, number_lines, typed_lines
from strata.streaming.refresh import store_run
from strata.streaming.schema_growth import GrowingSchema
from strata.streaming.tables import RUN_COLUMN, path_exists, read_parquet_or_none

#: Column that names the landed file of a row.
SOURCE_FILE = "_source_file"


def _range_of(key: Column) -> list[Column]:
    return [F.min(key).cast("long").alias("low"), F.max(key).cast("long").alias("high"),
            F.coalesce(F.bool_or(key.isNull()), F.lit(False)).alias("has_null")]


class RawIngest:
    """Incremental raw-table refresh for one landing folder.

    With ``growing``, that schema is used instead of ``schema``, and fields it does
    not know yet become columns. With ``track_files``, every row names its file, and the
    lines of every file are counted.
    """

    def __init__(self, spark: SparkSession, schema: Sequence[tuple[str, str]], target: str,
                 checkpoint: str, dedup_keys: Sequence[str] = ("id",),
                 dedup_horizon_seconds: int | None = None, growing: GrowingSchema | None = None,
                 track_files: bool = False):
        self.spark = spark
        self.growing = growing
        self.track_files = track_files
        self.files = f"{checkpoint}/files"
        self.schema = growing.fields() if growing else tuple(schema)
        self.target = target
        self.checkpoint = checkpoint
        self.keys = tuple(dedup_keys)
        self.horizon = dedup_horizon_seconds
        self.state = f"{checkpoint}/dedup_state"
        self.ranges = f"{checkpoint}/id_ranges"
        self._cached: list[DataFrame] = []

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.schema] + ["_rescued_data"] + [SOURCE_FILE] * self.track_files

    # -- one micro-batch ------------------------------------------------------------
    def process(self, lines: DataFrame, run: int) -> None:
        """Type, deduplicate and store one micro-batch of landed lines under refresh ``run``."""
        if BLOCK in lines.columns:
            # Numbering, counting and typing all need the lines: the landed files are opened once for them.
            files = lines.persist()
            lines = number_lines(files).persist()
            self._cached += [files, lines]
        if self.track_files:
            store_run(lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("lines")),
                      self.files, run)
        typed = typed_lines(lines, self.schema)
        if not self.growing:
            typed = typed.drop("__is_object")
        if self.horizon is None:
            out = self._first_time_seen(typed, run)
        else:
            out = self._outside_horizon(typed, run)
        if self.growing:
            out = out.persist()
            self._cached.append(out)
            out = self.growing.take_in(out, run)
            self.schema = self.growing.fields()
        if self.track_files:
            out = out.withColumnRenamed("file_path", SOURCE_FILE)
        (out.select(*self.columns).withColumn(RUN_COLUMN, F.lit(run)).sortWithinPartitions(*self.keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_COLUMN).parquet(self.target))
        if self.horizon is None and len(self.keys) == 1:
            self._store_range(run)
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def _store_range(self, run: int) -> None:
        """Keep the least and greatest id of the run just stored, from the Parquet statistics where Spark can."""
        written = self.spark.read.parquet(f"{self.target}/{RUN_COLUMN}={run}") if path_exists(
            self.spark, f"{self.target}/{RUN_COLUMN}={run}") else None
        key = self.keys[0]
        if written is not None and dict(written.dtypes)[key] in ("bigint", "int"):
            store_run(written.agg(*_range_of(F.col(key))), self.ranges, run)

    def _first_time_seen(self, typed: DataFrame, run: int) -> DataFrame:
        first = first_arrival(typed, self.keys, ARRIVAL_ORDER).persist()
        self._cached.append(first)
        stored = read_parquet_or_none(self.spark, self.target)
        if stored is None or not self.keys:
            return first
        batch_keys = first.select(*self.keys)
        earlier = self._earlier_keys(stored, batch_keys, run)
        if earlier is None:
            return first
        seen = earlier.alias("s").join(
            batch_keys.alias("b"), null_safe_on(earlier.alias("s"), batch_keys.alias("b"), self.keys), "left_semi")
        return first.alias("f").join(seen.alias("s"), null_safe_on(first.alias("f"), seen.alias("s"), self.keys),
                                     "left_anti")

    def _earlier_keys(self, stored: DataFrame, batch_keys: DataFrame, run: int) -> DataFrame | None:
        """Stored keys of earlier runs among which the batch's keys may be.

        Whole-number ids grow over time, so most ids of a batch lie beyond every stored
        one. Only runs whose range of ids holds one of the others are read: a single old
        id delivered again costs the runs around it, not everything stored since.
        """
        earlier = stored.where(F.col(RUN_COLUMN) < run).select(*self.keys, RUN_COLUMN)
        if len(self.keys) > 1 or dict(batch_keys.dtypes)[self.keys[0]] not in ("bigint", "int"):
            return earlier.select(*self.keys)
        key = F.col(self.keys[0])
        ranges = read_parquet_or_none(self.spark, self.ranges)
        known = {} if ranges is None else {r[RUN_COLUMN]: r for r in ranges.where(F.col(RUN_COLUMN) < run).collect()}
        missing = earlier.where(~F.col(RUN_COLUMN).isin(list(known))).groupBy(RUN_COLUMN).agg(*_range_of(key))
        known |= {r[RUN_COLUMN]: r for r in missing.collect()}   # runs from before ranges were kept
        if not known:
            return None
        highest = max((r.high for r in known.values() if r.high is not None), default=None)
        old = batch_keys.where(key.isNull() | (key <= highest)) if highest is not None else batch_keys.where(key.isNull())
        table = self.spark.createDataFrame([(n, r.low, r.high, r.has_null) for n, r in known.items()],
                                           f"{RUN_COLUMN} LONG, low LONG, high LONG, has_null BOOLEAN")
        # One row per earlier run, a few numbers each.
        held = key.between(F.col("low"), F.col("high")) | (key.isNull() & F.col("has_null"))
        runs = [n for (n,) in old.join(F.broadcast(table), held).select(RUN_COLUMN).distinct().collect()]
        return earlier.where(F.col(RUN_COLUMN).isin(runs)).select(*self.keys) if runs else None

    def _outside_horizon(self, typed: DataFrame, run: int) -> DataFrame:
        typed = typed.persist()
        self._cached.append(typed)
        state = read_parquet_or_none(self.spark, self.state)
        earlier = None
        if state is not None:
            low = typed.agg(F.min("landed_at")).first()[0]
            if low is not None:
                since = F.lit(low) - F.expr(f"INTERVAL {self.horizon} SECONDS")
                # The day partition prunes state older than the horizon before any file is read.
                earlier = (state.where((F.col(RUN_COLUMN) < run) & (F.col("__day") >= F.to_date(since))
                                       & (F.col("__last_seen") >= since))
                           .groupBy(*self.keys).agg(F.max("__last_seen").alias("__last_seen")))
        kept = within_horizon(typed, self.keys, ARRIVAL_ORDER, "landed_at", self.horizon, earlier)
        (typed.groupBy(*self.keys).agg(F.max("landed_at").alias("__last_seen"))
         .withColumn("__day", F.to_date("__last_seen")).withColumn(RUN_COLUMN, F.lit(run))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("__day", RUN_COLUMN).parquet(self.state))
        return kept

    # -- a triggered refresh ----------------------------------------------------------
    def refresh(self, lines_stream: DataFrame, query_name: str | None = None) -> None:
        """Process every line not yet processed, then stop (``availableNow``)."""
        def batch(df: DataFrame, batch_id: int) -> None:
            self.process(df, int(batch_id))

        writer = (lines_stream.writeStream.foreachBatch(batch)
                  .option("checkpointLocation", f"{self.checkpoint}/stream")
                  .trigger(availableNow=True))
        if query_name:
            writer = writer.queryName(query_name)
        q = writer.start()
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    def table(self) -> DataFrame:
        df = read_parquet_or_none(self.spark, self.target)
        if df is None:
            return self.spark.createDataFrame([], ", ".join(f"`{n}` {spark_type(t)}" for n, t in self.schema)
                                              + ", _rescued_data STRING" + f", {SOURCE_FILE} STRING" * self.track_files)
        return df.select(*self.columns)
