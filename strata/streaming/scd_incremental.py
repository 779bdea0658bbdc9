"""Incremental SCD maintenance: upserts without MERGE, by key bucket.

Targets are Parquet folders partitioned by ``__bucket = pmod(xxhash64(key), n)``. A small
table is one bucket; ``n`` grows with the rows taken in, up to the number configured, so that
a refresh neither opens many tiny files nor rewrites more than it must. Every bucket has two
slots, of which one is in use. Each refresh (one micro-batch of the staged feed, via
``foreachBatch``):

1. reduces the new rows to the valid ones and finds the buckets they touch;
2. reads only those buckets of the stored state (partition pruning);
3. recomputes them from stored state plus the new rows into the slots not in use;
4. switches all these buckets to their new slots in one step.

A refresh that stops before the last step leaves the table as it was, and readers see
either all of a refresh or nothing of it.

Recomputing from state plus input makes a refresh idempotent: a retried or
replayed micro-batch yields the same buckets. Type 1 state is the target itself,
with the winner's sequence, tie-breakers and delete flag kept as hidden
columns, so deletes leave tombstones that late rows cannot undo. Type 2 keeps
a sequenced log (one row per key and sequence value) beside the target,
because a late row can split a version whose inner rows the target no longer
holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from strata.operators.scd import DELETE, ChangeFeed, delete_flag, rejected_changes, scd_type2, valid_changes
from strata.streaming.refresh import store_run
from strata.streaming.tables import RUN_COLUMN, finished_runs, read_parquet_or_none

BUCKET = "__bucket"
SLOT = "__slot"
ATTEMPT = "__attempt"
SPLIT = "__split"
BUCKETS = "__buckets"
ROWS = "__rows"

#: A table gets more buckets once its buckets have taken in more rows than this on average.
ROWS_PER_BUCKET = 1_000_000


def bucket_of(spec: ChangeFeed, buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in spec.keys]), F.lit(buckets)).cast("int")


def split_of(spec: ChangeFeed, splits: int):
    """A part of the key's bucket, from a hash of its own, so that one bucket feeds several tasks."""
    return F.pmod(F.hash(F.lit(SPLIT), *[F.col(k) for k in spec.keys]), F.lit(splits)).cast("int")


@dataclass(frozen=True)
class _Layout:
    """Where a table's rows are."""
    slots: dict[int, tuple[int, int]]        # bucket -> its slot in use, and the attempt that wrote it
    buckets: int                             # number of buckets the keys are dealt over
    rows: int                                # changes taken in so far, repeats included


class _BucketedTable:
    def __init__(self, spark: SparkSession, spec: ChangeFeed, path: str, buckets: int,
                 source_schema: StructType):
        self.spark, self.spec, self.path, self.buckets = spark, spec, path, buckets
        self.source_schema = source_schema
        self.slots_path = f"{path}__slots"

    def _splits(self, layout: _Layout) -> int:
        """Parts per bucket: in all, several for every shuffle partition of the session, so that these get about as much each."""
        return max(1, -(-8 * int(self.spark.conf.get("spark.sql.shuffle.partitions")) // layout.buckets))

    def _empty(self, extra: dict[str, str]) -> DataFrame:
        fields = {f.name: f.dataType.simpleString() for f in self.source_schema.fields}
        ddl = ", ".join(f"`{c}` {fields[c]}" for c in self.spec.stored)
        ddl += "".join(f", `{n}` {t}" for n, t in extra.items())
        return self.spark.createDataFrame([], ddl)

    def _layout(self) -> _Layout:
        versions = finished_runs(self.spark, self.slots_path)
        if not versions:
            return _Layout({}, 1, 0)
        stored = (self.spark.read.schema(f"{BUCKET} INT, {SLOT} INT, {ATTEMPT} BIGINT, {BUCKETS} INT, {ROWS} BIGINT")
                  .parquet(f"{self.slots_path}/{RUN_COLUMN}={versions[-1]}").collect())
        # Tables stored before the number of buckets could grow have all of them.
        return _Layout({r[BUCKET]: (r[SLOT], r[ATTEMPT]) for r in stored},
                       stored[0][BUCKETS] or self.buckets, stored[0][ROWS] or 0)

    def slots_in_use(self) -> dict[int, tuple[int, int]]:
        """Of every bucket the slot in use, and the number of the attempt that wrote it."""
        return self._layout().slots

    def _layout_with(self, now: _Layout, rows: DataFrame) -> tuple[_Layout, dict[int, tuple[int, int]]]:
        """The layout once ``rows`` are taken in, and the slots to write for it.

        Those are of the buckets that the rows belong to, or of all when their number changes.
        """
        counts = {r[BUCKET]: r["count"] for r in
                  rows.groupBy(bucket_of(self.spec, self.buckets).alias(BUCKET)).count().collect()}
        total = now.rows + sum(counts.values())
        # Numbers that divide the largest: a key's bucket then follows from its bucket among the most.
        sizes = [n for n in range(1, self.buckets + 1) if self.buckets % n == 0 and n >= now.buckets]
        buckets = next((n for n in sizes if n * ROWS_PER_BUCKET >= total), self.buckets)
        touched = range(buckets) if counts and buckets != now.buckets else {b % buckets for b in counts}
        attempt = uuid.uuid4().int >> 66
        written = {b: (1 - now.slots[b][0] if b in now.slots else 0, attempt) for b in sorted(touched)}
        return _Layout(now.slots | written if buckets == now.buckets else written, buckets, total), written

    def exists(self) -> bool:
        return bool(finished_runs(self.spark, self.slots_path))

    def _read(self, path: str, slots: dict[int, tuple[int, int]], buckets: Iterable[int] | None = None) -> DataFrame | None:
        """Rows of the slots in use, optionally of some buckets only.

        The condition names partition values, so Spark drops all other files while
        planning. A bucket that got no rows in an attempt may still have older files in
        that slot; the attempt's number tells them apart.
        """
        written: dict[tuple[int, int], list[int]] = {}
        for bucket, slot in slots.items():
            if buckets is None or bucket in buckets:
                written.setdefault(slot, []).append(bucket)
        if not written:
            return None
        in_use = [(F.col(SLOT) == slot) & F.col(BUCKET).isin(own) & (F.col(ATTEMPT) == attempt)
                  for (slot, attempt), own in written.items()]
        return self.spark.read.parquet(path).where(reduce(Column.__or__, in_use)).drop(SLOT, ATTEMPT)

    def _write(self, df: DataFrame, path: str, written: dict[int, tuple[int, int]]) -> None:
        """Write whole buckets into their slots not in use."""
        second = [b for b, (slot, _) in written.items() if slot == 1]
        (attempt,) = {attempt for _, attempt in written.values()}
        (df.withColumn(SLOT, F.col(BUCKET).isin(second).cast("int")).withColumn(ATTEMPT, F.lit(attempt))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SLOT, BUCKET).parquet(path))

    def _stored(self, path: str, now: _Layout, after: _Layout, touched: Iterable[int]) -> DataFrame | None:
        """The stored rows that belong to the ``touched`` buckets of the layout ``after``."""
        if after.buckets == now.buckets:
            return self._read(path, now.slots, touched)
        old = self._read(path, now.slots)
        return None if old is None else old.withColumn(BUCKET, bucket_of(self.spec, after.buckets))

    def _switch(self, after: _Layout) -> None:
        """Put all newly written slots to use at once."""
        version = max(finished_runs(self.spark, self.slots_path), default=0) + 1
        values = ", ".join(f"({b}, {slot}, {written_by}L, {after.buckets}, {after.rows}L)"
                           for b, (slot, written_by) in after.slots.items())
        rows = self.spark.sql(f"SELECT * FROM VALUES {values} AS t({BUCKET}, {SLOT}, {ATTEMPT}, {BUCKETS}, {ROWS})")
        store_run(rows.coalesce(1), self.slots_path, version)


class Type1Table(_BucketedTable):
    """Current row per key, maintained by bucketed upserts."""

    def _payload(self) -> list[str]:
        return _unique(self.spec.values + [DELETE, self.spec.sequence, *self.spec.tie_breakers])

    def process(self, changes: DataFrame) -> None:
        spec = self.spec
        valid = valid_changes(changes, spec).withColumn(DELETE, delete_flag(spec))
        now = self._layout()
        after, written = self._layout_with(now, valid)
        if not written:
            return
        rows = valid.select(*spec.keys, *self._payload()).withColumn(BUCKET, bucket_of(spec, after.buckets))
        old = self._stored(self.path, now, after, written)
        both = rows if old is None else rows.unionByName(old)
        order = F.struct(*[F.col(c) for c in [spec.sequence, *spec.tie_breakers]])
        best = F.max_by(F.struct(*[F.col(c) for c in self._payload()]), order).alias("__w")
        # Aggregate first (pre-aggregated on every task, so a key with a large share
        # of the rows shrinks to one row per task), then cluster the much smaller
        # result so each part of a bucket is written by one task as one file.
        merged = (both.groupBy(BUCKET, *spec.keys).agg(best)
                  .select(BUCKET, *spec.keys, *[F.col(f"__w.{c}").alias(c) for c in self._payload()]))
        self._write(merged.repartition(F.col(BUCKET), split_of(spec, self._splits(after))), self.path, written)
        self._switch(after)

    def winners(self) -> DataFrame | None:
        """The winning row of every key, deletes included, with its sequence, tie-breakers and delete flag."""
        return self._read(self.path, self.slots_in_use())

    def table(self, keep_sequence: str | None = None) -> DataFrame:
        df = self.winners()
        spec = self.spec
        if df is None:
            seq_type = self.source_schema[spec.sequence].dataType.simpleString()
            return self._empty({keep_sequence: seq_type} if keep_sequence else {})
        cols = [F.col(c) for c in spec.stored]
        if keep_sequence:
            cols.append(F.col(spec.sequence).alias(keep_sequence))
        return df.where(~F.col(DELETE)).select(*cols)


class Type2Table(_BucketedTable):
    """Version history per key, recomputed for the touched buckets from a sequenced log."""

    def __init__(self, spark: SparkSession, spec: ChangeFeed, path: str, buckets: int,
                 source_schema: StructType):
        super().__init__(spark, spec, path, buckets, source_schema)
        self.log_path = f"{path}__log"

    def process(self, changes: DataFrame) -> None:
        spec = self.spec
        # Tie-breakers survive in the log so a later tie is decided the same way,
        # and the delete flag is evaluated once, on the row as delivered.
        valid = valid_changes(changes, spec)
        now = self._layout()
        after, written = self._layout_with(now, valid)
        if not written:
            return
        fresh = (valid.withColumn(BUCKET, bucket_of(spec, after.buckets)).withColumn(DELETE, delete_flag(spec))
                 .select(BUCKET, *spec.keys, spec.sequence, *_unique([*spec.values, *spec.tie_breakers]), DELETE))
        old = self._stored(self.log_path, now, after, written)
        both = (fresh if old is None else fresh.unionByName(old)).withColumn(SPLIT, split_of(spec, self._splits(after)))
        logged = replace(spec, delete_when=DELETE)
        if spec.segment is None:
            parts = [F.col(BUCKET), F.col(SPLIT)]
            log = _one_row_per_sequence(both.repartition(*parts), spec)
        else:
            # Feeds with hot keys: aggregate spread over (key, sequence), run the
            # segmented history, and write each bucket from one task per segment.
            log = _one_row_per_sequence(both, spec).repartition(F.col(BUCKET), F.date_trunc(spec.segment, F.col(spec.sequence)))
        self._write(log.drop(SPLIT), self.log_path, written)
        # The history is computed from the log as stored. Keeping the log's rows in memory instead
        # would fix the number of tasks, and so of files, at the session's shuffle partitions.
        log = self._read(self.log_path, written).withColumn(SPLIT, split_of(spec, self._splits(after)))
        if spec.segment is None:
            history = scd_type2(log.repartition(*parts), logged, cluster=(BUCKET, SPLIT))
        else:
            history = (scd_type2(log, logged, cluster=(BUCKET, SPLIT))
                       .repartition(F.col(BUCKET), F.date_trunc(spec.segment, F.col("valid_from"))))
        self._write(history.drop(SPLIT), self.path, written)
        self._switch(after)

    def table(self) -> DataFrame:
        df = self._read(self.path, self.slots_in_use())
        if df is None:
            seq_type = self.source_schema[self.spec.sequence].dataType.simpleString()
            return self._empty({"valid_from": seq_type, "valid_to": seq_type})
        return df.select(*self.spec.stored, "valid_from", "valid_to")


def _unique(cols: list[str]) -> list[str]:
    return list(dict.fromkeys(cols))


def _one_row_per_sequence(rows: DataFrame, spec: ChangeFeed) -> DataFrame:
    payload = [c for c in rows.columns if c not in (BUCKET, SPLIT, *spec.keys, spec.sequence)]
    order = F.struct(*[F.col(c) for c in spec.tie_breakers]) if spec.tie_breakers else F.lit(0)
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order)
    return (rows.groupBy(BUCKET, SPLIT, *spec.keys, spec.sequence).agg(best.alias("__w"))
            .select(BUCKET, SPLIT, *spec.keys, spec.sequence, *[F.col(f"__w.{c}").alias(c) for c in payload]))


@contextmanager
def _adaptive(batch: DataFrame) -> Iterator[None]:
    """Run the jobs of a micro-batch with adaptive execution, which streams switch off in their session.

    Without it every shuffle of a small refresh starts as many tasks as one of a large refresh.
    """
    conf, key = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        yield
    finally:
        conf.set(key, before)


class ScdMaintainer:
    """Keeps type 1 and type 2 targets of one feed current, refresh by refresh."""

    def __init__(self, spark: SparkSession, spec: ChangeFeed, source_schema: StructType, workspace: str,
                 name: str, buckets: int = 64, type1: bool = True, type2: bool = True):
        self.spark, self.spec = spark, spec
        self.type1 = (Type1Table(spark, spec, f"{workspace}/tables/{name}_type1", buckets, source_schema)
                      if type1 else None)
        self.type2 = (Type2Table(spark, spec, f"{workspace}/tables/{name}_type2", buckets, source_schema)
                      if type2 else None)
        self.checkpoint = f"{workspace}/checkpoints/{name}_scd"
        self.rejected_path = f"{workspace}/tables/{name}_rejected"

    def process(self, changes: DataFrame, run: int | None = None) -> None:
        """Apply one refresh's new rows; rejected rows go to the side table under ``run``."""
        changes = changes.persist()
        try:
            if changes.isEmpty():
                return
            if self.type1 is not None:
                self.type1.process(changes)
            if self.type2 is not None:
                self.type2.process(changes)
            rejected = rejected_changes(changes, self.spec)
            if run is not None and not rejected.isEmpty():
                (rejected.withColumn(RUN_COLUMN, F.lit(run))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(RUN_COLUMN).parquet(self.rejected_path))
        finally:
            changes.unpersist()

    def rejected(self) -> DataFrame | None:
        """Rows the refreshes rejected (NULL key or NULL sequence), with ``reason``."""
        df = read_parquet_or_none(self.spark, self.rejected_path)
        return None if df is None else df.drop(RUN_COLUMN)

    def refresh(self, staged_stream: DataFrame, query_name: str | None = None) -> None:
        """Apply every staged row not yet processed, then stop (``availableNow``)."""
        def apply(batch: DataFrame, run: int) -> None:
            with _adaptive(batch):
                self.process(batch, int(run))

        writer = (staged_stream.writeStream.foreachBatch(apply)
                  .option("checkpointLocation", self.checkpoint).trigger(availableNow=True))
        if query_name:
            writer = writer.queryName(query_name)
        q = writer.start()
        q.awaitTermination()
        if q.exception():
            raise q.exception()
