"""The change-feed job: stage feeds, maintain type 1 and type 2 tables, refresh gold.

Each refresh is triggered (``availableNow``): staging copies the feed files not
yet processed (file sink, exactly-once); the SCD maintainer applies the newly
staged rows to bucketed type 1 and type 2 tables (``foreachBatch``); the gold
view is then recomputed from type 1 snapshots and overwritten, because a
customer or product change alters gold rows written earlier.

With ``publish_changes``, a refresh also stores what every new run changes in the gold
view. It does so before the type 1 tables take the runs in, since it needs their state from
before; a refresh that was stopped in between first finishes those tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.entities import Entity
from strata.operators.joins import star_join
from strata.operators.scd import ChangeFeed
from strata.operators.view_changes import gold_changes
from strata.sources.feeds import feed_schema, stream_feed
from strata.streaming.refresh import byte_count, run_to_table, store_run
from strata.streaming.scd_incremental import BUCKET, SLOT, ScdMaintainer
from strata.streaming.tables import (
    RUN_COLUMN, ensure_folder, finished_runs, path_exists, read_stored, register_table,
)


#: The feeds that the gold view joins.
GOLD_FEEDS = ("orders", "customers", "products")


@dataclass(frozen=True)
class FeedSource:
    folder: str
    glob: str | None = None


@dataclass
class ChangeFeedJob:
    spark: SparkSession
    workspace: str
    sources: dict[str, FeedSource]           # entity name -> where its feed lands
    entities: dict[str, Entity]
    specs: dict[str, ChangeFeed]             # entity name -> how to apply its changes
    type1: bool | set[str] = True            # True/False for every feed, or the entity names that get one
    type2: bool | set[str] = True
    buckets: int = 64
    parallel_feeds: int = 3
    max_bytes_per_trigger: str | int | None = None   # bound on a micro-batch, e.g. "8g", for large backlogs
    namespace: str = "strata"
    gold_name: str = "gold_materialized_view"
    publish_changes: bool = False            # keep a table of what each run changes in the gold view
    maintainers: dict[str, ScdMaintainer] = field(default_factory=dict)

    def __post_init__(self):
        self._schemas = {n: feed_schema(self.spark, s.folder, s.glob) for n, s in self.sources.items()}
        for name in self.sources:
            self.maintainers[name] = ScdMaintainer(self.spark, self.specs[name], self._schemas[name],
                                                   self.workspace, name, self.buckets,
                                                   self._wants(self.type1, name), self._wants(self.type2, name))

    @staticmethod
    def _wants(kind: bool | set[str], name: str) -> bool:
        return kind if isinstance(kind, bool) else name in kind

    def staging_path(self, name: str) -> str:
        return f"{self.workspace}/tables/{name}_source_view"

    def _stream(self, name: str, folder: str, glob: str | None = None) -> DataFrame:
        bound = byte_count(self.max_bytes_per_trigger) if self.max_bytes_per_trigger else None
        return stream_feed(self.spark, folder, self._schemas[name], glob, max_bytes_per_trigger=bound)

    def stage(self, name: str) -> None:
        """Copy the feed rows not yet staged, exactly once."""
        src = self.sources[name]
        stream = self._stream(name, src.folder, src.glob)
        run_to_table(stream, self.staging_path(name), f"{self.workspace}/checkpoints/{name}_source_view",
                     query_name=f"{name}_source_view")
        register_table(self.spark, self.namespace, f"{name}_source_view", self.staging_path(name),
                       comment=f"Append-only copy of the {name} change feed", properties={"quality": "staging"})

    def maintain(self, name: str) -> None:
        """Apply newly staged rows to the type 1 and type 2 tables."""
        staged = self._stream(name, self.staging_path(name))
        m = self.maintainers[name]
        m.refresh(staged, query_name=f"{name}_scd")
        for kind, table in (("type1", m.type1), ("type2", m.type2)):
            if table is not None and table.exists():
                register_table(self.spark, self.namespace, f"{name}_{kind}", table.path,
                               comment=f"SCD {kind} of {name} (hidden bookkeeping columns start with __)",
                               properties={"quality": kind}, partition_cols=(SLOT, BUCKET),
                               partitions=[{SLOT: s, BUCKET: b} for b, (s, _) in table.slots_in_use().items()])

    def refresh_gold(self) -> None:
        needed = set(GOLD_FEEDS)
        if not (needed <= set(self.sources) and all(self._wants(self.type1, n) for n in needed)):
            return
        g = star_join(self.type1_table("orders"), self.type1_table("customers"), self.type1_table("products"))
        path = f"{self.workspace}/tables/{self.gold_name}"
        g.write.mode("overwrite").parquet(path)
        register_table(self.spark, self.namespace, self.gold_name, path,
                       comment="Non-pending orders with current customer name and brand",
                       properties={"quality": "gold"})

    # -- changes of the gold view --------------------------------------------------------
    @property
    def changes_path(self) -> str:
        return f"{self.workspace}/tables/{self.gold_name}_changes"

    def _applied_path(self, run: int) -> str:
        """A folder that exists once the type 1 tables hold everything up to ``run``."""
        return f"{self.workspace}/checkpoints/{self.gold_name}_changes/applied-{run}"

    def _publish(self) -> None:
        """Store what the newly staged runs change in the gold view.

        Runs arrive in increasing order of ``batch_id``; rows of a run that was
        published already are repeats. The changes are stored under the last new run,
        and count once that partition is written to its end.
        """
        published = finished_runs(self.spark, self.changes_path)
        staged = {n: self.staged(n) for n in GOLD_FEEDS}
        if published:
            staged = {n: df.where(df.batch_id > published[-1]) for n, df in staged.items()}
        last = max((r for df in staged.values() if (r := df.agg(F.max("batch_id")).first()[0]) is not None), default=None)
        if last is None:
            return
        # The first changes start from an empty view, whatever the tables hold by then.
        stored = {n: self.maintainers[n].type1.winners() if published else None for n in GOLD_FEEDS}
        store_run(gold_changes(stored, staged, self.specs), self.changes_path, last)

    def gold_changes(self) -> DataFrame:
        """``(batch_id, change, gold columns)`` of every published run."""
        runs = finished_runs(self.spark, self.changes_path)
        return self.spark.read.parquet(*[f"{self.changes_path}/{RUN_COLUMN}={run}" for run in runs])

    def run(self, gold: bool = True) -> None:
        """One triggered refresh: stage every feed, maintain its tables, then gold.

        The feeds are independent, so each step runs for all of them side by
        side, one streaming query per feed on its own driver thread.
        """
        published = finished_runs(self.spark, self.changes_path) if self.publish_changes else []
        if published and not path_exists(self.spark, self._applied_path(published[-1])):
            self._for_every_feed(self.maintain)
        self._for_every_feed(self.stage)
        if self.publish_changes:
            self._publish()
        self._for_every_feed(self.maintain)
        if self.publish_changes:
            for run in finished_runs(self.spark, self.changes_path)[-1:]:
                ensure_folder(self.spark, self._applied_path(run))
        if gold:
            self.refresh_gold()

    def _for_every_feed(self, step: Callable[[str], None]) -> None:
        names = list(self.sources)
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel_feeds, len(names)))) as pool:
            for done in [pool.submit(step, n) for n in names]:
                done.result()

    # -- reading ------------------------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.staging_path(name))

    def type1_table(self, name: str, keep_sequence: str | None = None) -> DataFrame:
        return self.maintainers[name].type1.table(keep_sequence)

    def type2_table(self, name: str) -> DataFrame:
        return self.maintainers[name].type2.table()

    def gold(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.workspace}/tables/{self.gold_name}")
