"""Slowly changing dimensions from an append-only change feed.

A feed row is the full state of its key at its sequence value (a timestamp);
arrival order only breaks ties. Both table types are computed from the rows
delivered so far, which makes them independent of how the feed was batched
and of replayed rows.

* **Type 1**: one row per key, the row with the greatest sequence (ties to the
  greater tie-breakers). A ``max_by`` aggregation, pre-aggregated on every task.
* **Type 2**: one row per version. Per key and sequence value one row survives
  (ties as above); rows are ordered by sequence; a row opens a version when a
  tracked column differs null-safely from the previous row (or the delete flag
  changes); each version takes its first sequence as ``valid_from``, its last
  row's values, and the next version's ``valid_from`` as ``valid_to``. Delete
  runs close the open version and are then removed.

Rows with a NULL key or NULL sequence are rejected (see ``rejected_changes``).
All of it is one shuffle by key: the windows and the per-run aggregation reuse
the key partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.segmented import split_lag, split_lead, split_running_sum

DELETE = "__is_delete"


@dataclass(frozen=True)
class ChangeFeed:
    """How to read a change feed: keys, sequence, tie-breakers, stored and tracked columns."""
    keys: tuple[str, ...]
    sequence: str
    stored: tuple[str, ...]                  # target columns, keys included, in output order
    tie_breakers: tuple[str, ...] = ()       # greater wins when sequences tie
    tracked: tuple[str, ...] | None = None   # None: every stored non-key column
    delete_when: str | None = None           # SQL predicate marking a delete
    segment: str | None = None               # split each key's history by this time unit (hot keys)

    @property
    def values(self) -> list[str]:
        return [c for c in self.stored if c not in self.keys]

    @property
    def tracked_columns(self) -> list[str]:
        return list(self.tracked) if self.tracked is not None else self.values


def delete_flag(spec: ChangeFeed) -> Column:
    """TRUE for rows the feed marks as deletes (never NULL)."""
    if spec.delete_when is None:
        return F.lit(False)
    return F.coalesce(F.expr(spec.delete_when), F.lit(False))


def valid_changes(feed: DataFrame, spec: ChangeFeed) -> DataFrame:
    cond = F.col(spec.sequence).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return feed.where(cond)


def rejected_changes(feed: DataFrame, spec: ChangeFeed) -> DataFrame:
    """Rows the SCD tables reject, with ``reason`` 'null_key' or 'null_sequence'."""
    null_key = F.lit(False)
    for k in spec.keys:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(null_key, F.lit("null_key")).when(F.col(spec.sequence).isNull(), F.lit("null_sequence"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _order(spec: ChangeFeed, with_sequence: bool = True) -> Column:
    cols = ([spec.sequence] if with_sequence else []) + list(spec.tie_breakers)
    return F.struct(*[F.col(c) for c in cols]) if cols else F.lit(0)


def scd_type1(feed: DataFrame, spec: ChangeFeed, keep_sequence: str | None = None) -> DataFrame:
    """Current row per key; keys whose winning row is a delete are absent.

    ``keep_sequence`` names an output column carrying the winner's sequence value.
    """
    valid = valid_changes(feed, spec).withColumn(DELETE, delete_flag(spec))
    payload = spec.values + [DELETE] + ([spec.sequence] if keep_sequence else [])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), _order(spec)).alias("__w")
    out = valid.groupBy(*spec.keys).agg(best).where(~F.col(f"__w.{DELETE}"))
    cols = [F.col(c) if c in spec.keys else F.col(f"__w.{c}").alias(c) for c in spec.stored]
    if keep_sequence:
        cols.append(F.col(f"__w.{spec.sequence}").alias(keep_sequence))
    return out.select(*cols)


def one_per_sequence(feed: DataFrame, spec: ChangeFeed, cluster: Sequence[str] = ()) -> DataFrame:
    """Valid rows reduced to one per key and sequence value (greater tie-breakers win).

    The feed is hash-partitioned once by the key, and this aggregation and
    every later step of type 2 reuse that partitioning. With ``cluster``
    (columns that are a function of the key, such as a key bucket) the caller
    has already partitioned the feed by them, and no shuffle is added here.
    """
    valid = valid_changes(feed, spec).withColumn(DELETE, delete_flag(spec))
    payload = spec.values + [DELETE]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), _order(spec, with_sequence=False))
    clustered = valid if cluster else valid.repartition(*spec.keys)
    return (clustered.groupBy(*cluster, *spec.keys, spec.sequence).agg(best.alias("__w"))
            .select(*cluster, *spec.keys, spec.sequence, *[F.col(f"__w.{c}").alias(c) for c in payload]))


def scd_type2(feed: DataFrame, spec: ChangeFeed, valid_from: str = "valid_from",
              valid_to: str = "valid_to", cluster: Sequence[str] = ()) -> DataFrame:
    """Every version per key with ``[valid_from, valid_to)`` intervals (NULL ``valid_to``: current).

    ``cluster`` names columns that are a function of the key (for example a key
    bucket); they are kept in the output and the single shuffle is on them.
    With ``spec.segment`` set, the plan in ``_scd_type2_segmented`` is used.
    """
    if spec.segment:
        return _scd_type2_segmented(feed, spec, valid_from, valid_to, cluster)
    rows = one_per_sequence(feed, spec, cluster)
    part = [*cluster, *spec.keys]
    w = Window.partitionBy(*part).orderBy(spec.sequence)
    tracked = F.struct(*[F.col(c) for c in spec.tracked_columns])
    prev_tracked = F.lag(tracked).over(w)
    prev_delete = F.lag(DELETE).over(w)
    is_delete = F.col(DELETE)
    opens = (prev_delete.isNull() | (is_delete != prev_delete)
             | (~is_delete & ~tracked.eqNullSafe(prev_tracked)))
    flagged = rows.withColumn("__opens", opens.cast("int"))
    running = Window.partitionBy(*part).orderBy(spec.sequence).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    runs = flagged.withColumn("__run", F.sum("__opens").over(running))
    last = F.max_by(F.struct(*[F.col(c) for c in spec.values]), F.col(spec.sequence))
    versions = runs.groupBy(*part, "__run").agg(
        F.min(spec.sequence).alias(valid_from), last.alias("__last"), F.max(DELETE).alias(DELETE))
    nxt = Window.partitionBy(*part).orderBy("__run")
    closed = versions.withColumn(valid_to, F.lead(valid_from).over(nxt))
    return (closed.where(~F.col(DELETE))
            .select(*cluster,
                    *[F.col(c) if c in spec.keys else F.col(f"__last.{c}").alias(c) for c in spec.stored],
                    valid_from, valid_to))


def as_of(history: DataFrame, instant: Column, valid_from: str = "valid_from",
          valid_to: str = "valid_to") -> DataFrame:
    """The versions of a type 2 history that were current at ``instant``."""
    return history.where((F.col(valid_from) <= instant)
                         & (F.col(valid_to).isNull() | (F.col(valid_to) > instant)))


def feed_for(entity, delete_when: str | None = None, tracked: Sequence[str] | None = None) -> ChangeFeed:
    """The change-feed description of a shop entity (key, timestamp, batch_id then id)."""
    return ChangeFeed(keys=(entity.key,), sequence="timestamp", stored=tuple(entity.stored),
                      tie_breakers=("batch_id", "id"),
                      tracked=tuple(tracked) if tracked is not None else tuple(entity.tracked),
                      delete_when=delete_when)


def _scd_type2_segmented(feed: DataFrame, spec: ChangeFeed, valid_from: str, valid_to: str,
                         cluster: Sequence[str]) -> DataFrame:
    """Type 2 for feeds where one key may hold a large share of all rows.

    Every per-key sequential step (previous row, run numbering, next version's
    start) runs per (key, segment of the sequence) and carries its one value
    across segment boundaries from a per-(key, segment) aggregate, so no task
    receives more than one segment of one key. The result equals ``scd_type2``.
    """
    keys = [*cluster, *spec.keys]
    valid = valid_changes(feed, spec).withColumn(DELETE, delete_flag(spec))
    payload = spec.values + [DELETE]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), _order(spec, with_sequence=False))
    rows = (valid.groupBy(*keys, spec.sequence).agg(best.alias("__w"))
            .select(*keys, spec.sequence, *[F.col(f"__w.{c}").alias(c) for c in payload]))
    seg = F.date_trunc(spec.segment, F.col(spec.sequence))
    state = F.struct(F.struct(*[F.col(c) for c in spec.tracked_columns]).alias("t"), F.col(DELETE).alias("d"))
    rows = split_lag(rows.withColumn("__state", state), keys, [spec.sequence], "__state", "__prev", seg)
    is_delete = F.col(DELETE)
    opens = (F.col("__prev").isNull() | (is_delete != F.col("__prev.d"))
             | (~is_delete & ~F.col("__state.t").eqNullSafe(F.col("__prev.t"))))
    rows = rows.withColumn("__opens", opens.cast("int")).drop("__state", "__prev")
    rows = split_running_sum(rows, keys, [spec.sequence], "__opens", "__run", seg)
    last = F.max_by(F.struct(*[F.col(c) for c in spec.values]), F.col(spec.sequence))
    versions = rows.groupBy(*keys, "__run").agg(
        F.min(spec.sequence).alias(valid_from), last.alias("__last"), F.max(DELETE).alias(DELETE))
    closed = split_lead(versions, keys, ["__run"], valid_from, valid_to, F.date_trunc(spec.segment, F.col(valid_from)))
    return (closed.where(~F.col(DELETE))
            .select(*cluster,
                    *[F.col(c) if c in spec.keys else F.col(f"__last.{c}").alias(c) for c in spec.stored],
                    valid_from, valid_to))
