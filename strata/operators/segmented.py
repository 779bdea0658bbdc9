"""Per-key sequential computations split into segments, so a hot key spreads over many tasks.

A window partitioned only by a key sends all of that key's rows to one task.
When rows also carry a time, the key's rows can be cut into segments (for
example days): the window runs per (key, segment), and the one value that must
cross a segment boundary is computed from a per-(key, segment) aggregate, which
holds at most one row per segment whatever the key's row count. The results
are exactly those of the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEG = "__seg"


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    for c in extra:
        cond = cond & (left[c] == right[c])
    return cond


def day_segment(col: str) -> Column:
    return F.date_trunc("DAY", F.col(col))


def split_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, name: str,
              segment: Column) -> DataFrame:
    """Add ``name`` = ``lag(col)`` over rows of the same ``keys`` ordered by ``order``.

    ``segment`` must not decrease along ``order`` within a key (a day of the
    leading order column, for instance). NULL keys form one key, as in a window.
    """
    d = df.withColumn(SEG, segment)
    w = Window.partitionBy(*keys, SEG).orderBy(*order)
    d = d.withColumn("__seg_lag", F.lag(col).over(w)).withColumn("__seg_is_first", F.row_number().over(w) == 1)
    last = d.groupBy(*keys, SEG).agg(F.max_by(F.col(col), F.struct(*[F.col(c) for c in order])).alias("__seg_last"))
    carry = (last.withColumn("__seg_carry", F.lag("__seg_last").over(Window.partitionBy(*keys).orderBy(SEG)))
             .drop("__seg_last"))
    a, b = d.alias("a"), carry.alias("b")
    joined = a.join(b, _on(a, b, keys, [SEG]), "left").select(
        "a.*", F.col("b.__seg_carry").alias("__seg_carry"))
    return (joined.withColumn(name, F.when(F.col("__seg_is_first"), F.col("__seg_carry")).otherwise(F.col("__seg_lag")))
            .drop("__seg_lag", "__seg_is_first", "__seg_carry", SEG))


def split_lead(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, name: str,
               segment: Column) -> DataFrame:
    """Add ``name`` = ``lead(col)`` over rows of the same ``keys`` ordered by ``order``, split by ``segment``."""
    d = df.withColumn(SEG, segment)
    w = Window.partitionBy(*keys, SEG).orderBy(*order)
    d = (d.withColumn("__seg_lead", F.lead(col).over(w))
         .withColumn("__seg_is_last", F.row_number().over(Window.partitionBy(*keys, SEG).orderBy(
             *[F.col(c).desc() for c in order])) == 1))
    first = d.groupBy(*keys, SEG).agg(F.min_by(F.col(col), F.struct(*[F.col(c) for c in order])).alias("__seg_first"))
    nxt = (first.withColumn("__seg_next", F.lead("__seg_first").over(Window.partitionBy(*keys).orderBy(SEG)))
           .drop("__seg_first"))
    a, b = d.alias("a"), nxt.alias("b")
    joined = a.join(b, _on(a, b, keys, [SEG]), "left").select("a.*", F.col("b.__seg_next").alias("__seg_next"))
    return (joined.withColumn(name, F.when(F.col("__seg_is_last"), F.col("__seg_next")).otherwise(F.col("__seg_lead")))
            .drop("__seg_lead", "__seg_is_last", "__seg_next", SEG))


def split_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, name: str,
                      segment: Column) -> DataFrame:
    """Add ``name`` = running sum of ``col`` over rows of the same ``keys`` in ``order``, split by ``segment``."""
    d = df.withColumn(SEG, segment)
    w = Window.partitionBy(*keys, SEG).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__seg_local", F.sum(col).over(w))
    totals = d.groupBy(*keys, SEG).agg(F.sum(col).alias("__seg_total"))
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("__seg_offset", F.coalesce(F.sum("__seg_total").over(before), F.lit(0)))
               .drop("__seg_total"))
    a, b = d.alias("a"), offsets.alias("b")
    joined = a.join(b, _on(a, b, keys, [SEG]), "left").select("a.*", F.col("b.__seg_offset").alias("__seg_offset"))
    return (joined.withColumn(name, F.col("__seg_local") + F.col("__seg_offset"))
            .drop("__seg_local", "__seg_offset", SEG))
