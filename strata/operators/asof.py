"""As-of lookup: for each event, the dimension version valid at the event's time.

Events and versions are sorted together per key and the latest version is
carried forward with ``last(..., ignorenulls)``, so an event meets only the one
version that started last before it, never every version of its key. To keep a
hot key (one customer with a tenth of all orders) from landing in one task, the
carry runs per (key, day): the version already open when a day starts is found
first from a small per-(key, day) table, then each day's events are matched
inside their own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.segmented import SEG


def asof_lookup(events: DataFrame, key: str, at: str, versions: DataFrame, version_key: str,
                values: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to",
                prefix: str = "", segment: str | int = "DAY") -> DataFrame:
    """Events with the ``values`` of the version of equal key valid at ``at``.

    A version is valid at t when ``valid_from <= t`` and (``valid_to`` is NULL or
    ``t < valid_to``). Events with a NULL key or time, or with no valid version,
    are dropped (inner semantics). Versions of one key must not overlap.
    ``segment`` is a ``date_trunc`` unit for timestamps, or a width for numbers.
    """
    def seg_of(c: str):
        if isinstance(segment, str):
            return F.date_trunc(segment, F.col(c))
        return F.floor(F.col(c) / F.lit(segment)) * F.lit(segment)

    ev_cols = events.columns
    vals = [f"{prefix}{v}" for v in values]
    version = F.struct(F.col("__to").alias("to"), *[F.col(n) for n in vals])
    ev = (events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
          .withColumn("__k", F.col(key)).withColumn("__t", F.col(at))
          .withColumn(SEG, seg_of(at).cast(events.schema[at].dataType)))
    ve = (versions.where(F.col(version_key).isNotNull())
          .select(F.col(version_key).alias("__k"), F.col(valid_from).alias("__t"), F.col(valid_to).alias("__to"),
                  *[F.col(v).alias(n) for v, n in zip(values, vals)])
          .withColumn(SEG, seg_of("__t").cast(events.schema[at].dataType)))

    # 1. The version already open when each (key, segment) with events starts:
    #    per key this sees one marker per segment plus the key's versions.
    v_type = ve.select(version.alias("v")).schema["v"].dataType
    starts = ev.select("__k", SEG).distinct()
    per_key = (ve.select("__k", "__t", F.lit(0).alias("__kind"), version.alias("__v"))
               .unionByName(starts.select("__k", F.col(SEG).alias("__t"), F.lit(1).alias("__kind"),
                                          F.lit(None).cast(v_type).alias("__v"))))
    w_key = Window.partitionBy("__k").orderBy("__t", F.col("__kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    opening = (per_key.withColumn("__open", F.last("__v", ignorenulls=True).over(w_key))
               .where(F.col("__kind") == 1).select("__k", F.col("__t").alias(SEG), "__open"))

    # 2. Within each (key, segment): the opening version, versions starting in it, and events.
    seg_rows = (ev.select(*[F.col(c) for c in ev_cols], "__k", "__t", SEG, F.lit(2).alias("__kind"),
                          F.lit(None).cast(v_type).alias("__v"))
                .unionByName(ve.join(starts, ["__k", SEG], "left_semi")
                             .select(*[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
                                     "__k", "__t", SEG, F.lit(1).alias("__kind"), version.alias("__v")))
                .unionByName(opening.select(*[F.lit(None).cast(events.schema[c].dataType).alias(c)
                                              for c in ev_cols],
                                            "__k", F.col(SEG).alias("__t"), SEG, F.lit(0).alias("__kind"),
                                            F.col("__open").alias("__v"))))
    w_seg = Window.partitionBy("__k", SEG).orderBy("__t", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = seg_rows.withColumn("__cur", F.last("__v", ignorenulls=True).over(w_seg))
    hits = carried.where((F.col("__kind") == 2) & F.col("__cur").isNotNull()
                         & (F.col("__cur.to").isNull() | (F.col("__t") < F.col("__cur.to"))))
    return hits.select(*[F.col(c) for c in ev_cols], *[F.col(f"__cur.{n}").alias(n) for n in vals])
