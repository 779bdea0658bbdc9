"""Keyed deduplication by arrival order.

``first_arrival`` keeps, per key, the earliest row in a given order. It is one
hash aggregation with ``min_by``: every task pre-aggregates its rows before the
shuffle, so a hot key (for example the group of rows with a NULL key, which
counts as one key) never moves more than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.segmented import day_segment, split_lag


def first_arrival(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a value): the row smallest in ``order``."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    if not rest:
        return df.dropDuplicates(list(keys))
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("__row")).select(*cols_from(cols, keys))


def cols_from(cols: Sequence[str], keys: Sequence[str]) -> list[Column]:
    return [F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in cols]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def within_horizon(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                   horizon_seconds: int, earlier: DataFrame | None = None) -> DataFrame:
    """Drop a row when the previous row of its key came at most ``horizon_seconds`` before it.

    ``earlier`` optionally supplies, per key, the latest ``time_col`` seen in
    earlier refreshes (columns: keys + ``__last_seen``); it is consulted for a
    key's first row here. Every row, kept or dropped, counts as an earlier row
    for the ones after it. The previous row is found per (key, day) with a carry
    across days, so a hot key (such as the NULL key) is spread over its days.
    """
    prev = split_lag(df, keys, order, time_col, "__prev", day_segment(time_col))
    if earlier is not None:
        e = earlier.alias("e")
        prev = prev.alias("p").join(e, null_safe_on(prev.alias("p"), e, keys), "left") \
            .select("p.*", F.col("e.__last_seen").alias("__earlier"))
        prev = prev.withColumn("__prev", F.coalesce("__prev", "__earlier")).drop("__earlier")
    horizon = F.col("__prev") >= F.col(time_col) - F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")
    return prev.where(F.col("__prev").isNull() | ~horizon).drop("__prev")
